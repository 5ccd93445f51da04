"""Reading the raw input tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quartermart.sources.schemas import SCHEMAS


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Scan a Parquet dataset; filters and column pruning reach the scan."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw input table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return read_parquet(spark, f"{data_dir.rstrip('/')}/{name}.parquet", SCHEMAS.get(name))


class Inputs:
    """The raw input tables of one data folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def booking_lines(self) -> DataFrame:
        return self.table("booking_lines")

    @cached_property
    def invoice_lines(self) -> DataFrame:
        return self.table("invoice_lines")

    @cached_property
    def partner_master(self) -> DataFrame:
        return self.table("partner_master")

    @cached_property
    def partner_programs(self) -> DataFrame:
        return self.table("partner_programs")

    @cached_property
    def partner_channels(self) -> DataFrame:
        return self.table("partner_channels")

    @cached_property
    def partner_rights(self) -> DataFrame:
        return self.table("partner_rights")

    @cached_property
    def fund_requests(self) -> DataFrame:
        return self.table("fund_requests")

    @cached_property
    def fund_claims(self) -> DataFrame:
        return self.table("fund_claims")

    @cached_property
    def rep_history(self) -> DataFrame:
        return self.table("rep_history")

    @cached_property
    def territories(self) -> DataFrame:
        return self.table("territories")

    @cached_property
    def rep_goals(self) -> DataFrame:
        return self.table("rep_goals")

    @cached_property
    def installed_systems(self) -> DataFrame:
        return self.table("installed_systems")

    @cached_property
    def quote_approvals(self) -> DataFrame:
        return self.table("quote_approvals")

    @cached_property
    def partner_sheets(self) -> DataFrame:
        return self.table("partner_sheets")

    @cached_property
    def stored_bookings(self) -> DataFrame:
        return self.table("stored_bookings")
