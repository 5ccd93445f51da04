"""Relational databases over JDBC: partitioned table and query scans, batched writes.

Connection details (URL, user, password, driver class) are passed in by the
caller; nothing here looks up credentials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Rows fetched per round trip on reads and sent per batch on writes.
DEFAULT_FETCH_SIZE = 10_000
DEFAULT_BATCH_SIZE = 10_000
WRITE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists")


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    fetch_size: int = DEFAULT_FETCH_SIZE) -> DataFrame:
    """Scan a table, split across tasks by ranges of a numeric or date
    ``partition_column`` between the bounds (the bounds only shape the ranges; no
    row is filtered out). Filters and column pruning of later steps are pushed
    into the generated SQL."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", fetch_size))
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
                    fetch_size: int = DEFAULT_FETCH_SIZE) -> DataFrame:
    """Scan the result of a query, run by the database as a subquery."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict[str, str] | None = None,
               batch_size: int = DEFAULT_BATCH_SIZE, num_partitions: int | None = None,
               truncate: bool = True) -> None:
    """Write rows in append, overwrite or ignore mode, in batches, from at most
    ``num_partitions`` concurrent connections. Overwrite truncates the table
    (keeping its definition) when ``truncate`` is set."""
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("truncate", truncate))
    if num_partitions is not None:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
