"""File sinks and sources: CSV export and Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with CSV files with a header line; text is quoted where
    needed and NULL is an empty field. ``single_file`` funnels the rows through one
    task and is meant for small exports only."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("nullValue", "").option("emptyValue", '""')
     .option("escapeQuotes", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export with a header line back with declared column types.
    Quoted fields may hold line breaks, so each file is read by one task. An empty field
    is NULL and a pair of quotes is empty text."""
    # A character that no text holds keeps the reader from taking quoted empty text for NULL.
    return (spark.read.schema(schema).option("header", True).option("nullValue", "\uffff").option("emptyValue", "")
            .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("enforceSchema", False).option("mode", "FAILFAST").csv(path))
