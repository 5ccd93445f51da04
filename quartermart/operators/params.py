"""Small parameter tables (thresholds, access maps) built as literals in the plan,
so they need no Python-side data source and are broadcast by size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parameter_table(spark: SparkSession, columns: Sequence[tuple[str, str]], rows: Sequence[Sequence]) -> DataFrame:
    """A table of literal ``rows`` with ``columns`` given as (name, Spark type)."""
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for (n, t), v in zip(columns, row)]) for row in rows]
    if not structs:
        empty = F.array().cast(f"array<struct<{','.join(f'{n}:{t}' for n, t in columns)}>>")
        return spark.range(1).select(F.inline(empty))
    return spark.range(1).select(F.inline(F.array(*structs)))
