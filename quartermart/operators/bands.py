"""Range joins rewritten as equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_band_pairs(df: DataFrame, keys: Sequence[str], day: str, max_days: int = 7,
                    neighbor: str = "neighbor_date", distance: str = "day_distance") -> DataFrame:
    """Pairs of distinct (keys, day) rows with equal keys and days 1 to ``max_days``
    apart, in both directions.

    Instead of a band condition (quadratic within a key), each row is expanded to
    its ``2 * max_days`` candidate neighbour days and equi-joined on (keys, day),
    so a key with many days is spread over tasks by day.
    """
    triples = df.select(*keys, day).where(F.lit(True) if not keys else
                                          F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))).distinct()
    offsets = [o for o in range(-max_days, max_days + 1) if o != 0]
    probes = triples.select(*keys, day, F.explode(F.array(*[F.lit(o) for o in offsets])).alias("_offset"))
    probes = probes.withColumn(neighbor, F.date_add(F.col(day), F.col("_offset")))
    targets = triples.select(*[F.col(k).alias(f"_t_{k}") for k in keys], F.col(day).alias("_t_day"))
    cond = [probes[k] == targets[f"_t_{k}"] for k in keys] + [probes[neighbor] == targets["_t_day"]]
    return (probes.join(targets, cond, "inner")
            .select(*keys, day, neighbor, F.abs(F.col("_offset")).cast("int").alias(distance)))


def distance_flags(pairs: DataFrame, keys: Sequence[str], day: str, max_days: int = 7,
                   distance: str = "day_distance") -> DataFrame:
    """One row per (keys, day) of ``pairs`` with ``day_<d>_flag`` = 'Y' when a
    neighbour lies ``d`` days away, else 'N'. Aggregated map-side."""
    flags = [F.max(F.when(F.col(distance) == d, F.lit("Y"))).alias(f"_f{d}") for d in range(1, max_days + 1)]
    grouped = pairs.groupBy(*keys, day).agg(*flags)
    return grouped.select(*keys, day, *[F.coalesce(F.col(f"_f{d}"), F.lit("N")).alias(f"day_{d}_flag")
                                        for d in range(1, max_days + 1)])
