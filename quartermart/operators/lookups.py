"""Keyed lookups: top row per key, ranked ties, waterfall matching, NOT IN.

Every "pick one row per key" here is an aggregation (``min``/``max`` of a struct
whose leading fields are the sort keys), not a window: Spark combines it
map-side, so a key that holds a large share of the rows never gathers in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    payload: Sequence[str], descending: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple (largest
    when ``descending``); remaining ties go to the smallest payload.

    NULL placement is part of ``order``: prepend ``c.isNull()`` to sort NULLs
    last in ascending order (or first in descending order).
    """
    payload = [c for c in payload if c not in keys]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       *[F.col(c).alias(c) for c in payload])
    pick = F.max(ordered) if descending else F.min(ordered)
    return (df.groupBy(*keys).agg(pick.alias("_top"))
            .select(*keys, *[F.col(f"_top.{c}").alias(c) for c in payload]))


def rank_one_rows(df: DataFrame, keys: Sequence[str], order: Column, order_name: str = "_rank_key") -> DataFrame:
    """Rows whose ``order`` value is the smallest of their ``keys`` group, ties
    kept (``RANK() = 1``). The minimum is aggregated, then joined back."""
    with_key = df.withColumn(order_name, order)
    best = with_key.groupBy(*[F.col(k).alias(f"_b_{k}") for k in keys]).agg(F.min(order_name).alias("_best"))
    cond = [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys] + [F.col(order_name).eqNullSafe(F.col("_best"))]
    return with_key.join(best, cond, "inner").select(*df.columns)


def master_by_key(master: DataFrame, key: Column, status: str = "business_right_status",
                  partner_id: str = "partner_id") -> DataFrame:
    """(key, value) lookup from the partner master: one row per non-NULL key value,
    chosen by status ascending with NULLs last, then the lowest partner id. Rows
    without a partner id never serve a lookup."""
    keyed = (master.filter(F.col(partner_id).isNotNull())
             .select(key.alias("key"), F.col(status).alias("_status"), F.col(partner_id).alias("value"))
             .filter(F.col("key").isNotNull()))
    return top_row_per_key(keyed, ["key"], [F.col("_status").isNull(), F.col("_status"), F.col("value")],
                           ["value"])


def waterfall_lookup(df: DataFrame, rules: Sequence[tuple[str, DataFrame]], result: str,
                     probe_source: DataFrame | None = None) -> DataFrame:
    """Resolve ``result`` by ordered rules; the first rule that matches wins.

    Each rule is (probe column of ``df``, lookup frame of unique ``key`` to
    ``value``). The rules run over the distinct probe tuples only, so the wide
    input is joined once, to the resolved tuples, instead of once per rule. The
    input's row count never changes. ``probe_source`` may name a cheaper frame
    holding every probe tuple of ``df`` (for example its filtered raw rows).
    """
    probes = list(dict.fromkeys(p for p, _ in rules))
    resolved = (probe_source if probe_source is not None else df).select(*probes).distinct()
    values = []
    for i, (probe, lookup) in enumerate(rules):
        lk = lookup.select(F.col("key").alias(f"_k{i}"), F.col("value").alias(f"_v{i}"))
        resolved = resolved.join(lk, resolved[probe] == lk[f"_k{i}"], "left").drop(f"_k{i}")
        values.append(F.col(f"_v{i}"))
    resolved = resolved.select(*[F.col(p).alias(f"_p_{p}") for p in probes], F.coalesce(*values).alias(result))
    cond = [df[p].eqNullSafe(resolved[f"_p_{p}"]) for p in probes]
    return df.join(resolved, cond, "left").drop(*[f"_p_{p}" for p in probes])


def not_in(df: DataFrame, column: str, other: DataFrame, other_column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is ``NOT IN`` the values of ``other``, with
    SQL's null-aware meaning: an empty ``other`` keeps every row; otherwise a
    NULL among the values empties the result, and NULL keys never survive.

    Built as an anti join plus two scalar subqueries, so the plan stays a hash
    or sort-merge join rather than a nested loop.
    """
    values = other.select(F.col(other_column).alias("_v"))
    stats = values.agg(F.count(F.lit(1)).alias("n"), F.count("_v").alias("n_set"))
    total = stats.select("n").scalar()
    non_null = stats.select("n_set").scalar()
    kept = df.join(values.filter(F.col("_v").isNotNull()).distinct(), df[column] == F.col("_v"), "left_anti")
    return kept.filter((total == 0) | (F.col(column).isNotNull() & (total == non_null)))


def update_from_lookup(df: DataFrame, lookup: DataFrame, on: Sequence[str], column: str, value: str) -> DataFrame:
    """Set ``column`` of every row to the lookup's ``value`` for its key, as a
    correlated scalar subquery would: no match gives NULL, and a key with several
    lookup rows fails the job instead of picking one.

    The lookup is reduced to one row per key (count and any value) before the
    join, so the wide side is joined once to a unique key.
    """
    per_key = lookup.groupBy(*[F.col(k).alias(f"_u_{k}") for k in on]).agg(
        F.count(F.lit(1)).alias("_u_n"), F.any_value(value).alias("_u_v"))
    cond = [df[k] == per_key[f"_u_{k}"] for k in on]
    joined = df.join(per_key, cond, "left")
    checked = F.when(F.col("_u_n") > 1, F.raise_error(F.lit(f"several lookup rows for one key of {column}"))) \
        .otherwise(F.col("_u_v"))
    return joined.withColumn(column, checked).drop(*[f"_u_{k}" for k in on], "_u_n", "_u_v")
