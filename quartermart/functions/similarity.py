"""Jaro-Winkler name similarity as an Arrow-batched pandas UDF.

Definition (Winkler, 1990): case-sensitive on Unicode characters; matching window
``max(len) // 2 - 1``; common prefix up to 4 characters; scaling factor 0.1; the
prefix boost applies only when the Jaro similarity exceeds 0.7. Scores are
integers ``floor(100 * s + 1e-9)``; NULL or empty input scores 0.

Spark has no built-in for this measure, so it is the one scalar computed in
Python; callers score distinct pairs where pairs repeat.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_left
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers receive the scoring code itself, so executors need no copy of
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PREFIX_LIMIT = 4
PREFIX_SCALE = 0.1
BOOST_THRESHOLD = 0.7


def jaro_winkler(a: str | None, b: str | None) -> float:
    """Jaro-Winkler similarity of two strings in [0, 1]."""
    if not a or not b:
        return 0.0
    if a == b:
        return 1.0
    if (len(a), a) > (len(b), b):
        a, b = b, a
    la, lb = len(a), len(b)
    window = max(lb // 2 - 1, 0)
    positions: dict[str, list[int]] = {}
    for j, ch in enumerate(b):
        positions.setdefault(ch, []).append(j)
    b_taken = [False] * lb
    a_matched: list[str] = []
    b_match_index: list[int] = []
    for i, ch in enumerate(a):
        candidates = positions.get(ch)
        if not candidates:
            continue
        lo, hi = i - window, i + window
        k = bisect_left(candidates, lo)
        while k < len(candidates) and candidates[k] <= hi:
            j = candidates[k]
            if not b_taken[j]:
                b_taken[j] = True
                a_matched.append(ch)
                b_match_index.append(j)
                break
            k += 1
    m = len(a_matched)
    if m == 0:
        return 0.0
    b_matched = [b[j] for j in sorted(b_match_index)]
    transpositions = sum(1 for x, y in zip(a_matched, b_matched) if x != y) / 2
    jaro = (m / la + m / lb + (m - transpositions) / m) / 3
    if jaro <= BOOST_THRESHOLD:
        return jaro
    prefix = 0
    for x, y in zip(a[:PREFIX_LIMIT], b[:PREFIX_LIMIT]):
        if x != y:
            break
        prefix += 1
    return jaro + prefix * PREFIX_SCALE * (1 - jaro)


def similarity_score(a: str | None, b: str | None) -> int:
    """Integer score 0-100 of :func:`jaro_winkler`."""
    return int(math.floor(100 * jaro_winkler(a, b) + 1e-9))


#: Pairs remembered while one task scores its rows; repeated pairs (the same
#: customer site on many lines) are scored once per task instead of once per row.
PAIR_CACHE_SIZE = 65_536


@F.pandas_udf(T.IntegerType())
def _score_udf(left: pd.Series, right: pd.Series) -> pd.Series:
    cache: dict[tuple[str, str], int] = _score_udf_cache
    values = []
    for x, y in zip(left, right):
        if not isinstance(x, str) or not isinstance(y, str):
            values.append(0)
            continue
        score = cache.get((x, y))
        if score is None:
            if len(cache) >= PAIR_CACHE_SIZE:
                cache.clear()
            score = cache[(x, y)] = similarity_score(x, y)
        values.append(score)
    return pd.Series(values, dtype="int32")


_score_udf_cache: dict[tuple[str, str], int] = {}


def _needs_no_score(left: Column, right: Column) -> Column:
    return left.isNull() | right.isNull() | (F.length(left) == 0) | (F.length(right) == 0) | (left == right)


def name_score(left: Column, right: Column, scored: Column | None = None) -> Column:
    """Similarity score of two text columns; NULL or empty text on either side gives 0.

    Every row is handed to Python, unless ``scored`` already holds the score of unequal names."""
    empty = left.isNull() | right.isNull() | (F.length(left) == 0) | (F.length(right) == 0)
    return F.when(empty, F.lit(0)).when(left == right, F.lit(100)).otherwise(
        _score_udf(left, right) if scored is None else scored)


def distinct_pair_scores(df: DataFrame, pairs: Sequence[tuple[Column, Column]]) -> DataFrame:
    """(left_name, right_name, score): each distinct pair of unequal names, scored once."""
    names = F.array(*[F.struct(left.alias("left_name"), right.alias("right_name")) for left, right in pairs])
    distinct = (df.select(F.explode(names).alias("_pair")).select("_pair.*")
                .filter(~_needs_no_score(F.col("left_name"), F.col("right_name"))).distinct())
    return distinct.select("left_name", "right_name", _score_udf("left_name", "right_name").alias("score"))


def attach_scores(df: DataFrame, scores: DataFrame, pairs: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Add a score column per named pair, looked up in :func:`distinct_pair_scores`.

    Pairs that need no score take part in no join, so frequent blanks gather nowhere."""
    for name, (left, right) in pairs.items():
        found = scores.select(F.col("left_name").alias("_left"), F.col("right_name").alias("_right"), F.col("score").alias("_score"))
        scored = ~_needs_no_score(left, right)
        df = (df.join(found, scored & (left == F.col("_left")) & (right == F.col("_right")), "left")
              .withColumn(name, name_score(left, right, F.col("_score"))).drop("_left", "_right", "_score"))
    return df


def score_distinct_pairs(df: DataFrame, left: str, right: str, out: str = "score") -> DataFrame:
    """Distinct (left, right) pairs of ``df`` with their score: each pair is scored
    once however often it repeats."""
    pairs = df.select(F.col(left).alias("left_name"), F.col(right).alias("right_name")).distinct()
    return pairs.withColumn(out, name_score(F.col("left_name"), F.col("right_name")))
