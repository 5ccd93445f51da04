"""Partner names spelled most like the party names that no partner was found for.

Every missed name is compared with every partner name, both dealt to blocks. Scoring a
pair is slow, so cheap bounds come first: the characters that two names have in common
and the beginning that they share limit their score, and only pairs that may still reach
the wanted score are scored.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.functions.similarity import PREFIX_LIMIT, PREFIX_SCALE, similarity_score
from quartermart.functions.text import UNKNOWN, name_key
from quartermart.operators.components import materialise
from quartermart.operators.lookups import waterfall_lookup
from quartermart.plans.bookings import DISTRIBUTOR_NAMES, SOLD_TO_NAMES, partner_keys, party_rules
from quartermart.sources.tables import Inputs

# Python workers receive this code itself, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_SCORE = 90
#: Names compared in one task, per side.
BLOCK_NAMES = 4096
#: Characters are counted in so many groups; names that share a group only look more alike.
CHARACTER_GROUPS = 64


def _profile(names: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lengths, character counts and first characters of names."""
    counts = np.zeros((len(names), CHARACTER_GROUPS), np.int16)
    starts = np.zeros((len(names), PREFIX_LIMIT), np.int64)
    for row, name in enumerate(names):
        codes = np.array([ord(c) for c in name])
        np.add.at(counts[row], codes % CHARACTER_GROUPS, 1)
        starts[row, :codes.size] = codes[:PREFIX_LIMIT]
    return np.array([len(name) for name in names]), counts, starts


def close_names(missed: list[str], names: list[str], least: int) -> list[tuple[int, int, int]]:
    """(missed name, name, score) as positions, for every pair that scores at least ``least``."""
    if not missed or not names:
        return []
    lengths, counts, starts = _profile(names)
    found = []
    for row, (name, length, own, start) in enumerate(zip(missed, *_profile(missed), strict=True)):
        common = np.minimum(counts, own).sum(axis=1)
        bound = np.where(common > 0, (common / length + common / lengths + 1) / 3, 0)
        prefix = np.cumprod(starts == start, axis=1).sum(axis=1)
        bound = bound + prefix * PREFIX_SCALE * (1 - bound)
        for at in np.flatnonzero(100 * bound >= least - 1e-6).tolist():
            score = similarity_score(name, names[at])
            if score >= least:
                found.append((row, at, score))
    return found


def missed_names(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Party names on lines where no rule finds the partner of their side, with the number
    of distinct lines."""
    keys, sides = partner_keys(master), []
    for side, names in (("distributor", DISTRIBUTOR_NAMES), ("sold_to", SOLD_TO_NAMES)):
        probes = lines.select("booking_line_id", *names, f"{side}_company_id")
        matched = waterfall_lookup(probes, party_rules(keys, side), "_partner")
        sides.append(matched.filter(F.col("_partner").isNull()).select("booking_line_id", name_key(F.col(names[0])).alias("party_name")))
    named = sides[0].unionByName(sides[1]).filter(~F.col("party_name").isin("", UNKNOWN))
    return named.distinct().groupBy("party_name").agg(F.count(F.lit(1)).alias("missed_lines"))


def candidates(missed: DataFrame, names: DataFrame, least_score: int = LEAST_SCORE) -> DataFrame:
    """Every pair of a ``party_name`` and a ``name_key`` that scores at least ``least_score``,
    with the other columns ``partner_id`` and ``missed_lines``."""
    if not 0 < least_score <= 100:
        raise ValueError("the least score lies between 1 and 100")

    def dealt(rows: DataFrame, key: str, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        pairs = np.array(close_names(left["party_name"].tolist(), right["name_key"].tolist(), least_score), int).reshape(-1, 3)
        row, at, score = pairs.T
        return pd.DataFrame({"party_name": left["party_name"].to_numpy()[row], "name_key": right["name_key"].to_numpy()[at],
                             "partner_id": right["partner_id"].to_numpy()[at], "score": score,
                             "missed_lines": left["missed_lines"].to_numpy()[row]})

    # Stored first: otherwise the names would be worked out twice, for their number and for comparing them.
    missed, names = materialise(missed, "missed-names"), materialise(names, "partner-names")
    queries, blocks = (max(1, -(-rows.count() // BLOCK_NAMES)) for rows in (missed, names))
    left = dealt(missed, "party_name", "query", queries, "block", blocks)
    right = dealt(names.filter(F.col("name_key") != ""), "name_key", "block", blocks, "query", queries)
    return left.groupBy("query", "block").cogroup(right.groupBy("query", "block")).applyInPandas(
        compare, "party_name string, name_key string, partner_id long, score int, missed_lines long")


def partner_name_candidates(spark: SparkSession, data_dir: str, least_score: int = LEAST_SCORE) -> DataFrame:
    """Partner names like the missed names over all booking lines, whatever their day."""
    inputs = Inputs(spark, data_dir)
    names = partner_keys(inputs.partner_master)["name"].select(F.col("key").alias("name_key"), F.col("value").alias("partner_id"))
    return candidates(missed_names(inputs.booking_lines, inputs.partner_master), names, least_score)
