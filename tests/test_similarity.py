"""Jaro-Winkler scores: worked examples, laws, and the Spark UDF against Python."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quartermart.functions.similarity import (attach_scores, distinct_pair_scores, name_score, score_distinct_pairs,
                                              similarity_score)


@pytest.mark.parametrize("a, b, score", [
    ("MARTHA", "MARHTA", 96), ("DWAYNE", "DUANE", 84), ("DIXON", "DICKSONX", 81), ("ABCDEFGH", "ABXYZUVW", 50),
    ("acme", "ACME", 0), ("", "ACME", 0), (None, "ACME", 0), ("SAME", "SAME", 100), ("Ørnuna", "Ørnuna AS", 93),
])
def test_examples(a, b, score):
    assert similarity_score(a, b) == score


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=30), st.text(max_size=30))
def test_symmetric_and_bounded(a, b):
    s = similarity_score(a, b)
    assert s == similarity_score(b, a)
    assert 0 <= s <= 100
    if a:
        assert similarity_score(a, a) == 100


def test_udf_matches_python(spark):
    # Made-up names for the test, including accents, padding and long text.
    pairs = [("Acme Storage", "ACME STORAGE"), ("Zanex Partners ", "Zanex Partner"), ("Ørnuna", "Ornuna"),
             ("x" * 400, "x" * 399 + "y"), (None, "A"), ("", ""), ("Müller GmbH", "Muller GmbH")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r.s for r in df.select(name_score(F.col("a"), F.col("b")).alias("s")).collect()]
    assert got == [similarity_score(a, b) for a, b in pairs]


def test_distinct_pairs_scored_once(spark):
    df = spark.createDataFrame([("A", "B"), ("A", "B"), (None, "B"), ("A", None)], "l string, r string")
    out = score_distinct_pairs(df, "l", "r").collect()
    assert len(out) == 3


def test_each_distinct_pair_is_scored_once(spark):
    names = [("Acme", "Acne"), ("Acme", "Acne"), ("Acme", "Acme"), (None, "Acme"), ("", "Acme"), ("Bolt", "Acme")]
    df = spark.createDataFrame(names * 50, "a string, b string")
    pairs = {"ab": (F.col("a"), F.col("b")), "ba": (F.col("b"), F.col("a")), "again": (F.col("a"), F.col("b"))}
    scores = distinct_pair_scores(df, list(pairs.values()))
    assert sorted((r.left_name, r.right_name) for r in scores.collect()) == [
        ("Acme", "Acne"), ("Acme", "Bolt"), ("Acne", "Acme"), ("Bolt", "Acme")]
    found = attach_scores(df, scores, pairs).collect()
    assert len(found) == len(names) * 50
    assert all((r.ab, r.ba, r.again) == (similarity_score(r.a, r.b), similarity_score(r.b, r.a), r.ab) for r in found)
