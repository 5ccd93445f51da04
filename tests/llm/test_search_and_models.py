"""Lexical search, language model and hard negatives, compared with plain computations."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quartermart.llm import hard_negatives, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts(rng, count, vocabulary=300):
    frequency = 1 / np.arange(1, vocabulary + 1)
    words = rng.choice(vocabulary, (count, 40), p=frequency / frequency.sum())
    return [" ".join(f"Wörd{w}" if w % 7 == 0 else f"w{w}" for w in row[:rng.integers(1, 40)]) for row in words]


@pytest.fixture(scope="module")
def texts():
    """Texts with NULLs, blanks, repeats, signs, unusual white space and one long text."""
    rng = np.random.default_rng(3)
    found = _texts(rng, 150)
    long = " ".join(_texts(rng, 2000))
    return [*found, *found[:30], None, "", " \n", "--- !!", "w1,w1;W2", "w3\x1fw3\x0bw4 Ä", "\x00w5\x7fw6", "w9" * 700_000, long]


def _ranking(docs, items, results):
    """{item: [(document, score)]} by the definition of the scores."""
    bags = {doc: Counter(TERM.findall(_lower(text))) for doc, text in docs}
    known = sum(1 for bag in bags.values() if bag)
    in_all = sum(sum(bag.values()) for bag in bags.values())
    found = {}
    for item, text in items:
        ranked = []
        for doc, bag in bags.items():
            score = 0
            for term in TERM.findall(_lower(text)):
                if bag[term]:
                    weight = math.floor(1000 * math.log((2 * known + 2) / (2 * sum(1 for b in bags.values() if b[term]) + 1)))
                    factor = 75 + 25 * sum(bag.values()) * known // in_all
                    score += weight * (10 ** 9 * bag[term] // (1000 * bag[term] + 12 * factor))
            if score > 0:
                ranked.append((-score, doc))
        found[item] = [(doc, -score) for score, doc in sorted(ranked)[:results]]
    return {item: ranked for item, ranked in found.items() if ranked}


@pytest.mark.parametrize("block", [4096, 2])
def test_ranking_matches_definition(spark, texts, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "ITEMS_PER_BLOCK", block)
    monkeypatch.setattr(lexical_search, "SCORES_PER_STEP", 64)
    docs = [(3 * i % 191, text) for i, text in enumerate(texts)]
    items = [(1, texts[0]), (2, texts[40] + " w1 w1"), (3, "W1"), (4, "unheard of"), (5, None), (6, "Ä w5 w6"), (7, "")]
    found = lexical_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("other")),
        spark.createDataFrame([*items, items[0]], "item_id long, text string"), results=7).collect()
    ranked = {}
    for row in sorted(found, key=lambda r: (r.item_id, r["rank"])):
        ranked.setdefault(row.item_id, []).append((row.doc_id, row.score))
        assert row["rank"] == len(ranked[row.item_id])
    assert ranked == _ranking(docs, items, 7)


def test_ranking_of_nothing(spark):
    docs, items = (spark.createDataFrame([], f"{key} long, text string") for key in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "one two"), (None, "one"), (2, None)], "item_id long, text string")
    assert lexical_search.rank_documents(docs, some).collect() == []
    assert lexical_search.rank_documents(some.withColumnRenamed("item_id", "doc_id"), items).collect() == []
    ranked = lexical_search.rank_documents(some.withColumnRenamed("item_id", "doc_id"), some).collect()
    assert {(r.item_id, r.doc_id) for r in ranked} == {(1, 1), (None, 1)}


def _mined(rows, anchors):
    """Hard negatives by comparing every anchor with every row."""
    found = set()
    for a, a_label, a_vector in anchors:
        scores = sorted((-int(a_vector @ vector), i, label) for i, label, vector in rows if i != a)
        for positive, p, _ in [s for s in scores if s[2] == a_label][:5]:
            negatives = [s for s in scores if s[2] != a_label and -80 * positive <= -100 * s[0] <= -100 * positive][:5]
            found |= {(a, p, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(negatives, start=1)}
    return found


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", block)
    monkeypatch.setattr(hard_negatives, "FIRST_DEPTH", 4)
    rng = np.random.default_rng(9)
    vectors = np.round(rng.normal(size=(300, 6)) + rng.normal(size=6), 1)  # rounded, so that scores tie
    vectors[:20] = vectors[0]
    vectors[20] = 0
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None, rows[1][2]), (901, 1, None), (902, 1, []), (903, 1, [1.0, None] * 3), (904, 1, [math.nan] * 6),
           (905, 1, [math.inf] * 6), (906, 1, [1e300] * 6), (None, 1, rows[1][2]), (907, 1, [1.0, 2.0])]
    table = spark.createDataFrame([*rows, *odd, rows[7]], "vec_id long, label int, embedding array<double>").withColumn(
        "block", F.lit("other"))
    whole = [(i, label, np.floor(256 * np.array(v)).astype(np.int64)) for i, label, v in rows]
    found = hard_negatives.mine_hard_negatives(table, table.filter("vec_id % 10 = 0 or vec_id > 900")).collect()
    assert {tuple(r) for r in found} == _mined(whole, whole[::10])
    assert len(found) == len({tuple(r) for r in found})
    assert hard_negatives.mine_hard_negatives(table.limit(0), table.limit(0)).collect() == []


def test_sorted_access_stops_early():
    """Where few vectors stand out, an anchor meets only some of the others."""
    rng = np.random.default_rng(2)
    vectors = rng.integers(-5, 6, (4000, 4))
    vectors[:40] *= 50
    lists = hard_negatives.SortedLists(np.arange(4000), vectors)
    anchor = np.array([3, -2, 1, 4])
    ((_, scores),) = lists.search(anchor, [(np.ones(4000, bool), None, None)], 5)
    assert scores.tolist() == np.sort(vectors @ anchor)[::-1][:5].tolist()
    assert lists.scored < 1000


def test_lists_are_left_once_few_vectors_are_unmet():
    """Where no vector stands out all are scored, without reading the lists to their end."""
    rng = np.random.default_rng(3)
    vectors = rng.integers(-100, 101, (4000, 32))
    lists = hard_negatives.SortedLists(np.arange(4000), vectors)
    ((ids, scores),) = lists.search(vectors[5], [(np.arange(4000) != 5, None, None)], 5)
    expected = sorted((-int(s), i) for i, s in enumerate(vectors @ vectors[5]) if i != 5)[:5]
    assert list(zip((-scores).tolist(), ids.tolist())) == expected
    assert lists.depths < 1000


@pytest.mark.parametrize("largest, kind", [(300, np.float32), (10**6, np.int64), (10**9, np.int64)])
def test_products_stay_exact(largest, kind):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-largest, largest + 1, (500, 4))
    vectors[:9] = largest - np.arange(9)[:, None] % 3  # close to each other, with ties
    assert hard_negatives.exact_type(vectors, vectors) is kind
    lists = hard_negatives.SortedLists(np.arange(500), vectors.astype(kind))
    ((ids, scores),) = lists.search(vectors[0].astype(kind), [(np.ones(500, bool), None, None)], 9)
    expected = sorted((-int(s), i) for i, s in enumerate(vectors @ vectors[0]))[:9]
    assert list(zip((-scores).tolist(), ids.tolist())) == expected
