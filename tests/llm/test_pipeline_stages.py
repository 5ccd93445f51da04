"""Each stage of the corpus pipeline on small rows."""

from __future__ import annotations

import pickle

import numpy as np
import pytest

import corpus_pipeline as pipeline
from quartermart.llm import language, membership

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _kept(stage, spark, rows, folder=""):
    docs = spark.createDataFrame(rows, DOCS)
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    return sorted((r.doc_id or 0, r.text or "") for r in kept.collect())


@pytest.fixture(scope="module")
def english():
    return "the house and the garden were quiet when the rain began to fall on the old town"


GERMAN = "das Haus und der Garten waren still, als der Regen auf die alte Stadt zu fallen begann"


def test_only_texts_without_letters_have_no_language(spark, english):
    mixed = f"{english} {GERMAN}"
    rows = [(1, english, "en", None, 0), (2, GERMAN, "de", None, 0), (3, mixed, None, None, 0), (4, "12 %", "en", None, 0),
            (5, "\U0001F600\U0001F680", None, None, 0), (6, None, "en", None, 0), (7, "", None, None, 0)]
    assert [i for i, _ in _kept(pipeline.keep_identified_languages, spark, rows)] == [1, 2, 3]
    unlabelled = [(i, text, None, None, 0) for i, text, *_ in rows]
    assert len(_kept(pipeline.keep_identified_languages, spark, unlabelled)) == len(rows)
    assert language.trigrams("\U0001F600\U0001F680").size == 0


def test_one_of_similar_texts_stays(spark):
    rng = np.random.default_rng(4)
    first, second, third = (" ".join(f"w{n}" for n in rng.integers(0, 9999, 80)) for _ in range(3))
    rows = [(5, first, "en", None, 0), (3, first + " more", "en", None, 0), (8, second, None, None, 0), (8, second, None, None, 0),
            (9, third, None, None, 0), (9, first, None, None, 0), (10, None, None, None, 0), (11, "", None, None, 0)]
    assert _kept(pipeline.keep_one_of_similar, spark, rows) == [(3, first + " more"), (8, second), (9, third), (10, ""), (11, "")]


def test_filter_of_few_keys_takes_little_of_the_drivers_memory(spark):
    last = membership.FILTER_BITS - 1
    shared = membership.shared_filter(spark.createDataFrame([(3,), (70_000,), (last,)], "slot long"))
    assert len(pickle.dumps(shared.value)) < 100_000
    assert membership.is_marked(shared.value, np.array([3, 4, 70_000, last])).tolist() == [True, False, True, True]


def test_leaks_go_and_identifiers_are_masked(spark, english, tmp_path):
    item = " ".join(f"question{n}" for n in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # Made-up address for this test.
    rows = [(1, f"{english} {item}", "en", None, 0), (2, english, "en", None, 0), (3, None, None, None, 0)]
    assert [i for i, _ in _kept(pipeline.drop_benchmark_leaks, spark, rows, str(tmp_path))] == [2, 3]
    masked = pipeline.mask_identifiers(spark, spark.createDataFrame([(1, "to a@b.example", "en", None, 0)], DOCS), "")
    assert [tuple(r) for r in masked.collect()] == [(1, "to [EMAIL]", "en", None, 10)]


@pytest.mark.parametrize("rows", [[], [(1, "one", "en", None, 3)]])
def test_run_on_nearly_nothing(spark, rows, tmp_path):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == len(rows)
