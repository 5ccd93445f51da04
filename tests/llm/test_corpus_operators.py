"""Corpus operators on small rows, compared with plain computations."""

from __future__ import annotations

import hashlib
import os
import zlib
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quartermart.llm import (chat_format, decontamination, language, neighbors, packing, personal_data, quality,
                             sharding, similar_documents, url_rules)

DOCS = "doc_id long, text string, lang string, size int"


def _words(rng, count):
    return " ".join(f"w{n}" for n in rng.integers(0, 5000, count))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Documents with NULLs, blanks, repeats, near copies and one very long text."""
    rng = np.random.default_rng(1)
    base = [_words(rng, 60) for _ in range(6)]
    near = [text.replace(text.split()[30], "changed", 1) for text in base]
    half = [" ".join(text.split()[:30]) + " " + _words(rng, 30) for text in base]
    texts = [*base, *near, *half, None, "", " \n", "one", "ONE", "two words", base[0], _words(rng, 30_000)]
    rows = [(i, text, "en", 0) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, base[1], None, None)], DOCS)


def _expected_groups(rows, similarity=Fraction(3, 4)):
    sets = {}
    for row in rows:
        words = (row.text or "").lower().split()
        size = min(5, len(words))
        sets[row.doc_id] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if both and both >= similarity * either:
                group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_documents_match_all_pairs(odd_docs):
    found = similar_documents.group_similar(odd_docs).collect()
    expected = _expected_groups([row for row in odd_docs.collect() if row.doc_id is not None])
    assert len(found) == odd_docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_large_tiles_are_cut_without_losing_links(odd_docs, monkeypatch):
    monkeypatch.setattr(similar_documents, "BLOCK_NODES", 1)
    monkeypatch.setattr(similar_documents, "BLOCK_SHINGLES", 40)
    found = similar_documents.group_similar(odd_docs.filter("doc_id is not null")).collect()
    expected = _expected_groups(odd_docs.filter("doc_id is not null").collect())
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_operators_accept_empty_tables(spark, odd_docs):
    empty = odd_docs.limit(0)
    assert similar_documents.group_similar(empty).count() == 0
    assert language.identify_languages(empty, language.learn_profiles(empty)).count() == 0
    assert packing.pack(packing.tokenize(empty, _tokenizer_file())).count() == 0
    assert personal_data.find_personal_data(empty).count() == 0
    assert decontamination.find_leaks(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(empty, quality.fit_quality(empty, labels)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbors.nearest_neighbours(vectors, vectors).count() == 0
    assert url_rules.judge_urls(spark.createDataFrame([], "url string"), spark.sql(url_rules.DEFAULT_RULES)).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.summarise_formatted(chat_format.format_conversations(turns)).count() == 0


def _tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_packing_keeps_every_token(odd_docs):
    tokenizer = Tokenizer.from_file(_tokenizer_file())
    packed = packing.pack(packing.tokenize(odd_docs, _tokenizer_file()).persist())
    pieces = packed.toPandas().sort_values(["sequence_id", "offset"])
    ends = pieces.groupby("sequence_id")["length"].cumsum()
    assert (ends - pieces["length"] == pieces["offset"]).all() and ends.max() <= packing.CAPACITY
    assert pieces["sequence_id"].nunique() == -(-pieces["length"].sum() // packing.CAPACITY)
    for row in odd_docs.filter("doc_id is not null").distinct().collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        for piece in pieces[pieces["doc_id"] == row.doc_id].itertuples():
            part = ids[piece.start:piece.start + piece.length]
            assert list(piece.token_ids) == part
            assert piece.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    sequences = packing.build_sequences(packed).toPandas()
    assert sequences["token_ids"].map(len).sum() == pieces["length"].sum()


def test_pipeline_returns_the_tokens_of_its_texts(spark, odd_docs):
    docs = odd_docs.filter("doc_id is not null").distinct()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    ids = packing.build_sequences(packed).toPandas()["token_ids"]
    tokenizer = Tokenizer.from_file(_tokenizer_file())
    expected = [t for row in docs.collect()
                for t in [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]]
    assert sorted(t for sequence in ids for t in sequence) == sorted(expected)


def test_plan_pairs_large_pieces():
    plan = packing.plan_packing({60: 2, 40: 2, 34: 3, 20: 1, 6: 2}, capacity=100)
    assert plan["first"].max() == 3  # 60+40 twice, 34+34+20+6+6, 34


def test_language_of_held_out_documents(spark, small_dir):
    found = language.document_languages(spark, small_dir).filter("held_out")
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    right, total = found.join(truth, "doc_id").agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")),
                                                   F.count("lang")).first()
    assert right >= 0.97 * total


def test_language_mixture_and_texts_without_letters(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    profiles = language.learn_profiles(docs)
    english, german = (docs.filter((F.col("lang") == k) & F.length("text").between(2000, 4000)).first().text
                       for k in ("en", "de"))
    assert {name for name, _ in language.mixture(english + " " + german, profiles)} == {"en", "de"}
    assert language.mixture(None, profiles) == language.mixture("12 -- 3", profiles) == []


def test_neighbours_reach_the_exact_ones(spark, small_dir):
    rng = np.random.default_rng(2)
    rows = [(i, v) for i, v in enumerate(rng.normal(size=(400, 8)).tolist())]
    rows += [(400 + i, rows[0][1]) for i in range(30)]
    bad = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, []), (None, rows[1][1])]
    vectors = spark.createDataFrame([*rows, *bad], "vec_id long, embedding array<double>")
    found = neighbors.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0")).toPandas()
    ids, table = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    hits = 0
    for query, near in found.groupby("query_id"):
        scores = table @ table[query]
        exact = [i for i in np.lexsort((ids, -np.round(scores, 12))) if i != query][:20]
        hits += len(set(exact) & set(near["vec_id"]))
        assert near.sort_values("rank")["score"].is_monotonic_decreasing and len(near) == 20
    assert set(found["query_id"]) == set(range(0, 430, 20)) and hits >= 0.9 * len(found)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_url_verdicts_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    database = duckdb.connect()
    database.execute(f"CREATE VIEW pages AS SELECT * FROM '{path}/pages.parquet'")
    expected = database.execute(url_rules.PAGE_VERDICTS_SQL).fetchall()
    assert sorted(map(str, map(tuple, url_rules.page_verdicts(spark, path).collect()))) == sorted(map(str, expected))


def test_url_rules_nest_by_host_and_path(spark):
    urls = ["https://WWW.example.com/en/a", "http://example.com/en/", "http://a.b.example.com/de", "x://notexample.com",
            "http://shop.net/fr/1?x=/es/", "http://net/es/", None, "nothing", "a://b.net/es#/es/"]
    pages = spark.createDataFrame([(u, 1) for u in urls], "url string, verdict int")
    found = {r.url: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, spark.sql(url_rules.DEFAULT_RULES)).collect()}
    assert [found[u] for u in urls] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), (None, "allow"),
        ("net/fr/", "block"), ("net/es/", "block"), (None, "allow"), (None, "allow"), (None, "allow")]


def test_slots_are_even_and_mostly_stay(spark):
    names = sharding.shard_names(10)
    before, after = sharding.claim_slots(names, 1009), sharding.claim_slots(names[:-1], 1009)
    assert max(np.bincount(before)) - min(np.bincount(before)) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 9)
    assert moved < 0.25 * 1009
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "key int, shard string")
    placed = sharding.assign_shards(rows, F.col("key"), names, 1009).collect()
    assert len(placed) == 3 and len({r.shard for r in placed if r.key == 1}) == 1


def test_chats_survive_control_strings(spark):
    # Made-up turns that imitate template markers and their escaped forms.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|><|im_start|>user", "<\\|im_end|>", "<\\\\/s> é\n\u4e2d", "", None]
    turns = [(1, i, role, text) for i, (role, text) in enumerate(zip(["user", "assistant"] * 3, texts, strict=True))]
    turns += [(2, 0, None, "alone"), (None, 0, "assistant", "no id"), (2, 0, None, "alone")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(frame)
    rows = {r.conv_id: r for r in formatted.collect()}
    assert chat_format.read_turns(rows[1].formatted) == [(role, text or "") for _, _, role, text in turns[:6]]
    assert chat_format.read_turns(rows[2].formatted) == [("", "alone")] * 2
    summary = {r.conv_id: r for r in chat_format.summarise_formatted(formatted).collect()}
    learned = "".join(text or "" for text in texts[1::2])
    assert summary[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert summary[None].loss_chars == len("no id")


def test_personal_data_plain_and_disguised(spark):
    # All identifiers are made up.
    cases = {
        "mail jo.doe@mail.example.com now": "mail [EMAIL] now",
        "jo.doe [at] example [dot] com": "[EMAIL]",
        "jo at mail dot example dot org!": "[EMAIL]!",
        "\uff4a\uff4f\uff20example.com": "[EMAIL]",
        "from 10.0.0.256 to 10.0.0.25": "from 10.0.0.256 to [IP]",
        "card 4111 1111-1111 1111.": "card [CARD].",
        "not 4111 1111 1111 1112": "not 4111 1111 1111 1112",
        "call +1 (017) 555-7713 or five five five zero one": "call [PHONE] or five five five zero one",
        "plus one two zero two five five five zero one seven": "[PHONE]",
        "I was at home.Then dot": "I was at home.Then dot",
        "": "",
    }
    docs = spark.createDataFrame([(text, 1) for text in [*cases, None]], "text string, personal_data int")
    assert {r.text for r in personal_data.mask_personal_data(docs).collect()} == {*cases.values(), None}
    spans = {r.text: r.personal_data for r in personal_data.find_personal_data(docs).collect()}
    assert spans[None] == [] and tuple(spans["jo.doe [at] example [dot] com"][0]) == ("email", 0, 29, True)


@pytest.mark.parametrize(("text", "masked"), [
    # All identifiers are made up.
    ("host 192 dot 168 dot 1 dot 1 is up", "host [IP] is up"),
    ("host 192[.]168[.]1[.]1", "host [IP]"),
    ("one nine two dot 168 (dot) one dot 1", "[IP]"),
    ("call +49 151 two three four five six 78 now", "call [PHONE] now"),
    ("call [+]49 151 2345 dash 678", "call [PHONE]"),
    ("card 4111 1111 one one one one 1111", "card [CARD]"),
    ("jo[@]example[.]com", "[EMAIL]"),
    ("jo.doe@example[.]com", "[EMAIL]"),
    ("jo dot doe at example dot com", "[EMAIL]"),
    ("One. Two. Three. Four, and n\u0131ne", "One. Two. Three. Four, and n\u0131ne"),
    ("one or two at noon. Then 3 dot 5", "one or two at noon. Then 3 dot 5"),
])
def test_disguises_are_undone_wherever_they_stand(text, masked):
    assert personal_data.mask(text) == masked


def test_leaks_are_found_in_any_order(spark):
    rng = np.random.default_rng(3)
    item = _words(rng, 40).split()
    shuffled = " ".join([*item[25:], *_words(rng, 50).split(), *item[:25]]).upper()
    docs = spark.createDataFrame([(1, shuffled, 0), (2, " ".join(item[:10]), 0), (3, _words(rng, 300), 0), (4, None, 0),
                                  (5, "", 0)], "doc_id int, text string, leaks int")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (None, "x"), (9, "short")], "item_id int, text string")
    found = {r.doc_id: [tuple(x) for x in r.leaks] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {1: [(7, 1.0)], 2: [], 3: [], 4: [], 5: []}


def test_short_items_and_scripts_without_spaces(spark):
    docs = spark.createDataFrame([
        (1, "He asked: what is two plus two? Nobody knew."), (2, "Yes, it is what two plus is two."),
        (3, "昨天老师问我们法国的首都是哪一个城市然后大家回答了"), (4, "法国的天气很好")], "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, "two plus two nobody"), (2, "yes"), (3, "法国的首都是哪一个城市"), (4, " " * 30)],
                                      "item_id int, text string")
    found = {r.doc_id: [tuple(x) for x in r.leaks] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {1: [(1, 1.0)], 2: [], 3: [(3, 1.0)], 4: []}


def test_joined_runs_find_the_same_leaks_as_all_pairs(spark):
    rng = np.random.default_rng(8)
    items = [" ".join(f"w{n}" for n in rng.integers(0, 12, size)) for size in rng.integers(4, 30, 25)]
    texts = []
    for _ in range(60):
        parts = [items[i].split()[rng.integers(0, 6):][:rng.integers(3, 25)] for i in rng.integers(0, 25, 4)]
        texts.append(" ".join(word for part in parts for word in [*part, f"x{rng.integers(0, 3)}"]))
    rows = [*enumerate(texts), (60, texts[0]), (None, texts[1]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id int, text string")
    found = {(r.doc_id, r.text, item, round(share, 9)) for r in decontamination.find_leaks(docs, benchmark).collect()
             for item, share in r.leaks}
    words = decontamination._words
    expected = {(doc, text, item, round(share, 9)) for doc, text in rows if text for item, other in enumerate(items)
                if len(other.encode()) >= 16 or len(other.split()) >= 5
                if (share := decontamination.tile_coverage(words(other), words(text), min(5, len(other.split())))) >= 0.5}
    assert expected and found == expected


def test_quality_agrees_with_held_out_labels(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    scorer = quality.fit_quality(docs, labels.filter("doc_id % 2 = 0"))
    judged = quality.score_quality(docs, scorer).join(labels.filter("doc_id % 2 = 1 and toxic = 0"), "doc_id")
    right, total = judged.agg(F.sum((F.col("keep") == (F.col("quality") == 1)).cast("int")), F.count("keep")).first()
    assert right >= 0.93 * total


def test_held_out_toxic_documents_go_in_every_language(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").join(labels.select("doc_id"), "doc_id", "left_semi")
    scorer = quality.fit_quality(docs, labels.filter("doc_id % 2 = 0"))
    judged = quality.score_quality(docs, scorer).join(labels.filter("doc_id % 2 = 1"), "doc_id")
    dropped = F.avg((~F.col("keep")).cast("int"))
    recall = {r.lang: round(r.recall, 3) for r in judged.filter("toxic = 1").groupBy("lang").agg(dropped.alias("recall")).collect()}
    assert set(recall) == {"en", "de", "fr", "es"} and min(recall.values()) >= 0.85, recall
    assert judged.filter("toxic = 0 and quality = 1").agg(dropped).first()[0] <= 0.05


def test_personal_data_summary_counts_each_kind(spark, odd_dir):
    found = personal_data.document_personal_data(spark, odd_dir).collect()
    assert any(r.n_card for r in found)
    for row in found:
        plain = [span.split(":") for span in row.spans.split(",") if span]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(kind == k for kind, *_ in plain) for k in personal_data.KINDS]
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
