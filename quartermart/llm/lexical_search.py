"""Ranked lexical search: the documents that share the rarest and densest terms with an item.

A document's score for an item depends only on how often it holds the item's terms and
on its length. So documents are first reduced to bags: the counts of the terms that any
item uses, and a length factor. Documents with equal bags, copies above all, form one
class, which is scored once; its members then take their places by ascending id.

Scores are 64-bit integers, so they do not depend on the order of additions:

    weight(term)  = floor(1000 ln((2 N + 2) / (2 df + 1)))
    length factor = 75 + (25 n N) div L
    score         = sum of weight * ((10^9 tf) div (1000 tf + 12 length factor))

with N documents that hold any term, L terms in all of them, n in the document at hand,
df documents holding the term and tf occurrences of it in the document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quartermart.llm.splitting import TERMS, word_lists
from quartermart.operators.components import materialise

RESULTS = 20
#: Items searched for together. Their terms go to every task, so both limits bound a broadcast.
ITEMS_PER_BLOCK = 4096
TERM_BYTES_PER_BLOCK = 32 << 20
#: Scores that a task holds at a time.
SCORES_PER_STEP = 1 << 21

BAG_SCHEMA = "doc_id long, terms_in_all long, terms array<int>, counts array<long>"


def term_counts(text: bytes | None) -> Counter:
    """Occurrences of every term: runs of ASCII letters, digits and all other characters
    beyond ASCII, with A-Z in lower case."""
    counts: Counter = Counter()
    for words in word_lists(text, TERMS):
        counts.update(words)
    return counts


def _bags(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    number = vocabulary.value.get
    for batch in batches:
        in_all, sizes, terms, counts = [], [0], [], []
        for text in batch.column("text"):
            total, held = 0, Counter()
            for words in word_lists(text.as_py(), TERMS):
                total += len(words)
                held.update(map(number, words))
            del held[None]
            in_all.append(total)
            for term in sorted(held):
                terms.append(term)
                counts.append(held[term])
            sizes.append(len(terms))
        offsets = pa.array(sizes, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(in_all, pa.int64()),
             pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
             pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64()))],
            ["doc_id", "terms_in_all", "terms", "counts"])


@dataclass
class _Items:
    """Items by term: those that use term t stand from starts[t] to starts[t + 1]."""

    ids: pa.Array
    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray


def _item_index(ids: pa.Array, bags: list[Counter], vocabulary: dict[bytes, int], weights: np.ndarray) -> _Items:
    """The items' terms, each with its weight times its repeats in the item."""
    rows = sorted((vocabulary[term], item, count) for item, bag in enumerate(bags) for term, count in bag.items())
    term, item, count = np.array(rows, np.int64).reshape(-1, 3).T
    return _Items(ids, np.searchsorted(term, np.arange(len(vocabulary) + 1)), item, weights[term] * count)


def _scores(items: _Items, term: np.ndarray, tf: np.ndarray, factor: np.ndarray, row: np.ndarray,
            rows: int) -> np.ndarray:
    """Scores of `rows` classes for every item, from their (class, term, count) entries."""
    density = (10 ** 9 * tf) // (1000 * tf + 12 * factor)
    users = items.starts[term + 1] - items.starts[term]
    entry = np.repeat(np.arange(term.size), users)
    at = np.arange(entry.size) - np.repeat(np.cumsum(users) - users, users) + items.starts[term][entry]
    scores = np.zeros(rows * len(items.ids), np.int64)
    np.add.at(scores, row[entry] * len(items.ids) + items.items[at], density[entry] * items.weights[at])
    return scores.reshape(rows, -1)


class _Best:
    """The highest-scoring documents of every item so far."""

    def __init__(self, items: int, results: int):
        self.results, self.least = results, np.ones(items, np.int64)
        self.item, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, members: np.ndarray, starts: np.ndarray) -> None:
        """Take in the members of classes whose score reaches an item's last place.

        Class c has the members from starts[c] to starts[c + 1]; ties go to the smaller id."""
        row, found = np.nonzero(scores >= self.least)
        size = starts[row + 1] - starts[row]
        pair = np.repeat(np.arange(row.size), size)
        member = np.arange(pair.size) - np.repeat(np.cumsum(size) - size, size) + starts[row][pair]
        item = np.concatenate([self.item, found[pair]])
        score = np.concatenate([self.score, scores[row, found][pair]])
        doc = np.concatenate([self.doc, members[member]])
        order = np.lexsort((doc, -score, item))
        place = np.arange(order.size) - np.searchsorted(item[order], item[order])
        order = order[place < self.results]
        self.item, self.score, self.doc = item[order], score[order], doc[order]
        last = place[place < self.results] == self.results - 1
        self.least[self.item[last]] = self.score[last]


def _search(batches: Iterator[pa.RecordBatch], shared, results: int) -> Iterator[pa.RecordBatch]:
    items: _Items = shared.value
    best = _Best(len(items.ids), results)
    step = max(1, SCORES_PER_STEP // len(items.ids))
    for batch in batches:
        for begin in range(0, batch.num_rows, step):
            part = batch.slice(begin, step)
            terms, members = part.column("terms"), part.column("members")
            sizes = terms.value_lengths().to_numpy()
            row = np.repeat(np.arange(part.num_rows), sizes)
            scores = _scores(items, terms.flatten().to_numpy(), part.column("counts").flatten().to_numpy(),
                             part.column("factor").to_numpy()[row], row, part.num_rows)
            best.add(scores, members.flatten().to_numpy(),
                     np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy())]))
    yield pa.RecordBatch.from_arrays(
        [pa.array(best.item, pa.int32()), items.ids.take(pa.array(best.item)), pa.array(best.doc, pa.int64()),
         pa.array(best.score, pa.int64())], ["item", "item_id", "doc_id", "score"])


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[Counter]]]:
    """Items with a term, in blocks of limited size."""
    ids, bags, size = [], [], 0
    for row in items.toLocalIterator():
        bag = term_counts(row["text"])
        if bag:
            ids.append(row["item_id"])
            bags.append(bag)
            size += sum(map(len, bag))
        if len(ids) >= ITEMS_PER_BLOCK or size >= TERM_BYTES_PER_BLOCK:
            yield ids, bags
            ids, bags, size = [], [], 0
    if ids:
        yield ids, bags


def _search_block(docs: DataFrame, ids: list, bags: list[Counter], results: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*bags)))}
    shared = context.broadcast(vocabulary)
    held = materialise(docs.mapInArrow(lambda batches: _bags(batches, shared), BAG_SCHEMA), "term-bags")
    shared.destroy()
    documents, in_all = held.agg(F.count_if(F.col("terms_in_all") > 0), F.sum("terms_in_all")).first()
    found = np.zeros(len(vocabulary), np.int64)
    for term, count in held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        found[term] = count
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * found + 1))).astype(np.int64)
    index = context.broadcast(_item_index(pa.array(ids, pa.int64()), bags, vocabulary, weights))

    # In decimals, since the product may exceed 64 bits.
    factor = F.expr(f"75 + (25BD * cast(terms_in_all AS decimal(16,0)) * {documents}BD) div {max(in_all or 0, 1)}BD")
    # Sorting by the hash first settles nearly every comparison; equal bags then agree in full.
    bag = ["hash", "factor", "terms", "counts"]
    classes = (held.filter((F.size("terms") > 0) & F.col("doc_id").isNotNull()).withColumn("factor", factor)
               .withColumn("hash", F.xxhash64("factor", "terms", "counts")))
    # An item has no places for more members of a class than these.
    members = (classes.withColumn("place", F.row_number().over(W.partitionBy(*bag).orderBy("doc_id")))
               .filter(F.col("place") <= results).groupBy(*bag).agg(F.collect_list("doc_id").alias("members")))
    scored = members.mapInArrow(lambda batches: _search(batches, index, results),
                                "item int, item_id long, doc_id long, score long")
    best = W.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= results)
    return materialise(ranked.select("item_id", "rank", "doc_id", "score"), "ranked-documents")


def rank_documents(docs: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """The `results` highest-scoring documents of every item: `item_id`, `rank` (from 1),
    `doc_id` and `score`.

    Documents need the columns `doc_id` and `text`, items `item_id` and `text`. Equal
    scores are ranked by document id, and documents that score 0 are not listed. NULL,
    empty and blank texts hold no terms. Every row of `docs` counts as a document, also
    a repeated one; documents without an id count in the statistics but are not listed.
    Repeated items are searched for once. Without items or documents the result is empty.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sought = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    ranked = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for ids, bags in _blocks(sought):
        ranked = ranked.unionByName(_search_block(texts, ids, bags, results))
    return ranked


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that rank highest for each item of the table `benchmark`."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
