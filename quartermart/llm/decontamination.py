"""Find documents that contain benchmark items, also with their passages reordered.

A document and an item that share a run of words are compared by greedy string
tiling: the longest run of words that both contain and that is not yet marked is
marked in both, again and again, until only short runs are left. Rolling hashes
(Karp-Rabin) tell whether a common run of some length exists, so the longest one is
found by bisection. An item has leaked when the marked runs cover enough of it, in
whatever order they stand in the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartermart.llm.membership import FILTER_BITS, is_marked, may_contain, shared_filter
from quartermart.llm.words import window_hashes, word_hashes
from quartermart.operators.components import materialise

#: Words in the shortest run that counts.
SHORTEST_RUN = 5
#: Share of an item's words that must reappear.
COVERAGE = 0.5
#: Items of fewer words than the shortest run need so many bytes: "yes" or "Paris" is in many clean texts.
SHORT_ITEM_BYTES = 16

#: Characters of scripts written without spaces (Thai to Khmer, Japanese, Chinese): each counts as a word.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


def _words(text: str | None) -> np.ndarray:
    lower = (text or "").lower()
    return word_hashes(lower if lower.isascii() else _UNSPACED.sub(r" \1 ", lower), punctuation=False)


class _Rolling:
    """Hashes of all runs of a word sequence, for any length."""

    _BASE = np.uint64(0xD6E8FEB86659FD93)

    def __init__(self, words: np.ndarray):
        self.free = np.ones(words.size, bool)
        self._powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(words.size, self._BASE, np.uint64)])
        self._sums = np.zeros(words.size + 1, np.uint64)
        for at, word in enumerate(words.tolist()):
            self._sums[at + 1] = (int(self._sums[at]) * int(self._BASE) + word) & 0xFFFFFFFFFFFFFFFF

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs of `length` words in which none is marked."""
        marked = np.concatenate([[0], np.cumsum(~self.free)])
        starts = np.flatnonzero(marked[length:] == marked[:-length])
        return starts, self._sums[starts + length] - self._sums[starts] * self._powers[length]

    def mark(self, start: int, length: int) -> None:
        self.free[start:start + length] = False


def tile_coverage(item: np.ndarray, document: np.ndarray, shortest: int = SHORTEST_RUN) -> float:
    """Share of the item's words that greedy string tiling finds in the document."""
    left, right = _Rolling(item), _Rolling(document)
    longest = min(item.size, document.size)
    while longest >= shortest:
        fits, fails = shortest - 1, longest + 1
        while fails - fits > 1:
            middle = (fits + fails) // 2
            common = np.isin(left.runs(middle)[1], right.runs(middle)[1]).any()
            fits, fails = (middle, fails) if common else (fits, middle)
        if fits < shortest:
            break
        starts, hashes = right.runs(fits)
        places: dict[int, list[int]] = {}
        for start, value in zip(starts[::-1].tolist(), hashes[::-1].tolist(), strict=True):
            places.setdefault(value, []).append(start)
        for start, value in zip(*map(np.ndarray.tolist, left.runs(fits)), strict=True):
            while places.get(value) and left.free[start:start + fits].all():
                other = places[value].pop()
                if right.free[other:other + fits].all():
                    left.mark(start, fits)
                    right.mark(other, fits)
        longest = fits
    return 1 - left.free.mean() if item.size else 0.0


def _seeds(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """Every distinct short run of each item, with its first place there and its length."""
    for batch in batches:
        rows, seeds, places, lengths = [], [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            words = _words(text)
            if words.size < shortest and len(text.encode("utf-8", "replace")) < SHORT_ITEM_BYTES:
                continue
            length = min(shortest, words.size)
            found, at = np.unique(window_hashes(words, length) if length else words, return_index=True)
            rows.append(np.full(found.size, row))
            seeds.append(found.view(np.int64))
            places.append(at)
            lengths.append(np.full(found.size, length))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(seeds)),
                 pa.array(np.concatenate(places), pa.int32()), pa.array(np.concatenate(lengths), pa.int32())],
                ["item", "seed", "item_place", "length"])


def _slots(seeds: np.ndarray) -> np.ndarray:
    return (seeds & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _known_runs(batches: Iterator[pa.RecordBatch], lengths: list[int], known) -> Iterator[pa.RecordBatch]:
    """Per text the runs that some item may hold too; texts without any are left out."""
    for batch in batches:
        rows, seeds, places = [], [], []
        for row, text in enumerate(batch.column("text")):
            words = _words(text.as_py())
            runs = [window_hashes(words, length) for length in lengths]
            hits = [np.flatnonzero(is_marked(known.value, _slots(run))) for run in runs]
            if any(hit.size for hit in hits):
                rows.append(row)
                seeds.append(np.concatenate([run[hit] for run, hit in zip(runs, hits, strict=True)]).view(np.int64))
                places.append(np.concatenate(hits))
        if rows:
            offsets = pa.array(np.cumsum([0, *map(len, seeds)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key").take(pa.array(rows)),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(seeds))),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(places), pa.int32()))],
                ["text_key", "seeds", "places"])


def shared_coverage(item: np.ndarray, item_places: np.ndarray, places: np.ndarray, length: int,
                    coverage: float) -> float:
    """Share of an item's words found in a document, from the places of their common runs.

    Only words inside common runs can be marked, and the item tells what they are. A word
    that no text contains keeps runs apart that are apart in the document. Items that
    cannot reach `coverage` give 0.
    """
    steps = np.arange(length)
    inside, first = np.unique(places[:, None] + steps, return_index=True)
    if inside.size < coverage * item.size:
        return 0.0
    words = item[(item_places[:, None] + steps).ravel()[first]]
    gaps = np.flatnonzero(np.diff(inside) > 1) + 1
    return float(tile_coverage(item, np.insert(words, gaps, np.uint64(0)), length))


def _covered(text: Column, length: Column, runs: Column, coverage: float) -> Column:
    @F.arrow_udf("double")
    def covered(texts: pa.Array, lengths: pa.Array, shared: pa.Array) -> pa.Array:
        return pa.array([shared_coverage(
            _words(item.as_py()), found.values.field("item_place").to_numpy(), found.values.field("place").to_numpy(),
            size.as_py(), coverage) for item, size, found in zip(texts, lengths, shared, strict=True)], pa.float64())

    return covered(text, length, runs)


def _text_key(text: Column) -> Column:
    """96 bits that stand for a text, so that equal texts are compared once."""
    return F.struct(F.xxhash64(text).alias("long"), F.hash(text).alias("short"))


def leaking_texts(texts: DataFrame, items: DataFrame, shortest: int, coverage: float) -> DataFrame:
    """(text_key, item_id, coverage) for every distinct text and item that it covers well enough.

    `texts` has the columns text_key and text, `items` item_id and text. Short runs of both
    sides are joined; a filter of fixed size leaves out nearly all runs of the texts before
    they are shuffled.
    """
    keyed = items.withColumn("item", F.xxhash64("item_id", "text"))
    seeds = materialise(keyed.select("item", "text").mapInArrow(
        lambda batches: _seeds(batches, shortest), "item long, seed long, item_place int, length int"), "item-runs")
    lengths = sorted(row.length for row in seeds.select("length").distinct().collect())  # at most `shortest` values
    known = shared_filter(seeds.select(F.col("seed").bitwiseAND(FILTER_BITS - 1).alias("slot")))
    key_type = texts.schema["text_key"].dataType.simpleString()
    runs = (texts.mapInArrow(lambda batches: _known_runs(batches, lengths, known),
                             f"text_key {key_type}, seeds array<long>, places array<int>")
            .dropDuplicates(["text_key"])
            .select("text_key", F.explode(F.arrays_zip("seeds", "places")).alias("run"))
            .select("text_key", F.col("run.seeds").alias("seed"), F.col("run.places").alias("place")))
    pairs = runs.join(seeds, "seed").groupBy("text_key", "item", "length").agg(
        F.collect_list(F.struct("item_place", "place")).alias("runs"))
    judged = pairs.join(keyed, "item").select(
        "text_key", "item_id", _covered(F.col("text"), F.col("length"), F.col("runs"), coverage).alias("coverage"))
    return judged.filter(F.col("coverage") >= coverage)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_id: str = "item_id",
               item_text: str = "text", shortest: int = SHORTEST_RUN, coverage: float = COVERAGE) -> DataFrame:
    """Add `leaks` to every document: an array of (item_id, coverage), best covered first.

    The array is empty for a NULL or empty text, and for an empty benchmark. Items with
    fewer than `shortest` words must reappear whole; those that also have fewer than
    SHORT_ITEM_BYTES bytes are not looked for, and neither are items with a NULL id or
    text. Repeated items are reported once each. Other columns stay.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).dropna().distinct()
    keyed = docs.withColumn("_text_key", _text_key(F.col(text_column)))
    texts = keyed.select(F.col("_text_key").alias("text_key"), F.col(text_column).alias("text"))
    best_first = F.array_sort(F.collect_list(F.struct("item_id", "coverage")), lambda a, b: F.when(
        a["coverage"] != b["coverage"], F.signum(b["coverage"] - a["coverage"]).cast("int")).when(
            a["item_id"] < b["item_id"], -1).when(a["item_id"] > b["item_id"], 1).otherwise(0))
    found = materialise(leaking_texts(texts, items, shortest, coverage).groupBy(F.col("text_key").alias("_text_key"))
                        .agg(best_first.alias("_leaks")), "leaking-texts")
    # Only texts that may leak are shuffled to meet their leaks.
    concerned = may_contain(found, "_text_key")(F.col("_text_key"))
    nothing = F.array().cast(found.schema["_leaks"].dataType)
    clean = keyed.filter(~concerned).withColumn("leaks", nothing)
    others = keyed.filter(concerned).join(found, "_text_key", "left").withColumn("leaks", F.coalesce("_leaks", nothing))
    columns = [*docs.columns, *({"leaks"} - set(docs.columns))]
    return clean.select(*columns).unionByName(others.select(*columns))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in `documents`: one row per document and item."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.filter(F.size("leaks") > 0).select("doc_id", F.inline("leaks"))
