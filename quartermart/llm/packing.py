"""Pack tokenised documents into training sequences of a fixed capacity.

A packing depends only on how many pieces there are of each length, and there are
no more lengths than tokens in a sequence. So the plan is made on that histogram,
whatever the number of documents, and tasks then look up the place of each piece:

* Pieces above one third of the capacity are the large items; at most two of them
  share a sequence. Each is matched, longest first, with the longest partner that fits.
* Smaller pieces, longest first, go where they leave the smallest gap.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quartermart.operators.components import materialise

CAPACITY = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose token ids a Python worker remembers, in each of two generations. A word takes about 250 bytes.
REMEMBERED_WORDS = 1_000_000
#: Pieces of one length that are numbered together in one task.
PIECES_PER_GROUP = 50_000
#: The same for pieces that carry their token ids, up to 16 KB each.
PIECES_WITH_IDS_PER_GROUP = 5_000


class _WordTokenizer:
    """Token ids of a text from the ids of its words.

    The vocabulary splits texts at white space before anything else, so a word has
    the same ids wherever it stands, and frequent words are encoded only once.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED_WORDS):
        self._tokenizer, self._remembered = Tokenizer.from_str(definition), remembered
        self._ids: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        split = [(text or "").encode("utf-8", "replace").split() for text in texts]
        if len(self._ids) > self._remembered:  # words that are still in use move to the new generation
            self._ids, self._older = {}, self._ids
        ids, older = self._ids, self._older
        unseen = set().union(*split).difference(ids)
        known = unseen.intersection(older)
        ids.update((word, older[word]) for word in known)
        new = list(unseen - known)
        for begin in range(0, len(new), 10_000):
            part = new[begin:begin + 10_000]
            encoded = self._tokenizer.encode_batch_fast([word.decode("utf-8") for word in part],
                                                        add_special_tokens=False)
            ids.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(part, encoded, strict=True))
        return [b"".join(map(ids.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _worker_tokenizer(definition: str, remembered: int) -> _WordTokenizer:
    """The tokenizer of a Python worker, which later tasks find with its words remembered."""
    return _WordTokenizer(definition, remembered)


def _pieces(batches: Iterator[pa.RecordBatch], definition, capacity: int, end: int,
            with_ids: bool, remembered: int) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = _worker_tokenizer(definition.value, remembered)
    closing = np.array([end], "<u4").tobytes()
    for batch in batches:
        for begin in range(0, batch.num_rows, 500):
            part = batch.slice(begin, 500)
            rows, numbers, starts, lengths, sums, ids = [], [], [], [], [], []
            for row, tokens in enumerate(tokenizer.encode(part.column("text").to_pylist())):
                tokens += closing
                for number, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    piece = tokens[at:at + 4 * capacity]
                    rows.append(row)
                    numbers.append(number)
                    starts.append(at // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    if with_ids:
                        ids.append(np.frombuffer(piece, "<i4"))
            columns = [part.column("row_id").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                       pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())]
            names = ["row_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                offsets = pa.array(np.cumsum([0, *lengths], dtype=np.int32))
                columns.append(pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))))
                names.append("token_ids")
            yield pa.RecordBatch.from_arrays(columns, names)


def tokenize(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
             capacity: int = CAPACITY, end: int = END_OF_DOCUMENT, with_ids: bool = True,
             remembered_words: int = REMEMBERED_WORDS) -> DataFrame:
    """Documents as pieces of at most `capacity` tokens.

    Every text is followed by the token `end`, so a NULL or empty one is a piece of
    one token; only texts that exceed the capacity are cut. Columns: the id, `piece`
    (from 0), `start`, `length`, `ids_crc32` (a checksum of the piece's token ids)
    and, unless switched off, `token_ids`. Repeated rows and NULL ids are kept. Fewer
    `remembered_words` save memory and cost time; the result is the same.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = docs.sparkSession.sparkContext.broadcast(source.read())
    rows = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("text"))
    schema = (f"row_id {rows.schema['row_id'].dataType.simpleString()}, piece int, start long, length long, "
              "ids_crc32 long" + ", token_ids array<int>" * with_ids)
    return rows.mapInArrow(lambda batches: _pieces(batches, definition, capacity, end, with_ids, remembered_words),
                           schema).withColumnRenamed("row_id", id_column)


@dataclass
class _Open:
    """Sequences with the same content so far: consecutive numbers from `first`."""

    first: int
    count: int
    used: int


class _Plan:
    """Places for every length, as runs of equal sequences."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.gaps: dict[int, list[_Open]] = {}
        self.places: list[tuple[int, int, int, int, int]] = []
        self.placed: dict[int, int] = {}

    def _put(self, length: int, group: _Open, each: int) -> _Open:
        """Append `each` pieces of a length to every sequence of a group."""
        rank = self.placed.get(length, 0)
        self.places.append((length, rank, each, group.first, group.used))
        self.placed[length] = rank + each * group.count
        return _Open(group.first, group.count, group.used + each * length)

    def _keep(self, group: _Open) -> None:
        if group.count and group.used < self.capacity:
            self.gaps.setdefault(self.capacity - group.used, []).append(group)

    def open(self, lengths: list[int], count: int) -> None:
        """Start `count` new sequences that hold one piece of each length."""
        group = _Open(self.sequences, count, 0)
        self.sequences += count
        for length in lengths:
            group = self._put(length, group, 1)
        self._keep(group)

    def fill(self, length: int, count: int) -> None:
        """Best fit: place pieces where they leave the smallest gap, then in new sequences."""
        for gap in sorted(g for g in self.gaps if g >= length):
            groups = self.gaps.pop(gap)
            while groups and count:
                group, each = groups.pop(), gap // length
                full = min(group.count, count // each)
                self._keep(self._put(length, _Open(group.first, full, group.used), each) if full else _Open(0, 0, 0))
                count -= full * each
                group = _Open(group.first + full, group.count - full, group.used)
                if group.count and count:
                    self._keep(self._put(length, _Open(group.first, 1, group.used), count))
                    group, count = _Open(group.first + 1, group.count - 1, group.used), 0
                if group.count:
                    groups.append(group)
            if groups:
                self.gaps.setdefault(gap, []).extend(groups)
            if not count:
                return
        each = self.capacity // length
        if count >= each:
            group = _Open(self.sequences, count // each, 0)
            self.sequences += group.count
            self._keep(self._put(length, group, each))
        if count % each:
            group = _Open(self.sequences, 1, 0)
            self.sequences += 1
            self._keep(self._put(length, group, count % each))


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Places for `histogram[length]` pieces of each length from 1 to `capacity`.

    A row says that the pieces of `length` with ranks from `rank` on go into
    sequences `first`, `first` + 1 and so on, `each` of them per sequence, the first
    at offset `used`. The row holds until the next rank of the same length.
    """
    plan, left = _Plan(capacity), dict(sorted(histogram.items(), reverse=True))
    large = [length for length in left if 3 * length > capacity]
    for length in large:
        while left[length]:
            partner = next((p for p in large if p <= capacity - length and left[p] > (p == length)), None)
            if partner is None:
                plan.open([length], left[length])
                left[length] = 0
            elif partner == length:
                plan.open([length, length], left[length] // 2)
                left[length] %= 2
            else:
                pairs = min(left[length], left[partner])
                plan.open([length, partner], pairs)
                left[length] -= pairs
                left[partner] -= pairs
    for length, count in left.items():
        if 3 * length <= capacity and count:
            plan.fill(length, count)
    return pd.DataFrame(plan.places, columns=["length", "rank", "each", "first", "used"]).sort_values(
        ["length", "rank"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces whose `length` is 1 to `capacity`.

    The pieces of a sequence follow each other without gaps from offset 0. All other
    columns stay. `pieces` is read twice, so pass a stored table.
    """
    spark = pieces.sparkSession
    together = PIECES_WITH_IDS_PER_GROUP if "token_ids" in pieces.columns else PIECES_PER_GROUP
    group = F.pmod(F.xxhash64(*[c for c in pieces.columns if c != "token_ids"]),
                   F.lit(max(1, pieces.count() // together)))
    grouped = pieces.withColumn("_group", group)
    counts = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_count"))
    histogram = {row["length"]: row["total"] for row in
                 counts.groupBy("length").agg(F.sum("_count").alias("total")).toLocalIterator()}
    places = spark.sparkContext.broadcast(plan_packing(histogram, capacity))

    before = F.sum("_count").over(W.partitionBy("length").orderBy("_group")) - F.col("_count")
    starts = counts.select(F.col("length").alias("_length"), F.col("_group").alias("_g"), before.alias("_before"))
    order = [c for c in pieces.columns if c not in ("length", "token_ids")]
    numbered = grouped.withColumn("_rank", F.row_number().over(W.partitionBy("length", "_group").orderBy(*order)) - 1)
    ranked = (numbered.join(starts, (numbered["length"] == starts["_length"]) & (numbered["_group"] == starts["_g"]))
              .withColumn("_rank", F.col("_rank") + F.col("_before")))

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        plan = places.value
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        # Both keys in one sorted number: a length's ranks stay below its count.
        widest = np.int64(max(histogram.values(), default=0) + 1)
        row = np.searchsorted(plan["length"].to_numpy() * widest + plan["rank"].to_numpy(),
                              length * widest + rank, side="right") - 1
        within = rank - plan["rank"].to_numpy()[row]
        each = plan["each"].to_numpy()[row]
        return pa.StructArray.from_arrays(
            [pa.array(plan["first"].to_numpy()[row] + within // each),
             pa.array(plan["used"].to_numpy()[row] + within % each * length)], ["sequence_id", "offset"])

    return ranked.withColumn("_place", place("length", "_rank")).select(
        *pieces.columns, "_place.sequence_id", "_place.offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, token_ids): the packed pieces joined into training sequences.

    Needs pieces with `token_ids`; a sequence holds no more tokens than its capacity.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["token_ids"])).alias("token_ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens.

    The tokenizer is read from `tokenizer_dir`, by default the folder named by the
    environment variable TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(materialise(tokenize(docs, file, with_ids=False), "token-pieces"))
