"""Groups of near-duplicate documents by exact Jaccard similarity of word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold, and documents joined by any chain of links form a group.
The join finds every link without comparing all pairs:

1. Equal shingle sets collapse into one node, so exact copies cost nothing more.
2. Each node offers its rarest shingles as keys, just enough of them that two
   linked nodes must share one. How often a shingle occurs is read from a
   counter table of fixed size, so common passages are hardly ever keys.
3. Nodes that share a key meet in a tile. Inside it they are split into bands by
   set size, and only neighbouring bands are compared. Every node has a bitmap
   of its hashed shingles: bits that one bitmap has and the other lacks prove
   shingles that are not shared, which bounds the overlap from above.
4. Nodes that pass the bound form candidate clusters. A node's shingles are sent
   to its one cluster, where sorted arrays are intersected exactly.

Large tiles are cut into blocks, and every pair of blocks is a tile of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quartermart.llm.membership import may_contain
from quartermart.llm.runs import key_runs
from quartermart.llm.tallies import sum_tallies
from quartermart.llm.words import mix, shingle_set
from quartermart.operators.components import connected_components, materialise

SHINGLE_WORDS = 5
SIMILARITY = Fraction(3, 4)

#: Counters of shingle occurrences (a table of fixed size, whatever the input).
COUNTER_BITS = 20
#: Nodes, and shingles, in one block of a tile.
BLOCK_NODES = 4096
BLOCK_SHINGLES = 4_000_000


def _node_id(shingles: np.ndarray) -> int:
    """64-bit identity of a shingle set; equal sets have equal ids."""
    return int(mix(np.array([shingles.sum() + np.uint64(shingles.size)], np.uint64) ^ mix(
        np.bitwise_xor.reduce(shingles, keepdims=True))).view(np.int64)[0])


def _profile(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Per document its set size and node; at the end, the task's shingle counters."""
    names = ["row_id", "n_shingles", "node", "counts"]
    counts = np.zeros(1 << COUNTER_BITS, np.uint32)
    ids = pa.nulls(0)
    for batch in batches:
        ids, sizes, nodes = batch.column("row_id"), [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), words)
            sizes.append(shingles.size)
            nodes.append(_node_id(shingles) if shingles.size else None)
            np.add.at(counts, _slot(shingles), 1)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.nulls(len(ids), pa.binary())], names)
    if counts.any():
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, ids.type), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([counts.astype(np.uint64).tobytes()])],
            names)


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _shingle_counters(profile: DataFrame) -> np.ndarray:
    """Occurrences per counter over all documents."""
    tables = profile.filter(F.col("counts").isNotNull()).select(F.lit("shingles").alias("name"), "counts")
    total = sum_tallies(tables).get("shingles", np.zeros(1 << COUNTER_BITS, np.uint64))
    return np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)


def _least_overlap(size: int, similarity: Fraction) -> int:
    """Fewest shared shingles that a set of `size` needs to reach the similarity."""
    return -(-size * similarity.numerator // similarity.denominator)


def _bitmap(shingles: np.ndarray) -> bytes:
    """About one bit per shingle: a power of two, so that a wider bitmap folds onto a narrower one."""
    width = max(64, 1 << (int(shingles.size) - 1).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(shingles & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def _signatures(batches: Iterator[pa.RecordBatch], words: int, similarity: Fraction,
                counters) -> Iterator[pa.RecordBatch]:
    """Per distinct set in the task: node, size, bitmap and its rarest shingles as keys."""
    counts, seen = counters.value, set()
    for batch in batches:
        nodes, sizes, bitmaps, keys = [], [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), words)
            node = _node_id(shingles) if shingles.size else None
            if node is None or node in seen:
                continue
            seen.add(node)
            rarest = np.argsort(counts[_slot(shingles)], kind="stable")
            nodes.append(node)
            sizes.append(shingles.size)
            bitmaps.append(_bitmap(shingles))
            keys.append(shingles[rarest[:shingles.size - _least_overlap(shingles.size, similarity) + 1]].view(np.int64))
        offsets = np.cumsum([0, *map(len, keys)], dtype=np.int32)
        values = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()), pa.array(bitmaps, pa.binary()),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], ["node", "size", "bitmap", "keys"])


class _Tile:
    """Nodes that may be similar: set sizes, bitmaps and, for exact work, sorted shingles."""

    def __init__(self, bitmaps: list[bytes], sizes: np.ndarray, similarity: Fraction,
                 shingles: list[np.ndarray] | None = None):
        self.sizes, self.similarity, self.shingles = sizes, similarity, shingles
        self.bits = [np.frombuffer(b, np.uint64) for b in bitmaps]
        width = np.array([b.size for b in self.bits])
        self.bands = {int(w): np.flatnonzero(width == w) for w in np.unique(width)}
        self.table = {w: np.stack([self.bits[i] for i in rows]) for w, rows in self.bands.items()}
        self.width, self.place = width, np.zeros(len(bitmaps), np.int64)
        for rows in self.bands.values():
            self.place[rows] = np.arange(rows.size)

    def _enough(self, shared: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
        union = self.sizes[i] + self.sizes[others] - shared
        return shared * self.similarity.denominator >= union * self.similarity.numerator

    def _may_reach(self, i: int, others: np.ndarray) -> np.ndarray:
        """Whether size and bit counts leave room for enough shared shingles."""
        possible = np.zeros(others.size, bool)
        fits = self._enough(np.minimum(self.sizes[i], self.sizes[others]), i, others)
        own_width = int(self.width[i])
        for width in (own_width // 2, own_width, own_width * 2):
            chosen = np.flatnonzero(fits & (self.width[others] == width))
            if not chosen.size:
                continue
            rows, own = self.table[width][self.place[others[chosen]]], self.bits[i]
            if width > own_width:
                rows = rows[:, :own_width] | rows[:, own_width:]
            elif width < own_width:
                own = own[:width] | own[width:]
            both = np.bitwise_count(rows & own).sum(axis=1, dtype=np.int64)
            own_only = int(np.bitwise_count(own).sum()) - both
            other_only = np.bitwise_count(rows).sum(axis=1, dtype=np.int64) - both
            most = np.minimum(self.sizes[i] - own_only, self.sizes[others[chosen]] - other_only)
            possible[chosen] = self._enough(most, i, others[chosen])
        return possible

    def _similar(self, i: int, others: np.ndarray) -> np.ndarray:
        found = self._may_reach(i, others)
        if self.shingles is None or not found.any():
            return found
        chosen, own = others[found], self.shingles[i]
        values = np.concatenate([self.shingles[j] for j in chosen])
        at = np.minimum(np.searchsorted(own, values), own.size - 1)
        starts = np.cumsum([0, *self.sizes[chosen][:-1]])
        shared = np.add.reduceat((own[at] == values).astype(np.int64), starts)
        found[found] = self._enough(shared, i, chosen)
        return found

    def groups(self) -> np.ndarray:
        """Per node the first node of its group. A node is compared only with nodes
        that no group has taken yet, so large groups need few comparisons."""
        label = np.arange(self.sizes.size)
        free = label.copy()
        while free.size:
            first, free = free[0], free[1:]
            waiting = [first]
            while waiting and free.size:
                near = self._similar(waiting.pop(), free)
                label[free[near]] = first
                waiting.extend(free[near].tolist())
                free = free[~near]
        return label


def _links(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """One link from every grouped node to the first node of its group."""
    linked = labels != np.arange(labels.size)
    return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[labels[linked]])], ["left", "right"])


def _possible_links(batches: Iterator[pa.RecordBatch], similarity: Fraction) -> Iterator[pa.RecordBatch]:
    for rows in key_runs(batches, "tile", "low", "high"):
        tile = _Tile(rows["bitmap"].to_pylist(), rows["size"].to_numpy().astype(np.int64), similarity)
        yield _links(rows["node"].to_numpy(), tile.groups())


def _exact_links(batches: Iterator[pa.RecordBatch], words: int, similarity: Fraction) -> Iterator[pa.RecordBatch]:
    for rows in key_runs(batches, "tile", "low", "high"):
        shingles = [shingle_set(text.as_py(), words) for text in rows["text"]]
        nodes = np.array([_node_id(s) if s.size else 0 for s in shingles])
        kept = np.flatnonzero(nodes == rows["node"].to_numpy())
        shingles = [shingles[i] for i in kept]
        tile = _Tile([_bitmap(s) for s in shingles], np.array([s.size for s in shingles], np.int64), similarity,
                     shingles)
        yield _links(nodes[kept], tile.groups())


def _into_tiles(rows: DataFrame, group: str, blocks, columns: list[str]) -> DataFrame:
    """Deal rows to tiles: one for a small group, one per pair of blocks for a large one."""
    own = F.pmod(F.xxhash64("node"), blocks)
    dealt = rows.select(F.col(group).alias("tile"), own.alias("_own"),
                        F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("_other"), *columns)
    return (dealt.select("tile", F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"),
                         *columns)
            .repartition("tile", "low", "high").sortWithinPartitions("tile", "low", "high"))


def _candidate_clusters(signatures: DataFrame, similarity: Fraction) -> DataFrame:
    """(node, component): nodes joined by pairs whose keys and bitmaps allow a link."""
    postings = signatures.select("node", F.explode("keys").alias("key"))
    same_key = W.partitionBy("key")
    shared = (postings.select("node", F.min("node").over(same_key).alias("first"),
                              F.max("node").over(same_key).alias("last"),
                              F.count(F.lit(1)).over(same_key).alias("members"),
                              F.sum(F.shiftright(F.xxhash64("node"), 32)).over(same_key).alias("tile"))
              .filter(F.col("first") != F.col("last")))
    # Many keys are shared by the same nodes: one tile serves them all.
    tiles = shared.groupBy("tile", "first", "last", "node").agg(F.max("members").alias("members"))
    tiles = tiles.withColumn("tile", F.xxhash64("tile", "first", "last", "members"))
    described = tiles.join(signatures.select("node", "size", "bitmap").dropDuplicates(["node"]), "node")
    blocks = F.ceil(F.col("members") / BLOCK_NODES)
    possible = (_into_tiles(described, "tile", blocks, ["node", "size", "bitmap"])
                .mapInArrow(lambda batches: _possible_links(batches, similarity), "left long, right long"))
    return connected_components(possible, "left", "right")


def group_similar(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  shingle_words: int = SHINGLE_WORDS, similarity: Fraction = SIMILARITY) -> DataFrame:
    """One row per document: its id, `n_shingles` and `component_id`.

    `component_id` is the smallest id that the document reaches by links of at
    least `similarity`, its own included. A text with fewer words than a shingle
    counts as one shingle. NULL, empty and blank texts have no shingles and stay
    alone. Rows without an id link nothing and get no component. Repeated rows
    are grouped with each other and all returned; an empty table gives no rows.
    Other columns of `docs` are ignored.
    """
    spark: SparkSession = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("row_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["row_id"].dataType.simpleString()
    profile = materialise(
        rows.mapInArrow(lambda batches: _profile(batches, shingle_words),
                        f"row_id {id_type}, n_shingles long, node long, counts binary"), "shingle-profile")
    members = profile.filter(F.col("counts").isNull()).select("row_id", "n_shingles", "node")
    known = rows.filter(F.col("row_id").isNotNull())

    counters = spark.sparkContext.broadcast(_shingle_counters(profile))
    signatures = materialise(
        known.select("text").mapInArrow(lambda batches: _signatures(batches, shingle_words, similarity, counters),
                                        "node long, size int, bitmap binary, keys array<long>"), "shingle-signatures")
    clusters = _candidate_clusters(signatures, similarity)

    # One document stands for each node; only those in clusters are read again.
    owners = (members.filter(F.col("node").isNotNull() & F.col("row_id").isNotNull())
              .groupBy("node").agg(F.min("row_id").alias("owner"), F.first("n_shingles").alias("size")))
    placed = materialise(owners.join(clusters, "node"), "shingle-clusters")
    totals = placed.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    wanted = placed.join(totals, "component").select("component", "node", "blocks", "owner")
    clustered = may_contain(placed, "owner")
    texts = known.filter(clustered(F.col("row_id"))).join(wanted, F.col("row_id") == F.col("owner"))
    exact = (_into_tiles(texts, "component", F.col("blocks"), ["node", "text"])
             .mapInArrow(lambda batches: _exact_links(batches, shingle_words, similarity), "left long, right long"))
    groups = connected_components(exact, "left", "right")

    grouped = owners.join(groups, "node", "left").select(
        "node", "owner", F.coalesce("component", "node").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("owner").alias("component_id"))
    labels = grouped.join(smallest, "component").select(F.col("node").alias("_node"), "component_id")
    return (members.join(labels, members["node"] == labels["_node"], "left")
            .select(F.col("row_id").alias(id_column), "n_shingles",
                    F.when(F.col("row_id").isNotNull(), F.coalesce("component_id", "row_id")).alias("component_id")))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document in `documents`."""
    return group_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))
