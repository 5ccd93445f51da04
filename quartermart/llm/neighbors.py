"""Approximate nearest neighbours by largest inner product, with a hash-prefix forest.

Every tree of the forest gives a vector a long string of bits, one per random
hyperplane, and keeps the strings sorted. Vectors that share a long prefix with a
query are likely near it, and they lie next to each other. A query descends each
tree to its longest matching prefix and then ascends in all trees at once, one
bit at a time, until the trees together offer enough candidates. These are
compared with the query exactly.

The index is cut into blocks that each hold a forest of their own. A block meets
the queries in groups of limited size, so tasks need little memory at any scale.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

NEIGHBOURS = 20
TREES = 24
#: Candidates that the trees of a block offer per query, copies across trees included.
CANDIDATES = 16_000
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4096
SEED = 7


class HashForest:
    """Sorted bit strings of a block's vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = SEED):
        self.vectors = vectors
        lengths = np.linalg.norm(vectors, axis=1)
        longest = lengths.max(initial=0.0) or 1.0
        # One more dimension gives all vectors the same length, so that the largest
        # inner product is also the smallest angle.
        scaled = vectors / longest
        lifted = np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (lengths / longest) ** 2))])
        self.rough = scaled.astype(np.float32)
        self.planes = np.random.default_rng(seed).standard_normal((lifted.shape[1], trees * 64))
        strings = self._strings(lifted)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, lifted: np.ndarray) -> np.ndarray:
        bits = np.packbits(lifted @ self.planes > 0, axis=1)
        return np.ascontiguousarray(bits.view(">u8").astype(np.uint64).T)

    def _ranges(self, strings: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, where the strings with the query's prefix of `depth` bits lie."""
        rest = np.where(depth >= 64, np.uint64(0), np.uint64(0xFFFFFFFFFFFFFFFF) >> depth.astype(np.uint64) % np.uint64(64))
        low = np.stack([np.searchsorted(s, q & ~rest, "left") for s, q in zip(self.sorted, strings, strict=True)])
        high = np.stack([np.searchsorted(s, q | rest, "right") for s, q in zip(self.sorted, strings, strict=True)])
        return low, high

    def candidates(self, queries: np.ndarray, wanted: int):
        """Per query the distinct vectors under the longest prefixes that together hold
        `wanted` entries of the trees, or all vectors when there are fewer."""
        strings = self._strings(np.column_stack([queries, np.zeros(len(queries))]))
        enough, short = np.zeros(len(queries), np.int64), np.full(len(queries), 65)
        while (short - enough > 1).any():
            depth = (enough + short) // 2
            low, high = self._ranges(strings, depth)
            reached = (high - low).sum(axis=0) >= wanted
            enough, short = np.where(reached, depth, enough), np.where(reached, short, depth)
        low, high = self._ranges(strings, enough)
        for begin, end in zip(low.T.tolist(), high.T.tolist(), strict=True):
            offered = np.zeros(len(self.vectors), bool)
            for order, a, b in zip(self.order, begin, end, strict=True):
                offered[order[a:b]] = True
            yield np.flatnonzero(offered)

    def best(self, query: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
        """The candidates that may be among the `count` nearest, ties included. Single
        precision sorts out the others, with a margin wider than its rounding errors."""
        if among.size <= count:
            return among
        scores = self.rough[among] @ (query / np.linalg.norm(query)).astype(np.float32)
        margin = 1e-6 * (query.size + 8)
        return among[scores >= np.partition(scores, -count)[-count] - margin]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def _search_block(index: pa.Table, queries: pa.Table, neighbours: int, candidates: int) -> pa.Table:
    found: dict[str, list[np.ndarray]] = {"query_id": [], "vec_id": [], "score": []}
    if index.num_rows and queries.num_rows:
        ids, vectors = index["id"].to_numpy(), _matrix(index["vector"])
        query_ids, sought = queries["id"].to_numpy(), _matrix(queries["vector"])
        forest = HashForest(vectors)
        for query_id, query, near in zip(query_ids, sought, forest.candidates(sought, candidates), strict=True):
            near = forest.best(query, near[ids[near] != query_id], neighbours)
            scores = vectors[near] @ query
            best = np.lexsort((ids[near], -scores))[:neighbours]
            found["query_id"].append(np.full(best.size, query_id))
            found["vec_id"].append(ids[near][best])
            found["score"].append(scores[best])
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    return pa.table({k: np.concatenate(v) if v else [] for k, v in found.items()}, schema=schema)


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector in double precision, size) of rows that can be compared: with an id
    and a vector that is not NULL, empty or zero and has only finite components."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
            .filter(F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
            .withColumn("size", F.size("vector")))




def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id",
                       vector_column: str = "embedding", neighbours: int = NEIGHBOURS,
                       candidates: int = CANDIDATES) -> DataFrame:
    """The `neighbours` nearest vectors found for every query: `query_id`, `rank` (from
    1), `vec_id` and `score`, the inner product in double precision.

    Ties go to the smaller id. A query is not its own neighbour. Vectors are compared
    only with vectors of the same number of components. Rows without an id, and
    vectors that are NULL, empty, zero or not finite, take no part. Repeated rows
    count once. Other columns are ignored.
    """
    sought = usable_vectors(queries, id_column, vector_column).dropDuplicates(["id", "size"])
    usable = usable_vectors(vectors, id_column, vector_column)
    # Of equal vectors only those with the smallest ids can be among the nearest.
    same = W.partitionBy("vector").orderBy("id")
    index = (usable.withColumn("_copy", F.dense_rank().over(same)).filter(F.col("_copy") <= neighbours + 1)
             .drop("_copy").dropDuplicates(["id", "size"]))
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    groups = max(1, -(-queries.count() // BLOCK_QUERIES))

    def numbers(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    indexed = index.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "group", numbers(groups))
    asked = sought.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn(
        "block", numbers(blocks))
    found = indexed.groupBy("size", "block", "group").cogroup(asked.groupBy("size", "block", "group")).applyInArrow(
        lambda left, right: _search_block(left, right, neighbours, candidates),
        "query_id long, vec_id long, score double")
    nearest = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str, every: int = 20) -> DataFrame:
    """Nearest neighbours in `embeddings` of every vector whose id is divisible by `every`."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % every == 0))
