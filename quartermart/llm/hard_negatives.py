"""Hard negatives for training embeddings: vectors of another label that score nearly as
high as a vector of the anchor's own label.

Vectors are searched with the threshold algorithm. Every block of vectors keeps one
sorted list per dimension. An anchor reads all lists at once, each from the end where
its own component gives the highest products, and scores every vector that it meets.
What it has not met yet cannot score above the sum of the products at the current
depth, so it stops once that sum falls below the last place of everything it looks for.
Once no more vectors are left than it would next read from each list, it scores them
without reading on.

Scores are inner products of integers, so they are exact and ties are real ties.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quartermart.operators.components import materialise

POSITIVES = 5
NEGATIVES = 5
#: Components become floor(SCALE * x).
SCALE = 256
#: A negative's score lies between this share of the positive's score and all of it, in percent.
LEAST_PERCENT = 80
#: Components of the vectors that a task holds, and of the anchors that search them.
BLOCK_COMPONENTS = 1 << 20
#: Entries that an anchor reads from each list at first; every further step doubles them.
FIRST_DEPTH = 64


class SortedLists:
    """The vectors of a block, sorted by each of their components."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.empty(vectors.shape, np.int32)
        for column in range(vectors.shape[1]):
            self.order[:, column] = np.argsort(vectors[:, column], kind="stable")
        self.scored = 0  # products computed so far, over all searches
        self.depths = 0  # entries read so far from each list, over all searches

    def search(self, anchor: np.ndarray, windows: list[tuple[np.ndarray, int | None, int | None]],
               wanted: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per window its `wanted` highest-scoring vectors, as ids and scores, ties to smaller ids.

        A window is (allowed vectors, least score, greatest score); None sets no bound.
        """
        count = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met, scores = np.zeros(count, bool), np.zeros(count, np.int64)
        depth, step, unmet = 0, FIRST_DEPTH if up.size + down.size else count, count
        while depth < count:
            reached = min(count, depth + step) if unmet > step else count
            new = np.full(count, reached == count)
            if reached < count:
                new[self.order[count - reached:count - depth, up]] = True
                new[self.order[depth:reached, down]] = True
                self.depths += reached - depth
            new = np.flatnonzero(new & ~met)
            met[new], scores[new] = True, self.vectors.take(new, axis=0) @ anchor
            self.scored += new.size
            unmet -= new.size
            ahead = int(self.vectors[self.order[count - reached, up], up] @ anchor[up]
                        + self.vectors[self.order[reached - 1, down], down] @ anchor[down])
            if all(self._settled(scores[met & allowed], least, greatest, wanted, ahead)
                   for allowed, least, greatest in windows):
                break
            depth, step = reached, 2 * step
        found = []
        for allowed, least, greatest in windows:
            rows = np.flatnonzero(met & allowed)
            rows = rows[_within(scores[rows], least, greatest)]
            rows = rows[np.lexsort((self.ids[rows], -scores[rows]))[:wanted]]
            found.append((self.ids[rows], scores[rows]))
        return found

    @staticmethod
    def _settled(scores: np.ndarray, least: int | None, greatest: int | None, wanted: int, ahead: int) -> bool:
        """Whether no vector ahead can take a place in the window, not even by a tie."""
        if least is not None and ahead < least:
            return True
        scores = scores[_within(scores, least, greatest)]
        return scores.size >= wanted and ahead < np.partition(scores, -wanted)[-wanted]


def _within(scores: np.ndarray, least: int | None, greatest: int | None) -> np.ndarray:
    inside = np.ones(scores.size, bool)
    if least is not None:
        inside &= scores >= least
    if greatest is not None:
        inside &= scores <= greatest
    return inside


def integer_vectors(rows: DataFrame, id_column: str, label_column: str, vector_column: str) -> DataFrame:
    """(id, label, vector, size) of rows that can be compared, with integer components.

    Left out are rows without an id or label, and vectors that are NULL or empty, hold
    NULL or non-finite components, or are so long that a score might exceed 64 bits. Of
    several rows with one id the one with the smallest size, label and vector counts.
    """
    vector = F.col(vector_column).cast("array<double>")
    scaled = F.transform(vector, lambda x: F.floor(x * SCALE))
    usable = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float(1 << 53)))
              & (F.aggregate(vector, F.lit(0.0), lambda total, x: total + (F.abs(x) * SCALE + 1) ** 2) < float(1 << 62))
              & (F.size(vector) > 0))
    return (rows.filter(F.coalesce(usable, F.lit(False)) & F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
            .select(F.col(id_column).cast("long").alias("id"),
                    F.struct(F.size(vector).alias("size"), F.col(label_column).cast("long").alias("label"),
                             scaled.alias("vector")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def exact_type(block: np.ndarray, asking: np.ndarray) -> type:
    """Floats of 32 bits where they hold every inner product of two sets of integer vectors
    exactly, else integers. Such floats take half the memory and multiply faster."""
    largest = [np.maximum(v.max(axis=0), -v.min(axis=0)).astype(float) for v in (block, asking)]
    return np.float32 if largest[0] @ largest[1] < 1 << 24 else np.int64


def _search_blocks(vectors: DataFrame, anchors: DataFrame, search: Callable[[SortedLists, np.ndarray, dict], list],
                   schema: str) -> DataFrame:
    """Let every anchor search every block of vectors of its size; `search` returns rows."""
    components = F.sum("size")
    blocks = max(1, -(-(vectors.agg(components).first()[0] or 0) // BLOCK_COMPONENTS))
    groups = max(1, -(-(anchors.agg(components).first()[0] or 0) // BLOCK_COMPONENTS))
    names = [part.split()[0] for part in schema.split(", ")]

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    def search_block(block: pa.Table, asking: pa.Table) -> pa.Table:
        rows = []
        if block.num_rows and asking.num_rows:
            held, sought = _matrix(block["vector"]), _matrix(asking["vector"])
            exact = exact_type(held, sought)
            held, sought = held.astype(exact, copy=False), sought.astype(exact, copy=False)
            lists, labels = SortedLists(block["id"].to_numpy(), held), block["label"].to_numpy()
            for anchor, vector in zip(asking.drop_columns("vector").to_pylist(), sought, strict=True):
                rows += search(lists, labels, anchor, vector)
        types = pa.schema([(name, pa.int64()) for name in names])
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=types) if rows else types.empty_table()

    keys = ["size", "block", "group"]
    return (dealt(vectors, "block", blocks, "group", groups).groupBy(*keys)
            .cogroup(dealt(anchors, "group", groups, "block", blocks).groupBy(*keys)).applyInArrow(search_block, schema))


def _nearest_of_label(lists: SortedLists, labels: np.ndarray, anchor: dict, vector: np.ndarray) -> list[tuple]:
    allowed = (labels == anchor["label"]) & (lists.ids != anchor["id"])
    ((ids, scores),) = lists.search(vector, [(allowed, None, None)], POSITIVES)
    return [(anchor["id"], i, s) for i, s in zip(ids.tolist(), scores.tolist())]


def _nearest_of_others(lists: SortedLists, labels: np.ndarray, anchor: dict, vector: np.ndarray) -> list[tuple]:
    allowed = labels != anchor["label"]
    # In whole numbers: 80 * positive <= 100 * negative <= 100 * positive.
    windows = [(allowed, -(-LEAST_PERCENT * p["score"] // 100), p["score"]) for p in anchor["positives"]]
    return [(anchor["id"], p["id"], p["score"], i, s)
            for p, (ids, scores) in zip(anchor["positives"], lists.search(vector, windows, NEGATIVES), strict=True)
            for i, s in zip(ids.tolist(), scores.tolist())]


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, id_column: str = "vec_id", label_column: str = "label",
                        vector_column: str = "embedding") -> DataFrame:
    """For every anchor and each of its nearest vectors of the same label (positives), the
    nearest vectors of other labels that score at most as high and at least 80 % as high:
    `anchor_id`, `positive_id`, `rank` (from 1), `negative_id`, `positive_score` and
    `negative_score`.

    Anchors are rows of the same form. A vector is not its own positive; ties go to the
    smaller id; vectors are compared only with vectors of the same size. A positive
    without such negatives has no row, and neither has one with a negative score.
    `integer_vectors` says which rows take part. Empty tables give an empty result.
    """
    columns = (id_column, label_column, vector_column)
    vectors, asking = integer_vectors(rows, *columns), integer_vectors(anchors, *columns)
    near = _search_blocks(vectors, asking, _nearest_of_label, "anchor_id long, id long, score long")
    nearest = W.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    positives = materialise(near.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= POSITIVES)
                            .groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")),
                            "positives")
    found = _search_blocks(vectors, asking.join(positives, asking["id"] == positives["anchor_id"]).drop("anchor_id"),
                           _nearest_of_others, "anchor_id long, positive_id long, positive_score long, "
                           "negative_id long, negative_score long")
    best = W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= NEGATIVES)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str, every: int = 100) -> DataFrame:
    """Hard negatives in `embeddings` for every vector whose id is divisible by `every`.

    Rows whose id is divisible by 7 first move on to the next of the ten labels.
    """
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = vectors.withColumn("label", label)
    return mine_hard_negatives(vectors, vectors.filter(F.col("vec_id") % every == 0))
