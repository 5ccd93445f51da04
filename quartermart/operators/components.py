"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartermart.session import new_run_dir


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a fresh folder on shared storage and read it back, so that
    later jobs neither recompute it nor depend on a lost executor."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _attach_smallest(links: DataFrame) -> DataFrame:
    """Per node, link every neighbour and the node itself to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("other").alias("least")).select(
        F.col("node").alias("_node"), F.least("node", "least").alias("least"))
    moved = links.join(smallest, links["node"] == smallest["_node"]).select("node", "other", "least")
    return moved


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every node hangs directly below one smaller node that hangs below none."""
    roles = links.select(F.explode(F.array(
        F.struct(F.col("node").alias("id"), F.lit(1).alias("below"), F.lit(0).alias("above")),
        F.struct(F.col("other").alias("id"), F.lit(0).alias("below"), F.lit(1).alias("above")))).alias("r"))
    uses = roles.groupBy("r.id").agg(F.sum("r.below").alias("below"), F.max("r.above").alias("above"))
    return uses.filter((F.col("below") > 1) | ((F.col("below") == 1) & (F.col("above") == 1))).isEmpty()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that is linked to another node.

    `component` is the smallest node that can be reached. Links may repeat, point
    either way or join a node to itself; NULL ends are ignored. Every round hangs
    nodes below ever smaller neighbours, which halves long chains, and the loop
    ends only when each component is a star around its smallest node. Rounds grow
    with the logarithm of the longest chain, and each is written to shared storage.
    """
    ends = links.filter(F.col(left) != F.col(right))
    stars = materialise(ends.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
                        .distinct(), "links")
    while not _is_star_forest(stars):
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_attach_smallest(both).filter(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        smaller = _attach_smallest(larger)
        stars = materialise(
            smaller.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .filter(F.col("node") != F.col("other")).distinct(), "links")
    roots = stars.select(F.col("other").alias("node")).distinct()
    return stars.select("node", F.col("other").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
