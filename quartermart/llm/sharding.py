"""Assign rows to shards through a lookup table filled by permutations.

Every shard ranks the slots of a table of prime size in an order of its own. The
shards take turns, and each claims the first slot on its list that is still free.
All shards get the same number of slots, give or take one, and when a shard joins
or leaves, most slots keep their owner. A row's key hashes to a slot, and the
broadcast table names the shard, so placing a row takes constant time and no shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the lookup table: a prime well above a hundred times the number of shards.
SLOTS = 65_537
SHARDS = 256


def _preference(shard: str, slots: int) -> tuple[int, int]:
    """First slot and step of a shard's list; a prime table size makes the list visit every slot."""
    digest = hashlib.sha256(shard.encode()).digest()
    return (int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)


def claim_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Per slot the position in `shards` of the shard that claimed it."""
    if not shards or len(shards) > slots or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the table needs a prime number of slots, at least one per shard, and at least one shard")
    at, steps = map(list, zip(*(_preference(shard, slots) for shard in shards), strict=True))
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + steps[shard]) % slots
        owner[at[shard]] = shard
    return owner


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """(slot, shard): the filled table, with one row per slot."""
    owners = F.split(F.lit(",".join(map(str, claim_slots(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    return spark.range(1).select(F.posexplode(owners).alias("slot", "_owner")).select(
        "slot", F.get(names, F.col("_owner").cast("int")).alias("shard"))


def assign_shards(rows: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add `slot` and `shard` to every row, by the hash of `key`.

    Rows with equal keys meet in one shard, so choose a key that few rows share.
    Rows with a NULL key share the slot of the NULL hash. All rows are kept, repeated
    ones too; columns of `rows` named `slot` or `shard` are replaced.
    """
    table = F.broadcast(lookup_table(rows.sparkSession, shards, slots)).withColumnRenamed("slot", "_slot")
    placed = rows.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(table, placed["slot"] == table["_slot"]).drop("_slot")


def shard_names(count: int) -> list[str]:
    return [f"shard-{number:05d}" for number in range(count)]


def document_shards(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Shard of every document, by its id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id")
    return assign_shards(docs, F.col("doc_id"), shard_names(shards))
