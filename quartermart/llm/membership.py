"""Leave rows out of a shuffle that cannot find a partner in a join."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26
PARTIAL_FILTERS = 8


class Filter:
    """The bits of a filter. They travel compressed: with few keys, next to nothing passes through the driver."""

    def __init__(self, packed: bytes):
        self.packed = packed

    @cached_property
    def bits(self) -> np.ndarray:
        return np.frombuffer(zlib.decompress(self.packed), np.uint8)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(FILTER_BITS, bool)
    for batch in batches:
        bits[batch.column("slot").to_numpy()] = True
    yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()])], ["bits"])


def _unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for batch in batches:
        for part in batch.column("bits"):
            bits |= np.frombuffer(part.as_buffer(), np.uint8)
    yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(bits, 1)])], ["packed"])


def shared_filter(slots: DataFrame) -> Broadcast:
    """The filter for the table's column `slot` (0 to FILTER_BITS - 1), sent to every worker."""
    marked = (slots.repartition(PARTIAL_FILTERS).mapInArrow(_mark, "bits binary")
              .repartition(1).mapInArrow(_unite, "packed binary"))
    return slots.sparkSession.sparkContext.broadcast(Filter(bytes(marked.first()["packed"])))


def is_marked(marked: Filter, slots: np.ndarray) -> np.ndarray:
    return (marked.bits[slots >> 3] >> (7 - (slots & 7)) & 1).astype(bool)


def may_contain(keys: DataFrame, column: str):
    """A test for columns: false only for values that are surely not among `keys`.

    With very many keys it is true for ever more other values, so it saves work but
    never decides; a join has to follow.
    """
    def slot(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(FILTER_BITS))

    shared = shared_filter(keys.select(slot(F.col(column)).alias("slot")))

    @F.arrow_udf("boolean")
    def found(slots: pa.Array) -> pa.Array:
        return pa.array(is_marked(shared.value, slots.to_numpy()))

    return lambda value: found(slot(value))
