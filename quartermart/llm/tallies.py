"""Count tables of fixed size, filled inside tasks and summed over a whole corpus."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Partial sums that are built in parallel, whatever the number of tasks.
PARTIAL_SUMS = 8


def tally_batch(tallies: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Rows (name, counts) holding a task's count tables."""
    return pa.RecordBatch.from_arrays(
        [pa.array(list(tallies), pa.string()),
         pa.array([t.astype(np.uint64).tobytes() for t in tallies.values()], pa.binary())], ["name", "counts"])


def _add(total: dict[str, np.ndarray], name: str, counts: bytes) -> None:
    table = np.frombuffer(counts, np.uint64)
    total[name] = total[name] + table if name in total else table


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for name, counts in zip(batch.column("name"), batch.column("counts"), strict=True):
            _add(total, name.as_py(), counts.as_py())
    yield tally_batch(total)


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [zlib.compress(counts.as_buffer(), 1) for counts in batch.column("counts")]
        yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(packed, pa.binary())], ["name", "packed"])


def sum_tallies(tallies: DataFrame) -> dict[str, np.ndarray]:
    """Sum the rows (name, counts) of all tasks: first in parallel, then the few partial
    sums in one task, so that the driver receives each table once, and compressed. Their
    size depends on the tables, not on the corpus."""
    rows = tallies.select("name", "counts")
    for tasks in (PARTIAL_SUMS, 1):
        rows = rows.repartition(tasks).mapInArrow(_partial_sums, "name string, counts binary")
    packed = rows.mapInArrow(_compressed, "name string, packed binary")
    return {row["name"]: np.frombuffer(zlib.decompress(row["packed"]), np.uint64) for row in packed.toLocalIterator()}
