"""Walk over sorted Arrow batches one key at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def key_runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Yield the consecutive rows that agree in the integer columns `keys`.

    The batches must be sorted by these columns. A run may span several batches;
    only the current run and the current batch are held in memory.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys])
        starts = np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1
        bounds = [0, *starts.tolist(), batch.num_rows]
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            key = columns[:, begin].tolist()
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last = key
    if held:
        yield pa.Table.from_batches(held)
