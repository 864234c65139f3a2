"""Groups of rows in sorted Arrow batches, for work that needs a group as a whole."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


#: Rows that are looked at together, besides those of a group.
PART_ROWS = 1000


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> list[tuple[int, int]]:
    """Begin and end of each run of rows with equal, non-null ``keys``."""
    if not batch.num_rows:
        return []
    changes = np.zeros(batch.num_rows - 1, bool)
    for key in keys:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        changes |= values[1:] != values[:-1]
    edges = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
    return list(zip(edges[:-1], edges[1:]))


def joined(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    """One batch with the rows of all."""
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``keys`` so that no group is cut: the last
    group of a batch waits for the next one, which may go on with it."""
    held: list[pa.RecordBatch] = []
    for batch in (whole.slice(i, PART_ROWS) for whole in batches for i in range(0, whole.num_rows, PART_ROWS)):
        begin = group_bounds(batch, keys)[-1][0]
        ahead = held and any(held[0].column(k)[0] != batch.column(k)[0] for k in keys)
        if ahead or begin:
            if ahead:
                yield joined(held)
                held = []
            if begin:
                yield joined([*held, batch.slice(0, begin)])
                held = []
        held.append(batch.slice(begin))
    if held:
        yield joined(held)
