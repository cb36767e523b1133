"""Groups of sorted rows in a stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows that are equal in the integer columns ``keys``, each as one table.

    Batches arrive sorted by the keys; a group may reach over several of them.
    """
    waiting: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(len(batch) - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(batch)]
        if waiting and tuple(c[0] for c in columns) != last:
            yield pa.Table.from_batches(waiting)
            waiting = []
        for a, b in zip(cuts, cuts[1:]):
            if waiting and a:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
        last = tuple(c[-1] for c in columns)
    if waiting:
        yield pa.Table.from_batches(waiting)
