"""Working on groups of sorted rows inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def gathered(batches: Iterator[pa.RecordBatch], least: int, work: Callable[[pa.Table], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to whole groups of rows sorted by their first column; groups under ``least`` rows go together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch.column(0).to_numpy()
        start = 0
        for end in [*(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)]:
            new = not held or held[-1].column(0)[-1].as_py() != part[start]
            if new and sum(x.num_rows for x in held) >= least:
                yield work(pa.Table.from_batches(held).combine_chunks())
                held = []
            held.append(batch.slice(start, end - start))
            start = end
    if held:
        yield work(pa.Table.from_batches(held).combine_chunks())
