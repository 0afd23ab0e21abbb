"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that working copies of long texts stay small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, and where each group starts in them (and the last ends).

    The rows must come sorted by ``keys``. A group that a batch cuts is held back
    until the rest of it has come.
    """

    def bounds(table: pa.Table) -> np.ndarray:
        changed = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
        for key in keys:
            values = table[key].to_numpy()
            changed |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(changed) + 1])

    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        starts = bounds(table)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts
        held = table.slice(starts[-1])
    if held is not None:
        yield held, np.array([0, held.num_rows])
