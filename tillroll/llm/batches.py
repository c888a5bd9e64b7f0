"""Helpers for functions that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_sizes(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; null counts as empty."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)


def slices_by_bytes(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``limit`` bytes of text, one row at least."""
    # Workers live on from stage to stage, and so would what earlier batches took.
    pa.default_memory_pool().release_unused()
    if not batch.num_rows:
        return
    cell = np.cumsum(text_sizes(batch.column(column)).astype(np.int64)) // limit
    starts = np.flatnonzero(np.diff(cell, prepend=-1))
    for a, b in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(int(a), int(b - a))
