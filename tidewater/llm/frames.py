"""Small helpers that the operators of this subpackage share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.sources.parquet import persisted

__all__ = ["let", "list_array", "persisted", "text_slices", "unused_name"]


def unused_name(taken: list[str], wanted: str) -> str:
    """``wanted``, with underscores appended until no column in ``taken`` has that name."""
    lowered = {name.lower() for name in taken}
    while wanted.lower() in lowered:
        wanted += "_"
    return wanted


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text in ``column``
    (one row at least), which bounds the memory a Python worker needs."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        cut = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64) // limit
        starts = np.flatnonzero(np.r_[True, cut[1:] != cut[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], batch.num_rows]):
            yield batch.slice(int(start), int(end - start))


def list_array(lengths, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list column from the lengths of its rows and their concatenated values."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
