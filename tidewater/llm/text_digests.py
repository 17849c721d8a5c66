"""Digests of texts whose lines are rows, however many there are."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def joined_digests(lines: DataFrame, group_col: str, order_col: str, line_col: str, into: str) -> DataFrame:
    """``group_col`` and ``into``, the SHA-256 in hex of each group's lines in order, joined by newlines.

    A task reads its groups line by line, so a group's size doesn't matter to its memory.
    """
    schema = T.StructType([lines.schema[group_col], T.StructField(into, T.StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        result = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((kind_of_group, pa.string()))],
            names=schema.names)
        for batch in batches:
            kind_of_group, done = batch.schema.field(0).type, []
            for group, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or group != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = group, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield result(done)
        if state is not None:
            yield result([(current, state.hexdigest())])

    return (lines.repartition(group_col).sortWithinPartitions(group_col, order_col).select(group_col, line_col)
            .mapInArrow(digest, schema))
