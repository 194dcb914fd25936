"""Shuffles of very many small records as a few packed rows.

A task gathers 64-bit values by the part that will need them, and sends one row of bytes to each part instead of
a row for every record.  Workers handle such rows with numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def part_count(spark: SparkSession) -> int:
    """As many parts as a shuffle has partitions, which are set so that each fits in a task's memory."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each hash; greater hashes never have smaller parts."""
    return ((hashes >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)


def schema(columns: int) -> str:
    return ", ".join(["part INT", *[f"c{i} BINARY" for i in range(columns)]])


def dealt(part: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with its values of every column; they must come in the order of the parts.

    Bytes of equal weight lie together, so values that are small, sorted or alike compress well.
    """
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(starts[1:], len(part))
    return pa.RecordBatch.from_arrays([pa.array(part[starts], pa.int32()), *[
        pa.array([np.ascontiguousarray(column[a:b]).view(np.uint8).reshape(-1, 8).T.tobytes()
                  for a, b in zip(starts, ends)], pa.binary())
        for column in columns]], names=["part", *[f"c{i}" for i in range(len(columns))]])


def gathered(table: pa.Table, *kinds: type) -> list[np.ndarray]:
    """The values of every column from all rows of a part."""
    return [np.concatenate([np.zeros(0, kind), *[
        np.ascontiguousarray(np.frombuffer(row.as_buffer(), np.uint8).reshape(8, -1).T).view(kind).ravel()
        for row in table.column(f"c{i}")]]) for i, kind in enumerate(kinds)]
