"""A set of hashes in a filter of fixed size, to be sent to every task.

A hash that was put in is always found; others are found now and then, the more
often the fuller the filter is.  It therefore only saves rows a shuffle, and a
later exact step decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of a filter (16 MB).
FILTER_BITS = 1 << 27

SCHEMA = "word bigint, bits bigint"

ODD = np.uint64(0x9E3779B97F4A7C15)


def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word of the filter and the bit in it that stand for each hash."""
    bits = (hashes * ODD) >> np.uint64(64 - FILTER_BITS.bit_length() + 1)
    return (bits >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bits & np.uint64(63))


def empty_filter() -> np.ndarray:
    return np.zeros(FILTER_BITS >> 6, np.uint64)


def put(held: np.ndarray, hashes: np.ndarray) -> None:
    np.bitwise_or.at(held, *_places(hashes))


def holds(held: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word, bit = _places(hashes)
    return (held[word] & bit) != 0


def filter_rows(held: np.ndarray) -> pa.RecordBatch:
    """The words of a task's filter that are not empty."""
    used = np.flatnonzero(held)
    return pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used].view(np.int64))], ["word", "bits"])


def united(rows: DataFrame) -> np.ndarray:
    """The filter that holds what any of the tasks' filters do."""
    union = rows.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    held = empty_filter()
    held[union.column("word").to_numpy()] = union.column("bits").to_numpy().view(np.uint64)
    return held
