"""Byte-level text helpers for the operators' Arrow tasks.

Tasks read whole Arrow batches but work through them in slices of about a
quarter megabyte, so memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.session import new_work_dir

SLICE_BYTES = 1 << 18

# Bytes of characters other than the ASCII white space 0x20 and 0x09-0x0D.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# ASCII digits and lower-case letters, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# A-Z to a-z, everything else unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

# An odd 64-bit factor (the golden ratio's) and its inverse modulo 2**64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)

_powers = {FACTOR: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    Cuts the lineage at a place that survives lost executors, and lets several
    consumers share one computation.
    """
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bit_table(table: DataFrame, hashes: Column, bits: int) -> np.ndarray:
    """``2**bits`` flags (15 bits or more), set where the low bits of a hash point; the executors send whole bitmaps, not hashes."""
    slot = hashes.bitwiseAND((1 << bits) - 1)
    parts = table.select(F.shiftright(slot, 15).alias("part"), slot.bitwiseAND(0x7FFF).alias("bit"))
    flags = np.zeros((1 << (bits - 15), 1 << 15), bool)
    for part, bitmap in parts.groupBy("part").agg(F.bitmap_construct_agg("bit")).collect():
        flags[part] = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
    return flags.ravel()


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``first`` to ``last`` (exclusive), their UTF-8 bytes, and each text's start among them.

    The starts have one more entry, the end of the last text.  Null texts are empty.
    """
    if len(column) == 0:
        return
    column = pc.fill_null(column, "") if column.null_count else column
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield first, last, data[starts[first] : starts[last]], starts[first : last + 1] - starts[first]
        first = last


def runs(labels: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal bytes other than zero; no run crosses from one text to the next."""
    if not len(labels):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.ones(len(labels) + 1, bool)
    cut[1:-1] = labels[1:] != labels[:-1]
    cut[starts] = True
    inside = labels != 0
    return np.flatnonzero(inside & cut[:-1]), np.flatnonzero(inside & cut[1:]) + 1


def powers(factor: int, count: int) -> np.ndarray:
    """The first ``count`` powers modulo 2**64, kept for the next call of the task."""
    known = _powers[factor]
    if len(known) < count:
        known = np.full(max(count, 2 * len(known)), factor, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[factor] = known
    return known[:count]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which any substring's hash follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(FACTOR, len(data)), out=sums[1:])
    return sums


def mix(values: np.ndarray) -> np.ndarray:
    """Spread a polynomial hash over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def substring_hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[begin:end]``, equal for equal bytes wherever they stand."""
    return mix((sums[end] - sums[begin]) * powers(INVERSE, len(sums))[begin] + (end - begin).astype(np.uint64))
