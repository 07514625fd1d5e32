"""Vectorised text helpers that run inside Spark tasks on Arrow batches.

Texts of a batch are handled together as one numpy buffer, so the cost per byte is a
few array operations instead of Python steps. All hashes are 64-bit and non-linear.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text that one numpy pass handles; longer single texts form a pass of their own.
PASS_BYTES = 4_000_000

_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_S33, _S29 = np.uint64(33), np.uint64(29)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> _S33)
    x *= _M1
    x ^= x >> _S29
    x *= _M2
    x ^= x >> _S33
    return x


def join_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring pieces from their hashes; order matters."""
    out = left * _ODD
    out ^= right
    out ^= out >> _S29
    out *= _M2
    out ^= out >> _S33
    return out


def window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive units, built from hashes of doubled lengths."""
    have, at, level, size = None, 0, units, 1
    while True:
        if length & size:
            if have is None:
                have = level
            else:
                n = len(units) - at - size + 1
                if n <= 0:
                    return np.empty(0, np.uint64)
                have = join_hash(have[:n], level[at:at + n])
            at += size
        size *= 2
        if size > length:
            return have
        if len(level) <= size // 2:
            return np.empty(0, np.uint64)
        level = join_hash(level[:-(size // 2)], level[size // 2:])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    size, level = 1, values
    while size * 2 <= width:
        level = np.minimum(level[:-size], level[size:])
        size *= 2
    rest = width - size
    return np.minimum(level[:len(level) - rest], level[rest:]) if rest else level


SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def word_hashes(data: np.ndarray, byte_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs of non-white-space bytes) of texts laid end to end in ``data``.

    ``byte_starts`` are the texts' offsets with the end appended; every text must end in
    white space. Returns each word's hash, its first byte, and the words before each text.
    """
    inside = ~SPACE[data]
    edge = np.diff(np.concatenate(([0], inside.view(np.int8), [0])))
    first, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(first):
        return np.empty(0, np.uint64), first, np.zeros(len(byte_starts), np.int64)
    length = end - first
    taken = np.flatnonzero(inside)
    step = np.arange(len(taken)) - np.repeat(np.cumsum(length) - length, length)
    power = mix(np.arange(1, int(length.max()) + 1, dtype=np.uint64))
    terms = mix(_BYTE[data[taken]] + power[step])
    sums = np.add.reduceat(terms, np.cumsum(length) - length)
    return mix(sums + length.astype(np.uint64)), first, np.searchsorted(first, byte_starts)


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null is an empty text."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def passes(sizes: Iterable[int], most: int = PASS_BYTES) -> Iterator[slice]:
    """Cut consecutive rows into slices whose sizes sum to about ``most`` at the highest."""
    start, total, i = 0, 0, -1
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if i >= start:
        yield slice(start, i + 1)


def map_batches(df: DataFrame, run: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``run`` to every Arrow batch, in place, without a shuffle."""
    def each(batches):
        for batch in batches:
            if batch.num_rows:
                yield from run(batch)
    return df.mapInArrow(each, schema)


def schema_with(df: DataFrame, columns: str) -> StructType:
    """The frame's schema followed by more columns, given as in SQL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])


def bounded_sample(df: DataFrame, most: int, distinct: bool = False) -> DataFrame:
    """At most ``most`` rows, those first in the order of their hash; the same ones on every run.

    Rows far down that order are left out before the sort, so that what reaches the sort doesn't
    grow with the table. With ``distinct``, equal rows count once.
    """
    place = F.xxhash64(*df.columns)
    rows = df.agg(F.approx_count_distinct(place, 0.02)).first()[0] if distinct else df.count()
    share = min(1.0, 1.2 * (most + 100) / max(rows, 1))
    near = df.where(place <= int(-2**63 + share * (2**64 - 2**12)))
    return (near.distinct() if distinct else near).orderBy(place, *df.columns).limit(most)
