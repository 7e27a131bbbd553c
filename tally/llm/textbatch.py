"""Helpers that run numpy code over the text column of Arrow batches.

Words are maximal runs of ASCII letters, ASCII digits and non-ASCII characters, with
A-Z lower-cased. They are handled as 64-bit hashes, computed for a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tally.operators.layout import spread

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000
_WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for low, high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[low:high + 1] = np.arange(low, high + 1)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


WORD_BYTES = _word_bytes()
"""Lower-cased byte for every byte that belongs to a word, 0 for separators."""


def append_columns(docs: DataFrame, fields: list[StructField],
                   compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """``docs`` with new columns, computed per Arrow batch.

    A new column replaces an input column of the same name, as ``withColumn`` does.
    ``compute`` sees the whole batch, replaced columns included.
    """
    small_batches(docs)
    new = {field.name.lower() for field in fields}
    kept = [i for i, field in enumerate(docs.schema.fields) if field.name.lower() not in new]
    schema = StructType([docs.schema.fields[i] for i in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [batch.column(i) for i in kept] + [pa.array(x) for x in compute(batch)]
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return spread(docs).mapInArrow(run, schema)


def small_batches(frame: DataFrame) -> None:
    """Let the session of ``frame`` hand Python at most ``BATCH_ROWS`` rows at a time.

    Rows with whole texts are large; small Arrow batches bound the memory of executors.
    The setting stays, as Spark reads it when a returned DataFrame is evaluated. A smaller
    one is kept.
    """
    conf = frame.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_ROWS)) <= BATCH_ROWS:
        conf.set(_BATCH_ROWS, str(BATCH_ROWS))


def in_small_batches(function: Callable) -> Callable:
    """Call ``small_batches`` for the first argument of ``function`` before running it."""

    @wraps(function)
    def run(frame: DataFrame, *args, **named):
        small_batches(frame)
        return function(frame, *args, **named)

    return run


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one array of UTF-8 bytes, and where each text begins and ends.

    Null texts are empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, _WINDOW + (_WINDOW >> 3))
            self.up, self.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
                                  for b in (_BASE, _BASE_INVERSE))
        return self.up, self.down


_POWERS = _Powers()


def _window_end(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """The first place from ``at`` on where no word is cut."""
    boundary = int(offsets[np.searchsorted(offsets, at)])
    step = 1 << 12
    for begin in range(at, boundary, step):
        gaps = np.flatnonzero(WORD_BYTES[data[begin:min(begin + step, boundary)]] == 0)
        if len(gaps):
            return begin + int(gaps[0])
    return boundary


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and ``bounds``: the words of row i are
    ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    data, offsets = flat_text(column)
    starts, hashes, begin = [], [], 0
    while begin < len(data):
        end = len(data) if begin + _WINDOW >= len(data) else _window_end(data, offsets, begin + _WINDOW)
        where, found = _hash_window(data[begin:end], offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin)
        starts.append(where + begin)
        hashes.append(found)
        begin = end
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _hash_window(data: np.ndarray, boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    letters = WORD_BYTES[data]
    word = letters != 0
    opens = word.copy()
    opens[1:] &= ~word[:-1]
    cut = boundaries[boundaries < len(data)]
    opens[cut] = word[cut]
    starts = np.flatnonzero(opens)
    closes = word.copy()
    closes[:-1] &= ~word[1:]
    cut = cut[cut > 0] - 1
    closes[cut] = word[cut]
    ends = np.flatnonzero(closes) + 1
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters * up[:len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(0xFF51AFD7ED558CCD) + words[i:i + n]
    return mix(total)
