"""Text columns as flat byte arrays: words, lines and their 64-bit hashes.

An Arrow string column already stores all its texts in one byte buffer. The
functions here find words in that buffer and hash them with a handful of NumPy
passes, so no Python object is made per word. Blocks of about ``BLOCK_BYTES``
keep the temporary arrays small whatever the batch size; a text longer than
that forms a block of its own and is still processed whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Bytes of words that end only at ASCII white space (space, tab to carriage return).
SPACED = (_BYTES != 0x20) & ((_BYTES < 0x09) | (_BYTES > 0x0D))
#: Bytes of words made of ASCII digits and letters and every character beyond ASCII.
ALNUM = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

#: A random odd code for each byte.
BYTE_CODES = np.random.Generator(np.random.PCG64(20011)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64. Long runs, for very long texts, are not kept."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if len(have) <= 2 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each span, from one running sum."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_INVERSE, len(codes) + 1)[starts] + (ends - starts).astype(np.uint64))


class Block:
    """Some consecutive texts of a batch: ``data`` holds their bytes, ``bounds`` where each begins."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first = first
        self.data = data
        self.bounds = bounds
        self.n_texts = len(bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of ``inside`` that stay within one text."""
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends

    def words(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of words, and the number of words before each text (one more than texts)."""
        starts, ends = self.spans(table[self.data])
        return starts, ends, np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        codes = BYTE_CODES[LOWER] if lower else BYTE_CODES
        return span_hashes(codes[self.data], starts, ends)


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts. Null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1
        last = min(n, max(last, first + 1))
        yield Block(first, flat[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def per_text(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Sum of ``values`` for each text, where ``before`` counts the values before each."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[before[1:]] - total[before[:-1]]


def owners(before: np.ndarray) -> np.ndarray:
    """Number of the text that each value belongs to."""
    return np.repeat(np.arange(len(before) - 1), np.diff(before))


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True at every position that lies in some span."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to every Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield work(batch)

    return df.mapInArrow(run, schema)
