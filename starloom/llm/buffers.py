"""Vectorized helpers over the bytes of a block of texts.

Tasks receive Arrow batches of whole texts.  These helpers walk a batch in
blocks of about a megabyte, so that the eight-bytes-per-character work arrays
stay small however long the batch is; one very long text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15 | 1
U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finalizer)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` reproducible 64-bit values."""
    with np.errstate(over="ignore"):
        return mix(np.arange(1, n + 1, dtype=U64) * U64(BASE) + U64(seed))


SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUES = random_words(256, 17)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    ends = ends[column.offset: column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]: ends[-1]], ends - ends[0]


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` for runs of whole texts of about ``limit`` bytes."""
    if len(column) == 0:
        return
    data, offsets = column_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


_powers = {"n": 0}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _powers["n"] < n:
        size = max(n, BLOCK_BYTES + 1)
        step = np.full(size, U64(BASE), dtype=U64)
        back = np.full(size, U64(pow(BASE, -1, 1 << 64)), dtype=U64)
        step[0] = back[0] = 1
        _powers.update(n=size, up=np.cumprod(step), down=np.cumprod(back))
    up, down = _powers["up"], _powers["down"]
    if _powers["n"] > 8 * BLOCK_BYTES:  # one huge text must not pin its tables
        _powers["n"] = 0
    return up, down


class SubstringHash:
    """64-bit hashes of any substrings of a block after one pass over its bytes."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        up, self.down = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=U64)
        np.cumsum(values[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return mix(raw + (ends - starts).astype(U64))


def word_spans(data: np.ndarray, offsets: np.ndarray,
               space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs without white space, and each text's range in them."""
    solid = ~space[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    gap = np.ones(len(data) + 2, dtype=bool)
    gap[1:-1] = ~solid
    starts = np.flatnonzero(solid & (cut[:-1] | gap[:-2]))
    ends = np.flatnonzero(solid & (cut[1:] | gap[2:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, A-Z taken as a-z, and each text's range in them."""
    starts, ends, ranges = word_spans(data, offsets)
    return SubstringHash(LOWER[data])(starts, ends), ranges
