"""Whole Arrow batches of texts as numpy arrays: bytes, words and their hashes.

The operators of this package read texts in Arrow batches.  Looping over words
in Python would dominate their cost, so a batch is viewed as one byte array
and words are found and hashed with array operations.

A word is a run of bytes other than space and the control characters 9 to 13
(``[^\\x20\\x09-\\x0D]+``), so non-ASCII text needs no decoding.  Hashes are 64 bits
wide, equal for equal bytes, and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes handled at once; keeps the working arrays of a block near 100 MB.
BLOCK_BYTES = 2 << 20
#: Most texts in a block, so that a text's index within it takes 14 bits.
BLOCK_TEXTS = 1 << 14

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.ones(n, np.uint64)
    done, step = 1, base & _MASK
    while done < n:
        take = min(done, n - done)
        out[done:done + take] = out[:take] * np.uint64(step)
        done += take
        step = step * step & _MASK
    return out


class _Tables:
    """Powers of the hash base, grown on demand and kept per process."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = _powers(_BASE, n)
            self.down = _powers(pow(_BASE, -1, 1 << 64), n)
        return self.up, self.down


_TABLES = _Tables()
_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the n + 1 offsets of its texts (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offs = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offs = offs[column.offset:column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offs[0]:offs[-1]], offs - offs[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES,
           texts: int = BLOCK_TEXTS) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes (one text may exceed it)."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + texts, n)
        yield first, last
        first = last


def running_hash(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running hash of 64-bit values: ``span_hash`` reads any span from it."""
    up, down = _TABLES.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return total, down


def prefix_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running hash of a byte array."""
    return running_hash(_BYTE_VALUE[data])


def span_hash(running: tuple[np.ndarray, np.ndarray], start: np.ndarray,
              end: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end) of the array given to ``prefix_hash``."""
    total, down = running
    return mix((total[end] - total[start]) * down[start])


@dataclass
class Words:
    """The words of some texts, in order."""

    start: np.ndarray  # first byte of each word within the block
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # n + 1 offsets: the words of text i are first[i] .. first[i + 1]

    def text_of(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of the texts of one block (``offsets`` from 0).

    ``lower`` treats A-Z as a-z.
    """
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    start = inside[1:] & ~inside[:-1]
    end = inside[:-1] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    cuts = cuts[inside[cuts + 1] & inside[cuts]]  # a word must not run on into the next text
    start[cuts] = True
    end[cuts] = True
    s, e = np.flatnonzero(start), np.flatnonzero(end)
    h = span_hash(prefix_hash(LOWER_ASCII[data] if lower else data), s, e)
    return Words(s, e, h, np.searchsorted(s, offsets, "left"))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values (order matters)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, _ = _TABLES.upto(size)
    out = hashes[:n] * up[0]
    for k in range(1, size):
        out += hashes[k:k + n] * up[k]
    return mix(out)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """True for each word that starts a window lying within its text."""
    n = int(first[-1])
    ok = np.zeros(n + 1, np.int32)
    count = np.diff(first)
    has = count >= size
    np.add.at(ok, first[:-1][has], 1)
    np.add.at(ok, first[:-1][has] + count[has] - size + 1, -1)
    return np.cumsum(ok[:-1]).astype(bool)
