"""Vectorised access to the words of Arrow text columns.

Texts are handled as UTF-8 bytes in NumPy arrays, many documents at a time, so that no
Python object is made per word. Equality of words, lines and passages is equality of 64-bit
fingerprints: with a billion distinct entries the chance of a single clash is under 3 %, and
a clash changes one count by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19  # text handled at once; bounds the memory of the arrays below

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# ASCII characters other than digits and letters; all other code points belong to words.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
NEWLINE = np.arange(256) == 0x0A
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of the base or of its inverse."""
    if len(_powers[kind]) < n:
        table = np.full(max(n, PIECE_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE)
        table[0] = 1
        _powers[kind] = np.multiply.accumulate(table)
    return _powers[kind][:n]


@dataclass
class Piece:
    """Some consecutive texts of a column: row numbers, bytes, and where each text starts."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def lowered(self) -> Piece:
        """The same texts with A-Z in lower case."""
        return Piece(self.first, LOWER[self.data], self.bounds)

    def text(self, row: int) -> bytes:
        return self.data[self.bounds[row]:self.bounds[row + 1]].tobytes()

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per text of one value per byte."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return np.diff(total[self.bounds])


def pieces(column: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a text column into pieces of about ``limit`` bytes; null texts count as empty.
    A longer text is a piece of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield Piece(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


@dataclass
class Words:
    """The words of a piece in order: byte positions, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """The text (row within the piece) that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(piece: Piece, separator: np.ndarray) -> Words:
    """Maximal runs of bytes that are not separators; no run crosses two texts."""
    inside = np.zeros(len(piece.data) + 1, bool)
    np.logical_not(separator[piece.data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends = inside[:-1] & ~inside[1:]
    edges = piece.bounds[:-1][np.diff(piece.bounds) > 0]
    begins[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, piece.bounds))


class Fingerprints:
    """64-bit fingerprints of any byte ranges of a piece, from one running sum."""

    def __init__(self, piece: Piece):
        n = len(piece.data)
        self.running = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[piece.data] * _power_table("up", n), out=self.running[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        down = _power_table("down", len(self.running))
        return mix((self.running[ends] - self.running[starts]) * down[starts])

    def windows(self, length: int) -> np.ndarray:
        """Of every range of ``length`` bytes, by start."""
        n = len(self.running) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.running[length:] - self.running[:n]) * _power_table("down", n))


def gram_codes(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of every run of ``size`` consecutive word fingerprints, by first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    code = np.zeros(n, np.uint64)
    for k in range(size):
        code = code * _BASE + words[k:k + n]
    return mix(code)


def gram_owners(bounds: np.ndarray, size: int) -> np.ndarray:
    """For every run of ``size`` words: its text, or -1 if it reaches into the next text."""
    owners = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    n = max(0, len(owners) - size + 1)
    return np.where(owners[:n] == owners[len(owners) - n:], owners[:n], -1)


def covered(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in any of the ranges."""
    change = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(change[:length]) > 0
