"""Vectorised words and hashes over Arrow columns of text.

The functions work on runs of rows of about a megabyte at a time, so memory
stays bounded by the longest single text. A hash of any byte range comes from
one prefix sum: with P[i] the sum of value(byte j) * BASE**j over j < i, the
range from s to e has the hash (P[e] - P[s]) * BASE**-s, modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
RUN_BYTES = 1 << 20

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def byte_class(members: bytes) -> np.ndarray:
    """A 256-entry table that is True for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


def ascii_lower() -> np.ndarray:
    """A 256-entry table that maps A-Z to a-z and leaves other bytes."""
    return np.frombuffer(bytes(range(256)).lower(), np.uint8)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class TextRun:
    """Consecutive rows of a text column: their bytes and each row's bounds."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[TextRun]:
    """Split a text column into runs of about ``run_bytes``; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + run_bytes, "right")) - 1)
        yield TextRun(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


class RangeHasher:
    """Hashes of byte ranges; keeps the powers of the base between runs."""

    def __init__(self, byte_values: np.ndarray | None = None):
        """``byte_values``: which byte each byte counts as, such as ``ascii_lower()``."""
        values = np.arange(256, dtype=np.uint64) if byte_values is None else byte_values.astype(np.uint64)
        self._values = mixed(values + np.uint64(1))
        self._powers = self._inverse = np.ones(0, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._powers) < size:
            steps = np.full(size, BASE, np.uint64)
            steps[0] = 1
            self._powers = np.multiply.accumulate(steps)
            steps[1:] = pow(BASE, -1, 1 << 64)
            self._inverse = np.multiply.accumulate(steps)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._values[data] * self._powers[: len(data)], out=out[1:])
        return out

    def ranges(self, prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((prefixes[ends] - prefixes[starts]) * self._inverse[starts])


def word_bounds(run: TextRun, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in a run, and each row's first word (one more at the end)."""
    inside = np.zeros(len(run.data) + 1, bool)
    inside[:-1] = word_byte[run.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = run.bounds[:-1]
    begins[edges] = inside[edges]
    ends = np.zeros(len(run.data) + 1, bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    cut = run.bounds[1:]
    cut = cut[cut > 0]
    ends[cut] |= inside[cut - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, run.bounds)


def word_hasher(word_byte: np.ndarray) -> Callable[[TextRun], tuple[np.ndarray, np.ndarray]]:
    """A function from a run to its words' hashes, with A-Z as a-z, and each row's first word."""
    hasher = RangeHasher(ascii_lower())

    def hashes(run: TextRun) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, firsts = word_bounds(run, word_byte)
        return hasher.ranges(hasher.prefixes(run.data), starts, ends), firsts

    return hashes


def word_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each word and the ``size - 1`` after it; the last ones run past the end and count for nothing."""
    padded = np.concatenate([hashes, np.zeros(size - 1, np.uint64)])
    out = padded[: len(hashes)].copy()
    for k in range(1, size):
        out = out * np.uint64(BASE) + padded[k : k + len(hashes)]
    return mixed(out + np.uint64(size))


def shingles(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words within a row, and the row of each.

    A row with fewer words, but at least one, gives its whole sequence as one.
    """
    counts = np.diff(firsts)
    rows = np.repeat(np.arange(len(counts)), counts)
    whole = np.arange(len(hashes)) + size <= firsts[rows + 1]
    found, of = word_runs(hashes, size)[whole], rows[whole]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        if len(short):
            found = np.concatenate([found, word_runs(hashes, length)[firsts[short]]])
            of = np.concatenate([of, short])
    return found, of


def lists_by_row(values: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.ListArray:
    """A list column from values whose ascending ``rows`` say where each belongs."""
    offsets = np.zeros(n_rows + 1, np.int32)
    np.cumsum(np.bincount(rows, minlength=n_rows), out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
