"""Texts as NumPy arrays: the bytes of an Arrow column and 64-bit hashes of its words."""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
SPACES = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text begins (one more entry than texts).

    A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
                          else "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def text_slices(column: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of up to ``most_bytes`` together (a longer text comes alone).

    Gives first and last-but-one row, their bytes and where each text begins.
    """
    data, at = text_bytes(column)
    i = 0
    while i < len(at) - 1:
        j = max(i + 1, int(np.searchsorted(at, at[i] + most_bytes, "right")) - 1)
        yield i, j, data[at[i]:at[j]], at[i:j + 1] - at[i]
        i = j


class WordHasher:
    """Hashes of words, where a word is a longest run of bytes that are not separators."""

    def __init__(self, separators: bytes = SPACES, fold_case: bool = False, piece: int = 1 << 20):
        values = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
        if fold_case:
            values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
        values[list(separators)] = 0
        self.values, self.piece = values, piece
        self._grow(2 * piece)

    def _grow(self, n: int) -> None:
        self.powers = np.full(n, _STEP, np.uint64)
        self.inverses = np.full(n, _STEP_INVERSE, np.uint64)
        self.powers[0] = self.inverses[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        np.multiply.accumulate(self.inverses, out=self.inverses)

    def __call__(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and the number of words before each text (one more entry than texts)."""
        hashes, starts, a = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        while a < len(data):
            b = min(len(data), a + self.piece)
            while b < len(data):  # a piece ends with a separator, so that no word is cut
                ends = np.flatnonzero(self.values[data[a:b]] == 0)
                if len(ends):
                    b = a + int(ends[-1]) + 1
                    break
                b = min(len(data), 2 * b - a)
            x = self.values[data[a:b]]
            is_word = x != 0
            first = is_word.copy()
            first[1:] &= ~is_word[:-1]
            edges = at[np.searchsorted(at, a):np.searchsorted(at, b)] - a
            first[edges] = is_word[edges]
            s = np.flatnonzero(first)
            if len(s):
                if len(x) > len(self.powers):
                    self._grow(len(x))
                hashes.append(mixed(np.add.reduceat(x * self.powers[:len(x)], s) * self.inverses[s]))
                starts.append(s + a)
            a = b
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), at)


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """A hash for each run of ``k`` words."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for j in range(1, k):
        out *= np.uint64(_STEP)
        out += words[j:j + n]
    return mixed(out)
