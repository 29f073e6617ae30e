"""Hash the words of many texts at once with array operations.

The texts of a batch are searched for words piece by piece, so memory beyond the
batch itself stays small however long a text or a word is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20  # bytes of text that are hashed together
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SPACES = b" \t\n\v\f\r"
_byte_values = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_byte_values[65:91] = _byte_values[97:123]  # A-Z as a-z
_folded_values = _byte_values.copy()
_folded_values[0x80:0xA0] = _byte_values[0xA0:0xC0]  # accented and other capitals, too


def mixed(x: np.ndarray) -> np.ndarray:
    """x with its bits spread over the whole width."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_powers = {BASE: powers(BASE, PIECE), INVERSE: powers(INVERSE, PIECE)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    return _powers[base] if n <= PIECE else powers(base, n)


class Words(NamedTuple):
    """data: the bytes of all texts, each with a line feed behind it; starts: where each
    word begins in it; hashes: of each word, A-Z as a-z; offsets: text i has the words
    offsets[i] to offsets[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts, each followed by a line feed (a missing one is
    empty), and where each begins; the last offset is the end."""
    ended = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    if isinstance(ended, pa.ChunkedArray):
        ended = ended.combine_chunks()
    if not len(ended):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def in_pieces(batch: pa.RecordBatch, column: int, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows a few at a time, with at most `most` bytes of text in this column, or one row."""
    sizes = np.cumsum(np.concatenate(([0], pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + most, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def hash_words(texts: pa.Array, breaks: bytes = SPACES, fold: bool = False) -> Words:
    """The words of the texts: runs of bytes other than `breaks`. fold: capitals outside
    ASCII count as their small letters, at the price of taking some other letters of
    rare scripts for each other."""
    data, text_starts = text_bytes(texts)
    is_break = np.zeros(256, bool)
    is_break[list(breaks)] = True
    values = np.where(is_break, np.uint64(0), _folded_values if fold else _byte_values)
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end, step = min(at + PIECE, len(data)), PIECE
        while end < len(data) and not is_break[data[end - 1]]:  # end behind a break
            back = np.flatnonzero(is_break[data[max(at, end - 4096) : end]])
            if len(back):
                end = max(at, end - 4096) + int(back[-1]) + 1
            else:
                ahead = np.flatnonzero(is_break[data[end : end + step]])
                end, step = min(end + (int(ahead[0]) + 1 if len(ahead) else step), len(data)), step * 2
        piece = data[at:end]
        inside = ~is_break[piece]
        first = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        if len(first):
            summed = np.add.reduceat(values[piece] * _power(BASE, len(piece))[: len(piece)], first)
            hashes.append(mixed(summed * _power(INVERSE, len(piece))[first]))
            starts.append(first + at)
        at = end
    where = np.concatenate(starts)
    return Words(data, where, np.concatenate(hashes), np.searchsorted(where, text_starts))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` neighbouring words, by its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * BASE + hashes[k : k + n]
    return mixed(total)


class HashSet:
    """A set of hashes that arrays of hashes are looked up in."""

    def __init__(self, hashes: np.ndarray):
        self.hashes, self.tops = np.sort(hashes), np.zeros(1 << 22, bool)
        self.tops[self.hashes >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The places of those that are in the set."""
        if not len(self.hashes):
            return np.zeros(0, np.int64)
        at = np.flatnonzero(self.tops[hashes >> np.uint64(42)])
        spot = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        return at[self.hashes[spot] == hashes[at]]
