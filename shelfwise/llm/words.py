"""Words of many documents at once, as NumPy arrays over their joined UTF-8 bytes.

Tasks read texts in Arrow batches. Creating one Python object per word would cost more
than all the work that follows, so words are kept as byte positions and 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes inside a word: everything but ASCII white space, or only letters, digits and non-ASCII bytes.
SPACED = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))

_U = np.uint64
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


class WordBlock(NamedTuple):
    """Neighbouring documents: ``first[i]:first[i + 1]`` are the words of document ``begin + i``."""

    begin: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, n: int) -> np.ndarray:
        """The start of every run of ``n`` words that stays inside one document."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        places = np.arange(len(self.starts))
        return places[places + n <= last]


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 texts of an Arrow column; null becomes empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def word_blocks(texts: list[bytes], inside: np.ndarray, lower: bool = False) -> Iterator[WordBlock]:
    """Split texts into words, some megabytes at a time. ``lower`` lower-cases A-Z only."""
    begin = 0
    while begin < len(texts):
        end, size = begin, 0
        while end < len(texts) and (end == begin or size + len(texts[end]) < BLOCK_BYTES):
            size += len(texts[end])
            end += 1
        joined = b"\n".join([*texts[begin:end], b""])
        data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        word = np.zeros(len(data) + 1, np.int8)
        word[1:] = inside[data]
        edge = np.diff(word)
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts[begin:end]])))
        yield WordBlock(begin, data, starts, ends, np.searchsorted(starts, offsets))
        begin = end


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        run = np.full(size, base, np.uint64)
        run[0] = 1
        return np.cumprod(run, dtype=np.uint64)

    return of(_FACTOR), of(pow(_FACTOR, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> _U(32))
    x *= _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(29))


def word_hashes(block: WordBlock) -> np.ndarray:
    """A 64-bit hash per word, equal for equal words in any document or task."""
    size = 1 << max(21, int(len(block.data)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(block.data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[block.data] * up[:len(block.data)], out=total[1:])
    return _mix((total[block.ends] - total[block.starts]) * down[block.starts])


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for two neighbouring stretches."""
    return _mix(left * _U(_FACTOR) + right)


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` neighbouring words, built by doubling shorter runs."""
    if n == 1 or len(words) < n:
        return words if n == 1 else words[:0]
    half = window_hashes(words, n // 2)
    whole = pair_hashes(half[:len(half) - n // 2], half[n // 2:])
    return whole if n % 2 == 0 else pair_hashes(whole[:len(words) - n + 1], words[n - 1:])


# XXH64 constants, as published with the algorithm.
_P1, _P2, _P3, _P4, _P5 = (_U(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def _rotate(x: np.ndarray, by: int) -> np.ndarray:
    return (x << _U(by)) | (x >> _U(64 - by))


def _round(state: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _rotate(state + lane * _P2, 31) * _P1


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of many byte ranges of ``data`` at once, one array step per eight bytes of the longest."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    length = ends - starts
    at = starts.copy()
    with np.errstate(over="ignore"):
        h = np.full(len(starts), _U(seed) + _P5, np.uint64)
        long = np.flatnonzero(length >= 32)
        if len(long):
            seeds = (_U(seed) + _P1 + _P2, _U(seed) + _P2, _U(seed), _U(seed) - _P1)
            state = [np.full(len(long), s, np.uint64) for s in seeds]
            stripes, step, active = length[long] // 32, 0, np.arange(len(long))
            while len(active):
                where = at[long[active]]
                for k in range(4):
                    state[k][active] = _round(state[k][active], lanes[where + 8 * k])
                at[long[active]] += 32
                step += 1
                active = active[stripes[active] > step]
            merged = sum(_rotate(s, r) for s, r in zip(state, (1, 7, 12, 18), strict=True))
            for s in state:
                merged = (merged ^ _round(np.zeros_like(s), s)) * _P1 + _P4
            h[long] = merged
        h += length.astype(np.uint64)
        for _ in range(3):
            some = np.flatnonzero(ends - at >= 8)
            h[some] = _rotate(h[some] ^ _round(np.zeros(len(some), np.uint64), lanes[at[some]]), 27) * _P1 + _P4
            at[some] += 8
        some = np.flatnonzero(ends - at >= 4)
        h[some] = _rotate(h[some] ^ ((lanes[at[some]] & _U(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
        at[some] += 4
        for _ in range(3):
            some = np.flatnonzero(ends > at)
            h[some] = _rotate(h[some] ^ (padded[at[some]].astype(np.uint64) * _P5), 11) * _P1
            at[some] += 1
        h = (h ^ (h >> _U(33))) * _P2
        h = (h ^ (h >> _U(29))) * _P3
        return h ^ (h >> _U(32))
