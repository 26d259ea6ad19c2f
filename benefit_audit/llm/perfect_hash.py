"""Minimal perfect hashes: each of n words gets a number of its own below n, in a few bits a word.

A word's 64-bit hash names a spot on a first row of spots. Words that are alone on
theirs are done; the others try again on a shorter row, and so on. A word's number is the
count of taken spots before its own. Words that aren't in the set get the number of some other
word or none, so the words themselves are kept in the order of their numbers, and each
answer is compared with them. Hashes of many words at once are computed from sums over all
their bytes.
"""

from __future__ import annotations

import numpy as np

ROWS = 40
_BASE = 0x9E3779B97F4A7C15 | 1
_BACK = pow(_BASE, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0`` to ``base ** (n - 1)``, modulo 2**64."""
    steps = np.full(max(n, 1), base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with their bits spread evenly."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(factor)
    return hashes


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of bytes from ``starts`` to ``ends``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(_BASE, len(data))[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(_BACK, len(data) + 1)[starts])


def spots(hashes: np.ndarray, row: int, size: np.ndarray | int) -> np.ndarray:
    return (mixed(hashes + np.uint64(row * _BASE & 0xFFFFFFFFFFFFFFFF)) % np.asarray(size).astype(np.uint64)).astype(np.int64)


def build(hashes: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Sizes of the rows, which of all their spots are taken, and the words in the order of their numbers.

    Words whose hashes are equal find no spot; they are left out of that order.
    """
    left, sizes, taken = np.arange(len(hashes)), [], []
    words, places = [], []
    for row in range(ROWS):
        if not len(left):
            break
        size = -(-len(left) * 3 // 128) * 64  # whole numbers of 64 bits
        at = spots(hashes[left], row, size)
        alone = np.bincount(at, minlength=size) == 1
        fits = alone[at]
        words.append(left[fits])
        places.append(at[fits] + sum(sizes))
        sizes.append(size)
        taken.append(alone)
        left = left[~fits]
    order = np.argsort(np.concatenate([*places, np.zeros(0, np.int64)]))
    return sizes, np.concatenate([*taken, np.zeros(0, bool)]), np.concatenate([*words, left[:0]])[order]


class PerfectHashes:
    """Several perfect hashes on end; their numbers run on from one to the next."""

    def __init__(self, sizes: list[list[int]], taken: list[bytes], words: list[bytes]) -> None:
        """``taken`` has the spots as packed bits, ``words`` all words in the order of their numbers."""
        self.sizes = np.zeros((len(sizes), ROWS + 1), np.int64)
        for i, rows in enumerate(sizes):
            self.sizes[i, : len(rows)] = rows
        ends = np.cumsum(self.sizes.ravel())
        self.starts = (ends - self.sizes.ravel()).reshape(self.sizes.shape)
        self.taken = np.frombuffer(b"".join(taken), np.uint64)
        counts = np.bitwise_count(self.taken).astype(np.int64)
        self.before = np.cumsum(counts) - counts
        self.bounds = np.cumsum([0, *map(len, words)])
        self.words = np.frombuffer(b"".join(words), np.uint8)

    def numbers(self, which: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The number that hash number ``which`` gives each word, by the words' hashes; -1 for none."""
        found = np.full(len(hashes), -1)
        left = np.arange(len(hashes))
        for row in range(ROWS):
            size = self.sizes[which[left], row]
            left, size = left[size > 0], size[size > 0]
            if not len(left):
                break
            at = self.starts[which[left], row] + spots(hashes[left], row, size)
            chunk, bit = self.taken[at >> 6], (at & 63).astype(np.uint64)
            hit = chunk >> bit & np.uint64(1) == 1
            earlier = np.bitwise_count(chunk & (np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (self.before[at >> 6] + earlier)[hit]
            left = left[~hit]
        return found

    def verified(self, found: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """``found``, with -1 where the word of that number isn't the one from ``starts`` to ``ends``."""
        lengths = ends - starts
        maybe = np.flatnonzero((found >= 0) & (np.diff(self.bounds)[found] == lengths)) if len(self.words) else found[:0]
        out = np.full(len(found), -1)
        if len(maybe):
            lengths = lengths[maybe]
            offsets = np.cumsum(lengths) - lengths
            every = np.arange(lengths.sum())
            differs = data[np.repeat(starts[maybe] - offsets, lengths) + every] != self.words[
                np.repeat(self.bounds[found[maybe]] - offsets, lengths) + every
            ]
            same = ~np.logical_or.reduceat(differs, offsets)
            out[maybe[same]] = found[maybe[same]]
        return out
