"""A compressed full-text index over sequences of numbers, searched backwards."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts how often a value occurs before a position, with one bit vector for each bit of the values."""

    def __init__(self, values: np.ndarray, largest: int):
        self.levels = []
        starts = np.zeros(largest + 1, np.int64)
        codes = np.arange(largest + 1)
        for bit in range(max(1, int(largest).bit_length()) - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, bool)
            padded[: len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))[:-1]
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            starts = self._down(self.levels[-1], codes, starts)
            values = np.concatenate((values[~ones], values[ones]))
        self.starts = starts

    @staticmethod
    def _down(level: tuple, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        bit, packed, before, zeros = level
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        ones = before[word] + np.bitwise_count(packed[word] & below)
        return np.where(values >> bit & 1, zeros + ones, at - ones)

    def rank(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level in self.levels:
            at = self._down(level, values, at)
        return at - self.starts[values]


class FMIndex:
    """An index of passages for searches of up to ``depth`` symbols.

    ``symbols`` holds all passages, each followed by a 0. Suffixes are sorted by doubling, only
    as far as a search can see. Suffixes that agree on ``depth`` symbols form a class.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        n = len(symbols)
        rank, known = symbols.astype(np.int64), 1
        self.depth, of = depth, None
        while known <= depth:
            if 2 * known > depth and of is None:
                of = rank * (n + 1) + self._ahead(rank, depth - known)
            keys = rank * (n + 1) + self._ahead(rank, known)
            order = np.argsort(keys, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.concatenate(([0], keys[order][1:] != keys[order][:-1])))
            known *= 2
        self.order = order
        self.counts = np.concatenate(([0], np.cumsum(np.bincount(symbols))))[:-1]
        self.wavelet = WaveletMatrix(symbols[order - 1].astype(np.int64), int(symbols.max()))
        new = np.concatenate(([True], of[order][1:] != of[order][:-1]))
        self.classes, self.class_starts = np.cumsum(new) - 1, np.append(np.flatnonzero(new), n)

    @staticmethod
    def _ahead(rank: np.ndarray, by: int) -> np.ndarray:
        ahead = np.zeros(len(rank), np.int64)
        ahead[: len(rank) - by] = rank[by:] if by else rank
        return ahead

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put a symbol before what each interval of suffixes starts with."""
        base = self.counts[symbols]
        return base + self.wavelet.rank(symbols, low), base + self.wavelet.rank(symbols, high)

    def least_holder(self, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray, holder: np.ndarray) -> list[np.ndarray]:
        """For each window of ``depth`` symbols in each streamed text, the least holder of an equal one.

        Texts are read from their ends, all at once. A match is carried on to the left and cut
        back to ``depth`` symbols, so every step costs the same. ``holder`` names the owner of each
        position of the index, which must hold all symbols of the texts.
        """
        least = np.minimum.reduceat(holder[self.order], self.class_starts[:-1])
        sizes = ends - starts
        lanes = np.argsort(-sizes, kind="stable")
        windows = np.maximum(0, sizes - self.depth + 1)
        flat = np.zeros(windows.sum(), holder.dtype)
        offsets = np.cumsum(windows) - windows
        low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(self.order))
        going = len(lanes)
        for step in range(int(sizes.max(initial=0))):
            while going and sizes[lanes[going - 1]] <= step:
                going -= 1
            live = lanes[:going]
            low, high = self.extend(texts[ends[live] - 1 - step], low[:going], high[:going])
            if step >= self.depth - 1:
                same = self.classes[low]
                hit = high > low
                low, high = np.where(hit, self.class_starts[same], low), np.where(hit, self.class_starts[same + 1], low)
                flat[offsets[live] + sizes[live] - 1 - step] = least[same]
        return np.split(flat, offsets[1:])
