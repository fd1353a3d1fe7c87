"""A full-text index of one shard of words: Burrows-Wheeler transform, wavelet ranks, sampled positions.

Words are numbers. Backward search narrows a range of the sorted suffixes by
one word at a time for many phrases side by side, and finds how often and
where each phrase occurs without reading the text again.
"""

from __future__ import annotations

import numpy as np


def sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by prefix doubling; only ties are sorted again."""
    n = len(words)
    bits = max(int(words.max(initial=0)).bit_length(), 1)
    width = min(62 // (bits + 1), n) or 1
    padded = np.concatenate([words.astype(np.int64) + 1, np.zeros(width, np.int64)])
    key = np.zeros(n, np.int64)
    for k in range(width):
        key = (key << (bits + 1)) | padded[k : k + n]
    order = np.argsort(key, kind="stable")
    rank = np.empty(n, np.int64)
    ordered = key[order]
    fresh = np.append(True, ordered[1:] != ordered[:-1])
    group = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    rank[order] = group
    step = width
    while True:
        tied = ~(fresh & np.append(fresh[1:], True))
        at = np.flatnonzero(tied)
        if not len(at):
            return order
        starts = order[at]
        after = np.where(starts + step < n, rank[np.minimum(starts + step, n - 1)] + 1, 0)
        again = np.lexsort((after, group[at]))
        order[at], after = starts[again], after[again]
        same = np.append(False, (group[at][1:] == group[at][:-1]) & (after[1:] == after[:-1]))
        fresh[at] = ~same
        group[at] = np.maximum.accumulate(np.where(same, 0, at))
        rank[order[at]] = group[at]
        step *= 2


class Bits:
    """A bit vector with constant-time counts of the ones before a place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(-len(bits) % 64 + 64, bool)), bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def ones(self, place: np.ndarray) -> np.ndarray:
        part = self.words[place >> 6] & ((np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[place >> 6] + np.bitwise_count(part)

    def get(self, place: np.ndarray) -> np.ndarray:
        return (self.words[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1


class Wavelet:
    """Ranks and values of a sequence of numbers, one bit vector for each of their bits."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            one = (values >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(one), int(len(values) - one.sum())))
            values = np.concatenate([values[~one], values[one]])

    def rank(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each value occurs before each place."""
        low = np.zeros_like(place)
        for bit, ones, zeros in self.levels:
            a, b = ones.ones(low), ones.ones(place)
            one = (value >> bit & 1).astype(bool)
            low, place = np.where(one, zeros + a, low - a), np.where(one, zeros + b, place - b)
        return place - low

    def get(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value at each place and how often it occurs before it."""
        value, at, low = np.zeros_like(place), place, np.zeros_like(place)
        for bit, ones, zeros in self.levels:
            one = ones.get(at)
            a, b = ones.ones(low), ones.ones(at)
            value |= one.astype(np.int64) << bit
            low, at = np.where(one, zeros + a, low - a), np.where(one, zeros + b, at - b)
        return value, at - low


class FMIndex:
    """Index of ``words``, numbers from 0; every ``sample``-th position of the text is kept."""

    def __init__(self, words: np.ndarray, sample: int = 8):
        words = np.append(words.astype(np.int64) + 1, 0)  # 0 ends the text and sorts first
        order = sort_suffixes(words)
        last = words[order - 1]
        size = int(words.max()) + 1
        self.first = np.concatenate(([0], np.cumsum(np.bincount(words, minlength=size))))
        self.wavelet = Wavelet(last, max(size - 1, 1).bit_length())
        kept = order % sample == 0
        self.kept, self.positions = Bits(kept), order[kept]
        self.size = size

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of sorted suffixes that begin with each phrase. ``phrases``: rows of numbers; -1 is an unknown word."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.first[-1], np.int64)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            if not len(live):
                break
            word = phrases[live, lengths[live] - back] + 1
            known = (word > 0) & (word < self.size)
            high[live[~known]] = low[live[~known]]
            live, word = live[known], word[known]
            low[live], high[live] = (self.first[word] + self.wavelet.rank(word, edge[live]) for edge in (low, high))
        return low, np.maximum(high, low)

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Text positions of sorted suffixes: walk back to the nearest kept one."""
        found, at, steps = np.empty(len(places), np.int64), places.copy(), np.zeros(len(places), np.int64)
        open_places = np.arange(len(places))
        while len(open_places):
            now = at[open_places]
            kept = self.kept.get(now)
            done = open_places[kept]
            found[done] = self.positions[self.kept.ones(at[done])] + steps[done]
            open_places = open_places[~kept]
            word, before = self.wavelet.get(at[open_places])
            at[open_places] = self.first[word] + before
            steps[open_places] += 1
        return found
