"""Stretches of a text that repeat themselves, as runs of words.

A run is a stretch of consecutive words with a smallest period that no
neighbouring word extends. Every run contains a Lyndon root: a stretch of one
period that is smaller than all its own endings, under one of the two orders of
the words. The grouping phase of a linear-time suffix sorter finds them: it
sorts all places of a text by the longest Lyndon word that begins there. Places
one period apart in the same group are copies of a root, and comparing the words
around them extends the root to the run. The words' order is arbitrary, so each
batch of texts numbers its words as they come.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.llm.common import small_batches
from rentflow.llm.words import mix

#: A run holds its period this many times, and this many words, at least.
EXPONENT = 4
SHORTEST = 6


def lyndon_groups(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length and group of the longest Lyndon word that begins at each place.

    ``codes`` numbers the words from 1; 0 separates texts and stands at both
    ends. Places are in one group if their Lyndon words are the same.

    The text starts as blocks of one word, grouped by word. Groups are taken
    from the greatest down. By then every greater block has been taken up by
    the block before it, so a block of the group has a smaller block before it,
    or one of its own group. The smaller one takes up all copies that follow it,
    and moves to a new group just above its old one: the more copies, the higher.
    """
    size = len(codes)
    group, length, before = codes.tolist(), [1] * size, list(range(-1, size - 1))
    order = np.argsort(codes, kind="stable")
    ends = np.cumsum(np.bincount(codes)).tolist()
    order = order.tolist()
    members = [order[begin:end] for begin, end in zip([0, *ends[:-1]], ends, strict=True)]
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    below.append(len(members) - 1)  # a last group without members, above all others
    above.append(-1)
    members.append([])
    now = below[-1]
    while now > 0:
        moved: dict[int, dict[int, list[int]]] = {}
        last = base = -1
        copies = 0
        for place in [p for p in members[now] if group[p] == now] + [-1]:
            if place >= 0 and before[place] == last and last >= 0:
                copies += 1
                last = place
                continue
            if last >= 0:
                end = last + length[last]
                before[end] = base
                length[base] += copies * length[last]
                if group[base]:
                    moved.setdefault(group[base], {}).setdefault(copies, []).append(base)
            if place >= 0:
                base, last, copies = before[place], place, 1
        for old, by_copies in moved.items():
            for count in sorted(by_copies):
                new, upper = len(members), above[old]
                members.append(by_copies[count])
                below.append(old)
                above.append(upper)
                below[upper] = above[old] = new
                for place in by_copies[count]:
                    group[place] = new
                old = new
        members[now] = []
        now = below[now]
    return np.array(length), np.array(group)


def common_words(codes: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words are equal from places ``a`` < ``b`` on, forwards (step 1) or backwards (-1)."""
    found, width = 0, 16
    while True:
        first, second = (codes[max(p + found * step - (width - 1) * (step < 0), 0) : p + found * step + 1 + (width - 1) * (step > 0)][::step]
                         for p in (a, b))
        both = min(len(first), len(second))
        differ = np.flatnonzero(first[:both] != second[:both])
        if len(differ):
            return found + int(differ[0])
        found, width = found + both, width * 2


def runs_between(codes: np.ndarray, exponent: int, shortest: int) -> np.ndarray:
    """start, length, period of every run, sorted by start and period; ``codes`` as in ``lyndon_groups``."""
    found = {(0, 0, 0)}
    for ranks in (codes, np.where(codes > 0, codes.max(initial=0) + 1 - codes, 0)):
        length, group = lyndon_groups(ranks)
        follower = np.minimum(np.arange(len(codes)) + length, len(codes) - 1)
        copied = (group == group[follower]) & (codes > 0)
        # a run holds at least one whole copy of its root less than periods
        enough = codes > 0
        for _ in range(exponent - 2):
            enough = copied & enough[follower]
        enough[follower[copied]] = False  # the first copy stands for all
        for place in np.flatnonzero(enough).tolist():
            period = int(length[place])
            behind = common_words(codes, place - 1, place + period - 1, -1)
            whole = behind + period + common_words(codes, place, place + period, 1)
            if whole >= max(shortest, exponent * period):
                found.add((place - behind, whole, period))
    return np.array(sorted(found, key=lambda run: (run[0], run[2]))[1:], np.int64).reshape(-1, 3)


def repeated_words(codes: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Whether each word lies in a phrase of ``size`` words that its text holds more than once."""
    total = len(codes) - size + 1
    if total <= 0:
        return np.zeros(len(codes), bool)
    phrase = text[:total].astype(np.uint64)
    for k in range(size):
        phrase = mix(phrase + codes[k : k + total].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(phrase)
    same = phrase[order[1:]] == phrase[order[:-1]]
    again = np.zeros(total, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    again &= text[:total] == text[size - 1 :]
    inside = np.zeros(len(codes), bool)
    for k in range(size):
        inside[k : k + total] |= again
    return inside


def find_runs(texts: list[list[bytes]], exponent: int = EXPONENT, shortest: int = SHORTEST) -> Iterator[np.ndarray]:
    """start, length, period of the runs of each text, given as words.

    A run's phrases of half the shortest run come again one period on. So words
    outside repeated phrases lie in no run; only the stretches between them are grouped.
    """
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in texts], np.int64)
    codes = np.fromiter((numbers.setdefault(word, len(numbers) + 1) for words in texts for word in words), np.int64, int(sizes.sum()))
    text = np.repeat(np.arange(len(texts)), sizes)
    inside = repeated_words(codes, text, (shortest + 1) // 2)
    kept = np.flatnonzero(inside)
    # a separator before each stretch of one text
    opens = np.ones(len(kept), bool)
    opens[1:] = (np.diff(kept) > 1) | (np.diff(text[kept]) > 0)
    place = np.arange(len(kept)) + np.cumsum(opens)
    joined = np.zeros(len(kept) + int(opens.sum()) + 1, np.int64)
    joined[place] = np.unique(codes[kept], return_inverse=True)[1] + 1
    origin = np.zeros(len(joined), np.int64)
    origin[place] = kept
    runs = runs_between(joined, exponent, shortest)
    runs[:, 0] = origin[runs[:, 0]]
    first = np.cumsum(sizes) - sizes
    bounds = np.searchsorted(runs[:, 0], [*first, len(codes)])
    for begin, end, start in zip(bounds[:-1], bounds[1:], first, strict=True):
        yield runs[begin:end] - [start, 0, 0]


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run contains behind its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(docs: DataFrame, exponent: int = EXPONENT, shortest: int = SHORTEST) -> DataFrame:
    """doc_id, runs, collapsed of every text.

    ``runs``: array of struct<start, length, period>, in words from 0, sorted by
    start and period. ``collapsed``: the text with one period left of each run,
    its words joined by one space. Words are separated by ASCII white space.
    Null and empty texts have no runs and an empty ``collapsed``. Repeated rows
    and null ids are treated like any other row, an empty table gives an empty
    one, and other columns of ``docs`` are ignored.
    """
    small_batches(docs.sparkSession)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [(text or b"").split() for text in frame["text"]]
            found = list(find_runs(texts, exponent, shortest))
            yield pd.DataFrame({
                "doc_id": frame["doc_id"],
                "runs": [[dict(zip(("start", "length", "period"), run, strict=True)) for run in runs.tolist()] for runs in found],
                "collapsed": [b" ".join(without_repeats(words, runs)) for words, runs in zip(texts, found, strict=True)]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).mapInPandas(
        search, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return rows.withColumn("collapsed", F.col("collapsed").cast("string"))
