"""Runs of words against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from rentflow.llm.periodic_runs import find_runs, periodic_runs


def brute_force(words: list, exponent: int, shortest: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smallest = not any(period % p == 0 and all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if end > start and smallest and length >= max(shortest, exponent * period):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up(pick: random.Random) -> list[bytes]:
    letters = [b"a", b"b", b"c", b"d"][: pick.randint(1, 4)]
    words = [pick.choice(letters) for _ in range(pick.randint(0, 40))]
    again = [pick.choice(letters) for _ in range(pick.randint(1, 6))] * 9
    place = pick.randint(0, len(words))
    return words[:place] + again[: pick.randint(0, 40)] + words[place:]


@pytest.mark.parametrize(("exponent", "shortest"), [(2, 2), (2, 6), (3, 6), (4, 6), (5, 7)])
def test_runs_equal_brute_force(exponent, shortest):
    for seed in range(150):
        texts = [made_up(random.Random(seed * 10 + k)) for k in range(seed % 5)]
        found = [[tuple(run) for run in runs.tolist()] for runs in find_runs(texts, exponent, shortest)]
        assert found == [brute_force(words, exponent, shortest) for words in texts]


def test_table_of_odd_texts(spark):
    long = "x y z " * 30_000
    rows = [(1, None, 1), (2, "", 1), (3, " \t\n", 1), (4, "a b " * 6, 1), (4, "a b " * 6, 1), (None, "so so so so so so on", 1), (5, long, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    assert found[1] == found[2] == found[3] == ([], "")
    assert found[4] == ([(0, 6, 1)], "a b")
    assert found[None] == ([(0, 6, 1)], "so on")
    assert found[5] == ([(0, 90_000, 3)], "x y z")
    assert periodic_runs(docs).count() == len(rows)
    assert periodic_runs(docs.limit(0)).count() == 0
