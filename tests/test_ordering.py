"""Order helpers against brute force: dense positions and prefix counts per key."""

from __future__ import annotations

import random

import pytest

from rentflow.operators.ordering import ONE_RANGE, events_before, ordinal


@pytest.mark.parametrize("one_range", [0, ONE_RANGE])
def test_ordinal_is_dense_and_follows_order(spark, one_range):
    rng = random.Random(7)
    # Made-up rows for the test: many ties in the first column, a unique second.
    rows = [(rng.randint(0, 20), i) for i in rng.sample(range(100000), 5000)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(13)
    out = ordinal(df, ["a", "b"], "pos", 100, one_range).collect()
    got = sorted((r.pos, r.a, r.b) for r in out)
    want = [(100 + i + 1, a, b) for i, (a, b) in enumerate(sorted(rows))]
    assert got == want


def test_events_before_matches_brute_force(spark):
    rng = random.Random(11)
    # Made-up keys: key 0 is hot, None is a valid key of its own.
    keys = [0] * 300 + [None] * 20 + [rng.randint(1, 30) for _ in range(200)]
    rows = [(i, k, s) for i, (k, s) in enumerate(zip(keys, rng.sample(range(10000), len(keys))))]
    events = [(rng.choice(keys), rng.randint(0, 10000), rng.choice([-1, 1, 2])) for _ in range(400)]
    r = spark.createDataFrame(rows, "id long, k long, seq long")
    e = spark.createDataFrame(events, "k long, seq long, w long")
    got = {x.id: x.n for x in events_before(r, e, "k", "id", "n", chunk=64).collect()}
    want = {
        i: sum(w for ek, es, w in events if ek == k and es < s) for i, k, s in rows
    }
    assert got == want
