"""Cutting hot keys into pieces must not change any result: the split plans are checked
against a brute-force computation in plain Python on generated rows with hot keys."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyflow.operators import SplitPolicy, asof_join, running_total, validity_intervals
from keyflow.operators.skew import hot_key_ranges, tag_pieces

TINY = SplitPolicy(rows_per_split=7)


def generated(seed: int, n: int = 400):
    """Events and changes over a shared seq clock; 'hot' and 'warm' hold most events."""
    rnd = random.Random(seed)
    keys = ["hot"] * 8 + ["warm"] * 4 + ["k1", "k2", "k3", "K1", " k1", "é"]
    seqs = rnd.sample(range(1, 10 * n), n)
    events, changes = [], []
    for s in seqs:
        k = rnd.choice(keys)
        if rnd.random() < 0.25:
            changes.append((k, s, rnd.choice(["a", "b", "", None, "UNKNOWN"])))
        else:
            events.append((k, s, rnd.randint(-2, 40)))
    events += [events[0], events[1]]  # copies of records
    return events, changes


def brute_asof(events, changes):
    out = {}
    for k, s, v in set(events):
        seen = [c for c in changes if c[0] == k and c[1] < s]
        out[s] = max(seen, key=lambda c: c[1])[2] if seen else None
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_split_asof_equals_brute_force(spark, seed):
    events, changes = generated(seed)
    ev = spark.createDataFrame(events, "k string, seq bigint, v bigint")
    ch = spark.createDataFrame(changes, "k string, seq bigint, region string")
    want = brute_asof(events, changes)
    for policy in [SplitPolicy(), TINY]:
        got = asof_join(ev, ch, on=["k"], by="seq", values=["region"], drop_copies=True, policy=policy).collect()
        assert len(got) == len(want)
        assert {r.seq: r.region for r in got} == want


def keys_above(events, limit):
    """Keys with more than ``limit`` events that have a key and a seq."""
    counts = Counter(k for k, seq, _ in events if seq is not None)
    return {k for k, n in counts.items() if n > limit}


def test_every_hot_key_is_split(spark):
    events, _ = generated(4)
    ev = spark.createDataFrame(events, "k string, seq bigint, v bigint")
    hot = hot_key_ranges(ev, ["k"], "seq", TINY).collect()
    assert {r.k for r in hot} == keys_above(events, TINY.rows_per_split)
    assert "hot" in {r.k for r in hot} and all(r._pieces > 1 for r in hot)


@pytest.mark.parametrize("seed", [5, 6])
def test_split_running_totals_equal_brute_force(spark, seed):
    events, _ = generated(seed)
    rows = sorted(set(events), key=lambda r: r[1])
    df = spark.createDataFrame(rows, "k string, seq bigint, v bigint").withColumn("d", F.col("v").cast("decimal(38,0)"))
    want_n, want_s, acc = {}, {}, {}
    for k, s, v in rows:
        n, t = acc.get(k, (0, 0))
        acc[k] = (n + 1, t + v)
        want_n[s], want_s[s] = acc[k]
    for policy in [SplitPolicy(), TINY]:
        counted = running_total(df, ["k"], "seq", "n", policy=policy).collect()
        summed = running_total(df, ["k"], "seq", "t", value="d", policy=policy).collect()
        assert {r.seq: r.n for r in counted} == want_n
        assert {r.seq: int(r.t) for r in summed} == want_s


def test_split_validity_intervals_equal_brute_force(spark):
    _, changes = generated(7, 600)
    df = spark.createDataFrame(changes, "k string, seq bigint, region string")
    got = {r.from_seq: r.to_seq for r in validity_intervals(df, ["k"], "seq", "region", policy=TINY).collect()}
    want = {}
    for k, s, _ in changes:
        later = [c[1] for c in changes if c[0] == k and c[1] > s]
        want[s] = min(later) if later else None
    assert got == want


def test_session_settings_choose_the_split(spark):
    events, _ = generated(8)
    ev = spark.createDataFrame(events, "k string, seq bigint, v bigint")
    assert hot_key_ranges(ev, ["k"], "seq").count() == 0
    spark.conf.set("keyflow.split.rowsPerSplit", "7")
    try:
        assert SplitPolicy.from_conf(spark) == SplitPolicy(rows_per_split=7)
        assert hot_key_ranges(ev, ["k"], "seq").count() == len(keys_above(events, 7))
    finally:
        spark.conf.unset("keyflow.split.rowsPerSplit")


def test_a_burst_of_one_key_is_spread_evenly(spark):
    # A quiet key with a burst of 2,000 rows, ties at its end, and another hot key with fewer pieces.
    events = [("hot", i * 10**9, 0) for i in range(20)] + [("hot", 5 * 10**9 + i, 1) for i in range(1, 2001)]
    events += [("warm", i * 7, 2) for i in range(450)] + [("cold", i, 3) for i in range(50)]
    changes = [(k, s - 1, f"r{s}") for k, s, _ in events[::37]] + [("hot", -5, None), ("hot", 10**12, "last")]
    policy = SplitPolicy(rows_per_split=100)
    ev = spark.createDataFrame(events, "k string, seq bigint, v bigint")
    ch = spark.createDataFrame(changes, "k string, seq bigint, region string")
    sizes = tag_pieces(ev, hot_key_ranges(ev, ["k"], "seq", policy), ["k"], "seq").groupBy("k", "_piece").count().collect()
    assert Counter(r.k for r in sizes) == {"hot": 21, "warm": 5, "cold": 1}
    assert all(r["count"] <= 110 for r in sizes)
    got = asof_join(ev, ch, on=["k"], by="seq", values=["region"], policy=policy).collect()
    seen = {(k, s): max((c for c in changes if c[0] == k and c[1] <= s), key=lambda c: c[1], default=(0, 0, None))[2] for k, s, _ in events}
    assert len(got) == len(events) and {(r.k, r.seq): r.region for r in got} == seen


def test_hot_rows_without_a_position_come_first_in_running_totals(spark):
    rows = [("hot", None, 5)] + [("hot", i, 1) for i in range(40)]
    df = spark.createDataFrame(rows, "k string, seq bigint, v bigint")
    got = {r.seq: r.t for r in running_total(df, ["k"], "seq", "t", value="v", policy=TINY).collect()}
    assert got == {None: 5, **{i: 6 + i for i in range(40)}}


def test_rows_without_a_key_get_no_total_in_the_same_pass(spark):
    rows = [(None if i % 3 == 0 else "hot" if i % 3 == 1 else f"u{i % 5}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, o long")
    for policy in (SplitPolicy(), SplitPolicy(rows_per_split=20)):
        got = running_total(df, ["k"], "o", "n", null_keys=False, policy=policy)
        seen = Counter()
        for k, _, n in sorted(got.collect(), key=lambda r: r.o):
            seen[k] += 1
            assert n == (None if k is None else seen[k])
        assert sum(seen.values()) == len(rows)
