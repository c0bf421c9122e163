"""Properties over generated inputs: the split lookup equals brute force, and per-region counts
add up to the usable click records."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.functions.validation import default_region
from keyflow.operators import SplitPolicy, asof_join

KEYS = st.sampled_from(["hot", "hot", "hot", "a", "A", "a ", "ü"])
REGIONS = st.sampled_from(["eu", "us", "", " ", None])


@st.composite
def logs(draw):
    n = draw(st.integers(min_value=1, max_value=60))
    seqs = draw(st.lists(st.integers(min_value=1, max_value=10_000), min_size=n, max_size=n, unique=True))
    events, changes = [], []
    for s in seqs:
        if draw(st.booleans()) and draw(st.booleans()):
            changes.append((draw(KEYS), s, draw(REGIONS)))
        else:
            events.append((draw(KEYS), s, draw(st.integers(min_value=-1, max_value=5))))
    if events and draw(st.booleans()):
        events.append(events[0])  # a copy of a record
    return events, changes


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(logs())
def test_lookup_and_counts(spark, log):
    events, changes = log
    ev = spark.createDataFrame(events, "k string, seq bigint, v bigint")
    ch = spark.createDataFrame(changes, "k string, seq bigint, region string")
    joined = asof_join(ev, ch, on=["k"], by="seq", values=["region"], drop_copies=True,
                       policy=SplitPolicy(rows_per_split=3))
    got = {r.seq: r.region for r in joined.collect()}
    want = {}
    for k, s, _ in set(events):
        seen = [c for c in changes if c[0] == k and c[1] < s]
        want[s] = max(seen, key=lambda c: c[1])[2] if seen else None
    assert got == want
    per_region = joined.groupBy(default_region("region").alias("r")).agg(F.count(F.lit(1)).alias("n")).collect()
    assert sum(r.n for r in per_region) == len(set(events))
