"""Live counts with bounded state: late and rule-breaking records, any split, and what a batch hands on."""

from __future__ import annotations

import random
from keyflow.sources.tables import CLICK_TOPIC, REGION_TOPIC
from keyflow.streaming.bounded import BoundedJob
from keyflow.streaming.jobs import ARRIVAL_SCHEMA, StreamLayout
from tests.conftest import ts

HOUR = 3600


def made_up_arrivals(seed: int, n: int, steps: float, breaking: float = 0.0):
    """Made-up records of both topics, one every ``steps`` hours; some break the bound of their topic."""
    rnd, rows = random.Random(seed), []
    for i in range(n):
        arrived, key = i * steps * HOUR, rnd.choice([b"guest", b"guest", b"a", b"b", b"\xff", None])
        region = rnd.random() < 0.3
        lag = rnd.uniform(0, 9 if region else 36) * HOUR - 1 if rnd.random() < 0.5 else 0
        if rnd.random() < breaking:
            lag = rnd.choice([-5 * HOUR, 90 * HOUR])
        value = rnd.choice([b"eu", b"us", b"", None]) if region else rnd.choice(
            [None, b"123", *(k.to_bytes(8, "big", signed=True) for k in (0, 7, -1))])
        rows.append((REGION_TOPIC if region else CLICK_TOPIC, len(key or b"") % 3, i * 3, key, value, ts(arrived - max(lag, -5 * HOUR)), ts(arrived)))
    return [*rows, *rows[5:8]]


def test_state_does_not_grow_with_the_run(spark, tmp_path):
    layout = StreamLayout(str(tmp_path))
    job, sizes = BoundedJob(layout.root, []), []
    rows = sorted(made_up_arrivals(7, 600, 0.5), key=lambda r: r[6])
    for i in range(5):
        part = spark.createDataFrame(rows[i * 120:(i + 1) * 120], ARRIVAL_SCHEMA)
        part.coalesce(1).write.parquet(f"{layout.source('topic_arrivals')}/chunk={i}")
        job.start(layout.read(spark, "topic_arrivals", ARRIVAL_SCHEMA)).awaitTermination()
        sizes.append((job.young.last(spark).count(), job.changes.last(spark).count()))
    # 9 hours hold 18 records, 36 hours 72; each of the few users keeps one older region record.
    assert all(young <= 18 and changes <= 72 + 4 for young, changes in sizes)
