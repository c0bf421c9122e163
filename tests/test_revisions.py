"""The daily report and its revisions against a plain recount of every run."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from keyflow.plans.revisions import current_report, daily_report_revisions, publish_runs
from keyflow.sources import TableSet
from keyflow.sources.tables import CLICK_TOPIC, REGION_TOPIC
from keyflow.streaming.jobs import ARRIVAL_SCHEMA
from tests.conftest import ts

DAY = dt.timedelta(days=1)
FIELDS = ["topic", "partition", "offset", "key", "value", "timestamp", "arrived"]


def report_of(records: list[tuple], run: dt.date) -> Counter:
    """Clicks per region and day among the records that arrived before the midnight that ``run`` begins with."""
    history, out = defaultdict(list), Counter()
    known = [r for r in records if r[6].date() < run and r[3] is not None]
    for topic, partition, offset, key, value, at, _ in known:
        if topic == REGION_TOPIC:
            history[key.decode(errors="replace")].append((at, partition, offset, value))
    for topic, _, _, key, value, at, _ in known:
        if topic == CLICK_TOPIC and value is not None and len(value) == 8 and value[0] < 128:
            seen = [h for h in history[key.decode(errors="replace")] if h[0] <= at]
            region = max(seen, key=lambda h: h[:3])[3] if seen else None
            if region != b"":
                out["UNKNOWN" if region is None else region.decode(errors="replace"), at.date()] += 1
    return out


def revisions_of(records: list[tuple]) -> list[tuple]:
    records = list({r[:3]: r for r in records}.values())
    run, last, old, out = min(r[6] for r in records).date() + DAY, max(r[6] for r in records).date() + DAY, Counter(), []
    while run <= last:
        new = report_of(records, run)
        out += [(run, *k, old[k], new[k]) for k in old.keys() | new.keys() if old[k] != new[k]]
        run, old = run + DAY, new
    return sorted(out)


def made_up_arrivals(seed: int, n: int) -> list[tuple]:
    """Made-up records of both topics over two weeks, some of them days late."""
    rnd, rows = random.Random(seed), []
    for i in range(n):
        arrived, key, region = i * 14 * 86400 / n, rnd.choice([b"guest", b"guest", b"a", b"\xff", None]), rnd.random() < 0.3
        value = rnd.choice([b"eu", b"us", b"", None]) if region else rnd.choice([None, b"123", *(
            k.to_bytes(8, "big", signed=True) for k in (0, 7, -1))])
        late = rnd.choice([0, 0, rnd.uniform(0, 4 * 86400)])
        rows.append((REGION_TOPIC if region else CLICK_TOPIC, len(key or b"") % 3, i * 3, key, value, ts(arrived - late), ts(arrived)))
    return [*rows, *rows[5:8]]


def test_runs_in_several_loads_log_the_same_and_repeats_log_nothing(spark, tmp_path):
    rows = made_up_arrivals(3, 400)
    arrivals, want = spark.createDataFrame(rows, ARRIVAL_SCHEMA), revisions_of(rows)
    target = str(tmp_path / "report")
    log = lambda: sorted((r.run_day, r.region, r.day, r.old_records, r.new_records)
                         for r in spark.read.parquet(f"{target}/revisions").collect())
    for until in (dt.date(2026, 3, 5), dt.date(2026, 3, 6), dt.date(2026, 3, 6), None, None):
        publish_runs(arrivals, target, until)
        assert log() == [r for r in want if until is None or r[0] <= until]
        last = until or want[-1][0]
        assert {(r.region, r.day): r.n_records for r in current_report(spark, target).collect()} == dict(report_of(
            list({r[:3]: r for r in rows}.values()), last))
    reasons = {r.violation for r in spark.read.parquet(f"{target}/quarantine").collect()}
    assert reasons == {"value must be 8 bytes", "region must be set", "clicks must not be negative"}


def test_no_arrivals_give_no_revisions(spark, tmp_path):
    spark.createDataFrame([], ARRIVAL_SCHEMA).write.parquet(f"{tmp_path}/topic_arrivals.parquet")
    assert daily_report_revisions(spark, str(tmp_path)).collect() == []
