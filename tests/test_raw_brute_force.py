"""Raw-dump jobs checked against a brute-force decoding and lookup written in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from keyflow.plans import counts
from keyflow.streaming import jobs as stream_jobs
from tests.conftest import as_map

CLICK, REGION = "web.clickstream.v2", "crm.user-region.v1"


def text(b):
    return None if b is None else b.decode("utf-8", errors="replace")


def distinct_records(folder: str):
    rows = pq.read_table(f"{folder}/topic_records.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        ident = (r["topic"], r["partition"], r["offset"])
        if ident not in seen:
            seen.add(ident)
            out.append(r)
    return out


def brute_region_counts(folder: str) -> dict:
    recs = distinct_records(folder)
    history = defaultdict(list)
    for r in recs:
        if r["topic"] == REGION and r["key"] is not None:
            history[text(r["key"])].append(((r["timestamp"], r["partition"], r["offset"]), text(r["value"])))
    out = Counter()
    for r in recs:
        if r["topic"] != CLICK or r["key"] is None or r["value"] is None or len(r["value"]) != 8:
            continue
        clicks = int.from_bytes(r["value"], "big", signed=True)
        seen = [h for h in history[text(r["key"])] if h[0][0] <= r["timestamp"]]
        region = max(seen)[1] if seen else None
        region = "UNKNOWN" if region is None else region
        if region != "" and clicks >= 0:
            out[region] += 1
    return dict(out)


def test_fetch_order_join_in_one_batch_equals_record_time_job(spark, data_dir):
    # with every record fetched in one micro-batch, the fetch order is the record-time order
    folder = f"{data_dir}/sf0.001"
    got = as_map(stream_jobs.live_topic_join_fetch_order(spark, folder, batches=1), "region", "n_records")
    assert got == brute_region_counts(folder)


def test_last_update_per_commit_equals_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    updates = stream_jobs.region_updates_per_commit(spark, folder, batches=3).collect()
    last = {}
    for r in sorted(updates, key=lambda r: r.batch_id):
        last[r.region] = r.n_records
    assert last == as_map(counts.clicks_per_region(spark, folder), "region", "n_records")
