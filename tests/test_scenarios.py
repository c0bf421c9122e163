"""Golden scenarios: the demo loader's nine clicks and eight region changes in four arrival
orders. Per region, counts and click sums must come out as listed."""

from __future__ import annotations

import json

import pytest

from keyflow.plans import counts
from keyflow.streaming import jobs as stream_jobs
from tests.conftest import as_map, ts, write_tables

# The demo loader's click events (user, clicks) and region changes (user, region), in list order.
CLICKS = [("alice", 13), ("bob", 4), ("chao", 25), ("bob", 19), ("dave", 56), ("eve", 78), ("alice", 40),
          ("fang", 99), ("charan", 90)]
REGIONS = [("alice", "asia"), ("bob", "americas"), ("chao", "asia"), ("dave", "europe"), ("alice", "europe"),
           ("eve", "americas"), ("fang", "asia"), ("charan", "moose")]


def arrival(order: list[str]):
    """Tables whose seq and ts follow an arrival order written as 'c0'..'c8' / 'r0'..'r7'."""
    clicks, regions = [], []
    for pos, item in enumerate(order):
        kind, idx = item[0], int(item[1:])
        if kind == "c":
            user, n = CLICKS[idx]
            clicks.append((user, n, ts(pos), pos))
        else:
            user, region = REGIONS[idx]
            regions.append((user, region, ts(pos), pos))
    return clicks, regions


def run(seq_items: str) -> list[str]:
    out = []
    for part in seq_items.split(","):
        kind, rng = part[0], part[1:]
        lo, hi = (int(x) for x in rng.split("-"))
        out += [f"{kind}{i}" for i in range(lo, hi + 1)]
    return out


SCENARIOS = {
    "regions_first": (run("r0-7,c0-8"), {"americas": (3, 101), "asia": (2, 124), "europe": (3, 109),
                                         "moose": (1, 90)}),
    "clicks_first": (run("c0-8,r0-7"), {"UNKNOWN": (9, 424)}),
    "loader_twice": (run("c0-8,r0-7,c0-8,r0-7"), {"UNKNOWN": (9, 424), "americas": (3, 101), "asia": (2, 124),
                                                  "europe": (3, 109), "moose": (1, 90)}),
    "user_moves": (run("r0-3,c0-4,r4-7,c5-8"), {"americas": (3, 101), "asia": (3, 137), "europe": (2, 96),
                                                "moose": (1, 90)}),
}


@pytest.mark.parametrize("name", sorted(SCENARIOS))
def test_counts_and_totals(spark, tmp_path, name):
    order, expected = SCENARIOS[name]
    clicks, regions = arrival(order)
    root = write_tables(spark, str(tmp_path), clicks, regions)
    n = as_map(counts.clicks_per_region(spark, root), "region", "n_records")
    total = as_map(counts.click_totals_per_region(spark, root), "region", "total_clicks")
    assert n == {k: v[0] for k, v in expected.items()}
    assert {k: int(v) for k, v in total.items()} == {k: v[1] for k, v in expected.items()}


def test_per_event_updates_and_snapshot(spark, tmp_path):
    clicks, regions = arrival(run("r0-7,c0-8"))
    root = write_tables(spark, str(tmp_path), clicks, regions)
    updates = counts.region_count_updates(spark, root).orderBy("seq").collect()
    assert [(u.region, u.n_records) for u in updates] == [
        ("europe", 1), ("americas", 1), ("asia", 1), ("americas", 2), ("europe", 2), ("americas", 3),
        ("europe", 3), ("asia", 2), ("moose", 1)]
    snapshot = counts.region_counts_json(spark, root).collect()
    assert len(snapshot) == 1
    assert snapshot[0].counts == '{"americas":3,"asia":2,"europe":3,"moose":1}'
    assert json.loads(snapshot[0].counts) == {"americas": 3, "asia": 2, "europe": 3, "moose": 1}


def test_stream_equals_batch_for_a_moving_user(spark, tmp_path):
    clicks, regions = arrival(run("r0-3,c0-4,r4-7,c5-8"))
    root = write_tables(spark, str(tmp_path), clicks, regions)
    got = as_map(stream_jobs.clicks_per_region_stream(spark, root, batches=3), "region", "n_records")
    assert got == {"americas": 3, "asia": 3, "europe": 2, "moose": 1}


def test_counts_as_of_a_past_point(spark, tmp_path):
    clicks = [("a", 1, ts(0), 2), ("a", 1, ts(0), 2), ("a", 1, ts(0), 4), ("b", -1, ts(0), 5), ("z", 1, ts(0), 6), ("a", 1, ts(0), 10)]
    regions = [("a", "eu", ts(0), 1), ("a", "us", ts(0), 3), ("b", "", ts(0), 3), ("c", "eu", ts(0), 4), ("c", None, ts(0), 5), ("d", "us", ts(0), 9)]
    root = write_tables(spark, str(tmp_path), clicks, regions)

    def at(seq=None):
        return {r.region: (r.n_records, r.n_users) for r in counts.region_counts_as_of(spark, root, seq).collect()}

    assert at() == at(6) == {"eu": (1, 0), "us": (1, 1), "": (0, 1), "UNKNOWN": (1, 0)}
    assert at(4) == {"eu": (1, 1), "us": (1, 1), "": (0, 1)}
    assert at(10) == {"eu": (1, 0), "us": (2, 2), "": (0, 1), "UNKNOWN": (1, 0)}
    assert at(0) == {}
