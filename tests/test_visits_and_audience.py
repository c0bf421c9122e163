"""Visits split at long pauses, and users gained and lost against exact sets."""

from __future__ import annotations

import datetime as dt
import glob
from collections import defaultdict

import pandas as pd
import pytest

from keyflow.plans.audience import daily_users, region_users_gained_lost, weekly_change
from keyflow.plans.enrich import flagged_clicks
from keyflow.plans.sessions import user_click_sessions
from tests.conftest import ts, write_tables


def test_pause_must_be_longer_than_the_limit_and_late_clicks_join_visits(spark, tmp_path):
    minute = 60
    clicks = [("a", 1, ts(0), 1), ("a", 2, ts(30 * minute), 3), ("a", 4, ts(60 * minute + 1e-6), 4),
              ("b", 1, ts(0), 5), ("b", 1, ts(50 * minute), 6), ("b", 5, ts(25 * minute), 7), ("b", 5, ts(25 * minute), 7),
              ("c", -1, ts(0), 8), ("c", 1 << 62, ts(5), 9), ("c", 1 << 62, ts(5), 10), ("", 0, ts(0), 11)]
    regions = [("a", "eu", ts(0), 0), ("a", "us", ts(1), 2), ("c", "eu", ts(0), 0)]
    out = str(tmp_path / "out")
    got = user_click_sessions(spark, write_tables(spark, str(tmp_path), clicks, regions), out)
    start = {(r.user_key, r.session_start): (r.session_end, r.region, r.n_records, int(r.total_clicks)) for r in got.collect()}
    naive = {k: v.replace(tzinfo=None) for k, v in {s: ts(s) for s in (0, 5, 30 * minute, 50 * minute, 60 * minute + 1e-6)}.items()}
    assert start == {("a", naive[0]): (naive[30 * minute], "eu", 2, 3),
                     ("a", naive[60 * minute + 1e-6]): (naive[60 * minute + 1e-6], "us", 1, 4),
                     ("b", naive[0]): (naive[50 * minute], "UNKNOWN", 3, 7),
                     ("c", naive[5]): (naive[5], "eu", 2, 1 << 63), ("", naive[0]): (naive[0], "UNKNOWN", 1, 0)}
    aside = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r.seq, r.user_key, r.clicks, r.violation) for r in aside] == [(8, "c", -1, "clicks must not be negative")]


def test_invalid_clicks_are_stored_together_after_the_valid_ones(spark, tmp_path):
    clicks = [(f"u{i % 7}", -1 if i % 3 == 0 else i, ts(7200 * i), i) for i in range(1, 60)]
    out = str(tmp_path / "out")
    got = user_click_sessions(spark, write_tables(spark, str(tmp_path), [*clicks, ("u0", None, ts(0), 99), (None, 1, ts(0), 98)]), out)
    assert sum(r.n_records for r in got.collect()) == sum(i % 3 != 0 for i in range(1, 60))
    assert {r.seq for r in spark.read.parquet(f"{out}/quarantine").collect()} == set(range(3, 60, 3))
    # Readers of either kind then skip the pages of the other.
    for file in glob.glob(f"{out}/stretches/*.parquet"):
        invalid = pd.read_parquet(file).violation.notna().tolist()
        assert invalid == sorted(invalid)


def exact_weeks(rows) -> dict:
    users = defaultdict(set)
    for region, day, user in rows:
        users[region, day - dt.timedelta(days=day.weekday())].add(user)
    last, week = max(w for _, w in users), dt.timedelta(days=7)
    keys = set(users) | {(r, w + week) for r, w in users if w + week <= last}
    return {(r, w): (users.get((r, w), set()), users.get((r, w - week), set())) for r, w in keys}


def check(got, want: dict):
    got = {(r.region, r.week): r for r in got}
    assert got.keys() == want.keys()
    for key, (now, before) in want.items():
        assert abs(got[key].approx_users - len(now)) <= 0.05 * len(now)
        assert abs(got[key].approx_gained - len(now - before)) <= 0.05 * len(now | before)
        assert abs(got[key].approx_lost - len(before - now)) <= 0.05 * len(now | before)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_users_gained_and_lost_match_exact_sets(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    valid = flagged_clicks(spark, folder).where("violation is null").selectExpr("region", "to_date(ts) as day", "user_key")
    check(region_users_gained_lost(spark, folder).collect(), exact_weeks(map(tuple, valid.collect())))


def test_sketches_beyond_their_exact_size(spark):
    # Made-up weeks of 60,000 users each, a third of whom change from one to the next.
    users = spark.range(80_000).selectExpr("'eu' as region", "id", "cast(id as string) as user_key", "cast(null as string) as violation")
    flagged = (users.where("id < 60000").selectExpr("*", "timestamp'2026-03-04 12:00:00' as ts")
               .union(users.where("id >= 20000").selectExpr("*", "timestamp'2026-03-09 00:00:00' as ts")))
    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 9)
    check(weekly_change(daily_users(flagged)).collect(),
          {("eu", first): (set(range(60_000)), set()), ("eu", second): (set(range(20_000, 80_000)), set(range(60_000)))})
