"""Edge cases of the lookup, default and validation rules, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import AnalysisException

from keyflow.plans import counts, enrich
from keyflow.streaming import jobs as stream_jobs
from tests.conftest import as_map, ts, write_tables


def test_delete_then_new_region(spark, tmp_path):
    # region, delete, click, new region, click
    regions = [("u", "asia", ts(0), 1), ("u", None, ts(1), 2), ("u", "europe", ts(3), 4)]
    clicks = [("u", 5, ts(2), 3), ("u", 7, ts(4), 5)]
    root = write_tables(spark, str(tmp_path), clicks, regions)
    got = {r.seq: r.region for r in enrich.clicks_asof_region(spark, root).collect()}
    assert got == {3: None, 5: "europe"}
    assert as_map(counts.clicks_per_region(spark, root), "region", "n_records") == {"UNKNOWN": 1, "europe": 1}


def test_null_keys_and_values_dropped_copies_once_resends_twice(spark, tmp_path):
    clicks = [(None, 3, ts(0), 1), ("u", None, ts(1), 2), ("u", 4, ts(2), 3), ("u", 4, ts(2), 3),
              ("u", 4, ts(2), 4), ("u", 0, ts(3), 5)]
    regions = [(None, "asia", ts(0), 0)]
    root = write_tables(spark, str(tmp_path), clicks, regions)
    assert as_map(counts.clicks_per_region(spark, root), "region", "n_records") == {"UNKNOWN": 3}
    assert {int(v) for v in as_map(counts.click_totals_per_region(spark, root), "region", "total_clicks").values()} == {8}


def test_invalid_clicks_are_quarantined_with_the_first_rule(spark, tmp_path):
    regions = [("a", "", ts(0), 1), ("b", " ", ts(0), 2), ("c", "Asia", ts(0), 3), ("d", "asia", ts(0), 4),
               ("e", "", ts(0), 5), ("f", "UNKNOWN", ts(0), 6)]
    clicks = [("a", -1, ts(1), 11), ("b", 0, ts(1), 12), ("c", -2, ts(1), 13), ("d", 1, ts(1), 14),
              ("f", 2, ts(1), 15), ("g", 3, ts(1), 16)]
    root = write_tables(spark, str(tmp_path), clicks, regions)
    out = str(tmp_path / "job")
    got = as_map(counts.clicks_per_region(spark, root, out_dir=out), "region", "n_records")
    assert got == {" ": 1, "asia": 1, "UNKNOWN": 2}
    quarantine = {r.seq: r.violation for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert quarantine == {11: "region must be set", 13: "clicks must not be negative"}


@pytest.mark.parametrize("rows,message", [
    ([("a", "", 1)], "region must be set"),
    ([("a", "asia", -1)], "clicks must not be negative"),
])
def test_strict_job_fails_with_the_rule(spark, tmp_path, rows, message):
    regions = [(u, r, ts(0), 1) for u, r, _ in rows]
    clicks = [(u, n, ts(1), 2) for u, _, n in rows]
    root = write_tables(spark, str(tmp_path), clicks, regions)
    with pytest.raises((PySparkException, AnalysisException, Exception)) as err:
        counts.strict_clicks_per_region(spark, root).collect()
    assert message in str(err.value)


def test_strict_job_passes_when_empty_region_is_never_joined(spark, tmp_path):
    regions = [("x", "", ts(0), 1), ("a", "asia", ts(0), 2)]
    clicks = [("a", 0, ts(1), 3)]
    root = write_tables(spark, str(tmp_path), clicks, regions)
    assert as_map(counts.strict_clicks_per_region(spark, root), "region", "n_records") == {"asia": 1}


def test_no_clicks_gives_empty_snapshot(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), [], [("a", "asia", ts(0), 1)])
    assert counts.region_counts_json(spark, root).collect()[0].counts == "{}"
    assert counts.region_totals_json(spark, root).collect()[0].totals == "{}"


def test_event_time_lookup_sees_a_change_with_the_same_ts(spark, tmp_path):
    # the change arrives later (larger seq) but carries the click's own ts: event time sees it
    regions = [("u", "asia", ts(5), 10)]
    clicks = [("u", 1, ts(5), 9)]
    root = write_tables(spark, str(tmp_path), clicks, regions)
    assert as_map(counts.clicks_per_region_event_time(spark, root), "region", "n_records") == {"asia": 1}
    assert as_map(counts.clicks_per_region(spark, root), "region", "n_records") == {"UNKNOWN": 1}


def test_huge_click_values_stay_exact(spark, tmp_path):
    big = 9007199254740993
    regions = [("u", "asia", ts(0), 1)]
    clicks = [("u", big, ts(1), 2), ("v", 2 ** 62 + 17, ts(1), 3), ("v", 2 ** 62 + 17, ts(2), 4)]
    root = write_tables(spark, str(tmp_path), clicks, regions)
    streamed = {r.seq: r.clicks for r in stream_jobs.clicks_asof_region_stream(spark, root, batches=2).collect()}
    assert streamed[2] == big
    totals = as_map(counts.click_totals_per_region(spark, root), "region", "total_clicks")
    assert int(totals["UNKNOWN"]) == 2 * (2 ** 62 + 17)
    assert counts.region_totals_json(spark, root).collect()[0].totals == \
        f'{{"UNKNOWN":{2 * (2 ** 62 + 17)},"asia":{big}}}'


def test_latest_table_lookup_differs_from_point_in_time(spark, tmp_path):
    regions = [("u", "asia", ts(0), 1), ("u", "europe", ts(2), 3), ("w", "asia", ts(0), 4), ("w", None, ts(5), 6)]
    clicks = [("u", 1, ts(1), 2), ("w", 1, ts(4), 5)]
    root = write_tables(spark, str(tmp_path), clicks, regions)
    latest = {r.seq: r.region for r in enrich.clicks_latest_region(spark, root).collect()}
    assert latest == {2: "europe", 5: "UNKNOWN"}
    pairs = {(r.region_at_click, r.region_now): r.n_records for r in enrich.region_reattribution(spark, root).collect()}
    assert pairs == {("asia", "europe"): 1, ("asia", "UNKNOWN"): 1}


def test_days_are_utc_days_in_any_session_time_zone(spark, tmp_path):
    import datetime as dt

    regions = [("u", "eu", ts(0), 1)]
    # 23:30 UTC on 1 March is still 1 March in UTC, but 2 March in Tokyo
    late = dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    clicks = [("u", 1, late, 2), ("u", 1, late + dt.timedelta(hours=1), 3)]
    root = write_tables(spark, str(tmp_path), clicks, regions)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        days = {(r.day, r.n_records) for r in counts.region_counts_per_day(spark, root).collect()}
        daily = {(r.day, r.n_records) for r in counts.region_daily_clicks(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == {(dt.date(2026, 3, 1), 1), (dt.date(2026, 3, 2), 2)}
    assert daily == {(dt.date(2026, 3, 1), 1), (dt.date(2026, 3, 2), 1)}
