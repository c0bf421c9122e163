"""Continuous jobs: any micro-batch split, restarts and replays give the batch result."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from keyflow.plans import changelog, clicks as click_jobs, counts, enrich
from keyflow.sources import CLICK_SCHEMA, RECORD_SCHEMA, REGION_SCHEMA, replay
from keyflow.sources.tables import CLICK_TOPIC, REGION_TOPIC
from keyflow.streaming import jobs as stream_jobs
from keyflow.streaming.lookup import TOPIC_LOG, RegionJob, topic_arrivals
from keyflow.streaming.sinks import BatchTable
from tests.conftest import as_map, ts, write_tables


def random_tables(seed: int, n: int = 300):
    rnd = random.Random(seed)
    users = ["guest"] * 6 + ["a", "b", "c", "A", "a ", "ü"]
    clicks, regions = [], []
    for seq in range(1, n + 1):
        u = rnd.choice(users + [None])
        if rnd.random() < 0.3:
            regions.append((u, rnd.choice(["eu", "us", "", " ", None, "UNKNOWN"]), ts(seq - rnd.randint(0, 50)), seq))
        else:
            clicks.append((u, rnd.choice([0, 1, 5, -1, None, 2 ** 62 + 17]), ts(seq - rnd.randint(0, 50)), seq))
    clicks.append(clicks[3])
    regions.append(regions[2])
    return clicks, regions


def test_streams_equal_batch_for_several_splits(spark, tmp_path):
    clicks, regions = random_tables(11)
    root = write_tables(spark, str(tmp_path), clicks, regions)
    want = as_map(counts.clicks_per_region(spark, root), "region", "n_records")
    want_rows = sorted(map(tuple, enrich.clicks_asof_region(spark, root).collect()))
    for batches in (1, 4):
        assert as_map(stream_jobs.clicks_per_region_stream(spark, root, batches=batches), "region", "n_records") == want
    assert sorted(map(tuple, stream_jobs.clicks_asof_region_stream(spark, root, batches=5).collect())) == want_rows
    totals = as_map(counts.click_totals_per_region(spark, root), "region", "total_clicks")
    assert as_map(stream_jobs.click_totals_per_region_stream(spark, root, batches=3), "region", "total_clicks") == totals


def test_restart_and_sink_and_view(spark, tmp_path):
    clicks, regions = random_tables(12)
    root = write_tables(spark, str(tmp_path), clicks, regions)
    want = as_map(counts.clicks_per_region(spark, root), "region", "n_records")
    assert as_map(stream_jobs.region_view_restart(spark, root, split_seq=150), "region", "n_records") == want
    assert as_map(stream_jobs.region_updates_sink(spark, root, batches=3), "region", "n_records") == want
    assert as_map(stream_jobs.region_view_scan(spark, root, batches=2), "region", "n_records") == want


def test_changelog_and_per_user_streams(spark, tmp_path):
    clicks, regions = random_tables(13)
    root = write_tables(spark, str(tmp_path), clicks, regions)
    assert sorted(map(tuple, stream_jobs.latest_user_regions_stream(spark, root, batches=3).collect())) == \
        sorted(map(tuple, changelog.latest_user_regions(spark, root).collect()))
    assert as_map(stream_jobs.users_per_region_stream(spark, root, batches=4), "region", "n_users") == \
        as_map(changelog.users_per_region(spark, root), "region", "n_users")
    assert as_map(stream_jobs.clicks_per_user_stream(spark, root, batches=4), "user_key", "n_records") == \
        as_map(click_jobs.clicks_per_user(spark, root), "user_key", "n_records")


def test_replayed_batch_is_not_duplicated(spark, tmp_path):
    table = BatchTable(str(tmp_path / "updates"), "region string, n_records bigint")
    batch = spark.createDataFrame([("eu", 1), ("us", 2)], table.schema)
    table.write(batch, 0)
    table.write(batch.withColumn("n_records", F.col("n_records") + 100), 0)  # a replay of batch 0
    table.write(spark.createDataFrame([("eu", 3)], table.schema), 1)
    rows = sorted(map(tuple, table.batches(spark).select("batch_id", "region", "n_records").collect()))
    assert rows == [(0, "eu", 1), (0, "us", 2), (1, "eu", 3)]


def test_a_lost_batch_is_an_error(spark, tmp_path):
    """A missing batch must not read as an empty one; only before the first batch there is nothing."""
    table = BatchTable(str(tmp_path / "state"), "key string, n bigint")
    assert table.batch(spark, -1).collect() == table.last(spark).collect() == []
    table.write(spark.createDataFrame([("a", 1)], table.schema), 5)
    assert [r.n for r in table.last(spark).collect()] == [1]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table.batch(spark, 4)


def test_view_survives_a_crash_before_the_query_commits(spark, tmp_path):
    import os

    clicks, regions = random_tables(14)
    root = write_tables(spark, str(tmp_path / "tables"), clicks, regions)
    want = as_map(counts.clicks_per_region(spark, root), "region", "n_records")
    layout = stream_jobs.StreamLayout(str(tmp_path / "job"))
    job = stream_jobs.replay_click_job(spark, root, layout, [layout.view()], batches=3)
    # As after a crash: the last batch has written its clicks and refreshed the view, but not ended.
    last = 2
    unfinished = f"{job.seen.path}/batch_id={last}"
    for path in (f"{layout.root}/checkpoint/commits/{last}", f"{layout.root}/checkpoint/commits/.{last}.crc",
                 f"{unfinished}/_SUCCESS", f"{unfinished}/._SUCCESS.crc"):
        if os.path.exists(path):
            os.rename(path, tmp_path / f"lost-{os.path.basename(path)}")
    stream_jobs.start_job(stream_jobs.typed_stream(spark, layout), layout, job).awaitTermination()
    assert os.path.exists(f"{layout.root}/checkpoint/commits/{last}") and os.path.exists(f"{unfinished}/_SUCCESS")
    assert as_map(job.views[0].read(spark), "region", "n_records") == want


def test_view_added_later_covers_the_past(spark, tmp_path):
    clicks, regions = random_tables(19, 150)
    root = write_tables(spark, str(tmp_path), clicks, regions)
    want = counts.clicks_per_region(spark, root).join(counts.click_totals_per_region(spark, root), "region")
    assert sorted(map(tuple, stream_jobs.region_totals_view_added(spark, root, 60).collect())) == sorted(map(tuple, want.collect()))


def test_copy_of_a_batch_maximum_in_the_next_batch_counts_once(spark, tmp_path):
    layout = stream_jobs.StreamLayout(str(tmp_path / "job"))
    first = [("a", 1, ts(0), 10), ("a", 1, ts(1), 20)]
    second = [("a", 1, ts(1), 20), ("a", 2, ts(2), 30), ("b", 0, ts(2), 31)]
    for i, rows in enumerate([first, second]):
        write_tables(spark, str(tmp_path / f"t{i}"), rows)
        spark.read.parquet(str(tmp_path / f"t{i}" / "user_clicks.parquet")).write.parquet(
            f"{layout.source('user_clicks')}/chunk={i}")
        stream_jobs.start_user_counts(spark, layout).awaitTermination()
    assert as_map(stream_jobs.read_user_counts(spark, layout), "user_key", "n_records") == {"a": 3, "b": 1}


def test_scanning_a_view_changes_nothing(spark, tmp_path):
    clicks, regions = random_tables(15, 120)
    root = write_tables(spark, str(tmp_path / "tables"), clicks, regions)
    layout = stream_jobs.StreamLayout(str(tmp_path / "job"))
    view = stream_jobs.replay_click_job(spark, root, layout, [layout.view()], batches=2).views[0]
    before = sorted(map(str, (tmp_path / "job").rglob("*")))
    first, second = (sorted(map(tuple, view.read(spark).collect())) for _ in range(2))
    assert first == second
    assert sorted(map(str, (tmp_path / "job").rglob("*"))) == before
    assert dict(first) == as_map(counts.clicks_per_region(spark, root), "region", "n_records")


def test_user_counts_keep_first_and_trailing_clicks(spark, tmp_path):
    """``seq`` 0 counts, a user may trail others by many batches, and a copy in a later batch adds nothing."""
    layout = stream_jobs.StreamLayout(str(tmp_path))
    batches = [[("ahead", 0), ("ahead", 900)], [("late", 1), ("late", 1), ("ahead", 900)], [("late", 1), ("late", 2), ("new", 0)]]
    for batch in batches:
        rows = [(user, 1, ts(0), seq) for user, seq in batch]
        spark.createDataFrame(rows, CLICK_SCHEMA).coalesce(1).write.mode("append").parquet(layout.source("user_clicks"))
        stream_jobs.start_user_counts(spark, layout).awaitTermination()
    assert as_map(stream_jobs.read_user_counts(spark, layout), "user_key", "n_records") == {"ahead": 2, "late": 2, "new": 1}


def test_late_users_and_copies_in_a_later_batch(spark, tmp_path):
    """What a batch must know of earlier ones to drop copies is a row per stream, not one per user."""
    layout = stream_jobs.StreamLayout(str(tmp_path / "job"))
    job = RegionJob(layout.root, [layout.view()])
    batches = [([("a", 1, ts(0), 10), ("b", 1, ts(1), 20)], [("a", "eu", ts(0), 5), ("b", "us", ts(0), 6)]),
               ([("a", 1, ts(0), 10), ("late", 1, ts(0), 15), ("b", 1, ts(2), 30)], [("a", "eu", ts(0), 5), ("b", None, ts(2), 25)])]
    for i, (clicks, regions) in enumerate(batches):
        spark.createDataFrame(clicks, CLICK_SCHEMA).write.parquet(f"{layout.source('user_clicks')}/chunk={i}")
        spark.createDataFrame(regions, REGION_SCHEMA).write.parquet(f"{layout.source('user_regions')}/chunk={i}")
        stream_jobs.start_job(stream_jobs.typed_stream(spark, layout), layout, job).awaitTermination()
    assert as_map(job.views[0].read(spark), "region", "n_records") == {"eu": 1, "us": 1, "UNKNOWN": 2}
    assert as_map(job.seen.last(spark), "side", "position") == {"click": 30, "change": 25}


def test_each_commit_holds_whole_slices_of_both_tables(spark, tmp_path):
    """A user moves within every slice, so a commit that saw changes without their clicks would count wrongly."""
    clicks = [("a", 1, ts(i), 10 * i + 5) for i in range(9)]
    root = write_tables(spark, str(tmp_path), clicks, [("a", f"r{i}", ts(i), 10 * i) for i in range(9)])
    updates = stream_jobs.region_updates_per_commit(spark, root, batches=3).collect()
    assert sorted((r.region, r.n_records) for r in updates) == [(f"r{i}", 1) for i in range(9)]
    assert len({r.batch_id for r in updates}) == 3


def test_slices_stay_few_and_can_be_read_by_many_tasks(spark, tmp_path, monkeypatch):
    assert stream_jobs.slices_for([spark.range(10)]) == 3
    assert stream_jobs.slices_for([spark.range(900_000_000)]) == 32
    monkeypatch.setattr(replay, "ROWS_PER_FILE", 10)
    replay.write_slice(spark.range(100).coalesce(1), str(tmp_path), 0, F.lit(True))
    assert len(list(tmp_path.glob("chunk=00000/*.parquet"))) == 10


def test_view_as_json(spark, tmp_path):
    clicks = [("a", 1, ts(3), 3), ("a", 2, ts(4), 4), ("b", 1, ts(5), 5), ("c", -1, ts(6), 6)]
    root = write_tables(spark, str(tmp_path), clicks, [("a", "eu", ts(1), 1), ("b", " ", ts(2), 2)])
    [row] = stream_jobs.region_view_json(spark, root, batches=2).collect()
    assert row.counts == '{" ":1,"eu":2}'


def test_job_takes_over_from_a_batch_run(spark, tmp_path):
    clicks, regions = random_tables(16, 150)
    root = write_tables(spark, str(tmp_path), clicks, regions)
    want = as_map(counts.clicks_per_region(spark, root), "region", "n_records")
    for split in (-5, 70, 10_000):
        assert as_map(stream_jobs.region_view_backfill(spark, root, split, batches=1), "region", "n_records") == want


def run_topic_batches(spark, tmp_path, batches, **options):
    """Feed lists of (topic, partition, offset, key, value, seconds) to a region job, one list per run."""
    layout = stream_jobs.StreamLayout(str(tmp_path / "job"))
    job = RegionJob(layout.root, [layout.view()], TOPIC_LOG, **options)
    for rows in batches:
        rows = [(*r[:5], ts(r[5])) for r in rows]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(layout.source("topic_records"))
        stream_jobs.start_job(topic_arrivals(layout.read(spark, "topic_records", RECORD_SCHEMA)), layout, job).awaitTermination()
    return as_map(job.views[0].read(spark), "region", "n_records")


def test_region_record_days_late_moves_its_clicks(spark, tmp_path):
    one, hour = (1).to_bytes(8, "big"), 3600
    batches = [[(CLICK_TOPIC, 0, 1, b"a", one, 0)], [(CLICK_TOPIC, 0, 2, b"a", one, 60 * hour), (CLICK_TOPIC, 0, 1, b"a", one, 0)],
               [(REGION_TOPIC, 0, 1, b"a", b"eu", -hour)], [(REGION_TOPIC, 0, 2, b"a", b"us", 59 * hour)]]
    assert run_topic_batches(spark, tmp_path, batches, corrects=True) == {"eu": 1, "us": 1}


def test_keys_that_decode_alike_keep_their_clicks(spark, tmp_path):
    """Two malformed keys become the same text, in partitions whose offsets have nothing in common."""
    one = (1).to_bytes(8, "big")
    batches = [[(CLICK_TOPIC, 0, 900, b"\xff", one, 0), (CLICK_TOPIC, 1, 5, b"\xfe", one, 1)], [(CLICK_TOPIC, 1, 6, b"\xfe", one, 2)]]
    for corrects in (False, True):
        assert run_topic_batches(spark, tmp_path / str(corrects), batches, corrects=corrects) == {"UNKNOWN": 3}


def random_records(seed: int, n: int = 250):
    """Made-up records of both topics whose times lag arrival by up to 80 of its steps."""
    rnd, rows = random.Random(seed), []
    for i in range(n):
        key = rnd.choice([b"guest", b"guest", b"a", b"b", b"\xff", None])
        partition = len(key or b"") % 3
        if rnd.random() < 0.3:
            rows.append((REGION_TOPIC, partition, i * 3, key, rnd.choice([b"eu", b"us", b" ", None]), ts(i - rnd.randint(0, 80)), ts(i)))
        else:
            value = rnd.choice([None, b"123", *[(k).to_bytes(8, "big", signed=True) for k in (0, 7, -1)]])
            rows.append((CLICK_TOPIC, partition, i * 3, key, value, ts(i - rnd.randint(0, 80)), ts(i)))
    return [*rows, rows[5]]


def test_counts_reach_the_output_topic(spark, tmp_path):
    rows = random_records(18)
    spark.createDataFrame(rows, stream_jobs.ARRIVAL_SCHEMA).write.parquet(str(tmp_path / "topic_arrivals.parquet"))
    regions, want = {}, {}
    for topic, _, _, key, value, *_ in rows[:-1]:
        user = key and key.decode(errors="replace")
        if topic == REGION_TOPIC:
            regions[user] = value and value.decode()
        elif user and value and len(value) == 8 and int.from_bytes(value, "big", signed=True) >= 0:
            region = regions.get(user) or "UNKNOWN"
            want[region] = want.get(region, 0) + 1
    for batches in (1, 3):
        target = str(tmp_path / f"out{batches}")
        last = stream_jobs.click_topics_to_count_topic(spark, str(tmp_path), target, batches).collect()
        assert {bytes(r.key).decode(): int.from_bytes(r.value, "big") for r in last} == want
    sent = stream_jobs.topic_folder(target).batches(spark).orderBy("offset").collect()
    for key in {bytes(r.key) for r in sent}:
        own = [(r.partition, int.from_bytes(r.value, "big")) for r in sent if bytes(r.key) == key]
        assert len({p for p, _ in own}) == 1 and own == sorted(own)
