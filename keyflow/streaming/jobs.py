"""The click-count application and its changelog as continuous jobs.

Each job is one Structured Streaming query whose micro-batches run as DataFrame jobs (see
``lookup``). What it counts and remembers lies in tables below the job's root folder, written once
per batch (see ``sinks``), so its views can be read at any time without touching the query.

Folder layout below a job root: ``sources/`` (stream inputs), ``checkpoint`` (the query's), and the
tables, among them ``views/<name>``.

The functions of ``(spark, folder)`` replay stored tables through these jobs in order. After each
slice the query stops, and it resumes from its checkpoint with the next one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.codecs import long_bytes, utf8_bytes
from keyflow.functions.snapshot import json_object
from keyflow.operators import latest_per_key
from keyflow.plans.enrich import flag_clicks, lookup_regions
from keyflow.plans.incremental import median_seq
from keyflow.session import new_run_dir
from keyflow.sources import CLICK_SCHEMA, RECORD_SCHEMA, REGION_SCHEMA, TableSet
from keyflow.sources.replay import partition_cuts, seq_cuts, slice_bounds, slice_condition, slice_index, write_slice
from keyflow.streaming.lookup import TOPIC_LOG, RegionJob, enriched_clicks, topic_arrivals, typed_arrivals
from keyflow.streaming.sinks import HANDED_OVER, BatchTable
from keyflow.streaming.views import COUNT, SUM, View

AVAILABLE_NOW = {"availableNow": True}
# A replay cuts its tables into slices of about this many rows, and into three at least. Each batch reads
# what is known of all users, so there is also a most: else that reading would outgrow the rows themselves.
ROWS_PER_SLICE = 20_000_000
MOST_SLICES = 32
ARRIVAL_SCHEMA = f"{RECORD_SCHEMA}, arrived timestamp"


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one continuous job."""

    root: str

    def source(self, name: str) -> str:
        return f"{self.root}/sources/{name}"

    def view(self, name: str = "region_counts", measure: str = COUNT) -> View:
        return View(enriched_clicks(self.root), f"{self.root}/views/{name}", measure)

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """The source folder ``name`` as a stream."""
        return spark.readStream.schema(schema).parquet(self.source(name))


def start_job(arrivals: DataFrame, layout: StreamLayout, each: Callable[[DataFrame, int], None], trigger: dict = AVAILABLE_NOW,
              name: str | None = None) -> StreamingQuery:
    """Start (or resume) the query that hands every micro-batch of ``arrivals`` to ``each``."""
    writer = arrivals.writeStream.foreachBatch(each).option("checkpointLocation", f"{layout.root}/checkpoint")
    return (writer.queryName(name) if name else writer).trigger(**trigger).start()


def typed_stream(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The layout's click and region folders as one stream of arrivals."""
    return typed_arrivals(layout.read(spark, "user_clicks", CLICK_SCHEMA), layout.read(spark, "user_regions", REGION_SCHEMA))


# ---- replaying stored tables --------------------------------------------------------------------

def slices_for(tables: Sequence[DataFrame]) -> int:
    """How many slices to replay ``tables`` in; the row counts come from the Parquet footers."""
    return min(MOST_SLICES, max(3, -(-sum(t.count() for t in tables) // ROWS_PER_SLICE)))


def replay(tables: dict[str, DataFrame], layout: StreamLayout, start: Callable[[], StreamingQuery], batches: int | None = None,
           cuts: Sequence[int] | None = None, by: str = "seq",
           finish: Callable[[StreamingQuery], object] = StreamingQuery.awaitTermination) -> None:
    """Feed ``tables`` to a job in slices of the ordering column ``by``, one slice per run of the query.

    A slice is written in full before the query starts, so no batch sees a part of it, or one table
    without the other. ``finish`` ends the run of a query.
    """
    if cuts is None:
        cuts = seq_cuts(list(tables.values()), batches or slices_for(list(tables.values())), by)
    for i, (lo, hi) in enumerate(slice_bounds(cuts)):
        for name, table in tables.items():
            write_slice(table, layout.source(name), i, slice_condition(by, lo, hi))
        finish(start())


def catch_up(query: StreamingQuery) -> None:
    """Let a query that never ends by itself take in all that has arrived, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def replay_click_job(spark: SparkSession, root: str, layout: StreamLayout, views: Sequence[View] = (),
                     batches: int | None = None, cuts: Sequence[int] | None = None) -> RegionJob:
    """Feed the click and region tables of ``root`` through the count job."""
    t, job = TableSet(spark, root), RegionJob(layout.root, views)
    replay({"user_clicks": t.clicks(), "user_regions": t.region_changes()}, layout,
           lambda: start_job(typed_stream(spark, layout), layout, job), batches, cuts)
    return job


def _layout(spark: SparkSession, job: str) -> StreamLayout:
    return StreamLayout(new_run_dir(spark, job))


def clicks_asof_region_stream(spark: SparkSession, root: str, batches: int | None = None) -> DataFrame:
    """The streaming point-in-time join: every click emitted once with its region."""
    job = replay_click_job(spark, root, _layout(spark, "clicks_asof_region_stream"), batches=batches)
    return job.enriched.batches(spark).select(F.col("position").alias("seq"), "user_key", "clicks", "ts", "region")


def clicks_per_region_stream(spark: SparkSession, root: str, batches: int | None = None) -> DataFrame:
    """The application as a continuous job; returns its named view after all rows."""
    view = (layout := _layout(spark, "clicks_per_region_stream")).view()
    replay_click_job(spark, root, layout, [view], batches)
    return view.read(spark)


def click_totals_per_region_stream(spark: SparkSession, root: str, batches: int | None = None) -> DataFrame:
    """The summing variant as a continuous job; returns its named view of exact totals."""
    view = (layout := _layout(spark, "click_totals_per_region_stream")).view("region_totals", SUM)
    replay_click_job(spark, root, layout, [view], batches)
    return view.read(spark)


def region_updates_sink(spark: SparkSession, root: str, batches: int | None = None) -> DataFrame:
    """The update stream written per micro-batch and read back: last update per region."""
    view = (layout := _layout(spark, "region_updates_sink")).view()
    replay_click_job(spark, root, layout, [view], batches)
    return latest_per_key(view.updates(spark), ["region"], ["batch_id"], ["n_records"])


def region_view_scan(spark: SparkSession, root: str, batches: int | None = None) -> DataFrame:
    """Run the count job, then find its ``region_counts`` view by name and return all its rows."""
    layout = _layout(spark, "region_view_scan")
    replay_click_job(spark, root, layout, [layout.view("region_counts")], batches)
    return StreamLayout(layout.root).view("region_counts").read(spark)


def region_view_json(spark: SparkSession, root: str, batches: int | None = None) -> DataFrame:
    """The ``region_counts`` view of the running job as one JSON object."""
    return json_object(region_view_scan(spark, root, batches), "region", "n_records", "counts")


def region_totals_view_added(spark: SparkSession, root: str, split_seq: int | None = None) -> DataFrame:
    """Run the count job with its view of counts up to ``split_seq`` (default: median click ``seq``), add a
    view of click totals, and go on with the rest. The new view covers the past as well; returns both."""
    split_seq = median_seq(TableSet(spark, root).clicks()) if split_seq is None else split_seq
    layout = _layout(spark, "region_totals_view_added")
    counts, totals = layout.view(), layout.view("region_totals", SUM)
    t, past = TableSet(spark, root), F.col("seq") <= split_seq
    for i, (rows, views) in enumerate(((past, [counts]), (~past, [counts, totals]))):
        for name, table in (("user_clicks", t.clicks()), ("user_regions", t.region_changes())):
            write_slice(table, layout.source(name), i, rows)
        start_job(typed_stream(spark, layout), layout, RegionJob(layout.root, views)).awaitTermination()
    return counts.read(spark).join(totals.read(spark), "region")


def region_view_restart(spark: SparkSession, root: str, split_seq: int | None = None) -> DataFrame:
    """Run the count job over the rows up to ``split_seq`` (default: median click ``seq``), stop,
    and resume from the same checkpoint with the rest; returns the resumed view."""
    split_seq = median_seq(TableSet(spark, root).clicks()) if split_seq is None else split_seq
    view = (layout := _layout(spark, "region_view_restart")).view()
    replay_click_job(spark, root, layout, [view], cuts=[split_seq])
    return view.read(spark)


def region_view_backfill(spark: SparkSession, root: str, split_seq: int | None = None, batches: int | None = None) -> DataFrame:
    """Count the rows up to ``split_seq`` (default: median click ``seq``) as a batch, hand the counts and
    the users' regions over to a new continuous job, and stream only the rest; returns the job's view."""
    t, layout = TableSet(spark, root), _layout(spark, "region_view_backfill")
    clicks, changes = t.clicks(), t.region_changes()
    split_seq = median_seq(clicks) if split_seq is None else split_seq
    past, job = F.col("seq") <= split_seq, RegionJob(layout.root, [layout.view()])

    flagged = flag_clicks(lookup_regions(clicks.where(past), changes.where(past)))
    error = F.lit(None).cast("string").alias("error")
    job.enriched.write(flagged.select("user_key", F.lit(0).alias("partition"), F.col("seq").alias("position"), F.col("seq").alias("at"),
                                      "clicks", "ts", error, "region", "violation", F.lit(1).alias("delta")), HANDED_OVER)
    known = latest_per_key(changes.where(past), ["user_key"], ["seq"], ["region", "seq"])
    job.regions.write(known.select("user_key", "region", F.col("seq").alias("at"), F.lit(0).alias("partition"),
                                   F.col("seq").alias("position"), F.lit(HANDED_OVER).cast("bigint").alias("learned_in")), HANDED_OVER)

    replay({"user_clicks": clicks.where(~past), "user_regions": changes.where(~past)}, layout,
           lambda: start_job(typed_stream(spark, layout), layout, job), batches)
    return job.views[0].read(spark)


def region_updates_per_commit(spark: SparkSession, root: str, batches: int | None = None) -> DataFrame:
    """The count job on a one-second processing-time trigger: one row per region changed in a
    commit, with its count at that commit, as ``batch_id, region, n_records``."""
    t, layout = TableSet(spark, root), _layout(spark, "region_updates_per_commit")
    job = RegionJob(layout.root, [layout.view()])
    replay({"user_clicks": t.clicks(), "user_regions": t.region_changes()}, layout,
           lambda: start_job(typed_stream(spark, layout), layout, job, {"processingTime": "1 second"}), batches, finish=catch_up)
    return job.views[0].updates(spark)


# ---- the changelog and the users as continuous jobs -----------------------------------------------

def start_user_regions(spark: SparkSession, layout: StreamLayout, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Keeps each user's last change by ``seq``, deletes included, as Spark's streaming state."""
    changes = layout.read(spark, "user_regions", REGION_SCHEMA).where(F.col("user_key").isNotNull())
    last = changes.groupBy("user_key").agg(F.max(F.struct("seq", "region", "ts")).alias("last"))
    return (last.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{layout.root}/checkpoint")
            .trigger(**trigger).start())


def read_user_regions(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The current region of each user who has one, as of the last batch: ``user_key, region, ts, seq``."""
    state = spark.read.format("statestore").load(f"{layout.root}/checkpoint")
    last = F.col("value")[state.schema["value"].dataType.names[0]]
    return state.select("key.user_key", *(last[c].alias(c) for c in ("region", "ts", "seq"))).where(F.col("region").isNotNull())


def _replay_changes(spark: SparkSession, root: str, layout: StreamLayout, batches: int | None) -> None:
    replay({"user_regions": TableSet(spark, root).region_changes()}, layout, lambda: start_user_regions(spark, layout), batches)


def latest_user_regions_stream(spark: SparkSession, root: str, batches: int | None = None) -> DataFrame:
    """The user-to-region upsert table kept current from the changelog stream."""
    layout = _layout(spark, "latest_user_regions_stream")
    _replay_changes(spark, root, layout, batches)
    return read_user_regions(spark, layout)


def users_per_region_stream(spark: SparkSession, root: str, batches: int | None = None) -> DataFrame:
    """Users per current region, counted from the live table: a user who moves leaves the old region."""
    layout = _layout(spark, "users_per_region_stream")
    _replay_changes(spark, root, layout, batches)
    return read_user_regions(spark, layout).groupBy("region").agg(F.count("*").alias("n_users"))


def user_count_table(layout: StreamLayout) -> BatchTable:
    return BatchTable(f"{layout.root}/user_counts", "user_key string, n_records bigint, last_seq bigint")


def start_user_counts(spark: SparkSession, layout: StreamLayout, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Per-user record counts kept live from a click stream in which each user's clicks come in ``seq`` order.

    Copies share a ``seq``. With each count goes the last ``seq`` counted, so a copy is known in any
    later micro-batch. Users need not advance together.
    """
    table = user_count_table(layout)

    def each(batch: DataFrame, batch_id: int) -> None:
        old = table.batch(batch.sparkSession, batch_id - 1)
        clicks = batch.where(F.col("user_key").isNotNull() & F.col("clicks").isNotNull()).select("user_key", "seq").distinct()
        new = (clicks.join(old.select("user_key", "last_seq"), "user_key", "left")
               .where(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))
               .groupBy("user_key").agg(F.count("*").alias("n_records"), F.max("seq").alias("last_seq")))
        table.write(old.unionByName(new).groupBy("user_key").agg(F.sum("n_records").alias("n_records"), F.max("last_seq").alias("last_seq")), batch_id)

    return start_job(layout.read(spark, "user_clicks", CLICK_SCHEMA), layout, each, trigger)


def read_user_counts(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The per-user counts as of the last committed batch: ``user_key, n_records``."""
    return user_count_table(layout).last(spark).drop("last_seq")


def clicks_per_user_stream(spark: SparkSession, root: str, batches: int | None = None) -> DataFrame:
    """Per-user record counts kept live from the click stream, copies counted once."""
    layout = _layout(spark, "clicks_per_user_stream")
    replay({"user_clicks": TableSet(spark, root).clicks()}, layout, lambda: start_user_counts(spark, layout), batches)
    return read_user_counts(spark, layout)


# ---- raw topics as streams ------------------------------------------------------------------------

def replay_records(spark: SparkSession, root: str, layout: StreamLayout, job: RegionJob, batches: int | None = None) -> None:
    """Feed the raw dump through ``job`` in slices that keep every (topic, partition) in offset order."""
    records = TableSet(spark, root).records()
    batches = batches or slices_for([records])
    # One row per topic partition, so the records needn't be shuffled.
    cuts = F.broadcast(partition_cuts(records, batches))
    sliced = records.join(cuts, ["topic", "partition"], "left").withColumn("_slice", slice_index(F.col("offset"), F.col("_cuts")))
    for i in range(batches):
        write_slice(sliced.drop("_cuts"), layout.source("topic_records"), i, F.col("_slice") == i)
        start_job(topic_arrivals(layout.read(spark, "topic_records", RECORD_SCHEMA)), layout, job).awaitTermination()


def live_topic_join_fetch_order(spark: SparkSession, root: str, batches: int | None = None) -> DataFrame:
    """Two live topics joined as fetched: a click sees the region records delivered before it.

    Across micro-batches the fetch order decides; within one, a key's records apply in order of record
    time (region records first on a tie), as for a consumer that merges partitions by timestamp. The
    result depends on how fetches interleave. Returns the count view per region.
    """
    view = (layout := _layout(spark, "live_topic_join_fetch_order")).view()
    replay_records(spark, root, layout, RegionJob(layout.root, [view], TOPIC_LOG), batches)
    return view.read(spark)


def raw_clicks_per_region_stream(spark: SparkSession, root: str, batches: int | None = None) -> DataFrame:
    """The raw-dump application as a continuous job: regions by record time, however late they arrive."""
    view = (layout := _layout(spark, "raw_clicks_per_region_stream")).view()
    replay_records(spark, root, layout, RegionJob(layout.root, [view], TOPIC_LOG, corrects=True), batches)
    return view.read(spark)


def encoded_counts(updates: DataFrame) -> DataFrame:
    """New counts per region as records: the region in UTF-8, the count as an 8-byte long."""
    return updates.select(utf8_bytes("region").alias("key"), long_bytes("n_records").alias("value"))


def to_broker(topic: str, options: dict[str, str], fmt: str = "kafka") -> Callable[[DataFrame, int], None]:
    """Sends each batch's new counts to a broker's topic. A replayed batch sends the same counts again."""
    def send(updates: DataFrame, batch_id: int) -> None:
        encoded_counts(updates).withColumn("topic", F.lit(topic)).write.format(fmt).options(**options).save()
    return send


def topic_folder(path: str) -> BatchTable:
    return BatchTable(path, "key binary, value binary, partition int, offset bigint")


def to_folder(path: str, partitions: int = 12) -> Callable[[DataFrame, int], None]:
    """Appends each batch's new counts to a folder with a topic's columns. A key's records share a partition."""
    def send(updates: DataFrame, batch_id: int) -> None:
        records = encoded_counts(updates).withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
        # A batch has one record per region; offsets leave room for 2^32 of them.
        place = F.row_number().over(Window.partitionBy("partition").orderBy("key"))
        topic_folder(path).write(records.withColumn("offset", F.lit(batch_id).cast("bigint") * (1 << 32) + place), batch_id)
    return send


def click_topics_to_count_topic(spark: SparkSession, root: str, target: str | None = None, batches: int | None = None) -> DataFrame:
    """The application on the wire: both raw topics in, by time of arrival, and each new count out to the
    topic folder ``target``. Returns the last record of each key there."""
    layout = _layout(spark, "click_topics_to_count_topic")
    target = target or f"{layout.root}/region_counts_topic"
    job = RegionJob(layout.root, [layout.view()], TOPIC_LOG, send=to_folder(target))
    arrivals = TableSet(spark, root).arrivals().withColumn("_at", F.unix_micros("arrived"))
    replay({"topic_arrivals": arrivals}, layout, lambda: start_job(
        topic_arrivals(layout.read(spark, "topic_arrivals", ARRIVAL_SCHEMA), "arrived"), layout, job), batches, by="_at")
    return latest_per_key(topic_folder(target).batches(spark), ["key"], ["offset"], ["value"])
