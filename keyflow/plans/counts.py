"""The click-count application as batch jobs, its update streams and its snapshots.

``clicks_per_region`` is the application: usable clicks, point-in-time region, ``UNKNOWN``
default, validation, then a count per region. Invalid clicks go to a quarantine table with their
reason instead of failing the job (``strict_clicks_per_region`` keeps the fail-fast behaviour).
The summing variant adds clicks instead of counting records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.codecs import long_bytes, utf8_bytes
from keyflow.functions.snapshot import json_object
from keyflow.functions.timeutil import utc_day
from keyflow.functions.validation import default_region, fail_fast
from keyflow.operators import asof_join, running_total
from keyflow.operators.skew import SplitPolicy
from keyflow.plans.changelog import users_per_current_region
from keyflow.plans.clicks import usable_clicks
from keyflow.plans.enrich import ARRIVAL, EVENT_TIME, flag_clicks, latest_region_lookup, lookup_regions
from keyflow.session import new_run_dir, stage
from keyflow.sources import TableSet

COUNT = "count"
SUM = "sum"
CLICK_COLUMNS = ["seq", "user_key", "clicks", "ts"]


def valid_only(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("violation").isNull())


def _measure(measure: str) -> Column:
    if measure == COUNT:
        return F.count(F.lit(1)).alias("n_records")
    return F.sum(F.col("clicks").cast("decimal(38,0)")).alias("total_clicks")


def region_aggregate(flagged: DataFrame, measure: str = COUNT) -> DataFrame:
    """Per region with at least one valid click: ``n_records`` or exact ``total_clicks``.

    Partial aggregation on every task before the shuffle on region, so a dozen regions never
    mean a dozen loaded tasks.
    """
    return valid_only(flagged).groupBy("region").agg(_measure(measure))


def write_region_job(flagged: DataFrame, out_dir: str, measure: str = COUNT,
                     click_columns: Sequence[str] = CLICK_COLUMNS) -> DataFrame:
    """Run a count job into ``out_dir`` and return its region table.

    One pass over the joined clicks writes ``summary``: a row per region for its valid clicks, and
    each invalid click by itself. ``quarantine`` (the invalid clicks with their reason) and
    ``region_counts`` come from that small table. ``click_columns`` identify and describe a click.
    """
    spark = flagged.sparkSession
    invalid = F.col("violation").isNotNull()
    own = [F.when(invalid, F.col(c)).alias(c) for c in click_columns]
    flagged.groupBy("region", "violation", *own).agg(_measure(measure)).write.mode("errorifexists").parquet(f"{out_dir}/summary")
    summary = spark.read.parquet(f"{out_dir}/summary")
    (summary.where(invalid).select(*click_columns, "region", "violation")
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    (valid_only(summary).select("region", summary.columns[-1])
     .write.mode("errorifexists").parquet(f"{out_dir}/region_counts"))
    return spark.read.parquet(f"{out_dir}/region_counts")


def _tables(spark: SparkSession, root: str):
    t = TableSet(spark, root)
    return t.clicks(), t.region_changes()


def clicks_per_region(spark: SparkSession, root: str, out_dir: str | None = None,
                      policy: SplitPolicy | None = None) -> DataFrame:
    """The application as a batch job: valid click records per point-in-time region."""
    clicks, changes = _tables(spark, root)
    flagged = flag_clicks(lookup_regions(clicks, changes, ARRIVAL, policy))
    return write_region_job(flagged, out_dir or new_run_dir(spark, "clicks_per_region"), COUNT)


def click_totals_per_region(spark: SparkSession, root: str, out_dir: str | None = None,
                            policy: SplitPolicy | None = None) -> DataFrame:
    """The summing variant: exact total clicks per point-in-time region."""
    clicks, changes = _tables(spark, root)
    flagged = flag_clicks(lookup_regions(clicks, changes, ARRIVAL, policy))
    return write_region_job(flagged, out_dir or new_run_dir(spark, "click_totals_per_region"), SUM)


def clicks_per_region_event_time(spark: SparkSession, root: str, out_dir: str | None = None,
                                 policy: SplitPolicy | None = None) -> DataFrame:
    """Backfill variant: the region in force at each click's event time, then counts."""
    clicks, changes = _tables(spark, root)
    flagged = flag_clicks(lookup_regions(clicks, changes, EVENT_TIME, policy))
    return write_region_job(flagged, out_dir or new_run_dir(spark, "clicks_per_region_event_time"), COUNT)


def clicks_per_region_latest_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Counts per user's final region, as a job with a static table would compute them."""
    clicks, changes = _tables(spark, root)
    flagged = flag_clicks(latest_region_lookup(clicks, changes))
    return write_region_job(flagged, out_dir or new_run_dir(spark, "clicks_per_region_latest_table"), COUNT)


def region_counts_as_of(spark: SparkSession, root: str, at_seq: int | None = None) -> DataFrame:
    """Valid click records and users per region as they stood once ``at_seq`` had arrived.

    ``at_seq`` defaults to the middle of the click table's ``seq`` range (without clicks, to the end
    of the changelog). A region is listed if either number is above 0.
    """
    clicks, changes = _tables(spark, root)
    if at_seq is None:
        low, high = clicks.agg(F.min("seq"), F.max("seq")).first()
        at_seq = (1 << 63) - 1 if low is None else (low + high) // 2
    clicks, changes = (t.where(F.col("seq") <= at_seq) for t in (clicks, changes))
    records = region_aggregate(flag_clicks(lookup_regions(clicks, changes)))
    return (records.join(users_per_current_region(changes), "region", "full")
            .select("region", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("n_records", "n_users")]))


def strict_region_counts(clicks: DataFrame, changes: DataFrame, policy: SplitPolicy | None = None) -> DataFrame:
    """Counts per region, failing on the first invalid joined click with its message."""
    enriched = lookup_regions(clicks, changes, ARRIVAL, policy).withColumn("region", default_region("region"))
    return fail_fast(enriched, "region", "clicks").groupBy("region").agg(F.count(F.lit(1)).alias("n_records"))


def strict_clicks_per_region(spark: SparkSession, root: str) -> DataFrame:
    """The fail-fast application: any invalid counted click fails the job."""
    return strict_region_counts(*_tables(spark, root))


def click_violations(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every joined click flagged with the first rule it breaks; flagged rows go to a quarantine."""
    clicks, changes = _tables(spark, root)
    out_dir = out_dir or new_run_dir(spark, "click_violations")
    flagged = flag_clicks(lookup_regions(clicks, changes)).select("seq", "region", "clicks", "violation")
    flagged.write.mode("errorifexists").parquet(f"{out_dir}/flagged_clicks")
    stored = spark.read.parquet(f"{out_dir}/flagged_clicks")
    stored.where(F.col("violation").isNotNull()).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return stored


def loader_order_lookup(clicks: DataFrame, changes: DataFrame, policy: SplitPolicy | None = None) -> DataFrame:
    """The lookup over an arrival order where every click precedes every region change.

    Each table keeps its own ``seq`` order; region changes are shifted behind the last click by a
    scalar offset, and the ordinary as-of join runs on that order.
    """
    events = usable_clicks(clicks).select("seq", "user_key", "clicks", "ts").withColumn("_arrival", F.col("seq"))
    table = changes.where(F.col("user_key").isNotNull())
    shift = F.greatest(F.lit(0).cast("bigint"),
                       clicks.select(F.max("seq")).scalar() - table.select(F.min("seq")).scalar() + F.lit(1))
    ch = table.select("user_key", "region", (F.col("seq") + shift).alias("_arrival"))
    return asof_join(events, ch, on=["user_key"], by="_arrival", values=["region"], drop_copies=True,
                     policy=policy).drop("_arrival")


def clicks_before_regions_replay(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Counts as the live job reports them when all clicks were published before any region."""
    clicks, changes = _tables(spark, root)
    flagged = flag_clicks(loader_order_lookup(clicks, changes))
    return write_region_job(flagged, out_dir or new_run_dir(spark, "clicks_before_regions_replay"), COUNT)


# ---- update streams -------------------------------------------------------------------------

def count_updates(flagged: DataFrame, measure: str = COUNT, policy: SplitPolicy | None = None) -> DataFrame:
    """After each valid click, the new absolute count (or exact total) of its region, by ``seq``."""
    valid = valid_only(flagged)
    if measure == COUNT:
        return running_total(valid.select("seq", "region"), ["region"], "seq", "n_records", policy=policy)
    valid = valid.select("seq", "region", F.col("clicks").cast("decimal(38,0)").alias("_v"))
    return running_total(valid, ["region"], "seq", "total_clicks", value="_v", policy=policy).drop("_v")


def staged_valid_clicks(spark: SparkSession, root: str, job: str) -> DataFrame:
    """The valid clicks with their region (``seq, region, clicks, violation``), written once.

    The per-click update streams read them in three branches; staging keeps the lookup to one
    run.
    """
    clicks, changes = _tables(spark, root)
    valid = valid_only(flag_clicks(lookup_regions(clicks, changes)))
    return stage(valid.select("seq", "region", "clicks", "violation"), job)


def region_count_updates(spark: SparkSession, root: str) -> DataFrame:
    """The finest update stream: after each valid click, its region's new record count."""
    valid = staged_valid_clicks(spark, root, "region_count_updates")
    return count_updates(valid).select("seq", "region", "n_records")


def region_total_updates(spark: SparkSession, root: str) -> DataFrame:
    """Per-click update stream of the summing variant: the region's new click total."""
    valid = staged_valid_clicks(spark, root, "region_total_updates")
    return count_updates(valid, SUM).select("seq", "region", "total_clicks")


def coalesced_counts(flagged: DataFrame, bucket: F.Column, bucket_name: str, policy: SplitPolicy | None = None,
                     stage_as: str | None = None) -> DataFrame:
    """Per region and event-time bucket with valid clicks, the running count at the bucket's end.

    This is what a commit interval emits: only the last update of each changed key per
    interval. Clicks are first counted per ``(region, bucket)`` (partial aggregate), then the
    small per-bucket table gets a running sum in bucket order. With ``stage_as`` the per-bucket
    table is written once (as job ``stage_as``) before the running sum reads it.
    """
    per_bucket = (valid_only(flagged).groupBy("region", bucket.alias(bucket_name))
                  .agg(F.count(F.lit(1)).alias("_n")))
    if stage_as is not None:
        per_bucket = stage(per_bucket, stage_as)
    ordered = per_bucket.withColumn("_o", F.unix_micros(F.col(bucket_name).cast("timestamp")))
    return (running_total(ordered, ["region"], "_o", "n_records", value="_n", policy=policy)
            .select("region", bucket_name, "n_records"))


def region_counts_per_second(spark: SparkSession, root: str) -> DataFrame:
    """Coalesced updates: per region and UTC second of event time, the count at its end."""
    clicks, changes = _tables(spark, root)
    flagged = flag_clicks(lookup_regions(clicks, changes))
    return coalesced_counts(flagged, F.date_trunc("second", "ts"), "interval_start",
                            stage_as="region_counts_per_second")


def region_counts_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Coalesced updates at day granularity: per region and UTC day, the count at its end."""
    clicks, changes = _tables(spark, root)
    flagged = flag_clicks(lookup_regions(clicks, changes))
    return coalesced_counts(flagged, utc_day("ts"), "day", stage_as="region_counts_per_day")


def daily_report(flagged: DataFrame) -> DataFrame:
    """Per region and UTC day: valid clicks, exact click sum and distinct users."""
    return (valid_only(flagged).groupBy("region", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum(F.col("clicks").cast("decimal(38,0)")).alias("total_clicks"),
                 F.count_distinct("user_key").alias("n_users")))


def region_daily_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Daily report per region: valid clicks, clicks summed and distinct users per UTC day."""
    clicks, changes = _tables(spark, root)
    return daily_report(flag_clicks(lookup_regions(clicks, changes)))


# ---- snapshots and wire form ------------------------------------------------------------------

def region_counts_json(spark: SparkSession, root: str) -> DataFrame:
    """The read endpoint as a job: current counts per region as one JSON object."""
    clicks, changes = _tables(spark, root)
    counts = region_aggregate(flag_clicks(lookup_regions(clicks, changes)), COUNT)
    return json_object(counts, "region", "n_records", "counts")


def region_totals_json(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot of the summing variant: click totals per region as one JSON object."""
    clicks, changes = _tables(spark, root)
    totals = region_aggregate(flag_clicks(lookup_regions(clicks, changes)), SUM)
    return json_object(totals, "region", "total_clicks", "totals")


def region_updates_wire(spark: SparkSession, root: str) -> DataFrame:
    """The per-click update stream as output-topic records: UTF-8 region key, 8-byte count."""
    updates = region_count_updates(spark, root)
    return updates.select("seq", utf8_bytes("region").alias("key"), long_bytes("n_records").alias("value"))
