"""A daily report of clicks per region that is published every midnight and restated for late records.

A run knows the records that arrived before its midnight. A click that arrives late adds to an earlier
day, and a region record that arrives late moves clicks that earlier runs have counted. Consumers get a
log with the old and the new number of every region and day that a run changed, so that they can correct
their own sums.

All runs that are due are computed in one job. A *lookup* asks for a click's region as one run knows it.
A click is looked up for the first run that knows it, and again, before and after, for a run that learns
of a region record which may concern it. The numbers that a run changes are the sum over its lookups.

How a lookup is an ordinary point-in-time join: take the region records that a run learned of ``lag`` days
after their own. Those that run ``k`` knows are the ones older than midnight ``k - lag``. So within a lag
the record in force is the last one before the click or that midnight, whichever is earlier, and the
latest among the lags is the answer. There are as many lags as days that a record can be late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.timeutil import MICROS_PER_DAY
from keyflow.functions.validation import default_region, violation
from keyflow.operators import asof_join
from keyflow.operators.skew import SplitPolicy
from keyflow.plans.records import RECORD_IDENTITY, decode_changes, decode_clicks, decode_faults
from keyflow.session import new_run_dir, stage
from keyflow.sources import TableSet
from keyflow.sources.append import append_new

EPOCH = dt.date(1970, 1, 1)
REVISION = ["region", "day", "run_day"]
CLICK = ["partition", "offset", "user_key", "clicks", "ts", "decode_error"]


def _day(micros: Column) -> Column:
    """Number of the UTC day of a time in microseconds."""
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def first_run(time: str) -> Column:
    """Number of the day that begins at the first midnight after ``time``."""
    return _day(F.unix_micros(time)) + 1


def _date(day: str) -> Column:
    return F.date_from_unix_date(F.col(day))


def due_lookups(clicks: DataFrame, changes: DataFrame, after: int) -> DataFrame:
    """The lookups of the runs later than ``after``: click columns, ``run``, ``known`` and ``delta``.

    ``known`` is the run whose knowledge is asked for, and ``delta`` is 1 where its answer counts from
    ``run`` on and -1 where it no longer does. ``clicks`` and ``changes`` carry the ``run`` that first
    knew them. A record's time must not lie after its arrival.
    """
    late = changes.where(F.col("run") > F.greatest(F.lit(after), _day(F.col("at")) + 1))
    # Clicks of these days may have been counted before the record came; the last ones in the run before.
    days = F.explode(F.sequence(_day(F.col("at")), F.col("run") - 2))
    concerned = (late.select("user_key", "run", "at", days.alias("click_day")).groupBy("user_key", "click_day", "run")
                 .agg(F.min("at").alias("since")).withColumnRenamed("run", "again"))
    new = clicks.where(F.col("run") > after).select(*CLICK, "at", "run", F.col("run").alias("known"), F.lit(1).alias("delta"))
    moved = (clicks.withColumn("click_day", _day(F.col("at"))).join(concerned, ["user_key", "click_day"])
             .where((F.col("again") > F.col("run")) & (F.col("at") >= F.col("since"))))
    both = F.inline(F.array(*(F.struct((F.col("again") - 1 + i).alias("known"), F.lit(2 * i - 1).alias("delta")) for i in (0, 1))))
    return new.unionByName(moved.select(*CLICK, "at", F.col("again").alias("run"), both))


def answer(lookups: DataFrame, changes: DataFrame, policy: SplitPolicy | None = None) -> DataFrame:
    """``lookups`` with the ``region`` that the run ``known`` gives each click (null if none)."""
    lagged = changes.withColumn("lag", F.col("run") - _day(F.col("at")) - 1)
    lags = lagged.select("user_key", "lag").distinct()
    horizon = (F.col("known") - F.col("lag")).cast("bigint") * MICROS_PER_DAY - 1
    asked = (lookups.withColumnRenamed("at", "click_at").join(lags, "user_key", "left")
             .withColumn("lag", F.coalesce("lag", F.lit(0))).withColumn("at", F.least("click_at", horizon)))
    versions = lagged.select("user_key", "lag", "at", F.struct("at", "partition", "offset", "region").alias("version"),
                             "partition", "offset")
    found = asof_join(asked, versions, on=["user_key", "lag"], by="at", values=["version"],
                      tie_breakers=["partition", "offset"], policy=policy)
    return (found.groupBy(*CLICK, "run", "known", "delta").agg(F.max("version").alias("version"))
            .select(*CLICK, "run", "delta", "version.region"))


def changed_numbers(answers: DataFrame) -> DataFrame:
    """By how much each run changes the valid clicks of a region and day, and the clicks it sets aside.

    Rows with a ``violation`` are single clicks. Their ``change`` is 1 where a run sets the click aside,
    and -1 where a later run gives it another region.
    """
    region = default_region("region")
    flagged = answers.select(*CLICK[:-1], "run", "delta", region.alias("region"), _day(F.unix_micros("ts")).alias("day"),
                             F.coalesce("decode_error", violation(region, "clicks")).alias("violation"))
    own = [F.when(F.col("violation").isNotNull(), F.col(c)).alias(c) for c in CLICK[:-1]]
    return (flagged.groupBy("run", "region", "day", "violation", *own).agg(F.sum("delta").alias("change"))
            .where("change <> 0"))


def _number(day: dt.date | None) -> int:
    """Number of a day; without one, a number below all others."""
    return (day - EPOCH).days if day else -1 << 30


def _published(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A published table, empty before the first run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def last_run(spark: SparkSession, target: str) -> dt.date | None:
    """The last run that was published in full below ``target``."""
    return _published(spark, f"{target}/runs", "run_day date").agg(F.max("run_day")).first()[0]


def publish_runs(arrivals: DataFrame, target: str, until: dt.date | None = None, policy: SplitPolicy | None = None) -> None:
    """Publish every run that is due below ``target``, up to ``until`` (by default, to the last arrival).

    * ``revisions``: old and new number of each region and day that a run changed.
    * ``report``: all regions of each day that a run changed, as they stand then (see ``current_report``).
    * ``quarantine``: clicks that a run set aside, with the reason; ``decode_faults``: unreadable records.
    * ``runs``: written last. A load that failed before is repeated, and nothing is logged twice.
    """
    spark = arrivals.sparkSession
    after = last_run(spark, target)
    runs = arrivals.select(F.max(first_run("arrived"))).first()[0]
    until = until or (EPOCH + dt.timedelta(days=runs) if runs is not None else None)
    if until is None or (after is not None and until <= after):
        return
    known = arrivals.where(first_run("arrived") <= _number(until)).withColumn("run", first_run("arrived"))
    usable = F.col("user_key").isNotNull()
    at = F.unix_micros("ts").alias("at")
    changes = stage(decode_changes(known, keep=["run"]).where(usable).select("*", at), "report-changes")

    # Only clicks of this load, or as young as the oldest region record that it brings, can matter.
    oldest = changes.where(F.col("run") > _number(after)).agg(F.min("ts")).first()[0]
    if after is not None:
        midnight = dt.datetime.combine(after, dt.time(), dt.timezone.utc)
        oldest = midnight if oldest is None else min(midnight, oldest.astimezone(dt.timezone.utc))
        known = known.where(F.col("arrived") >= F.lit(oldest))
    clicks = (decode_clicks(known, keep=["run"]).where(usable & (F.col("clicks").isNotNull() | F.col("decode_error").isNotNull()))
              .select("*", at))
    changed = stage(changed_numbers(answer(due_lookups(clicks, changes, _number(after)), changes, policy)), "report-changed")
    changed = changed.withColumns({"run_day": _date("run"), "day": _date("day")}).drop("run")
    aside = changed.where("violation is not null").drop("day")
    append_new(aside, f"{target}/quarantine", ["partition", "offset", "change", "run_day"])
    append_new(decode_faults(known.where(F.col("run") > _number(after))), f"{target}/decode_faults", RECORD_IDENTITY)

    # A region and day has one row per run that changes it, on top of what was published before.
    numbers = changed.where("violation is null").select(*REVISION, "change")
    before = (current_report(spark, target, after or EPOCH).join(numbers.select("day").distinct(), "day", "left_semi")
              .select("region", "day", F.lit(after or EPOCH).alias("run_day"), F.col("n_records").alias("change")))
    in_order = Window.partitionBy("region", "day").orderBy("run_day")
    log = stage(before.unionByName(numbers).withColumn("new_records", F.sum("change").over(in_order)), "report-log")
    due = log.where(F.unix_date("run_day") > _number(after))
    revisions = due.select(*REVISION, (F.col("new_records") - F.col("change")).alias("old_records"), "new_records")
    append_new(revisions, f"{target}/revisions", REVISION)

    restated = due.select("day", F.col("run_day").alias("as_of")).distinct()
    standing = (log.join(restated, "day").where("run_day <= as_of").groupBy("region", "day", F.col("as_of").alias("run_day"))
                .agg(F.max_by("new_records", log["run_day"]).alias("n_records")))
    append_new(standing, f"{target}/report", REVISION)
    spark.createDataFrame([(until,)], "run_day date").coalesce(1).write.mode("append").parquet(f"{target}/runs")


def current_report(spark: SparkSession, target: str, as_of: dt.date = dt.date.max) -> DataFrame:
    """Valid clicks per region and day as the run ``as_of`` left them: ``region, day, n_records``."""
    rows = _published(spark, f"{target}/report", "region string, day date, run_day date, n_records bigint")
    rows = rows.where(F.col("run_day") <= F.lit(as_of))
    latest = rows.groupBy("day").agg(F.max("run_day").alias("run_day"))
    return rows.join(latest, ["day", "run_day"]).where("n_records > 0").select("region", "day", "n_records")


def daily_report_revisions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every number of clicks per region and day that a midnight's run changed, with the old one."""
    target = target or new_run_dir(spark, "daily_report_revisions")
    publish_runs(TableSet(spark, root).arrivals(), target)
    return _published(spark, f"{target}/revisions", "run_day date, region string, day date, old_records bigint, new_records bigint")
