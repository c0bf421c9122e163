"""Live region counts by record time, when record times trail arrival by a promised bound.

A click counts at once, under the region known so far. A region record that arrives later can still
move it, but only within the bound of the region topic. So a batch hands only two things on to the
next one: the clicks young enough to be moved, and the region records that a click can still need
(each user's last one, and those within the bound of the click topic). Neither grows with the run.

Each batch writes what it counts and what it moves to a table of clicks, which the named views add up
(see ``views``).

Records that break their bound are set aside. ``repair`` counts them, and moves the clicks that they
concern, from the full log.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.validation import default_region, violation
from keyflow.session import new_run_dir
from keyflow.sources import TableSet
from keyflow.streaming.jobs import ARRIVAL_SCHEMA, AVAILABLE_NOW, StreamLayout, replay
from keyflow.streaming.lookup import (
    CHANGE,
    CLICK,
    CLICK_FIELDS,
    ORDER,
    TOPIC_LOG,
    enriched_clicks,
    positions,
    read_positions,
    region_at,
    topic_arrivals,
    unread,
)
from keyflow.streaming.sinks import HANDED_OVER, BatchTable, schema_names
from keyflow.streaming.views import View

HOUR = 3_600_000_000
CHANGES = "user_key string, region string, at bigint, partition int, position bigint"
ARRIVALS = ("side string, user_key string, partition int, position bigint, at bigint, clicks bigint, ts timestamp, region string, "
            "error string, arrived timestamp, late boolean")
LOOKED_UP = f"{CLICK_FIELDS}, before string, counted boolean, region string"


def moves(before: str, after: str) -> Column:
    """Two rows for a click that changes its region: one takes it out, one puts it in."""
    return F.inline(F.array(F.struct(F.col(before).alias("region"), F.lit(-1).alias("delta")),
                            F.struct(F.col(after).alias("region"), F.lit(1).alias("delta"))))


@dataclass(frozen=True)
class BoundedJob:
    """Counts micro-batches of raw records with their time of arrival (a ``foreachBatch`` function).

    ``click_bound`` and ``change_bound`` say how far a record's time trails its arrival at most, in
    microseconds; the time never lies after the arrival.
    """

    root: str
    views: Sequence[View]
    click_bound: int = 36 * HOUR
    change_bound: int = 9 * HOUR

    def table(self, name: str, schema: str) -> BatchTable:
        return BatchTable(f"{self.root}/{name}", schema)

    @property
    def arrivals(self) -> BatchTable:
        """All decoded records, with ``late`` where one breaks its bound."""
        return self.table("arrivals", ARRIVALS)

    @property
    def young(self) -> BatchTable:
        """The clicks that later region records can still move."""
        return self.table("young", f"{CLICK_FIELDS}, region string")

    @property
    def changes(self) -> BatchTable:
        """The region records that later clicks can still need."""
        return self.table("changes", CHANGES)

    @property
    def enriched(self) -> BatchTable:
        return enriched_clicks(self.root)

    def start(self, records: DataFrame, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
        """Count ``records`` (with ``arrived``) from where the last run stopped; copies are dropped."""
        return records.writeStream.foreachBatch(self).option("checkpointLocation", f"{self.root}/checkpoint").trigger(**trigger).start()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, last = batch.sparkSession, batch_id - 1
        arrived = F.unix_micros("arrived")
        bound = F.when(F.col("side") == CLICK, self.click_bound).otherwise(self.change_bound)
        late = (F.col("at") > arrived) | (F.col("at") <= arrived - bound)
        seen = read_positions(self.root, TOPIC_LOG)
        read = seen.batch(spark, last)
        fresh = unread(topic_arrivals(batch, keep=["arrived"]), read, TOPIC_LOG)
        arrivals = self.arrivals.write(fresh.withColumn("late", late).select(schema_names(ARRIVALS)), batch_id)
        seen.write(positions(read, arrivals, TOPIC_LOG), batch_id)
        clock = self.table("clock", "now bigint")
        reached = clock.batch(spark, last).union(arrivals.select(arrived)).agg(F.max("now").alias("now"))
        now = clock.write(reached, batch_id).first().now or 0

        new_changes = arrivals.where(F.col("side") == CHANGE).select(schema_names(CHANGES))
        users = new_changes.select("user_key").distinct()
        changes, young = self.changes.batch(spark, last).unionByName(new_changes), self.young.batch(spark, last)
        concerned = young.join(users, "user_key", "left_semi").withColumnRenamed("region", "before").withColumn("counted", F.lit(True))
        looked = self.table("looked_up", LOOKED_UP).write(
            region_at(concerned.unionByName(_uncounted(arrivals.where(~F.col("late")))), changes).drop("_matched"), batch_id)
        self._count(looked, batch_id)

        # Later region records are younger than this, and so are the clicks that they can move.
        found = young.join(users, "user_key", "left_anti").unionByName(looked.drop("before", "counted"))
        self.young.write(found.where(F.col("at") > now - self.change_bound), batch_id)
        # Later clicks are younger than this; of the older region records they see each user's last.
        needed = F.col("at") > now - self.click_bound
        last_old = changes.where(~needed).groupBy("user_key").agg(F.max_by(F.struct("region", *ORDER), F.struct(*ORDER)).alias("last"))
        self.changes.write(changes.where(needed).unionByName(last_old.select("user_key", "last.*")), batch_id)
        for view in self.views:
            view.refresh(spark)

    def _count(self, looked: DataFrame, batch_id: int) -> None:
        """Write what a look-up adds: new clicks once, and both regions of those that moved."""
        fields = schema_names(CLICK_FIELDS)
        new = looked.where(~F.col("counted")).select(*fields, "region", F.lit(1).alias("delta"))
        moved = looked.where(F.col("counted") & ~F.col("region").eqNullSafe(F.col("before"))).select(*fields, moves("before", "region"))
        broken = F.coalesce("error", violation(default_region("region"), "clicks"))
        self.enriched.write(new.unionByName(moved).select(*fields, "region", broken.alias("violation"), "delta"), batch_id)

    def clicks(self, spark: SparkSession) -> DataFrame:
        """Every counted click once with its present region, and in ``violation`` why it doesn't count."""
        rows = self.enriched.batches(spark)
        return (rows.groupBy(*(c for c in rows.columns if c not in ("delta", "batch_id")))
                .agg(F.sum("delta").alias("_n")).where("_n > 0").drop("_n"))

    def repair(self, spark: SparkSession) -> None:
        """Count the clicks set aside, and move the clicks that late region records concern.

        It compares each such click's counted region with the one that the full log gives it, so a
        second call changes nothing.
        """
        log, counted = self.arrivals.batches(spark).drop("batch_id"), self.clicks(spark)
        first = log.where(F.col("late") & (F.col("side") == CHANGE)).groupBy("user_key").agg(F.min("at").alias("_first"))
        concerned = (counted.join(first, "user_key").where(F.col("at") >= F.col("_first")).drop("_first", "violation")
                     .withColumnRenamed("region", "before").withColumn("counted", F.lit(True)))
        aside = _uncounted(log.where("late")).join(counted.select("partition", "position"), ["partition", "position"], "left_anti")
        found = region_at(concerned.unionByName(aside), log.where(F.col("side") == CHANGE)).drop("_matched")
        # Repairs are numbered downwards, the query's own batches upwards.
        lowest = self.enriched.batches(spark).agg(F.min("batch_id")).first()[0]
        self._count(found, min(HANDED_OVER, HANDED_OVER if lowest is None else lowest) - 1)
        for view in self.views:
            view.refresh(spark)


def _uncounted(arrivals: DataFrame) -> DataFrame:
    return arrivals.where(F.col("side") == CLICK).select(
        *schema_names(CLICK_FIELDS), F.lit(None).cast("string").alias("before"), F.lit(False).alias("counted"))


def bounded_counts(spark: SparkSession, arrivals: DataFrame, root: str, batches: int | None = None) -> BoundedJob:
    """Feed stored ``arrivals`` through a job in order of arrival, then repair; returns the job."""
    layout = StreamLayout(root)
    job = BoundedJob(root, [layout.view()])
    replay({"topic_arrivals": arrivals.withColumn("_at", F.unix_micros("arrived"))}, layout,
           lambda: job.start(layout.read(spark, "topic_arrivals", ARRIVAL_SCHEMA)), batches, by="_at")
    job.repair(spark)
    return job


def raw_clicks_per_region_stream_bounded(spark: SparkSession, root: str, batches: int | None = None) -> DataFrame:
    """Live counts per region from raw topics by record time, with state that doesn't grow with the run."""
    job = bounded_counts(spark, TableSet(spark, root).arrivals(), new_run_dir(spark, "raw_clicks_per_region_stream_bounded"), batches)
    return job.views[0].read(spark)
