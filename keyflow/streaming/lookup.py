"""The click-count application on micro-batches: look regions up, validate, count.

Clicks and region changes reach a query as one stream of arrivals (``typed_arrivals`` or
``topic_arrivals``). Each micro-batch runs as DataFrame jobs, with the point-in-time join of the
batch jobs, so hot users are split here too. What a later batch has to know lies in tables written
once per batch (see ``sinks``): each user's latest region, and how far each log has been read. A batch
reads them as the batch before left them, so a replay gives the same rows. The totals per region are
streaming aggregations over the clicks written here (see ``views``).

A log is whatever delivers its records in order of ``position``: a topic partition, or one user's
rows of a typed stream. A position already passed is a copy, and it is dropped. Typed streams have as
many logs as users, so only the end of each whole stream is remembered. Rows beyond it are new; the
rare others are compared with what the job has written for their users.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.codecs import bytes_long, long_decode_error, utf8_text
from keyflow.functions.validation import default_region, violation
from keyflow.operators import asof_join, latest_per_key
from keyflow.sources.tables import CLICK_TOPIC, REGION_TOPIC
from keyflow.streaming.sinks import BatchTable, schema_names
from keyflow.streaming.views import View

CLICK, CHANGE = "click", "change"
ORDER = ["at", "partition", "position"]
TYPED_LOG, TOPIC_LOG = ("side",), ("side", "partition")
USER_LOG = ("side", "user_key")
# Sorts before every arrival.
BEFORE_ALL = -(1 << 63)
CLICK_FIELDS = "user_key string, partition int, position bigint, at bigint, clicks bigint, ts timestamp, error string"
CHANGE_FIELDS = "user_key string, region string, at bigint, partition int, position bigint"


def typed_arrivals(clicks: DataFrame, changes: DataFrame) -> DataFrame:
    """Typed clicks and region changes as arrivals, ordered by their common ``seq``."""
    clicks = clicks.where(F.col("clicks").isNotNull()).withColumns({"side": F.lit(CLICK), "region": F.lit(None).cast("string")})
    changes = changes.withColumns({"side": F.lit(CHANGE), "clicks": F.lit(None).cast("bigint")})
    return (clicks.unionByName(changes).where(F.col("user_key").isNotNull())
            .select("side", "user_key", F.lit(0).alias("partition"), F.col("seq").alias("position"), F.col("seq").alias("at"),
                    "clicks", "ts", "region", F.lit(None).cast("string").alias("error")))


def topic_arrivals(records: DataFrame, at: str = "timestamp", keep: Sequence[str] = ()) -> DataFrame:
    """Raw records of both topics as arrivals, ordered by the time in column ``at``, plus the columns ``keep``.

    Records without a key and clicks without a value are left out. A click that can't be decoded
    stays, with the reason in ``error``.
    """
    click = F.col("topic") == CLICK_TOPIC
    return (records.where(click & F.col("value").isNotNull() | (F.col("topic") == REGION_TOPIC))
            .select(F.when(click, CLICK).otherwise(CHANGE).alias("side"), utf8_text("key").alias("user_key"), "partition",
                    F.col("offset").alias("position"), F.unix_micros(at).alias("at"),
                    F.when(click, bytes_long("value")).alias("clicks"), F.col("timestamp").alias("ts"),
                    F.when(~click, utf8_text("value")).alias("region"), F.when(click, long_decode_error("value")).alias("error"), *keep)
            .where(F.col("user_key").isNotNull()))


def latest_regions(changes: DataFrame) -> DataFrame:
    """Each user's last change: from the latest batch, and within it the last by ``ORDER``."""
    return latest_per_key(changes, ["user_key"], ["learned_in", *ORDER], ["region", "learned_in", *ORDER])


def region_at(clicks: DataFrame, changes: DataFrame) -> DataFrame:
    """``clicks`` once each, with the ``region`` that the changes give them and ``_matched``."""
    return asof_join(clicks, changes.select("user_key", "region", *ORDER), on=["user_key"], by="at", values=["region"],
                     tie_breakers=ORDER[1:], drop_copies=True)


def read_positions(root: str, log: Sequence[str]) -> BatchTable:
    """How far each log has been read."""
    columns = {"side": "side string", "partition": "partition int"}
    return BatchTable(f"{root}/seen", f"{', '.join(columns[c] for c in log)}, position bigint")


def unread(batch: DataFrame, seen: DataFrame, log: Sequence[str]) -> DataFrame:
    """The arrivals beyond the positions ``seen`` in their log; the others are copies."""
    return (batch.join(seen.withColumnRenamed("position", "_seen"), list(log), "left")
            .where(F.col("_seen").isNull() | (F.col("position") > F.col("_seen"))).drop("_seen"))


def positions(seen: DataFrame, fresh: DataFrame, log: Sequence[str]) -> DataFrame:
    """``seen``, moved on by the arrivals ``fresh``."""
    return seen.unionByName(fresh.select(seen.columns)).groupBy(*log).agg(F.max("position").alias("position"))


def enriched_clicks(root: str) -> BatchTable:
    """Every click with its region and violation; ``delta`` is -1 where a correction takes it back."""
    return BatchTable(f"{root}/enriched_clicks", f"{CLICK_FIELDS}, region string, violation string, delta int")


@dataclass(frozen=True)
class RegionJob:
    """What to do with each micro-batch of arrivals (a ``foreachBatch`` function).

    log: the columns that name a log, ``TYPED_LOG`` or ``TOPIC_LOG``.
    corrects: a change that arrives late moves the clicks it applies to, even those counted before.
        Clicks and changes are then kept as tables. A batch rereads the earlier clicks of the users
        whose changes it brings, from the time of the earliest of these changes on. Without it, a
        click keeps the region known when it was processed.
    send: called with the new totals of the first view after each batch, and a rising number.
    """

    root: str
    views: Sequence[View]
    log: tuple[str, ...] = TYPED_LOG
    corrects: bool = False
    send: Callable[[DataFrame, int], None] | None = None

    @property
    def enriched(self) -> BatchTable:
        return enriched_clicks(self.root)

    @property
    def regions(self) -> BatchTable:
        return BatchTable(f"{self.root}/regions", f"{CHANGE_FIELDS}, learned_in bigint")

    @property
    def seen(self) -> BatchTable:
        return read_positions(self.root, self.log)

    def _fresh(self, batch: DataFrame, seen: DataFrame, batch_id: int) -> DataFrame:
        """The arrivals of ``batch`` that are no copies of earlier ones."""
        if self.log != TYPED_LOG:
            return unread(batch, seen, self.log)
        passed = F.lit(False)
        for end in seen.collect():  # a row per side
            passed |= (F.col("side") == end.side) & (F.col("position") <= end.position)
        first = batch.where(passed).agg(F.min("position")).first()[0]
        if first is None:
            return batch
        written = [table.batches(batch.sparkSession).where((F.col("batch_id") < batch_id) & (F.col("position") >= first))
                   .select(F.lit(side).alias("side"), "user_key", "position") for side, table in ((CLICK, self.enriched), (CHANGE, self.regions))]
        reached = written[0].unionByName(written[1]).groupBy(*USER_LOG).agg(F.max("position").alias("position"))
        return batch.where(~passed).unionByName(unread(batch.where(passed), reached, USER_LOG))

    def _look_up(self, clicks: DataFrame, changes: DataFrame, batch_id: int) -> DataFrame:
        """The region that each click's user has when the click is processed."""
        known = self.regions.batch(clicks.sparkSession, batch_id - 1).withColumn("at", F.lit(BEFORE_ALL)).select(changes.columns)
        return region_at(clicks, known.unionByName(changes)).withColumn("delta", F.lit(1)).drop("_matched")

    def _look_up_again(self, clicks: DataFrame, changes: DataFrame, batch_id: int) -> DataFrame:
        """The region of each new click, and both regions of each earlier click that a new change moves."""
        spark = clicks.sparkSession
        old_changes = self.regions.batches(spark).where(F.col("batch_id") < batch_id).select(changes.columns)
        all_changes = old_changes.unionByName(changes)
        new = region_at(clicks, all_changes).withColumn("delta", F.lit(1)).drop("_matched")
        first = changes.agg(F.min("at")).first()[0]
        if first is None:
            return new
        users = changes.select("user_key").distinct()
        earlier = (self.enriched.batches(spark).where((F.col("batch_id") < batch_id) & (F.col("at") >= first))
                   .select(clicks.columns).join(users, "user_key", "left_semi"))
        before = region_at(earlier, old_changes).withColumnRenamed("region", "_before").drop("_matched")
        after = region_at(before, all_changes).where(~F.col("region").eqNullSafe(F.col("_before")))
        both = F.inline(F.array(F.struct(F.col("_before").alias("region"), F.lit(-1).alias("delta")),
                                F.struct("region", F.lit(1).alias("delta"))))
        return new.unionByName(after.select(*clicks.columns, both))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = self.seen.batch(spark, batch_id - 1)
        batch = batch.persist()
        fresh = self._fresh(batch, seen, batch_id)
        clicks = fresh.where(F.col("side") == CLICK).drop("side", "region")
        changes = fresh.where(F.col("side") == CHANGE).select("user_key", "region", *ORDER)

        looked = (self._look_up_again if self.corrects else self._look_up)(clicks, changes, batch_id)
        broken = F.coalesce("error", violation(default_region("region"), "clicks"))
        columns = [*schema_names(CLICK_FIELDS), "region", broken.alias("violation"), "delta"]
        self.enriched.write(looked.select(*columns), batch_id)
        learned = changes.withColumn("learned_in", F.lit(batch_id).cast("bigint"))
        if self.corrects:
            self.regions.write(learned, batch_id)
        else:
            self.regions.write(latest_regions(self.regions.batch(spark, batch_id - 1).unionByName(learned)), batch_id)
        self.seen.write(positions(seen, fresh, self.log), batch_id)
        batch.unpersist()
        for i, view in enumerate(self.views):
            view.refresh(spark, self.send if i == 0 else None)
