"""Point-in-time enrichment of clicks with their user's region, and reports built on it.

The lookup follows arrival order: a click sees the change of its exact user key with the
greatest ``seq`` below its own. A later move never re-attributes a click. The event-time variant
orders by ``(ts, seq)`` instead and lets a change with the click's own ``ts`` apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.validation import default_region, violation
from keyflow.operators import asof_join
from keyflow.operators.asof import MATCHED
from keyflow.operators.skew import SplitPolicy
from keyflow.plans.changelog import current_regions
from keyflow.plans.clicks import distinct_clicks, usable_clicks
from keyflow.sources import TableSet

ARRIVAL = "arrival"
EVENT_TIME = "event_time"


def lookup_regions(clicks: DataFrame, changes: DataFrame, order: str = ARRIVAL,
                   policy: SplitPolicy | None = None) -> DataFrame:
    """Usable, distinct clicks with the region in force for them (null when none or deleted).

    Columns ``seq, user_key, clicks, ts, region, _matched``. Copies of a click meet in the
    join's own sort and collapse there, so the clicks are shuffled once.
    """
    events = usable_clicks(clicks).select("seq", "user_key", "clicks", "ts")
    table = changes.where(F.col("user_key").isNotNull()).select("user_key", "region", "ts", "seq")
    if order == ARRIVAL:
        return asof_join(events, table.select("user_key", "seq", "region"), on=["user_key"], by="seq",
                         values=["region"], drop_copies=True, policy=policy)
    if order == EVENT_TIME:
        ev = events.withColumn("_t", F.unix_micros("ts"))
        ch = table.select("user_key", F.unix_micros("ts").alias("_t"), "seq", "region")
        joined = asof_join(ev, ch, on=["user_key"], by="_t", values=["region"], tie_breakers=["seq"],
                           inclusive=True, drop_copies=True, policy=policy)
        return joined.drop("_t")
    raise ValueError(f"unknown lookup order {order!r}")


def flag_clicks(enriched: DataFrame) -> DataFrame:
    """Default the region to ``UNKNOWN`` and flag the first rule each click breaks."""
    return (enriched.withColumn("region", default_region("region"))
            .withColumn("violation", violation("region", "clicks")))


def clicks_asof_region(spark: SparkSession, root: str) -> DataFrame:
    """Every click with the region its user had when the click arrived (null if none)."""
    t = TableSet(spark, root)
    return lookup_regions(t.clicks(), t.region_changes()).select("seq", "user_key", "clicks", "ts", "region")


def clicks_with_region(spark: SparkSession, root: str) -> DataFrame:
    """Every click with its point-in-time region, ``UNKNOWN`` when the user had none."""
    t = TableSet(spark, root)
    enriched = lookup_regions(t.clicks(), t.region_changes())
    return enriched.select("seq", default_region("region").alias("region"), "clicks")


def region_keyed_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Joined clicks re-keyed by region: ``seq, key (region), value (clicks), ts``; no user."""
    t = TableSet(spark, root)
    enriched = lookup_regions(t.clicks(), t.region_changes())
    return enriched.select("seq", default_region("region").alias("key"), F.col("clicks").alias("value"), "ts")


def flagged_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Every joined click with the first validation rule it breaks (null when valid)."""
    t = TableSet(spark, root)
    return flag_clicks(lookup_regions(t.clicks(), t.region_changes()))


def latest_region_lookup(clicks: DataFrame, changes: DataFrame) -> DataFrame:
    """Clicks joined to their user's final region (the static-table lookup), ``UNKNOWN`` if none.

    An ordinary left join: the current table has one row per user, and adaptive execution
    splits the partition of a hot user key on the click side.
    """
    events = distinct_clicks(usable_clicks(clicks)).select("seq", "user_key", "clicks", "ts")
    table = current_regions(changes).select("user_key", F.col("region").alias("_final"))
    return (events.join(table, on="user_key", how="left")
            .withColumn("region", default_region("_final")).drop("_final"))


def clicks_latest_region(spark: SparkSession, root: str) -> DataFrame:
    """Every click with its user's final region instead of the one in force on arrival."""
    t = TableSet(spark, root)
    return latest_region_lookup(t.clicks(), t.region_changes()).select("seq", "user_key", "clicks", "region")


def reattribution(clicks: DataFrame, changes: DataFrame, policy: SplitPolicy | None = None) -> DataFrame:
    """Clicks and click sums per (region at click, region now)."""
    at_click = lookup_regions(clicks, changes, policy=policy).select(
        "seq", "user_key", "clicks", default_region("region").alias("region_at_click"))
    now = current_regions(changes).select("user_key", F.col("region").alias("_final"))
    pairs = (at_click.join(now, on="user_key", how="left")
             .withColumn("region_now", default_region("_final")))
    return (pairs.groupBy("region_at_click", "region_now")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum(F.col("clicks").cast("decimal(38,0)")).alias("total_clicks")))


def region_reattribution(spark: SparkSession, root: str) -> DataFrame:
    """Audit of clicks that would move if counted by the user's final region."""
    t = TableSet(spark, root)
    return reattribution(t.clicks(), t.region_changes())


def unmatched_users(clicks: DataFrame, changes: DataFrame, policy: SplitPolicy | None = None) -> DataFrame:
    """Users with clicks that found no region: ``user_key, n_unmatched, n_clicks, first_unmatched_seq``."""
    enriched = lookup_regions(clicks, changes, policy=policy)
    unmatched = F.col("region").isNull()
    return (enriched.groupBy("user_key")
            .agg(F.count(F.when(unmatched, F.lit(1))).alias("n_unmatched"),
                 F.count(F.lit(1)).alias("n_clicks"),
                 F.min(F.when(unmatched, F.col("seq"))).alias("first_unmatched_seq"))
            .where(F.col("n_unmatched") > 0))


def unmatched_click_users(spark: SparkSession, root: str) -> DataFrame:
    """Users whose clicks arrived while they had no region (counted under UNKNOWN)."""
    t = TableSet(spark, root)
    return unmatched_users(t.clicks(), t.region_changes())


# Size of the HyperLogLog sketches, as a power of two. Small regions are counted nearly exactly,
# large ones within 1-2%, and the sketches merge across tasks like any partial aggregate.
SKETCH_BITS = 14


def approx_users(flagged: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct users per region among valid clicks: ``region, approx_users``."""
    return (flagged.where(F.col("violation").isNull())
            .groupBy("region")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_key", F.lit(bits))).cast("double").alias("approx_users")))


def approx_users_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per point-in-time region among valid clicks, estimated within 5%."""
    t = TableSet(spark, root)
    return approx_users(flag_clicks(lookup_regions(t.clicks(), t.region_changes())))


__all__ = ["ARRIVAL", "EVENT_TIME", "MATCHED", "approx_users", "approx_users_per_region",
           "clicks_asof_region", "clicks_latest_region", "clicks_with_region", "flag_clicks",
           "flagged_clicks", "latest_region_lookup", "lookup_regions", "reattribution",
           "region_keyed_clicks", "region_reattribution", "unmatched_click_users", "unmatched_users"]
