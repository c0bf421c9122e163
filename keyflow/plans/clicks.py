"""Jobs over the click stream alone: reading it, dropping unusable events, per-user aggregates,
skew and resend reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import distinct_records
from keyflow.sources import TableSet

CLICK_COLUMNS = ["seq", "user_key", "clicks", "ts"]


def usable_clicks(clicks: DataFrame) -> DataFrame:
    """Events with both a key and a value; the join drops the others before counting."""
    return clicks.where(F.col("user_key").isNotNull() & F.col("clicks").isNotNull())


def distinct_clicks(clicks: DataFrame) -> DataFrame:
    """One row per ``seq``: copies of a record collapse, resends (new ``seq``) stay."""
    return distinct_records(clicks, ["seq"])


def read_click_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every click record once, with its stored values and nothing filtered."""
    return distinct_clicks(TableSet(spark, root).clicks()).select(*CLICK_COLUMNS)


def valid_click_events(spark: SparkSession, root: str) -> DataFrame:
    """Click records with a non-null key and value; every other value is kept as stored."""
    clicks = usable_clicks(TableSet(spark, root).clicks())
    return distinct_clicks(clicks).select(*CLICK_COLUMNS)


def per_user(clicks: DataFrame, measure: str) -> DataFrame:
    """Records per exact user key: ``n_records`` (count) or ``total_clicks`` (exact decimal sum).

    Copies collapse first (a shuffle on ``seq``); the aggregate then combines on each task before
    the shuffle on the key, so a hot key costs one partial row per task.
    """
    records = distinct_clicks(usable_clicks(clicks))
    if measure == "count":
        agg = F.count(F.lit(1)).alias("n_records")
    else:
        agg = F.sum(F.col("clicks").cast("decimal(38,0)")).alias("total_clicks")
    return records.groupBy("user_key").agg(agg)


def clicks_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Count of click records per user key over all time."""
    return per_user(TableSet(spark, root).clicks(), "count")


def click_sum_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Sum of clicks per user key over all time, as decimal(38,0) so it never wraps."""
    return per_user(TableSet(spark, root).clicks(), "sum")


def hot_keys(clicks: DataFrame, p: float = 0.01) -> DataFrame:
    """Keys holding at least share ``p`` of all records: ``user_key, n_records, share``.

    The total is a scalar subquery (a separate one-row aggregate), not a join or a global
    window, so the per-key counts stay distributed.
    """
    counts = per_user(clicks, "count")
    total = counts.select(F.sum("n_records")).scalar()
    return (counts.where(F.col("n_records") >= F.lit(p) * total)
            .select("user_key", "n_records", (F.col("n_records") / total).cast("double").alias("share")))


def hot_user_keys(spark: SparkSession, root: str, p: float = 0.01) -> DataFrame:
    """Skew report: user keys with at least one percent (``p``) of all click records."""
    return hot_keys(TableSet(spark, root).clicks(), p)


def resent_clicks(clicks: DataFrame) -> DataFrame:
    """Groups of records equal in ``(user_key, clicks, ts)`` at two or more log positions.

    Nulls group with nulls. Output: ``user_key, clicks, ts, n_copies, first_seq``.
    """
    records = distinct_clicks(clicks)
    return (records.groupBy("user_key", "clicks", "ts")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min("seq").alias("first_seq"))
            .where(F.col("n_copies") >= 2))


def duplicate_click_report(spark: SparkSession, root: str) -> DataFrame:
    """Clicks the producer sent more than once (same user, clicks and time, another seq)."""
    return resent_clicks(TableSet(spark, root).clicks())
