"""Visits: each user's clicks grouped by the pauses between them, with the region each began in.

Two clicks of a user in the same stretch of ``pause`` length are never further apart than a pause, so
they belong to one visit. The clicks are therefore first added up per user and stretch, on every task
before the shuffle. What is left to put in order per user is one row per stretch, however many clicks a
shared key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.plans.enrich import flagged_clicks
from keyflow.session import new_run_dir

MINUTE = 60_000_000
PAUSE_MINUTES = 30


def click_stretches(flagged: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Valid clicks added up per user and stretch of time; each invalid click stays by itself.

    ``user_key``, ``first`` and ``last`` (click times), ``region`` (of the first click by time and
    ``seq``), ``n_records``, ``total_clicks``, ``violation`` and, for invalid clicks only, ``seq``.
    Grouping by the violation first keeps invalid clicks together in each file that is written: a reader
    of only these skips the pages without any.
    """
    stretch = F.floor(F.unix_micros("ts") / F.lit(pause_minutes * MINUTE))
    own = F.when(F.col("violation").isNotNull(), F.col("seq")).alias("own_seq")
    return (flagged.groupBy("violation", "user_key", own, stretch.alias("stretch"))
            .agg(F.min("ts").alias("first"), F.max("ts").alias("last"),
                 F.min_by("region", F.struct("ts", "seq")).alias("region"), F.count(F.lit(1)).alias("n_records"),
                 F.sum(F.col("clicks").cast("decimal(38,0)")).alias("total_clicks"))
            .drop("stretch").withColumnRenamed("own_seq", "seq"))


def join_stretches(stretches: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per visit: stretches of a user join unless more than a pause lies between their clicks."""
    in_order = Window.partitionBy("user_key").orderBy("first")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opens = F.when(pause > pause_minutes * MINUTE, 1).otherwise(0)
    numbered = stretches.withColumn("opens", opens).withColumn("visit", F.sum("opens").over(in_order))
    return (numbered.groupBy("user_key", "visit")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.min_by("region", "first").alias("region"), F.sum("n_records").alias("n_records"),
                 F.sum("total_clicks").cast("decimal(38,0)").alias("total_clicks"))
            .drop("visit"))


def user_click_sessions(spark: SparkSession, root: str, out_dir: str | None = None,
                        pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Each user's clicks as visits. Writes ``quarantine`` (invalid clicks, with their reason) and ``sessions``."""
    out_dir = out_dir or new_run_dir(spark, "user_click_sessions")
    click_stretches(flagged_clicks(spark, root), pause_minutes).write.mode("errorifexists").parquet(f"{out_dir}/stretches")
    stretches = spark.read.parquet(f"{out_dir}/stretches")
    (stretches.where("violation is not null")
     .select("seq", "user_key", F.col("total_clicks").cast("bigint").alias("clicks"), F.col("first").alias("ts"), "region", "violation")
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    valid = stretches.where("violation is null")
    join_stretches(valid, pause_minutes).write.mode("errorifexists").parquet(f"{out_dir}/sessions")
    return spark.read.parquet(f"{out_dir}/sessions")
