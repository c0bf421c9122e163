"""Users gained and lost per region and week, estimated from small stored summaries.

One pass over the clicks writes a theta sketch of the users of each region and day. Sketches of days
merge into those of weeks, and the difference of two weeks' sketches estimates who came and who left,
so later reports need no clicks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.timeutil import utc_day
from keyflow.plans.enrich import flagged_clicks
from keyflow.session import new_run_dir

# Entries a sketch keeps, as a power of two: exact up to there, beyond it a standard error below 1%.
SKETCH_BITS = 14


def daily_users(flagged: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """A sketch of the distinct users of each region and UTC day among the valid clicks: ``region, day, users``."""
    # Users enter as hashes, since sketches pass over empty strings.
    return (flagged.where("violation is null").groupBy("region", utc_day("ts").alias("day"))
            .agg(F.theta_sketch_agg(F.xxhash64("user_key"), bits).alias("users")))


def monday(day: Column | str) -> Column:
    """The Monday that a date's week starts with."""
    return F.date_sub(F.next_day(day, "Mon"), 7)


def weekly_change(daily: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Users of each region and week, those gained since the week before and those lost, from ``daily_users``.

    There is a row for each week in which the region has users or had some the week before, up to the
    last week of all. ``approx_gained`` and ``approx_lost`` err in proportion to the users of both weeks
    together.
    """
    weeks = daily.groupBy("region", monday("day").alias("week")).agg(F.theta_union_agg("users", bits).alias("users"))
    before = weeks.select("region", F.date_add("week", 7).alias("week"), F.col("users").alias("before"))
    pairs = weeks.join(before, ["region", "week"], "full").where(F.col("week") <= daily.select(F.max(monday("day"))).scalar())

    def beyond(one: str, other: str) -> Column:
        """Users in sketch ``one`` but not in ``other``; a missing sketch holds nobody."""
        left = F.when(F.col(other).isNull(), F.col(one)).otherwise(F.theta_difference(one, other))
        return F.coalesce(F.theta_sketch_estimate(left), F.lit(0)).cast("double")

    return pairs.select("region", "week", F.coalesce(F.theta_sketch_estimate("users"), F.lit(0)).cast("double").alias("approx_users"),
                        beyond("users", "before").alias("approx_gained"), beyond("before", "users").alias("approx_lost"))


def region_users_gained_lost(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Users gained and lost per region and week; the daily summaries stay in ``out_dir``/daily_users."""
    path = f"{out_dir or new_run_dir(spark, 'region_users_gained_lost')}/daily_users"
    daily_users(flagged_clicks(spark, root)).write.mode("errorifexists").parquet(path)
    return weekly_change(spark.read.parquet(path))
