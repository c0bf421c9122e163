"""Jobs over the region changelog: the current table, users per region, validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import latest_per_key, validity_intervals
from keyflow.operators.skew import SplitPolicy
from keyflow.sources import TableSet


def current_regions(changes: DataFrame) -> DataFrame:
    """The upsert table: per exact user key, the change with the greatest ``seq`` unless it is a
    delete. Columns ``user_key, region, ts, seq``."""
    return latest_per_key(changes, ["user_key"], ["seq"], ["region", "ts", "seq"],
                          deletes_on="region")


def latest_user_regions(spark: SparkSession, root: str) -> DataFrame:
    """The region changelog read as a table: the current region of each user."""
    return current_regions(TableSet(spark, root).region_changes())


def users_per_current_region(changes: DataFrame) -> DataFrame:
    """Number of users per current region value, as stored (no folding of case or blanks)."""
    return current_regions(changes).groupBy("region").agg(F.count(F.lit(1)).alias("n_users"))


def users_per_region(spark: SparkSession, root: str) -> DataFrame:
    """Users per current region of the user-to-region table."""
    return users_per_current_region(TableSet(spark, root).region_changes())


def region_history(changes: DataFrame, policy: SplitPolicy | None = None) -> DataFrame:
    """Validity intervals: ``from_seq, user_key, region, to_seq, from_ts`` per distinct change."""
    intervals = validity_intervals(changes, ["user_key"], "seq", "region", ts="ts", policy=policy)
    return intervals.select("from_seq", "user_key", "region", "to_seq", "from_ts")


def user_region_history(spark: SparkSession, root: str) -> DataFrame:
    """The region changelog as validity intervals per user."""
    return region_history(TableSet(spark, root).region_changes())
