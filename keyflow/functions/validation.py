"""Defaulting and validation of joined clicks.

A click whose user has no region (never set, or deleted) is counted under ``UNKNOWN``. After
that default, a click is invalid if its region is empty (``region must be set``), otherwise if
its clicks are negative (``clicks must not be negative``). The region rule is checked first,
so a click with both faults carries only the region message. A blank ``' '`` region and zero
clicks are valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_REGION = "UNKNOWN"
REGION_NOT_SET = "region must be set"
NEGATIVE_CLICKS = "clicks must not be negative"


def default_region(region: Column | str, default: str = DEFAULT_REGION) -> Column:
    """Replace null only: '', ' ' and other values stay as they are."""
    region = F.col(region) if isinstance(region, str) else region
    return F.coalesce(region, F.lit(default))


def violation(region: Column | str, value: Column | str) -> Column:
    """The first rule a (defaulted) region and value break, or null when valid."""
    region = F.col(region) if isinstance(region, str) else region
    value = F.col(value) if isinstance(value, str) else value
    return (F.when(region.isNull() | (region == ""), F.lit(REGION_NOT_SET))
            .when(value < 0, F.lit(NEGATIVE_CLICKS)))


def fail_fast(df: DataFrame, region: str, value: str) -> DataFrame:
    """Keep every row, but fail the job on the first invalid one with its message.

    The check sits in a filter, not in a projected column: a projected column that nothing
    reads afterwards (for example under ``count(*)``) would be pruned and bad rows would pass.
    One ordered CASE keeps the region rule ahead of the clicks rule.
    """
    check = (F.when(F.col(region).isNull() | (F.col(region) == ""), F.raise_error(F.lit(REGION_NOT_SET)))
             .when(F.col(value) < 0, F.raise_error(F.lit(NEGATIVE_CLICKS)))
             .otherwise(F.lit(True)))
    return df.where(check)
