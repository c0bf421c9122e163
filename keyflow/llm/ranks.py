"""Ranks within groups, when one group may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task numbers, about.
CHUNK_ROWS = 50_000


def rank_within(rows: DataFrame, groups: list[str], order: str, ties: list[str], total: int) -> DataFrame:
    """``rows`` plus ``rank``: 0, 1, 2, ... within each group by ``order``, then ``ties``.

    ``order`` is a column of evenly spread longs, such as a hash. Its range is cut into chunks, rows
    are numbered within their chunk, and the counts of the earlier chunks are added, so no task
    sees a whole hot group. ``total`` is the number of rows.
    """
    chunks = max(1, -(-total // CHUNK_ROWS))
    # The upper 31 bits of the hash choose the chunk, so chunks follow the order.
    upper = F.shiftright(F.col(order), 33) + F.lit(1 << 30)
    dealt = rows.withColumn("_chunk", F.floor(upper * F.lit(chunks) / F.lit(float(1 << 31))).cast("int"))
    counts = dealt.groupBy(*groups, "_chunk").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*(F.col(g).alias(f"_{g}") for g in groups), F.col("_chunk").alias("_at"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*groups, "_chunk").orderBy(order, *ties)
    numbered = dealt.withColumn("_row", F.row_number().over(within) - 1)
    same = F.col("_chunk") == F.col("_at")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    return numbered.join(offsets, same).select(*rows.columns, (F.col("_row") + F.col("_before")).alias("rank"))
