"""Replaying stored tables as ordered micro-batches of a file stream.

A backfill or a test of a streaming job needs the same rows to arrive as a live log would: in
``seq`` order, cut into micro-batches. The tables are sliced on cut points of their ordering
column, and slice ``i`` of every table is written to ``<folder>/chunk=<i>`` just before the
streaming queries are triggered, so one trigger sees exactly the rows of one slice of every
input. Slices are filtered scans (the predicate reaches the Parquet reader), never collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUT_ACCURACY = 10_000
ROWS_PER_FILE = 500_000


def seq_cuts(tables: Sequence[DataFrame], batches: int, col: str = "seq") -> list[int]:
    """Up to ``batches - 1`` increasing cut points of the shared ordering column.

    Approximate quantiles of all tables together, so slices hold similar row counts.
    """
    if batches <= 1:
        return []
    union = reduce(DataFrame.unionByName, [t.select(F.col(col).alias("_o")) for t in tables])
    probs = [i / batches for i in range(1, batches)]
    cuts = union.agg(F.percentile_approx("_o", probs, CUT_ACCURACY)).first()[0] or []
    return sorted({int(c) for c in cuts})


def slice_condition(col: str, lo: int | None, hi: int | None) -> Column:
    """``lo < col <= hi``, either side open when None."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) > F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return cond


def slice_bounds(cuts: Sequence[int]) -> list[tuple[int | None, int | None]]:
    """Consecutive ``(lo, hi]`` ranges covering everything, given the cut points."""
    edges: list[int | None] = [None, *cuts, None]
    return list(zip(edges[:-1], edges[1:]))


def write_slice(df: DataFrame, folder: str, index: int, condition: Column) -> None:
    """Write the rows of one slice as the next chunk of a stream source folder.

    A slice of an ordered table comes from few of its files. Small files let all tasks read it.
    """
    df.where(condition).write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(f"{folder}/chunk={index:05d}")


def partition_cuts(records: DataFrame, batches: int, group: Sequence[str] = ("topic", "partition"),
                   position: str = "offset") -> DataFrame:
    """Per log partition, cut points of the position column: ``group..., _cuts array<bigint>``.

    Slicing each partition at its own cut points keeps every partition's order, as a consumer
    that fetches partitions independently would see it. One row per log partition.
    """
    probs = [i / batches for i in range(1, batches)] or [1.0]
    return (records.groupBy(*group)
            .agg(F.percentile_approx(position, probs, CUT_ACCURACY).cast("array<bigint>").alias("_cuts")))


def slice_index(position: Column, cuts: Column) -> Column:
    """The slice a position falls into: the number of cut points below it."""
    return F.size(F.filter(cuts, lambda c: c < position))
