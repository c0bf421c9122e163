"""Running totals per key in a fixed order, without loading a hot key onto one task.

For every row: the count (or sum of ``value``) of the rows of its key up to and including it,
ordered by ``(by, *tie_breakers)``. This is the per-event update stream of a keyed aggregate
(each row carries the new absolute total) and the 1-based rank of a record within its key.

A window partitioned by the key alone would give each key one task; with a dozen regions that is
a dozen tasks for the whole table. Hot keys are cut into pieces of the ordering column (see
``skew``): the window runs per ``(key, piece)`` and each row adds the total of the earlier pieces
of its key, taken from a per-piece partial aggregate. Rows of keys that are not hot need no
offset. Rows with a null ``by`` are ordered first within their key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.skew import PIECE, PIECES, SplitPolicy, hot_key_ranges, resolve, tag_pieces


def running_total(df: DataFrame, keys: Sequence[str], by: str, out: str, *,
                  value: str | None = None, tie_breakers: Sequence[str] = (), null_keys: bool = True,
                  policy: SplitPolicy | None = None) -> DataFrame:
    """``df`` plus column ``out``: the running count, or running sum of ``value``, per key.

    With ``value`` given the sum has the type of ``value`` (use decimal for exact totals); rows
    with a null ``value`` add nothing. Ties in the full ordering must not occur.
    null_keys: whether rows with a null key are counted, as those of one more key. If not, they get a
        null ``out`` in the same pass, spread over all tasks however many they are.
    """
    policy = resolve(policy, df)
    keys = list(keys)
    order = [by, *tie_breakers]
    counted = F.lit(True)
    if not null_keys:
        for k in keys:
            counted &= F.col(k).isNotNull()
    hot = hot_key_ranges(df.where(counted).select(*keys, by), keys, by, policy)
    tagged = tag_pieces(df, hot, keys, by)
    if not null_keys:
        tagged = tagged.withColumn(PIECE, F.when(counted, F.col(PIECE)).otherwise(F.hash(*order)))
    measure = F.lit(1).cast("bigint") if value is None else F.col(value)
    w = (Window.partitionBy(*keys, PIECE).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = tagged.withColumn(out, F.sum(measure).over(w) if value is not None else F.count(F.lit(1)).over(w))

    piece_totals = (tagged.where(F.col(PIECES).isNotNull())
                    .groupBy(*keys, PIECE)
                    .agg((F.sum(measure) if value is not None else F.count(F.lit(1))).alias("_t")))
    offsets = (piece_totals
               .withColumn("_off", F.sum("_t").over(
                   Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)))
               .where(F.col("_off").isNotNull())
               .select(*keys, PIECE, "_off"))
    joined = inner.join(offsets, on=[*keys, PIECE], how="left")
    total = (F.col(out) + F.coalesce(F.col("_off"), F.lit(0).cast(inner.schema[out].dataType))).cast(inner.schema[out].dataType)
    return joined.withColumn(out, total if null_keys else F.when(counted, total)).select(*df.columns, out)
