"""Changelog (upsert table) operators.

A changelog is a stream of ``(key, value, order)`` changes where the change with the greatest
order wins and a null value deletes the key. Reading it as a table, or as the history of
intervals during which each value held, are both partial aggregates or as-of lookups, so no
task ever holds a whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.asof import asof_join
from keyflow.operators.skew import SplitPolicy


def distinct_records(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """One row per record identity (e.g. ``seq``); rows equal in it are copies of one record."""
    return df.dropDuplicates(list(identity))


def latest_per_key(changes: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str], *, deletes_on: str | None = None) -> DataFrame:
    """The change with the greatest ``order`` per key, as ``keys + columns``.

    With ``deletes_on`` set, keys whose latest change has a null in that column are removed --
    after picking the latest change, so a delete hides every older value. Rows with a null key
    are ignored. ``max_by`` aggregates partially on each task before the shuffle, so a key with
    many changes costs one row per task.
    """
    keys, order, columns = list(keys), list(order), list(columns)
    latest = (changes.where(_not_null(keys))
              .groupBy(*keys)
              .agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_latest"))
              .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns]))
    if deletes_on is not None:
        latest = latest.where(F.col(deletes_on).isNotNull())
    return latest


def validity_intervals(changes: DataFrame, keys: Sequence[str], seq: str, value: str,
                       ts: str | None = None, *, policy: SplitPolicy | None = None) -> DataFrame:
    """One row per distinct change: ``keys, value, from_seq, to_seq[, from_ts]``.

    ``to_seq`` is the ``seq`` of the same key's next change, or null for its last change; an
    event of that key with ``from_seq < seq < to_seq`` sees ``value``. The next change is an
    as-of lookup in descending ``seq`` order, so hot keys are split like any other lookup.
    """
    keys = list(keys)
    base = changes.where(_not_null(keys)).select(*keys, seq, value, *([ts] if ts else []))
    events = base.withColumn("_rev", -F.col(seq))
    nexts = base.select(*keys, (-F.col(seq)).alias("_rev"), F.col(seq).alias("to_seq"))
    joined = asof_join(events, nexts, on=keys, by="_rev", values=["to_seq"], inclusive=False,
                       drop_copies=True, policy=policy)
    cols = [*keys, F.col(value), F.col(seq).alias("from_seq"), F.col("to_seq")]
    if ts:
        cols.append(F.col(ts).alias("from_ts"))
    return joined.select(*cols)


def _not_null(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
