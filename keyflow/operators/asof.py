"""Point-in-time (as-of) left join of events to a changelog.

Each event row gets the value columns of the latest change row with the same key that precedes
it in the ordering ``(by, side, *tie_breakers)``. With ``inclusive=True`` a change whose ``by``
equals the event's is visible (changes sort first on a tie); with ``inclusive=False`` only
strictly earlier changes are. One output row per event: the join never adds or drops events.
A change with null values (a delete) is found like any other, so it hides older values.

Plan: the two inputs are tagged and unioned, shuffled once on ``(key, piece)`` and scanned by a
running ``last(version, ignorenulls)`` window. ``version`` is a struct of the change values, so a
delete is a non-null struct holding nulls. Hot keys are cut into pieces of the ordering column
(see ``skew``); each piece after the first receives one carry row holding the latest change of
the earlier pieces, computed from a per-piece partial aggregate of the (small) changelog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.skew import PIECE, PIECES, SplitPolicy, all_pieces, has_hot_keys, hot_key_ranges, \
    resolve, tag_pieces

_PHASE = "_phase"
_SIDE = "_side"
_VER = "_ver"
_EV = "_ev"
_FOUND = "_found"
MATCHED = "_matched"


def asof_join(events: DataFrame, changes: DataFrame, on: Sequence[str], by: str,
              values: Sequence[str], *, tie_breakers: Sequence[str] = (), inclusive: bool = True,
              drop_copies: bool = False, policy: SplitPolicy | None = None) -> DataFrame:
    """Left as-of join; returns the event columns, the ``values`` and a boolean ``_matched``.

    events, changes: both carry the key columns ``on``, the ordering column ``by`` (a number or
        timestamp) and the ``tie_breakers``; ``changes`` also carries ``values``.
    drop_copies: event rows equal in ``by`` and ``tie_breakers`` are copies of one record; keep
        one. The copies meet in the join's own sort, so this costs no extra shuffle.
    policy: when to cut a hot key (by event rows) into pieces; by default the session's.

    Events and changes with a null key or ``by`` are dropped: such rows can never be joined, and
    callers decide beforehand whether they count (the click jobs drop null keys by rule).
    """
    policy = resolve(policy, events)
    on = list(on)
    values = list(values)
    tbs = list(tie_breakers)
    order_cols = [by, *tbs]
    ev_side, ch_side = (1, 0) if inclusive else (0, 1)

    event_cols = events.columns
    # The key and ordering columns are common to both sides; the events' others travel under names of their own.
    carried = {c: f"{_EV}_{c}" for c in event_cols if c not in on and c not in order_cols}

    usable = events.where(F.col(by).isNotNull() & _keys_not_null(on))
    changes = changes.where(F.col(by).isNotNull() & _keys_not_null(on))

    hot = hot_key_ranges(usable.select(*on, by), on, by, policy)
    ev_rows = (tag_pieces(usable, hot, on, by)
               .select(*on, PIECE, F.lit(1).alias(_PHASE), *order_cols, F.lit(ev_side).alias(_SIDE),
                       F.lit(None).cast(_struct_type(changes, values)).alias(_VER), *[F.col(c).alias(a) for c, a in carried.items()]))
    no_event = [F.lit(None).cast(ev_rows.schema[a].dataType).alias(a) for a in carried.values()]
    ch_tagged = tag_pieces(changes.select(*on, *order_cols, *values), hot, on, by)
    rows = ev_rows.unionByName(ch_tagged.select(*on, PIECE, F.lit(1).alias(_PHASE), *order_cols, F.lit(ch_side).alias(_SIDE),
                                                F.struct(*values).alias(_VER), *no_event))
    if has_hot_keys(hot):
        # Latest change of each hot piece, then the latest over all earlier pieces: the carry.
        last_in_piece = (ch_tagged.where(F.col(PIECES).isNotNull())
                         .groupBy(*on, PIECE)
                         .agg(F.max_by(F.struct(*values), F.struct(*order_cols)).alias("_last")))
        carry = (all_pieces(hot, on)
                 .join(last_in_piece, on=[*on, PIECE], how="left")
                 .withColumn("_carry", F.last("_last", ignorenulls=True).over(
                     Window.partitionBy(*on).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)))
                 .where(F.col("_carry").isNotNull()))
        rows = rows.unionByName(carry.select(*on, PIECE, F.lit(0).alias(_PHASE),
                                             *[F.lit(None).cast(ev_rows.schema[c].dataType).alias(c) for c in order_cols],
                                             F.lit(ch_side).alias(_SIDE), F.col("_carry").alias(_VER), *no_event))

    # All window functions take plain columns, so that one pass over the sorted rows computes them.
    w = Window.partitionBy(*on, PIECE).orderBy(_PHASE, by, _SIDE, *tbs)
    found = F.last(_VER, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = {c: f"_before_{c}" for c in (_SIDE, *order_cols)} if drop_copies else {}
    scanned = rows.select("*", found.alias(_FOUND), *[F.lag(c).over(w).alias(b) for c, b in before.items()])
    matched = scanned.where((F.col(_SIDE) == F.lit(ev_side)) & (F.col(_PHASE) == 1))
    if drop_copies:
        copy = F.lit(True)
        for c, b in before.items():
            copy &= F.col(c).eqNullSafe(F.col(b))
        matched = matched.where(~copy)
    matched = matched.select(*on, *order_cols, *[F.col(a).alias(c) for c, a in carried.items()],
                             *[F.col(f"{_FOUND}.{v}").alias(v) for v in values], F.col(_FOUND).isNotNull().alias(MATCHED))
    return matched.select(*event_cols, *values, MATCHED)


def _keys_not_null(on: list[str]):
    cond = F.lit(True)
    for k in on:
        cond = cond & F.col(k).isNotNull()
    return cond


def _struct_type(df: DataFrame, cols: list[str]):
    from pyspark.sql.types import StructField, StructType
    return StructType([StructField(c, df.schema[c].dataType, True) for c in cols])
