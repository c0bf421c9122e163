"""Cutting hot keys into contiguous ranges of an ordering column.

Order-dependent per-key work (point-in-time lookups, running totals) needs a key's rows in one
ordered partition. A key that holds a large share of all rows (a pooled ``guest`` user, one of a
dozen regions) would then load a single task with that whole share. Instead, each key with more
than ``rows_per_split`` rows is cut at quantiles of its ordering column into
``ceil(rows / rows_per_split)`` pieces of about as many rows each, also where the rows come in
bursts. Work runs per ``(key, piece)``. The operators then stitch the pieces together with a small
per-piece summary (the state carried into a piece, or the total of the pieces before it), which
stays exact. Rows that are equal in the ordering column always share a piece.

The table of hot keys has at most ``rows / rows_per_split`` rows. It is computed once and written,
so every branch of a plan sees the same keys, and Spark knows its size: it is broadcast while it is
small and joined by a shuffle otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.session import stage

PIECE = "_piece"
PIECES = "_pieces"
LO = "_lo"
HI = "_hi"
CUTS = "_cuts"
CELL = "_cell"


@dataclass(frozen=True)
class SplitPolicy:
    """When and how finely to cut a hot key.

    rows_per_split: a key with more rows than this is cut into pieces of about this many rows.
    """

    rows_per_split: int = 2_000_000

    @classmethod
    def from_conf(cls, spark) -> "SplitPolicy":
        """The policy named by the session setting ``keyflow.split.rowsPerSplit``, or the default."""
        rows = spark.conf.get("keyflow.split.rowsPerSplit", None)
        return cls(int(rows) if rows else cls.rows_per_split)


def resolve(policy: SplitPolicy | None, df: DataFrame) -> SplitPolicy:
    """``policy`` if given, else the one set on the session of ``df``."""
    return policy if policy is not None else SplitPolicy.from_conf(df.sparkSession)


def hot_key_ranges(df: DataFrame, keys: list[str], by: str, policy: SplitPolicy | None = None) -> DataFrame:
    """Hot keys with the range ``[_lo, _hi]`` of ``by`` they span and their number of ``_pieces``.

    One partial aggregate over the key and ordering columns only (the scan reads just those),
    written as a small table. Every key with more than ``policy.rows_per_split`` rows is in it. If
    there are any, a second pass over their rows adds ``_cuts``: the values of ``by`` at which the
    pieces after the first begin.
    """
    policy = resolve(policy, df)
    stats = (df.where(F.col(by).isNotNull())
             .groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"), F.min(by).alias(LO), F.max(by).alias(HI)))
    hot = stats.where(F.col("_n") > F.lit(policy.rows_per_split))
    hot = stage(hot.select(*keys, LO, HI, F.ceil(F.col("_n") / F.lit(policy.rows_per_split)).cast("int").alias(PIECES)),
                "hot-keys")
    most = hot.agg(F.max(PIECES)).first()[0]
    if most is None:
        return hot
    shares = [i / most for i in range(1, most)]
    quantiles = (df.where(F.col(by).isNotNull()).join(hot.select(*keys), keys).groupBy(*keys)
                 .agg(F.percentile_approx(by, shares, max(10_000, 20 * most)).alias("_quantiles")))
    own = F.transform(F.sequence(F.lit(1), F.col(PIECES) - 1),
                      lambda i: F.element_at("_quantiles", F.floor(i * F.lit(most) / F.col(PIECES)).cast("int")))
    cut = hot.join(quantiles, keys).withColumn(CUTS, F.array_distinct(own))
    return stage(cut.select(*keys, LO, HI, (F.size(CUTS) + 1).alias(PIECES), CUTS), "hot-keys")


def has_hot_keys(hot: DataFrame) -> bool:
    """Whether ``hot_key_ranges`` found any; only then are there cuts."""
    return CUTS in hot.columns


def cell_of(by: Column, lo: Column, hi: Column, pieces: Column) -> Column:
    """Index of the equal-width cell of ``[lo, hi]`` holding ``by``; there are as many as pieces.

    Monotone in ``by``. Values outside the range (rows of the other input of a join) fall into the
    first or last cell. Keys that are not hot (``pieces`` null) have the single cell 0.
    """
    width = (hi.cast("double") - lo.cast("double") + F.lit(1.0)) / pieces.cast("double")
    idx = F.floor((by.cast("double") - lo.cast("double")) / width).cast("int")
    clamped = F.greatest(F.lit(0), F.least(pieces - F.lit(1), idx))
    return F.when(pieces.isNull(), F.lit(0)).otherwise(clamped).cast("int")


def _piece_ranges(hot: DataFrame, keys: list[str]) -> DataFrame:
    """Each piece with the values it runs ``_from`` and ``_to`` (null: open), once per cell that it meets."""
    pieces = F.transform(F.sequence(F.lit(0), F.size(CUTS)), lambda i: F.struct(
        i.alias(PIECE), F.get(CUTS, i - 1).alias("_from"), F.get(CUTS, i).alias("_to")))
    first, last = (cell_of(F.col(c), F.col(LO), F.col(HI), F.col(PIECES)) for c in ("_from", "_to"))
    cells = F.sequence(F.when(F.col("_from").isNull(), 0).otherwise(first),
                       F.when(F.col("_to").isNull(), F.col(PIECES) - 1).otherwise(last))
    return (hot.select("*", F.inline(pieces))
            .select(*[F.col(k).alias(f"_of_{k}") for k in keys], PIECE, "_from", "_to", F.explode(cells).alias("_of_cell")))


def tag_pieces(df: DataFrame, hot: DataFrame, keys: list[str], by: str) -> DataFrame:
    """Add ``_piece`` (and ``_pieces``, null for keys that are not hot) to every row.

    ``hot`` is a written table, so Spark broadcasts it as long as its size allows; the big input
    is then not shuffled here. A row finds its piece among those that meet its cell: one or two where
    rows are spread evenly, more within a burst. Rows without ``by`` belong to the first piece.
    """
    tagged = (df.join(hot.select(*keys, LO, HI, PIECES), on=keys, how="left")
              .withColumn(CELL, cell_of(F.col(by), F.col(LO), F.col(HI), F.col(PIECES))).drop(LO, HI))
    if not has_hot_keys(hot):
        return tagged.withColumnRenamed(CELL, PIECE)
    here = F.col(CELL) == F.col("_of_cell")
    for k in keys:
        here &= F.col(k) == F.col(f"_of_{k}")
    here &= F.col("_from").isNull() | (F.col(by) >= F.col("_from"))
    here &= F.col("_to").isNull() | (F.col(by) < F.col("_to"))
    found = tagged.join(_piece_ranges(hot, keys), here, "left")
    return found.select(*df.columns, PIECES, F.coalesce(PIECE, F.lit(0)).alias(PIECE))


def all_pieces(hot: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``(hot key, piece)``; as many as the input has rows per split."""
    return hot.select(*keys, F.explode(F.sequence(F.lit(0), F.col(PIECES) - F.lit(1))).alias(PIECE))
