"""Mixing sources to target weights by fitting a subset of documents to each source's budget.

A source takes every document as many whole times as its budget allows. For what remains, its
documents are counted by exact length, and numbers of documents per length are chosen whose words
add up to the rest: a proportional share first, so that the mix keeps the lengths of the source,
then an exact bounded-knapsack search for the last words. Which documents of a length are taken is
decided by a seeded hash, so a rerun takes the same ones.

Only the counts by length reach a task as a whole, never the documents of a source.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.ranks import rank_within
from keyflow.llm.tables import read_table
from keyflow.llm.words import split_words
from keyflow.session import stage

# Largest number of words that the exact search fits.
FITTED_WORDS = 1 << 16


def word_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words of ``text`` (null: 0), in place of ``text``."""
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(w.bounds) for w in split_words(batch.column("text"), lower=False)]
            size = pa.array(np.concatenate(sizes) if sizes else [], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), size], names=[*kept, "size"])

    return docs.mapInArrow(run, docs.select(*kept).schema.add("size", "long"))


def share_budget(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Targets in proportion to ``weights`` that add up to ``total``, none above ``most`` times its size.

    What a source can't take is shared out again among the others by weight.
    """
    targets = [0.0] * len(sizes)
    open_ = set(range(len(sizes)))
    left = float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def choose_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come closest to ``budget``.

    Takes the proportional share of each length, fills up with whole documents from the longest on
    until at most ``FITTED_WORDS`` words are missing, and fits those by an exact search.
    """
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros_like(counts)
    if budget >= total:
        return counts.copy()
    taken = (counts * (budget / total)).astype(np.int64)
    missing = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if missing <= FITTED_WORDS:
            break
        more = min(int(counts[i] - taken[i]), max(0, missing // max(int(lengths[i]), 1)))
        taken[i] += more
        missing -= more * int(lengths[i])
    # Giving back one document of each of some lengths leaves room for better fits.
    for i in np.flatnonzero((taken > 0) & (lengths > 0))[:64]:
        if missing + lengths[i] <= FITTED_WORDS:
            taken[i] -= 1
            missing += int(lengths[i])
    return taken + _fit(lengths, counts - taken, max(0, missing))


def _fit(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack: numbers of each length whose sum is the largest within ``budget``.

    Sums that can be reached are the set bits of one large integer. A length that occurs n times
    enters as packets of 1, 2, 4, ... documents.
    """
    mask = (1 << (budget + 1)) - 1
    reached, packets = 1, []
    for i in np.flatnonzero((counts > 0) & (lengths > 0) & (lengths <= budget)):
        left, size = int(min(counts[i], budget // lengths[i])), 1
        while left and not reached >> budget & 1:
            n = min(size, left)
            packets.append((i, n, reached))
            reached |= (reached << (n * int(lengths[i]))) & mask
            left, size = left - n, size * 2
        if reached >> budget & 1:
            break
    best = reached.bit_length() - 1
    out = np.zeros_like(counts)
    for i, n, earlier in reversed(packets):
        if not earlier >> best & 1:
            out[i] += n
            best -= n * int(lengths[i])
    return out


def mix_sources(sized: DataFrame, targets: DataFrame, *, seed: int = 0) -> DataFrame:
    """How often the mix takes every document.

    ``sized`` holds ``doc_id``, ``source`` and ``size`` (words); ``targets`` holds ``source``,
    ``source_size`` and ``target`` (words). Returns ``sized`` with both columns of ``targets`` and
    ``copies``. Null is a source like others. Repeated rows are documents of their own.
    """
    lengths = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    known = targets.withColumnsRenamed({"source": "_source"})
    matched = lengths.join(known, F.col("source").eqNullSafe(F.col("_source")))

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        total, target = int(rows.source_size.iloc[0]), float(rows.target.iloc[0])
        whole = int(target // total) if total else 0
        rest = choose_counts(rows["size"].to_numpy(), rows.n.to_numpy(), round(target - whole * total))
        return rows.assign(whole=whole, extra=rest)[["source", "size", "source_size", "target", "whole", "extra"]]

    schema = matched.select("source", "size", "source_size", "target").schema.add("whole", "long").add("extra", "long")
    chosen = stage(matched.groupBy("_source").applyInPandas(choose, schema), "mixing-counts")

    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    ranked = rank_within(sized.withColumn("_order", order), ["source", "size"], "_order", ["doc_id"], sized.count())
    plan = chosen.withColumnsRenamed({"source": "_source", "size": "_size"})
    return (ranked.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
            .select(*sized.columns, "source_size", "target",
                    (F.col("whole") + (F.col("rank") < F.col("extra")).cast("long")).alias("copies")))


def source_targets(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3) -> DataFrame:
    """``source``, ``source_size`` and ``target`` (words) when the whole corpus size is shared anew.

    Sources in the order of their code points, null last, get the ``weights`` in turn. No source
    gets more than ``most`` times its size. The table has one row per source.
    """
    spark = sized.sparkSession
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    sums.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r.source_size for r in sums]
    targets = share_budget(sizes, [weights[i % len(weights)] for i in range(len(sums))], sum(sizes), most)
    return spark.createDataFrame([(r.source, r.source_size, t) for r, t in zip(sums, targets, strict=True)],
                                 "source string, source_size long, target double")


def _sized(docs: DataFrame) -> DataFrame:
    return word_counts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                   F.col("text").cast("string").alias("text")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all ``documents`` takes from each of them; an empty table gives no rows."""
    sized = stage(_sized(read_table(spark, folder, "documents")), "mixing")
    return mix_sources(sized, source_targets(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns."""
    keyed = docs.withColumn("_row", F.xxhash64(*docs.columns))
    sized = stage(word_counts(keyed.select(F.col("_row").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                           F.col("text").cast("string").alias("text"))), "mixing")
    copies = mix_sources(sized, source_targets(sized)).groupBy(F.col("doc_id").alias("_row")).agg(
        F.sum("copies").alias("_copies"), F.count("*").alias("_same"))
    # Equal rows share what was taken from them; an uneven rest goes to the whole set of them once.
    return keyed.join(copies, "_row").where("_copies > 0").select(
        *docs.columns, F.explode(F.sequence(F.lit(1), F.ceil(F.col("_copies") / F.col("_same")).cast("int"))).alias("_copy")).drop("_copy")
