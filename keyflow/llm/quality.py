"""Quality rules whose limits adapt to the language and source of a document.

Every document is measured (``measure``). Per language and source, a mergeable quantile sketch of each
measure gives its quartiles, and the limit is an upper fence above them
(``adaptive_limits``). ``judge`` joins the limits to the measures. No fixed cutoff decides but the
two base rules, which hold everywhere.

A group's limits come from all its documents. A sketch counts values in buckets that each reach 1%
further than the one before, so quartiles are right to 1%, and every run gives the same limits. Its
counts are partial aggregates: a source with a third of all rows costs one sketch per task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyflow.llm.tables import doc_texts, read_table
from keyflow.llm.words import Words, per_text, split_words
from keyflow.session import stage

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

# Share of a document that each measure looks at. The spread is the least distance between
# quartiles that counts: where nearly all documents measure 0, a single symbol isn't an outlier.
# For repeats it is small enough for limits below the base rule: 0.45 of the lines, 0.3 of the words.
MEASURES = {
    "symbol_share": ("n_symbols / greatest(n_words, 1)", 0.02),
    "dup_line_share": ("n_dup_lines / greatest(n_lines, 1)", 0.075),
    "repeat_share": ("n_repeat_words / greatest(n_words, 1)", 0.05),
    "word_length": ("word_chars / greatest(n_words, 1)", 1.0),
}

# The smallest value that a sketch tells from 0, and how much further each bucket reaches.
SMALLEST, WIDTH = 1e-4, 1.01


def _counts(w: Words) -> dict[str, np.ndarray]:
    """The counts of each text of a slice."""
    code_points = (w.data & 0xC0) != 0x80
    in_words = np.zeros(len(w.data) + 1, np.int8)
    in_words[w.start] += 1
    np.subtract.at(in_words, w.end, 1)
    inside = np.cumsum(in_words[:-1], dtype=np.int8) > 0

    grams, whole = w.grams(3), w.whole(3)
    # The text takes part in the hash, so that equal windows of two texts differ.
    keys = grams ^ (w.row[:len(grams)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys[whole])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(w.key), bool)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        hits = np.flatnonzero((twice[at] == keys) & whole)
        for i in range(3):
            covered[hits + i] = True

    lines = np.zeros(w.count, np.int64)
    again = np.zeros(w.count, np.int64)
    for i, text in enumerate(w.texts()):
        full = [line for line in text.split(b"\n") if line.strip()]
        lines[i], again[i] = len(full), len(full) - len(set(full))
    return {
        "n_words": np.diff(w.bounds),
        "word_chars": per_text(code_points & inside, w.offsets),
        "n_symbols": per_text(_SYMBOLS[w.data], w.offsets),
        "n_dup_lines": again,
        "n_lines": lines,
        "n_repeat_words": per_text(covered, w.bounds),
    }


def measure(docs: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` plus one struct ``measured`` of the counts of ``COUNTS``; ``text`` only stays on request.

    Words are separated by ASCII white space. ``word_chars`` counts the code points in words;
    ``n_dup_lines`` the lines with a word that equal an earlier line of the text;
    ``n_repeat_words`` the words in three-word windows that the text holds at least twice. A null
    text counts as empty: all counts are 0.
    """
    kept = [c for c in docs.columns if keep_text or c != text]
    counts = StructType([StructField(c, LongType()) for c in COUNTS])
    schema = StructType([*docs.select(*kept).schema.fields, StructField("measured", counts)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_counts(w) for w in split_words(batch.column(text), lower=False)]
            columns = [pa.array(np.concatenate([p[c] for p in parts]) if parts else [], pa.int64()) for c in COUNTS]
            measured = pa.StructArray.from_arrays(columns, names=list(COUNTS))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), measured], names=[*kept, "measured"])

    return docs.mapInArrow(run, schema)


def base_failed() -> F.Column:
    """The rules that hold for every source: at least 50 words, at most half of them repeated."""
    m = F.col("measured")
    return (m.n_words < 50) | (100 * m.n_repeat_words > 50 * m.n_words)


def with_shares(measured: DataFrame) -> DataFrame:
    """``measured`` plus the shares that the limits apply to, one column for each of ``MEASURES``."""
    flat = measured.select("*", "measured.*")
    return flat.select(*measured.columns, *(F.expr(rule).alias(name) for name, (rule, _) in MEASURES.items()))


def adaptive_limits(measured: DataFrame, groups: tuple[str, ...] = ("lang", "source"), reach: float = 6.0) -> DataFrame:
    """Upper limits per group: third quartile plus ``reach`` times the distance between quartiles.

    Documents that the base rules reject don't shape the limits. Null languages or sources form
    groups of their own. Returns the group columns and ``<measure>_limit`` for each measure.
    """
    shares = with_shares(measured.where(~base_failed())).select(*groups, F.explode(F.array(*(
        F.struct(F.lit(name).alias("name"), _bucket(F.col(name)).alias("bucket")) for name in MEASURES))).alias("_value"))
    sketches = shares.groupBy(*groups, "_value").agg(F.count("*").alias("_n"))
    one = Window.partitionBy(*groups, "_value.name")
    ranked = sketches.select(*groups, "_value", F.sum("_n").over(one.orderBy("_value.bucket")).alias("_upto"), F.sum("_n").over(one).alias("_all"))
    reaches = F.when(F.col("_value.bucket") > 0, SMALLEST * F.pow(F.lit(WIDTH), F.col("_value.bucket"))).otherwise(0.0)
    limits = []
    for name, (_, spread) in MEASURES.items():
        low, high = (F.min(F.when((F.col("_value.name") == name) & (F.col("_upto") >= q * F.col("_all")), reaches)) for q in (0.25, 0.75))
        limits.append((high + reach * F.greatest(high - low, F.lit(spread))).alias(f"{name}_limit"))
    return ranked.groupBy(*groups).agg(*limits)


def _bucket(value: Column) -> Column:
    return F.when(value > SMALLEST, F.ceil(F.ln(value / SMALLEST) / math.log(WIDTH))).otherwise(0).cast("int")


def judge(measured: DataFrame, limits: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``measured`` plus ``base_failed``, ``exceeded`` (names of the limits it breaks) and ``kept``."""
    rules = limits.select(F.struct(*groups).alias("_group"), *(c for c in limits.columns if c not in groups))
    joined = with_shares(measured).join(rules, F.struct(*groups).eqNullSafe(F.col("_group")), "left")
    broken = F.filter(F.array(*(F.when(F.col(name) > F.col(f"{name}_limit"), F.lit(name)) for name in MEASURES)),
                      lambda x: x.isNotNull())
    return (joined.select(*measured.columns, base_failed().alias("base_failed"), broken.alias("exceeded"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("exceeded") == 0)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every row of ``documents``, with the counts behind it.

    Repeated rows are judged one by one, alike. An empty table gives an empty result.
    """
    docs = doc_texts(read_table(spark, folder, "documents"), "lang", "source")
    measured = stage(measure(docs), "quality")
    limits = stage(adaptive_limits(measured), "quality-limits")
    return judge(measured, limits).select(
        "doc_id", *(F.col(f"measured.{c}").alias(c) for c in COUNTS if c != "n_lines"),
        "base_failed", "kept", "exceeded")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns.

    The texts are measured twice rather than shuffled: once for the limits, once to filter.
    """
    limits = stage(adaptive_limits(measure(doc_texts(docs, "lang", "source"))), "quality-limits")
    whole = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("_row"), F.col("text").cast("string").alias("text"), "lang", "source")
    kept = judge(measure(whole, keep_text=True), limits).where("kept")
    return kept.select(*("text" if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns))
