"""Near-duplicate documents by MinHash.

1. A document's set is its distinct word shingles. Documents with equal sets collapse to one
   representative before anything is compared, so thousands of exact copies cost one set.
2. One-permutation hashing: the shingle hashes are dealt to ``bins`` ranges and the smallest of
   each range is kept. An empty bin borrows from a bin chosen at random for it, independently of
   the other bins (optimal densification).
3. Bands of ``rows`` bins are bucket keys. In a bucket, candidates form a star around one centre,
   so a bucket of n sets gives n - 1 pairs. The centre differs from band to band.
4. Candidates are confirmed on their full shingle sets; links are joined to components.
5. A bucket whose sets still lie in several components may hide a link between two sets that were
   never compared. Those buckets are searched block by block, on short signatures first and then
   on full sets, until no link between two components is left. No bucket is capped or skipped.

With the default 32 bands of 6 rows, two sets of similarity 0.85 share no bucket with a
probability of 3 in 10 million; more similar ones less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.components import connected_components
from keyflow.llm.tables import doc_texts, read_table
from keyflow.llm.words import Words, mix, split_words
from keyflow.session import stage

# Sets of one bucket that are compared at once when a bucket is searched.
BLOCK = 512


def shingle_sets(w: Words, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a slice.

    A text with fewer than ``n`` words has its whole sequence of words as its only shingle.
    """
    grams = w.grams(n)
    short = {k: w.grams(k) for k in range(1, n)}
    for a, b in zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist(), strict=True):
        if b - a >= n:
            yield np.unique(grams[a:b - n + 1])
        else:
            yield short[b - a][a:a + 1] if b > a else grams[:0]


class Signatures:
    """One-permutation MinHash signatures with optimal densification."""

    def __init__(self, bands: int, rows: int, seed: int = 1) -> None:
        self.bands, self.rows, self.bins = bands, rows, bands * rows
        # Row i is the order in which empty bin i asks the other bins.
        self.donors = np.random.default_rng(seed).permuted(np.tile(np.arange(self.bins), (self.bins, 1)), axis=1)
        self.salts = mix(np.arange(1, bands + 1, dtype=np.uint64))

    def bins_of(self, shingles: np.ndarray) -> np.ndarray:
        """The smallest hash of each bin; the set mustn't be empty."""
        hashes = np.sort(mix(shingles))
        bin_of = ((hashes >> np.uint64(32)) * np.uint64(self.bins)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], bin_of[1:] != bin_of[:-1]]))
        full = np.zeros(self.bins, bool)
        out = np.zeros(self.bins, np.uint64)
        at = bin_of[first].astype(np.int64)
        full[at], out[at] = True, hashes[first]
        empty = np.flatnonzero(~full)
        if len(empty):
            asked = self.donors[empty]
            out[empty] = out[asked[np.arange(len(empty)), full[asked].argmax(axis=1)]]
        return out

    def buckets(self, bins: np.ndarray) -> np.ndarray:
        """One 64-bit bucket key per band."""
        keys = self.salts.copy()
        for column in bins.reshape(self.bands, self.rows).T:
            keys = mix(keys + column)
        return keys


def _sets(docs: DataFrame, shingle: int, signatures: Signatures, least: int) -> DataFrame:
    """doc_id, n_shingles, set_key (128 bits) and, from ``least`` shingles on, signature and buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, high, low, short, buckets = [], [], [], [], []
            for w in split_words(batch.column("text"), lower=True):
                for s in shingle_sets(w, shingle):
                    sizes.append(len(s))
                    again = mix(s + np.uint64(len(s)))
                    high.append(int(s.sum(dtype=np.uint64).view(np.int64)))
                    low.append(int(again.sum(dtype=np.uint64).view(np.int64)))
                    if len(s) >= least:
                        bins = signatures.bins_of(s)
                        short.append(bins.astype(np.uint8).tobytes())
                        buckets.append(signatures.buckets(bins).view(np.int64))
                    else:
                        short.append(None)
                        buckets.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
                 pa.array(short, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "high", "low", "signature", "buckets"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, high long, low long, signature binary, buckets array<long>")


def _shingles(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and the full shingle set as an array of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for w in split_words(batch.column("text"), lower=True):
                sets = list(shingle_sets(w, shingle))
                bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(w.first, w.count), pa.ListArray.from_arrays(pa.array(bounds), values)],
                    names=["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles array<long>")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose full sets overlap by ``percent`` of their union or more."""
    left = sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("a"))
    right = sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b"))
    both = pairs.join(right, "v").join(left, "u").withColumn("common", F.size(F.array_intersect("a", "b")))
    return both.where(100 * F.col("common") >= percent * (F.size("a") + F.size("b") - F.col("common"))).select("u", "v")


def _missing_links(rows: pd.DataFrame, bins: int, percent: int) -> pd.DataFrame:
    """Links that join components within one block, or between two blocks, of a bucket.

    Signatures rule out most pairs, at six standard deviations; the full sets decide. Two sets that
    other links have joined meanwhile aren't compared, so n sets give n - 1 links at most.
    """
    limit = percent / 100
    signature = np.frombuffer(b"".join(rows.signature), np.uint8).reshape(-1, bins)
    node, sets, size = rows.node.to_numpy(), rows.shingles.to_numpy(), rows.n_shingles.to_numpy()
    part = pd.factorize(rows.component)[0]
    left = np.flatnonzero(rows.side == 0)
    right = np.flatnonzero(rows.side == 1)
    inner = not len(right)
    links = []
    for k, i in enumerate(left):
        others = left[k + 1:] if inner else right
        others = others[part[others] != part[i]]
        small, large = np.minimum(size[others], size[i]), np.maximum(size[others], size[i])
        # Small sets fill few bins, so their signatures tell less.
        filled = bins * -np.expm1(-small / bins)
        least = bins * (limit - 6 * np.sqrt(limit * (1 - limit) / filled))
        equal = (signature[others] == signature[i]).sum(axis=1)
        close = np.flatnonzero((equal >= least) & (small >= limit * large))
        for j in others[close[np.argsort(-equal[close], kind="stable")]]:
            if part[j] != part[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (size[i] + size[j] - common):
                    links.append((node[i], node[j]))
                    part[part == part[j]] = part[i]
    return pd.DataFrame(links, columns=["u", "v"], dtype="int64")


def _search_open_buckets(shared: DataFrame, components: DataFrame, singles: DataFrame, full: DataFrame,
                         bins: int, percent: int) -> DataFrame:
    """Links inside buckets that still hold several components.

    A bucket of two was settled by its star. A larger one is cut into blocks of about ``BLOCK``
    sets, and each pair of blocks is a group of its own, so no task gets a whole hot bucket.
    """
    known = (shared.where("n > 2").join(components, "node", "left")
             .select("bucket", "node", "n", F.coalesce("component", "node").alias("component")))
    open_buckets = (known.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"))
                    .where("a <> b").select("bucket"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (known.join(open_buckets, "bucket")
             .withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    # Block i meets block j once, as (min, max); its rows carry the side they stand on.
    sides = dealt.select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                         (F.col("block") > F.col("other")).cast("int").alias("side"), "node", "component")
    sets = singles.select("node", "n_shingles", "signature").join(full.withColumnRenamed("doc_id", "node"), "node")
    return (sides.join(sets, "node").groupBy("bucket", "i", "j")
            .applyInPandas(lambda rows: _missing_links(rows, bins, percent), "u long, v long"))


def near_duplicates(docs: DataFrame, *, shingle: int = 5, percent: int = 80, bands: int = 32, rows: int = 6) -> DataFrame:
    """Component of every document under "the shingle sets overlap by ``percent`` of their union".

    ``docs`` needs ``doc_id`` (long) and ``text``. Returns one row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id that can be reached, itself included) and kept
    (whether the document is that one). Letters A-Z count as a-z. A null or empty text has no
    shingles and is linked with nothing. Rows that repeat a doc_id are versions of one document
    and share its component. A row without doc_id takes part in nothing: its component is null
    and it is kept.
    """
    signatures = Signatures(bands, rows)
    # Below this size, one differing shingle already breaks the limit: only equal sets are linked.
    least = percent // (100 - percent)
    sets = stage(_sets(docs.select("doc_id", "text"), shingle, signatures, least), "near-dedup-sets")
    filled = sets.where("doc_id is not null and n_shingles > 0")

    copies = stage(filled.groupBy("high", "low", "n_shingles").agg(F.min("doc_id").alias("node")), "near-dedup-copies")
    exact = (filled.join(copies, ["high", "low", "n_shingles"]).where("doc_id <> node")
             .select(F.col("doc_id").alias("u"), F.col("node").alias("v")))
    # A repeated doc_id may stand for several sets; each of them has its own buckets.
    singles = (filled.where("buckets is not null").withColumnRenamed("doc_id", "node")
               .join(copies, ["high", "low", "n_shingles", "node"], "left_semi"))
    members = singles.select("node", F.posexplode("buckets").alias("band", "bucket"))

    # The centre is the smallest doc_id after some bits are flipped, others in each band.
    flip = F.xxhash64("band")
    centres = (members.groupBy("bucket", "band").agg(F.min(F.col("node").bitwiseXOR(flip)).alias("least"), F.count("*").alias("n"))
               .where("n > 1").select("bucket", "n", F.col("least").bitwiseXOR(flip).alias("centre")))
    shared = stage(members.select("bucket", "node").join(centres, "bucket"), "near-dedup-buckets")
    stars = stage(shared.where("node <> centre")
                  .select(F.least("node", "centre").alias("u"), F.greatest("node", "centre").alias("v")).distinct(),
                  "near-dedup-stars")
    full = stage(_shingles(docs.select("doc_id", "text").join(
        shared.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"), shingle), "near-dedup-full")
    links = stage(_confirm(stars, full, percent), "near-dedup-links")

    seen = stage(connected_components(links), "near-dedup-components")
    more = _search_open_buckets(shared, seen, singles, full, signatures.bins, percent)
    found = connected_components(links.union(more).union(exact))
    component = F.coalesce("component", "doc_id")
    return (sets.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of ``documents``: three-word shingles, 85 percent overlap."""
    return near_duplicates(doc_texts(read_table(spark, folder, "documents")), shingle=3, percent=85)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that stand for their near-duplicate component, with all their columns.

    Of rows that repeat a doc_id, one stays. Rows without a doc_id stay.
    """
    kept = near_duplicates(doc_texts(docs)).where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).union(docs.where("doc_id is null"))
