"""Documents whose sets of word n-grams overlap, found exactly.

The overlaps of all documents are the product of a sparse matrix (documents by n-grams) with its
transpose. Only few blocks of it can hold a link, and only those are computed:

1. Documents with equal sets are one row of the matrix.
2. Two linked sets share an n-gram among the rarest few of each; the size of a set says how many
   ("prefix"). Hashed counters of all n-grams put them in order of frequency. Columns that hold the
   same documents are one column.
3. In a column every document meets the smallest one first. The links found so join documents to
   components. Where a column still holds several components, those outside the largest one meet
   all others, block by block.
4. Before a block is multiplied, short bitmaps of its sets rule out pairs that differ in more
   n-grams than their sizes allow. What remains is multiplied in full, and pairs whose overlap is
   below the bound for their sizes are discarded.

No document is compared within its component, and a block of n documents gives n - 1 links at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.components import connected_components
from keyflow.llm.near_dedup import shingle_sets
from keyflow.llm.tables import doc_texts, read_table
from keyflow.llm.words import mix, split_words
from keyflow.session import stage

# Counters that n-grams share, by hash. They only decide which n-grams count as rare.
COUNTERS = 1 << 16
# A bitmap has at least this many bits, and twice as many as its set has n-grams.
BITMAP_BITS = 1024
# Documents on one side of a block, and rows that a task takes at once.
BLOCK = 512
BUNDLE_ROWS = 20_000
# Columns of a block that are multiplied at once.
PANEL = 4096
BLOCK_KEY = ("key", "i", "j")


def bitmap_of(s: np.ndarray) -> np.ndarray:
    """Which bits an odd number of n-grams fall on, 8 bits a byte; the last bits of a hash choose its bit."""
    size = max(BITMAP_BITS, 1 << (2 * len(s)).bit_length())
    return np.packbits((np.bincount(((s >> np.uint64(24)) % size).astype(np.int64), minlength=size) & 1).astype(bool))


def _bits(bitmaps: list[bytes], size: int) -> np.ndarray:
    """Bitmaps of one length, folded to ``size`` bytes each, as rows of 0 and 1."""
    rows = np.frombuffer(b"".join(bitmaps), np.uint8).reshape(len(bitmaps), -1, size)
    return np.unpackbits(np.bitwise_xor.reduce(rows, axis=1), axis=1).astype(np.float32)


def _measure(docs: DataFrame, n: int) -> DataFrame:
    """Per document its set's size, 128-bit key and bitmap; and per task its n-gram counters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            rows = []
            for w in split_words(batch.column("text"), lower=True):
                for s in shingle_sets(w, n):
                    np.add.at(counters, (s % COUNTERS).astype(np.int64), 1)
                    again = mix(s + np.uint64(len(s)))
                    rows.append((len(s), *(int(h.sum(dtype=np.uint64).view(np.int64)) for h in (s, again)),
                                 bitmap_of(s).tobytes()))
            size, high, low, bitmap = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
                 pa.array(bitmap, pa.binary()), pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.int64())], names=names)
        used = np.flatnonzero(counters)
        nothing = [pa.nulls(len(used), t) for t in (*[pa.int64()] * 4, pa.binary())]
        yield pa.RecordBatch.from_arrays([*nothing, pa.array(used.astype(np.int32)), pa.array(counters[used])], names=names)

    names = ["doc_id", "n_shingles", "high", "low", "bitmap", "counter", "times"]
    return docs.mapInArrow(run, "doc_id long, n_shingles long, high long, low long, bitmap binary, counter int, times long")


def _rare_ngrams(docs: DataFrame, n: int, percent: int, counters: np.ndarray) -> DataFrame:
    """(key, node): the rarest n-grams of each document, as many as its links can't all miss."""
    rank = np.minimum(counters, (1 << 24) - 1).astype(np.uint64) << np.uint64(40)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            keys, nodes = [np.zeros(0, np.uint64)], [ids[:0]]
            for w in split_words(batch.column("text"), lower=True):
                for i, s in enumerate(shingle_sets(w, n)):
                    if len(s) > percent // (100 - percent):
                        order = rank[(s % COUNTERS).astype(np.int64)] | (s >> np.uint64(24))
                        last = len(s) - -(-percent * len(s) // 100)
                        found = s[order <= np.partition(order, last)[last]]
                        keys.append(found)
                        nodes.append(np.full(len(found), ids[w.first + i]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(nodes), pa.int64())], names=["key", "node"])

    return docs.mapInArrow(run, "key long, node long")


def _full_sets(docs: DataFrame, n: int) -> DataFrame:
    """(node, ngrams): whole sets as 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for w in split_words(batch.column("text"), lower=True) for s in shingle_sets(w, n)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], names=["node", "ngrams"])

    return docs.mapInArrow(run, "node long, ngrams binary")


def _shared_columns(prefixes: DataFrame) -> DataFrame:
    """(key, node) of the columns with several documents, one for each set of documents."""
    mark = F.xxhash64("node")
    columns = (prefixes.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("first"), F.bit_xor(mark).alias("a"),
                                           F.sum(mark.bitwiseAND(0xFFFFFFFF)).alias("b")).where("n > 1"))
    return prefixes.join(columns.groupBy("n", "first", "a", "b").agg(F.min("key").alias("key")).select("key"), "key")


def _blocks(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Blocks in which each row of ``ours`` meets each row of ``theirs`` with the same ``key``.

    Both have key, node and component. Either side of a block has about ``BLOCK`` rows at most.
    """

    def cut(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    sizes = cut(ours, "rows").join(cut(theirs, "columns"), "key")
    own, other = (F.pmod(F.xxhash64("node"), F.col(n)).cast("int") for n in ("rows", "columns"))

    def copies(name: str):
        return F.explode(F.sequence(F.lit(0), F.col(name) - 1))

    left = ours.join(sizes, "key").select("key", own.alias("i"), copies("columns").alias("j"), F.lit(True).alias("ours"), "node", "component")
    right = theirs.join(sizes, "key").select("key", copies("rows").alias("i"), other.alias("j"), F.lit(False).alias("ours"), "node", "component")
    return left.union(right)


def _per_block(rows: DataFrame, bundles: int, work: Callable[[pd.DataFrame, np.ndarray, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
    """``work(rows, ours, theirs)`` for each block; a task takes many small blocks at a time."""
    key = list(BLOCK_KEY)

    def run(bundle: pd.DataFrame) -> pd.DataFrame:
        block = bundle.groupby(key, sort=False).ngroup().to_numpy()
        order = np.lexsort((~bundle.ours.to_numpy(), block))
        bundle, block = bundle.iloc[order], block[order]
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(block)]])
        split = bounds[:-1] + np.add.reduceat(bundle.ours.to_numpy().astype(np.int64), bounds[:-1])
        out = [work(bundle, np.arange(a, m), np.arange(m, b)) for a, m, b in zip(bounds[:-1], split, bounds[1:], strict=True) if a < m < b]
        return pd.concat(out) if out else pd.DataFrame({c.split()[0]: [] for c in schema.split(",")})

    return rows.groupBy(F.pmod(F.xxhash64(*key), F.lit(bundles)).alias("_bundle")).applyInPandas(run, schema)


def least_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The smallest overlap of linked sets of these sizes: ``percent`` of their union."""
    return -(-percent * (a + b) // (100 + percent))


def _may_link(rows: pd.DataFrame, ours: np.ndarray, theirs: np.ndarray, percent: int) -> np.ndarray:
    """Whether bitmaps and sizes allow a link between different components, for each pair."""
    size, component, bitmaps = rows.n_shingles.to_numpy(), rows.component.to_numpy(), rows.bitmap.to_numpy()
    length = np.array([len(m) for m in bitmaps[np.concatenate([ours, theirs])]])
    out = np.zeros((len(ours), len(theirs)), bool)
    for la in np.unique(length[:len(ours)]):
        for lb in np.unique(length[len(ours):]):
            # Sets whose bitmaps differ more in length differ too much in size.
            if max(la, lb) <= 2 * min(la, lb) or percent < 50:
                i, j = np.flatnonzero(length[:len(ours)] == la), np.flatnonzero(length[len(ours):] == lb)
                a, b = size[ours[i]][:, None], size[theirs[j]]
                x, y = (_bits(list(bitmaps[side]), min(la, lb)) for side in (ours[i], theirs[j]))
                differ = x.sum(axis=1)[:, None] + y.sum(axis=1) - 2 * (x @ y.T)
                out[np.ix_(i, j)] = ((100 * np.minimum(a, b) >= percent * np.maximum(a, b))
                                     & (differ <= a + b - 2 * least_overlap(a, b, percent))
                                     & (component[ours[i]][:, None] != component[theirs[j]]))
    return out


def overlaps(ours: list[np.ndarray], theirs: list[np.ndarray]) -> np.ndarray:
    """The number of common members for each pair of sets: a product of two sparse matrices.

    Only columns with entries on both sides count. They are multiplied a panel at a time.
    """
    sides = [np.concatenate(s) for s in (ours, theirs)]
    common = np.intersect1d(*sides)
    entries = []
    for values, sets in zip(sides, (ours, theirs), strict=True):
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(common, values), max(len(common) - 1, 0))
        held = common[at] == values if len(common) else np.zeros(len(values), bool)
        order = np.argsort(at[held], kind="stable")
        entries.append((row[held][order], at[held][order]))
    out = np.zeros((len(ours), len(theirs)), np.int64)
    for low in range(0, len(common), PANEL):
        panels = []
        for (row, at), sets in zip(entries, (ours, theirs), strict=True):
            part = slice(*np.searchsorted(at, (low, low + PANEL)))
            panel = np.zeros((len(sets), PANEL), np.float32)
            panel[row[part], at[part] - low] = 1
            panels.append(panel)
        out += (panels[0] @ panels[1].T).astype(np.int64)
    return out


def _links(rows: pd.DataFrame, ours: np.ndarray, theirs: np.ndarray, percent: int) -> pd.DataFrame:
    """Links that join the components of one block."""
    size, node = rows.n_shingles.to_numpy(), rows.node.to_numpy()
    sets = [[np.frombuffer(s, np.uint64) for s in rows.ngrams.iloc[side]] for side in (ours, theirs)]
    linked = overlaps(*sets) >= least_overlap(size[ours][:, None], size[theirs], percent)
    part = pd.factorize(rows.component.iloc[np.concatenate([ours, theirs])])[0]
    mine, other = part[:len(ours)], part[len(ours):]
    found = []
    for i in np.flatnonzero(linked.any(axis=1)):
        for j in np.flatnonzero(linked[i]):
            if other[j] != mine[i]:
                found.append((node[ours[i]], node[theirs[j]]))
                part[part == other[j]] = mine[i]
    return pd.DataFrame(found, columns=["u", "v"], dtype="int64")


def _multiply(blocks: DataFrame, bitmaps: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The links (u, v) that ``blocks`` hold."""
    dealt = stage(blocks, "ngram-blocks")
    bundles = max(1, dealt.count() // BUNDLE_ROWS)

    def near(rows: pd.DataFrame, ours: np.ndarray, theirs: np.ndarray) -> pd.DataFrame:
        pairs = _may_link(rows, ours, theirs, percent)
        return rows.iloc[np.concatenate([ours[pairs.any(axis=1)], theirs[pairs.any(axis=0)]])][columns]

    columns = [*BLOCK_KEY, "ours", "node", "component", "n_shingles"]
    schema = "key long, i int, j int, ours boolean, node long, component long, n_shingles long"
    left = stage(_per_block(dealt.join(bitmaps, "node"), bundles, near, schema), "ngram-near")
    sets = _full_sets(docs.join(left.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"), n)
    bundles = max(1, left.count() * 10 // BUNDLE_ROWS)
    return _per_block(left.join(sets, "node"), bundles, lambda r, a, b: _links(r, a, b, percent), "u long, v long")


def join_by_ngrams(docs: DataFrame, *, n: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under "the sets of n-grams overlap by ``percent`` of their union".

    ``docs`` needs ``doc_id`` (long) and ``text``. Returns one row per input row: doc_id, n_shingles
    and component_id (the smallest doc_id that can be reached by links, itself included). Letters
    A-Z count as a-z. A text with fewer than ``n`` words is one n-gram. A null or empty text has none
    and is linked with nothing. Rows that repeat a doc_id are versions of one document and share its
    component. A row without doc_id takes part in nothing: its component is null.
    """
    docs = docs.select("doc_id", "text")
    measured = stage(_measure(docs, n), "ngram-sets")
    sets = measured.where("counter is null")
    filled = sets.where("doc_id is not null and n_shingles > 0")
    counters = np.zeros(COUNTERS, np.int64)
    for row in measured.where("counter is not null").groupBy("counter").agg(F.sum("times").alias("times")).collect():
        counters[row.counter] = row.times

    copies = stage(filled.groupBy("high", "low", "n_shingles").agg(F.min("doc_id").alias("node")), "ngram-copies")
    exact = (filled.join(copies, ["high", "low", "n_shingles"]).where("doc_id <> node")
             .select(F.col("doc_id").alias("u"), F.col("node").alias("v")))
    alone = copies.select("node").distinct()
    prefixes = stage(_rare_ngrams(docs.where("doc_id is not null"), n, percent, counters).join(alone, "node", "left_semi"), "ngram-prefixes")
    shared = stage(_shared_columns(prefixes), "ngram-columns")
    bitmaps = filled.select(F.col("doc_id").alias("node"), "n_shingles", "bitmap")

    # The smallest document of each column first: one key per such document.
    first = shared.groupBy("key").agg(F.min("node").alias("first"))
    stars = shared.join(first, "key").where("node <> first").select(F.col("first").alias("key"), "node", F.col("node").alias("component")).distinct()
    centres = stars.select("key").distinct().select("key", F.col("key").alias("node"), F.col("key").alias("component"))
    links = stage(_multiply(_blocks(centres, stars), bitmaps, docs, n, percent), "ngram-links")

    known = shared.join(connected_components(links), "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    known = stage(known, "ngram-known")
    parts = known.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = (parts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts"), F.sum("n").alias("n"))
               # The two documents of a column of two have met.
               .where("parts > 1 and n > 2"))
    open_columns = known.join(largest.select("key", "largest"), "key")
    strangers = open_columns.where("component <> largest").select("key", "node", "component")
    more = _multiply(_blocks(strangers, open_columns.select("key", "node", "component")), bitmaps, docs, n, percent)

    found = connected_components(links.union(more).union(exact))
    return (sets.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of ``documents`` whose sets of four-word n-grams overlap by 85 percent."""
    return join_by_ngrams(doc_texts(read_table(spark, folder, "documents")), n=4, percent=85)
