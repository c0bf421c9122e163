"""Packing tokenised documents into sequences of fixed length, as a cutting-stock problem.

A document longer than a sequence fills whole sequences first. What remains of it, and every
shorter document, stays in one piece. These pieces are counted by length class. A pattern says how
many pieces of each class share a sequence. Column generation finds good patterns: a linear program
over the patterns known so far puts a price on each class, and a knapsack search finds the pattern
that is worth most at these prices, until none is worth more than a sequence. The rounded patterns
are then dealt to the documents, ranked within their class.

The linear program sees a table of at most ``capacity / step`` classes, whatever the corpus size.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from keyflow.llm.ranks import rank_within
from keyflow.llm.tables import doc_texts, read_table
from keyflow.session import stage

CAPACITY = 4096
# Words whose ids a task remembers, at about 200 bytes each.
CACHED_WORDS = 400_000


# Words of these characters only (no apostrophes) fall into runs of letters, single digits and runs of
# other signs, each of which the tokenizer's model encodes for itself.
LATIN = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
SIGNS = r"!-&(-/:-@\[-`{-~"
PROBES = ("straße,", "señor(42x)", "#a1é--b")


def _coded(ids: list[int]) -> bytes:
    """Token ids as unsigned 32-bit little-endian numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceIds(dict):
    """Coded token ids of single pieces, straight from the tokenizer's model."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenize = tokenizer.model.tokenize
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.bytes_of = {ord(c): spell(c)[0][0] for c in LATIN if not c.isascii()}

    def encode(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() else piece.translate(self.bytes_of)
        return _coded([t.id for t in self.tokenize(spelled)])

    def __missing__(self, piece: str) -> bytes:
        self[piece] = coded = self.encode(piece)
        return coded


class WordTokenizer(dict):
    """Coded token ids of words under a tokenizer that never joins words across white space.

    Each distinct word is encoded once and remembered. Much of a tokenizer's time goes into
    normalising and cutting a text; plain words need neither, so their pieces go straight to its
    model. All other words, and all words of a tokenizer that encodes ``PROBES`` otherwise, are
    encoded in full.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = PieceIds(self.tokenizer)
        self.cut = re.compile(f"[{LATIN}]+|[0-9]|[{SIGNS}]+").findall
        # "<|" may open a special token, which only the full way knows.
        self.needs_full = re.compile(rf"[^{LATIN}0-9{SIGNS}]|<\|").search
        if any(self._plain(word) != self._full(word) for word in PROBES):
            self.needs_full = re.compile("").search

    def _plain(self, word: str) -> bytes:
        pieces = self.cut(word)
        # A word of one piece is remembered as a word.
        return self.pieces.encode(word) if len(pieces) == 1 else b"".join([self.pieces[piece] for piece in pieces])

    def _full(self, word: str) -> bytes:
        return _coded(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
            self.pieces.clear()
        text = word.decode()
        lower = text.lower()
        self[word] = coded = self._full(text) if self.needs_full(lower) else self._plain(lower)
        return coded

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text. Letters A-Z count as a-z, as they do for the tokenizer."""
        return b"".join([self[word] for word in text.lower().split()])


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process, so that the tasks it runs one after another share known words."""
    return WordTokenizer(path)


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: doc_id, start, length, ids_crc32 and doc_tokens.

    A document is its token ids and ``end_id``. Rows that repeat a doc_id are cut one by one.
    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty and gives one piece.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            rows = []
            texts = batch.column("text").fill_null("").cast(pa.binary())
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                ids = encoder.encode(text.as_py()) + end
                n = len(ids) // 4
                rows += [(doc_id, s, min(capacity, n - s), zlib.crc32(ids[4 * s:4 * (s + capacity)]), n)
                         for s in range(0, n, capacity)]
            if rows:
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the pieces worth most that fit into ``room`` units."""
    worth = np.zeros(room + 1)
    last = np.full(room + 1, -1)
    for r in range(1, room + 1):
        worth[r], last[r] = worth[r - 1], -1
        fits = int(np.searchsorted(sizes, r, "right"))
        if fits:
            values = worth[r - sizes[:fits]] + prices[:fits]
            k = int(values.argmax())
            if values[k] > worth[r] + 1e-12:
                worth[r], last[r] = values[k], k
    pattern, r = np.zeros(len(sizes), np.int64), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            pattern[last[r]] += 1
            r -= sizes[last[r]]
    return float(worth[room]), pattern


def plan_patterns(sizes: np.ndarray, demand: np.ndarray, room: int, gap: float = 1e-3) -> list[tuple[int, np.ndarray]]:
    """Patterns and how often to use them, so that every piece of every class has a place.

    ``sizes`` are distinct and rising, in units of which a sequence has ``room``. The linear program
    is solved by the revised simplex method, one new pattern a step, and stops when the sequences
    can't get fewer by more than ``gap``. The patterns are rounded down; what that leaves over is
    packed by best fit.
    """
    n = len(sizes)
    if not n:
        return []
    patterns = np.diag(room // sizes).astype(float)
    inverse = np.diag(1 / patterns.diagonal())
    used = inverse @ demand
    for _ in range(20 * n):
        prices = inverse.sum(axis=0)
        worth, pattern = _best_pattern(prices, sizes, room)
        if worth <= 1 + gap:
            break
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * step, 0)
        used[out] = ratio[out]
        patterns[:, out] = pattern
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row

    plan, left = [], demand.astype(np.int64).copy()
    for j in np.argsort(-used):
        pattern = patterns[:, j].astype(np.int64)
        held = pattern > 0
        times = int(min(np.floor(used[j] + 1e-6), (left[held] // pattern[held]).min()))
        if times > 0:
            plan.append((times, pattern))
            left -= times * pattern
    return plan + _best_fit(sizes, left, room)


def _best_fit(sizes: np.ndarray, left: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """Sequences for the pieces that rounding left over, each filled from the longest piece on."""
    plan = []
    while left.any():
        pattern, free = np.zeros_like(left), room
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(left[k], free // sizes[k])
            free -= pattern[k] * sizes[k]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((times, pattern))
        left = left - times * pattern
    return plan


def pack_pieces(pieces: DataFrame, *, capacity: int = CAPACITY, step: int = 8) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (1 to ``capacity``). Lengths count in
    classes of ``step`` tokens, rounded up, so a sequence can't overflow. The pieces of a sequence
    follow each other from offset 0 without gaps.
    """
    size = F.ceil(F.col("length") / step).cast("int")
    classed = pieces.withColumn("_class", size).withColumn("_order", F.xxhash64("doc_id", "start", "length"))
    counted = classed.groupBy("_class").agg(F.count("*").alias("n")).orderBy("_class").collect()
    sizes, demand = (np.array([r[c] for r in counted], np.int64) for c in ("_class", "n"))
    room = capacity // step

    # For each class, in which patterns its ranked pieces go, and which sequences those are.
    places, first = [], 0
    filled = dict.fromkeys(sizes.tolist(), 0)
    for times, pattern in plan_patterns(sizes, demand, room):
        for k in np.flatnonzero(pattern):
            c, each = int(sizes[k]), int(pattern[k])
            places.append((c, filled[c], filled[c] + times * each, each, first))
            filled[c] += times * each
        first += times
    table = pd.DataFrame(places, columns=["c", "low", "high", "each", "first"]).sort_values(["c", "low"])
    by_class = {c: t.to_numpy() for c, t in table.groupby("c")}

    @F.pandas_udf("long")
    def sequence(length_class: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.zeros(len(rank), np.int64)
        for c, at in length_class.groupby(length_class).groups.items():
            ranks, rows = rank[at].to_numpy(), by_class[c]
            row = rows[np.searchsorted(rows[:, 1], ranks, "right") - 1]
            out[length_class.index.get_indexer(at)] = row[:, 4] + (ranks - row[:, 1]) // row[:, 3]
        return pd.Series(out)

    ranked = rank_within(classed, ["_class"], "_order", ["doc_id", "start"], int(demand.sum()))
    placed = stage(ranked.withColumn("sequence_id", sequence("_class", "rank")), "packing-placed")
    inside = Window.partitionBy("sequence_id").orderBy("_class", "rank")
    return placed.select(*pieces.columns, "sequence_id", (F.sum("length").over(inside) - F.col("length")).alias("offset"))


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the token ids of every row of ``documents`` lie in sequences of 4096 tokens."""
    return _packed(doc_texts(read_table(spark, folder, "documents")))


def _packed(docs: DataFrame) -> DataFrame:
    return pack_pieces(stage(cut_pieces(docs, default_tokenizer(), end_id=2), "packing-pieces"))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The packing plan of ``docs``: one row per piece."""
    return _packed(doc_texts(docs))
