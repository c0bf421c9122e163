"""Aligning the tokens of two tokenizers, and how often each pair of tokens meets in a corpus.

Both tokenizers cut the same bytes, so a token of one overlaps one or more tokens of the other:
these are its links. Places where both end a token cut a text into groups.

Counting all links needs far more room than one task has, so it spills and merges:

1. A task buffers links as (second token, first token, document), sorts them when the buffer is
   full, and writes them as a run. A run is cut by a radix of the second token, and each part is
   compressed.
2. Per part, a k-way merge adds up the pair counts of all runs, many runs in several rounds. Parts
   are ordered by their second token, so its most frequent partner is known once its pairs are
   through.
3. The counts of a part meet the documents of its runs again, a few runs at a time, and give each
   document its sums.

A part's counts are bounded by the two vocabularies, not by the corpus. A token with a third of all
links costs one entry a run in step 2, and its documents are dealt out by run in step 3.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyflow.llm.tables import doc_texts, read_table
from keyflow.session import stage

SLICE_BYTES = 2 << 20
# Links that a task buffers before it writes a run (8 bytes each).
RUN_LINKS = 8_000_000
# Parts that a run is cut into by the last bits of its second tokens.
PART_BITS = 5
# Runs that one task merges, or gives their counts back to.
FAN_IN = 128
# Bits of a link: two token ids below 2**20, and a document's place within its run.
ID_BITS, SLOT_BITS = 20, 24
MERGED_AT_ONCE = 16_384

# How a byte-level tokenizer cuts a text before it merges bytes.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

RUN_SCHEMA = """run long, slot int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,
                part int, pairs binary, totals binary, spans binary, slots binary, times binary"""


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed."""
    return zstandard.compress(values.tobytes(), 1)


def unpack(data: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype)


class TokenizerPair:
    """A byte-level and a piece tokenizer, with the bytes of each of their tokens.

    ``first`` is the file of a byte-level BPE tokenizer, ``second`` a sentencepiece model that puts
    a space before each text.
    """

    def __init__(self, first: str, second: str) -> None:
        with open(first, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # A byte-level vocabulary spells printable bytes as themselves and the others from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        spelled = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        order = [model["vocab"][token] for token in merged]
        if order != sorted(order):
            raise ValueError(f"{first}: the ids of merged tokens don't follow the order of the merges")
        ranks = {bytes(spelled[c] for c in token): model["vocab"][token] for token in [*spelled, *merged]}
        self.first = tiktoken.Encoding("first", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        # White space of this length is more than the fast tokenizer's search for words can hold.
        self.too_blank = re.compile(r"\s{100000}").search
        self.slow_first = Tokenizer.from_file(first)
        self.slow_first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.second_bytes = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                             for i, p in enumerate(pieces)]
        self.lengths = [np.array([len(t) for t in side], np.int64) for side in (self.first_bytes, self.second_bytes)]
        # A token's number followed by what separates it from the next: 2 * id + (1 if it ends its side of a group).
        self.written = [[f"{i}{s}".encode() for i in range(len(side)) for s in (",", end)]
                        for side, end in ((self.first_bytes, "|"), (self.second_bytes, ";"))]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of a space and ``text`` under both; none if a tokenizer doesn't keep all bytes."""
        if not text:
            return [], []
        whole = f" {text}"
        a = (self.slow_first.encode(whole, add_special_tokens=False).ids if self.too_blank(whole)
             else self.first.encode_ordinary(whole))
        b = self.second.encode(text)
        raw = whole.encode()
        kept = (b"".join(map(self.first_bytes.__getitem__, a)) == raw
                and b"".join(map(self.second_bytes.__getitem__, b)) == raw)
        return (a, b) if kept else ([], [])


@lru_cache(maxsize=1)
def tokenizer_pair(first: str, second: str) -> TokenizerPair:
    """The tokenizers of this process, which the tasks it runs one after another share."""
    return TokenizerPair(first, second)


def align(pair: TokenizerPair, texts: list[str]) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """The counts and groups of each text, and the text, first and second token of each link.

    All texts are laid end to end. Each place where a token of either side ends closes the stretch
    of bytes that one pair of tokens shares, so the ends of both sides are the links.
    """
    coded = [pair.encode(t) for t in texts]
    a, b = (np.fromiter((i for c in coded for i in c[side]), np.int64) for side in (0, 1))
    n_a, n_b = (np.array([len(c[side]) for c in coded], np.int64) for side in (0, 1))
    end_a, end_b = (np.cumsum(pair.lengths[side][ids]) for side, ids in ((0, a), (1, b)))
    size = int(end_a[-1]) + 1 if len(a) else 1
    ends = np.zeros((2, size), bool)
    ends[0, end_a], ends[1, end_b] = True, True
    # How many tokens of each side end up to each byte.
    upto = np.cumsum(ends, axis=1, dtype=np.int32)
    places = np.flatnonzero(ends[0] | ends[1])
    first, second = (np.take(ids, upto[side, places] - ends[side, places]) if len(places) else ids
                     for side, ids in ((0, a), (1, b)))
    common = ends[0, places] & ends[1, places]

    text_end = np.concatenate([[0], np.cumsum(n_a)])
    byte_end = np.concatenate([[0], end_a])[text_end]
    link_end = np.searchsorted(places, byte_end, "right")
    groups = np.concatenate([[0], np.cumsum(common)])[link_end]

    # Groups in writing: the first side's tokens of a group, then the second side's.
    cuts = places[common]
    last_a, last_b = ends[1, end_a], ends[0, end_b]
    group_a, group_b = (np.searchsorted(cuts, end) for end in (end_a, end_b))
    before_b = np.concatenate([[0], upto[1, cuts]])
    order = np.zeros(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + before_b[group_a]] = 2 * a + last_a
    shift = 2 * len(pair.first_bytes)
    order[np.arange(len(b)) + (upto[0, cuts][group_b] if len(b) else 0)] = 2 * b + last_b + shift
    written = [*pair.written[0], *pair.written[1]]
    bounds = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
    digests = [hashlib.sha256(b"".join([written[i] for i in order[s:e].tolist()])[:-1]).hexdigest() if e > s else ""
               for s, e in zip(bounds[:-1], bounds[1:], strict=True)]
    counts = pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": np.diff(groups), "n_links": np.diff(link_end),
                           "groups_sha256": digests})
    return counts, np.repeat(np.arange(len(texts)), np.diff(link_end)), first, second


def _packed_links(text: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Each link as one number whose order is that of part, second token, first token and text."""
    text, first, second = (x.astype(np.uint64) for x in (text, first, second))
    # The last bits of the second token choose the part.
    part = second & np.uint64((1 << PART_BITS) - 1)
    key = (part << np.uint64(ID_BITS - PART_BITS)) | (second >> np.uint64(PART_BITS))
    return (((key << np.uint64(ID_BITS)) | first) << np.uint64(SLOT_BITS)) | text


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([values[:1] == values[:1], values[1:] != values[:-1]]))


def _run_parts(links: np.ndarray) -> dict[str, list]:
    """The parts of one run, each with its pairs in order, their counts and their documents."""
    links = np.sort(links)
    record = _starts(links)
    times = np.diff(np.append(record, len(links)))
    links = links[record]
    keys = links >> np.uint64(SLOT_BITS)
    start = _starts(keys)
    spans = np.diff(np.append(start, len(keys)))
    totals = np.add.reduceat(times, start) if len(start) else times
    part = (keys[start] >> np.uint64(2 * ID_BITS - PART_BITS)).astype(np.int64)
    cut = np.searchsorted(part, np.arange((1 << PART_BITS) + 1))
    record_cut = np.append(start, len(keys))[cut]
    slots = (links & np.uint64((1 << SLOT_BITS) - 1)).astype("<u4")
    out: dict[str, list] = {k: [] for k in ("part", "pairs", "totals", "spans", "slots", "times")}
    for p in np.flatnonzero(np.diff(cut)):
        pairs, records = slice(cut[p], cut[p + 1]), slice(record_cut[p], record_cut[p + 1])
        at = keys[start[pairs]]
        for name, value in (("part", int(p)), ("pairs", pack(np.diff(at, prepend=np.uint64(0)))),
                            ("totals", pack(totals[pairs])), ("spans", pack(spans[pairs].astype("<u4"))),
                            ("slots", pack(slots[records])), ("times", pack(times[records].astype("<u4")))):
            out[name].append(value)
    return out


def _write_runs(docs: DataFrame, first: str, second: str) -> DataFrame:
    """One row per document, and one per part of each run of links."""

    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in RUN_SCHEMA.split(","))])

    def rows(number: int, n: int, columns: dict) -> pa.RecordBatch:
        columns = {"run": [number] * n, **columns}
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(first, second)
        # Runs are numbered within their task.
        number, slot, links = TaskContext.get().partitionId() << 32, 0, [np.zeros(0, np.uint64)]
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for low, high in _slices(texts):
                counts, text, a, b = align(pair, [t or "" for t in texts[low:high].to_pylist()])
                yield rows(number, high - low, {"slot": range(slot, slot + high - low), "doc_id": ids[low:high], **counts})
                links.append(_packed_links(text + slot, a, b))
                slot += high - low
                if sum(map(len, links)) >= RUN_LINKS or slot + batch.num_rows >= 1 << SLOT_BITS:
                    parts = _run_parts(np.concatenate(links))
                    yield rows(number, len(parts["part"]), parts)
                    number, slot, links = number + 1, 0, links[:1]
        parts = _run_parts(np.concatenate(links))
        yield rows(number, len(parts["part"]), parts)

    return docs.select("doc_id", "text").mapInArrow(run, RUN_SCHEMA)


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``SLICE_BYTES`` together; a longer text is one of its own."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    low = 0
    while low < len(texts):
        done = sizes[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
        yield low, high
        low = high


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The union of runs of (rising keys, counts), with the counts of equal keys added up.

    A heap holds the last key of the piece that each run offers. No unseen key is below the
    smallest of them, so everything up to it can be added up and leaves.
    """
    at = [0] * len(runs)
    heap = [(int(keys[min(MERGED_AT_ONCE, len(keys)) - 1]), i) for i, (keys, _) in enumerate(runs) if len(keys)]
    heapq.heapify(heap)
    while heap:
        limit = heap[0][0]
        found = []
        for _, i in heap:
            keys, counts = runs[i]
            end = at[i] + int(np.searchsorted(keys[at[i]:at[i] + MERGED_AT_ONCE], limit, "right"))
            found.append((keys[at[i]:end], counts[at[i]:end]))
            at[i] = end
        while heap and heap[0][0] <= limit:
            i = heap[0][1]
            keys = runs[i][0]
            if at[i] < len(keys):
                heapq.heapreplace(heap, (int(keys[min(at[i] + MERGED_AT_ONCE, len(keys)) - 1]), i))
            else:
                heapq.heappop(heap)
        keys, counts = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        start = _starts(keys)
        yield keys[start], np.add.reduceat(counts, start)


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    runs = [(np.cumsum(unpack(p, "<u8"), dtype=np.uint64), unpack(t, "<i8")) for p, t in zip(rows.pairs, rows.totals, strict=True)]
    keys, counts = (np.concatenate(c) for c in zip(*merge_runs(runs), strict=True))
    return pd.DataFrame({"part": [rows.part.iloc[0]], "run": [rows.run.min()],
                         "pairs": [pack(np.diff(keys, prepend=np.uint64(0)))], "totals": [pack(counts)]})


def _count_pairs(runs: DataFrame) -> DataFrame:
    """One row per part: its pairs and how many links the corpus has of each."""
    heads = runs.select("part", "run", "pairs", "totals")
    n = heads.select("run").distinct().count()
    while True:
        n = -(-n // FAN_IN)
        heads = stage(heads.groupBy("part", F.pmod(F.xxhash64("run"), F.lit(n)).alias("_group"))
                      .applyInPandas(_merged, "part int, run long, pairs binary, totals binary"), "token-pair-counts")
        if n <= 1:
            return heads


def _contributions(blocks: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Per run: what the pairs of one part add to each of its documents."""
    out = []
    if len(blocks):
        keys = np.cumsum(unpack(counts.pairs[0], "<u8"), dtype=np.uint64)
        totals = unpack(counts.totals[0], "<i8")
        second = keys >> np.uint64(ID_BITS)
        start = _starts(second)
        best = totals == np.repeat(np.maximum.reduceat(totals, start), np.diff(np.append(start, len(keys))))
        for run, pairs, spans, slots, times in blocks[["run", "pairs", "spans", "slots", "times"]].itertuples(index=False):
            at = np.searchsorted(keys, np.cumsum(unpack(pairs, "<u8"), dtype=np.uint64))
            spans, slots, times = unpack(spans, "<u4"), unpack(slots, "<u4"), unpack(times, "<u4").astype(np.int64)
            sums = np.zeros((2, int(slots.max()) + 1), np.int64)
            np.add.at(sums[0], slots, times * np.repeat(best[at], spans))
            np.add.at(sums[1], slots, times * np.repeat(totals[at], spans))
            out.append((run, pack(sums[0]), pack(sums[1])))
    return pd.DataFrame(out, columns=["run", "n_best", "count_sum"])


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """The sums of a run's documents over all parts."""
    out = {}
    for name in ("n_best", "count_sum"):
        parts = [unpack(p, "<i8") for p in rows[name]]
        out[name] = np.zeros(max(map(len, parts)), np.int64)
        for p in parts:
            out[name][:len(p)] += p
    return pd.DataFrame({"run": rows.run.iloc[0], "slot": np.arange(len(out["n_best"]), dtype=np.int32), **out})


def align_tokens(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How two tokenizers cut each text, and how common its pairs of overlapping tokens are.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``first`` and ``second`` are
    the files of a byte-level BPE tokenizer and of a sentencepiece model, at the same path on every
    executor. Returns one row per input row, rows with a repeated or null doc_id included:

    * ``n_a``, ``n_b``: tokens; ``n_groups``: stretches between places where both end a token;
      ``n_links``: overlapping pairs of tokens;
    * ``n_best``: links whose pair is the most common one of its second token in the whole corpus,
      ties included; ``count_sum``: the corpus counts of all its links, added up;
    * ``groups_sha256``: digest of the groups, written as ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty or not kept byte by byte by both tokenizers has no tokens: its counts
    are 0 and its digest is an empty string.
    """
    table = stage(_write_runs(docs, first, second), "token-runs")
    runs = table.where("part is not null")
    groups = -(-runs.select("run").distinct().count() // FAN_IN)
    sums = table.select("run", "slot", F.lit(0).alias("n_best"), F.lit(0).alias("count_sum")).limit(0)
    if groups:
        dealt = runs.select("part", "run", "pairs", "spans", "slots", "times",
                            F.pmod(F.xxhash64("run"), F.lit(groups)).alias("_group"))
        copies = _count_pairs(runs).withColumn("_group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
        given = (dealt.groupBy("part", "_group").cogroup(copies.groupBy("part", "_group"))
                 .applyInPandas(_contributions, "run long, n_best binary, count_sum binary"))
        sums = given.groupBy("run").applyInPandas(_add_up, "run long, slot int, n_best long, count_sum long")
    return (table.where("part is null").join(sums, ["run", "slot"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every row of ``documents`` under the two tokenizers in ``TOKENIZER_DIR``."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(doc_texts(read_table(spark, folder, "documents")), *files)
