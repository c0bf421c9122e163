"""Passages that several documents share, by compact windows.

A passage's signature is the smallest hash among its word shingles, once per hash function. All
passages of a text with the same smallest shingle form one compact window: the range around that
shingle up to the next smaller hash on either side. The windows are the nodes of the Cartesian tree
over the hashes, so a text of n words has about 2 n / t windows for passages of t words or more.

Windows of two texts with the same signature may hold the same passage. The first text with a
signature stands for it, and the others are joined to it. The same holds for the windows that also
agree in the smallest hash to the left or right of the signature. So a passage in n texts gives a
few times n pairs, and common words in an earlier text don't hide a passage around them.
Each pair is verified shingle by shingle where its windows meet, a few words to either side included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import doc_texts, read_table
from keyflow.llm.words import mix, split_words
from keyflow.session import stage

SHINGLE = 5


def _lowest(values: np.ndarray, length: int) -> np.ndarray:
    """Where the smallest of the ``length`` values from each place on stands, the first one of equals.

    Doubles the length covered step by step, so time grows with its logarithm and memory not at all.
    """
    low, at, covered = values, np.arange(len(values)), 1
    while covered < length:
        step = min(covered, length - covered)
        keep = low[:-step] <= low[step:]
        low, at = np.where(keep, low[:-step], low[step:]), np.where(keep, at[:-step], at[step:])
        covered += step
    return at


def _nearest_smaller(values: np.ndarray, text: np.ndarray, *, before: bool) -> np.ndarray:
    """The nearest entry before (or after) each one that is smaller or belongs to another text.

    Equal values count as smaller on the left. ``values`` and ``text`` have one more entry at either
    end, of no text; the result for these two has no meaning. Whatever lies between an entry and
    the one it points to is larger, so an entry may always jump to where its target points.
    """
    n = len(values)
    target = np.clip(np.arange(n) + (-1 if before else 1), 0, n - 1)
    open_ = np.arange(1, n - 1)
    while len(open_):
        to = target[open_]
        larger = values[to] > values[open_] if before else values[to] >= values[open_]
        open_ = open_[larger & (text[to] == text[open_])]
        target[open_] = target[target[open_]]
    return target


def compact_windows(hashes: np.ndarray, bounds: np.ndarray, least: int) -> np.ndarray:
    """Rows (text, centre, places before it, places after it) of all windows of ``least`` places or more.

    Text i has the hashes ``bounds[i]`` to ``bounds[i + 1]``; centres count from its start. Equal
    hashes count as smaller on the left.
    """
    if len(hashes) < least:
        return np.zeros((0, 4), np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[:len(text) - least + 1] == text[least - 1:]
    # Whatever bounds a window is the centre of a larger one, so only centres need comparing.
    chosen = np.zeros(len(hashes), bool)
    chosen[_lowest(hashes, least)[inside]] = True
    centre = np.flatnonzero(chosen)
    values, owner = np.pad(hashes[centre], 1), np.pad(text[centre], 1, constant_values=-1)
    place = np.pad(centre, 1)
    left, right = (_nearest_smaller(values, owner, before=b)[1:-1] for b in (True, False))
    own = text[centre]
    low = np.where(owner[left] == own, place[left] + 1, bounds[own])
    high = np.where(owner[right] == own, place[right], bounds[own + 1]) - 1
    return np.stack([own, centre - bounds[own], centre - low, high - centre], axis=1)


def _beside(hashed: np.ndarray, at: np.ndarray, before: np.ndarray, after: np.ndarray, side: int) -> list[pa.Array]:
    """The smallest of the ``side`` hashes before and after each centre, cut to 32 bits; null beyond the window."""
    if not len(at):
        return [pa.array([], pa.int32())] * 2
    low = hashed[_lowest(hashed, side)].astype(np.uint32).view(np.int32)
    return [pa.array(low[np.clip(first, 0, len(low) - 1)], mask=room < side)
            for first, room in ((at - side, before), (at + 1, after))]


def text_windows(docs: DataFrame, least_words: int, hashes: int) -> DataFrame:
    """The compact windows of every text: doc_id, signature, centre, before and after (in words).

    ``left`` and ``right`` are the smallest hashes on either side of the centre. A passage reaches
    half its least length to one side at least, so its copies agree there too.
    """
    salts = mix(np.arange(1, hashes + 1, dtype=np.uint64))
    least = least_words - SHINGLE + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for w in split_words(batch.column("text"), lower=True):
                grams = w.grams(SHINGLE)[w.whole(SHINGLE)]
                bounds = np.concatenate([[0], np.cumsum(np.maximum(np.diff(w.bounds) - SHINGLE + 1, 0))])
                for salt in salts:
                    hashed = mix(grams ^ salt)
                    text, centre, before, after = compact_windows(hashed, bounds, least).T
                    at = bounds[text] + centre
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[w.first + text]), pa.array(hashed[at].view(np.int64)),
                         *(pa.array(c.astype(np.int32)) for c in (centre, before, after)),
                         *_beside(hashed, at, before, after, least // 2)],
                        names=["doc_id", "signature", "centre", "before", "after", "left", "right"])

    return (docs.where("doc_id is not null").select("doc_id", "text")
            .mapInArrow(run, "doc_id long, signature long, centre int, before int, after int, left int, right int"))


def _shingle_rows(docs: DataFrame) -> DataFrame:
    """doc_id and the shingle hashes of each text in order, two bytes each.

    That is enough to compare texts place by place: two different shingles look equal once in 65,536
    places, and a passage needs most of its places equal.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in split_words(batch.column("text"), lower=True):
                held = np.maximum(np.diff(w.bounds) - SHINGLE + 1, 0)
                grams = w.grams(SHINGLE)[w.whole(SHINGLE)].astype("<u2")
                bounds = np.concatenate([[0], 2 * np.cumsum(held)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(w.first, w.count),
                     pa.BinaryArray.from_buffers(pa.binary(), w.count, [None, pa.py_buffer(bounds), pa.py_buffer(grams)])],
                    names=["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles binary")


def longest_stretch(equal: np.ndarray, share: float) -> tuple[int, int]:
    """The longest stretch (first, end) in which at least ``share`` of the places are equal; it may be empty."""
    total = np.concatenate([[0.0], np.cumsum(equal - share)])
    # A stretch has the share if its sum isn't below 0. The sums are rounded, hence the margin.
    first = np.searchsorted(-np.minimum.accumulate(total), -total - 1e-6)
    end = int((np.arange(len(total)) - first).argmax())
    return int(first[end]), end


def _passages(equal: np.ndarray, least: int, share: float) -> Iterator[tuple[int, int]]:
    """All separate stretches (first, end) of ``least`` places or more, the longest of each range first.

    Places that differ at either end are left out as far as the length allows.
    """
    todo = [(0, len(equal))]
    while todo:
        low, high = todo.pop()
        if high - low < least:
            continue
        first, end = (low + x for x in longest_stretch(equal[low:high], share))
        if end - first >= least:
            same = first + np.flatnonzero(equal[first:end])
            inner, outer = int(same[0]), int(same[-1]) + 1
            if outer - inner < least:
                inner = min(max(first, inner - (least - outer + inner) // 2), end - least)
                outer = inner + least
            yield inner, outer
            todo += [(low, inner), (outer, high)]


def _verify(ranges: DataFrame, least: int, share: float) -> DataFrame:
    """Passages in ranges of two texts.

    ``a`` holds the shingles of the document from ``low`` on, ``b`` those of the other text from
    ``other_low`` on. A place is equal if its shingle stands in the other text at one of the shifts
    from ``least_shift`` to ``last_shift``, so added and missing words don't end a passage.
    """
    names = ("doc_id", "other_id", "least_shift", "last_shift", "low", "other_low")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            columns = [batch.column(c) for c in names]
            for row, a, b in zip(zip(*(c.to_pylist() for c in columns), strict=True), batch.column("a"), batch.column("b"), strict=True):
                doc, other, shift, last, low, other_low = row
                left, right = (np.frombuffer(c.as_py(), "<u2") for c in (a, b))
                n, shifts = len(left), last - shift + 1
                # The other text's place for the first shift, -1 where it has none.
                beside = np.full(n + shifts - 1, -1, np.int32)
                skipped = other_low - low - shift
                fits = right[:len(beside) - skipped]
                beside[skipped:skipped + len(fits)] = fits
                equal = np.zeros(n, bool)
                for k in range(shifts):
                    equal |= beside[k:k + n] == left
                for first, end in _passages(equal, least, share):
                    start = first + int(equal[first:end].argmax())
                    part = left[start:start + least]
                    k = max(np.flatnonzero(beside[start:start + shifts] == left[start]).tolist(),
                            key=lambda k: np.count_nonzero(beside[start + k:start + k + len(part)] == part))
                    out.append((doc, other, low + first, low + end + SHINGLE - 2, max(low + first + shift + k, 0),
                                float(equal[first:end].mean())))
            if out:
                types = [*[pa.int64()] * 5, pa.float64()]
                columns = ["doc_id", "other_id", "first_word", "last_word", "other_first_word", "similarity"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=columns)

    return ranges.mapInArrow(run, "doc_id long, other_id long, first_word long, last_word long, other_first_word long, similarity double")


def _joined_ranges(meets: DataFrame, least: int, drift: int) -> DataFrame:
    """One range per pair of texts for all shifts that lie within ``drift`` of the next one."""
    single = (meets.groupBy("doc_id", "other_id", "shift").agg(F.min("low").alias("low"), F.max("high").alias("high"))
              .where(F.col("high") - F.col("low") + 1 >= least))
    in_order = Window.partitionBy("doc_id", "other_id").orderBy("shift")
    apart = F.col("shift") - F.lag("shift").over(in_order) > drift
    numbered = single.withColumn("apart", apart.cast("int")).withColumn("part", F.sum("apart").over(in_order))
    low = F.greatest(F.min("low") - drift, F.lit(0))
    joined = numbered.groupBy("doc_id", "other_id", "part").agg(
        (F.min("shift") - drift).alias("least_shift"), (F.max("shift") + drift).alias("last_shift"),
        low.alias("low"), (F.max("high") + drift).alias("high"))
    return joined.drop("part").withColumn("other_low", F.greatest(F.col("low") + F.col("least_shift"), F.lit(0)))


def _with_first_text(found: DataFrame, margin: int) -> DataFrame:
    """``found`` without passages that the document also shares with an earlier text, up to ``margin`` words."""
    earlier = found.select("doc_id", F.col("other_id").alias("o"), F.col("first_word").alias("f"), F.col("last_word").alias("l"))
    common = F.least("last_word", "l") - F.greatest("first_word", "f")
    again = (found.doc_id == earlier.doc_id) & (F.col("o") < F.col("other_id")) & (
        F.col("last_word") - F.col("first_word") - common <= margin)
    return found.join(earlier, again, "left_anti")


def repeated_passages(docs: DataFrame, *, least_words: int = 50, hashes: int = 4, share: float = 0.8) -> DataFrame:
    """Passages of ``least_words`` words or more that a document shares with an earlier one.

    Returns doc_id, other_id (the smallest doc_id with a signature of the passage), first_word and
    last_word in the document, other_first_word, and similarity: the share of equal shingles, at
    least ``share``. Words are numbered from 0; letters A-Z count as a-z. Shorter and null texts have
    no passages. Rows that repeat a doc_id, and rows without one, are left out of the comparison
    with each other.
    """
    windows = stage(text_windows(docs, least_words, hashes), "passage-windows")
    common = (windows.groupBy("signature").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
              .where("a <> b").select("signature", "n"))
    # Two windows are settled by one comparison. In a larger group, the first text may hold no more than
    # the same few words, so windows that also agree beside them have a first text of their own.
    finer = [F.when((F.col("n") > 2) & F.col(c).isNotNull(), F.xxhash64("signature", c, F.lit(c))) for c in ("left", "right")]
    shared = stage(windows.join(common, "signature").select(
        "doc_id", "centre", "before", "after", F.explode(F.array_compact(F.array("signature", *finer))).alias("key")), "passage-shared")
    origin = (shared.groupBy("key").agg(F.min(F.struct("doc_id", "centre", "before", "after")).alias("o"), F.max("doc_id").alias("last_id"))
              .where("o.doc_id <> last_id").select("key", "o"))
    low = F.col("centre") - F.least("before", "o.before")
    high = F.col("centre") + F.least("after", "o.after")
    meets = (shared.join(origin, "key").where("doc_id <> o.doc_id")
             .select("doc_id", F.col("o.doc_id").alias("other_id"), (F.col("o.centre") - F.col("centre")).alias("shift"),
                     low.alias("low"), high.alias("high")))
    least = least_words - SHINGLE + 1
    # More words than this can't be added to the shortest passage without breaking the share.
    drift = int((1 - share) * least)
    ranges = _joined_ranges(meets, least, drift)

    def part(first: Column, last: Column) -> Column:
        return F.substring("shingles", 2 * first + 1, 2 * (last - first + 1))

    # Only the part of a text that a range covers travels on to the other text.
    texts = _shingle_rows(docs.where("doc_id is not null"))
    left = ranges.join(texts, "doc_id").select(*ranges.columns, part(F.col("low"), F.col("high")).alias("a"))
    both = left.join(texts.withColumnRenamed("doc_id", "other_id"), "other_id").select(
        *left.columns, part(F.col("other_low"), F.col("high") + F.col("last_shift")).alias("b"))
    return _with_first_text(stage(_verify(both, least, share).distinct(), "passages"), drift)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that ``documents`` share."""
    return repeated_passages(doc_texts(read_table(spark, folder, "documents")))
