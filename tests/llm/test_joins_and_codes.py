"""The n-gram join and vector codes against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from keyflow.llm import ngram_join, vector_codes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, component int"


def ngrams(text: str | None, n: int) -> set:
    found = WORD.findall((text or "").lower())
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def families(seed: int) -> list[str | None]:
    """Texts with copies of copies, each with a few words changed, and texts without words."""
    r, texts = random.Random(seed), [None, "", " \n", "one", "ONE", "one two", "x" * 30_000, "a b c " * 2000]
    for _ in range(12):
        base = ["".join(r.choices("abcdefghij", k=r.randint(2, 6))) for _ in range(r.randint(8, 150))]
        for _ in range(r.randint(1, 12)):
            copy = [w if r.random() > 0.02 else "new" for w in base]
            texts.append(" ".join(copy))
            base = copy if r.random() < 0.5 else base
    return texts


@pytest.mark.parametrize(("block", "seed"), [(512, 1), (3, 2)])
def test_join_equals_brute_force(spark, monkeypatch, block, seed):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    texts = families(seed)
    sets = [ngrams(t, 4) for t in texts]
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)
    found = ngram_join.join_by_ngrams(docs, n=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), part[i]) for i, s in enumerate(sets)}


def test_join_with_odd_rows(spark):
    assert ngram_join.join_by_ngrams(spark.createDataFrame([], DOCS)).collect() == []
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(5, text, 0), (5, "other words", 0), (7, text, 0), (None, text, 0), (3, "other words", 0)], DOCS)
    found = sorted((r.doc_id or 0, r.component_id) for r in ngram_join.join_by_ngrams(docs).collect())
    assert found == [(0, None), (3, 3), (5, 3), (5, 3), (7, 3)]


def test_overlaps_count_common_members():
    rng = np.random.default_rng(4)
    sides = [[np.unique(rng.integers(0, 20_000, n).astype(np.uint64)) for n in sizes] for sizes in ((5, 9000, 300), (7000, 1))]
    assert ngram_join.overlaps(*sides).tolist() == [[len(np.intersect1d(a, b)) for b in sides[1]] for a in sides[0]]


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    whole = np.floor(np.array([vectors[i] for i in sorted(vectors)]) * 1024).astype(np.int64)
    codes, errors, books = [], 0, []
    for points in np.array_split(whole, parts, axis=1):
        book = points[:entries].copy()
        for step in range(rounds + 1):
            gaps = ((points[:, None] - book) ** 2).sum(axis=2)
            nearest = gaps.argmin(axis=1)
            for k in set(nearest.tolist()) if step < rounds else ():
                book[k] = points[nearest == k].sum(axis=0) // (nearest == k).sum()
        codes.append(nearest)
        errors = errors + gaps.min(axis=1)
        books.append(book)
    text = ["".join(f"{c[i]:02x}" for c in codes) for i in range(len(whole))]
    return dict(zip(sorted(vectors), zip(text, errors.tolist(), strict=True), strict=True)), books


@pytest.mark.parametrize("scale", [1.0, 8_000.0])
def test_codes_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_codes, "SHARD_ROWS", 500)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 12))
    rows = {i: (centres[i % 30] + rng.normal(size=12) * (i % 3) * 0.05) * scale for i in range(1200)}
    good = {i: v.tolist() for i, v in rows.items()}
    odd = [(5000, None, 1), (5001, [], 1), (5002, [float("nan")] * 12, None), (5003, [None] * 12, 1), (5004, [float("inf")] * 12, 1), (5005, [1.0], 1)]
    table = spark.createDataFrame([*((i, v, i % 4 or None) for i, v in good.items()), *odd], "vec_id long, embedding array<double>, label int")
    coded, books = vector_codes.compress_vectors(table.repartition(3), entries=40)
    want, plain_books = plain_codes(good, 4, 40, 4)
    assert {r.id: (r.code, r.error) for r in coded.collect()} == want
    assert all((a == b).all() for a, b in zip(books, plain_books, strict=True))


def test_codes_of_an_empty_table(spark):
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))
    assert coded.collect() == [] and books == []
