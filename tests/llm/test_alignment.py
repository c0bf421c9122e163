"""Tokens of two tokenizers against plain Python, on small texts made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from keyflow.llm import token_alignment as alignment

TEXTS = [None, "", " ", "a", "The cat sat on the mat. The cat sat.", "naïve café — 東京 2024 🙂", "a▁b", "x  \n\n\t y\r\n z ", "<|endoftext|> <s> </s> <0x41>",
         "\x00\x1f\x7f", "don't can't 'tis", "ab" * 3000, "The cat sat on the mat. The cat sat."]


@pytest.fixture(scope="module")
def files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_tokens(files, text):
    """The ids and byte lengths of both sides; none if the pieces don't give the text back."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    if not text:
        return None
    whole = f" {text}".encode()
    a, b = first.encode(f" {text}", add_special_tokens=False), second.encode(text)
    pieces = [bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(pieces) != whole:
        return None
    # A byte-level vocabulary has one character for each byte.
    return (a.ids, [len(first.id_to_token(i)) for i in a.ids]), (b, [len(p) for p in pieces])


def plain_result(files, texts):
    documents = []
    for text in texts:
        sides = plain_tokens(files, text)
        if sides is None:
            documents.append((0, 0, [], ""))
            continue
        (a, la), (b, lb) = sides
        i = j = 0
        end_a, end_b, links, groups, mine, theirs = la[0], lb[0], [], [], [a[0]], [b[0]]
        while True:
            links.append((a[i], b[j]))
            both = end_a == end_b
            if both:
                groups.append(f"{','.join(map(str, mine))}|{','.join(map(str, theirs))}")
                mine, theirs = [], []
            next_a, next_b = end_a <= end_b, end_b <= end_a
            i, j = i + next_a, j + next_b
            if i == len(a):
                break
            if next_a:
                end_a += la[i]
                mine.append(a[i])
            if next_b:
                end_b += lb[j]
                theirs.append(b[j])
        documents.append((len(a), len(b), links, groups))
    counts = Counter(link for d in documents for link in d[2])
    best = {}
    for (_, second), n in counts.items():
        best[second] = max(best.get(second, 0), n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, links, groups in documents]


def test_alignment_equals_plain_python(spark, files, monkeypatch):
    docs = spark.createDataFrame([(None if i == 4 else i, t, 7, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, run string")
    found = alignment.align_tokens(docs.repartition(3), *files)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = sorted((-1 if r.doc_id is None else r.doc_id, *(r[c] for c in columns)) for r in found.collect())
    assert got == sorted((-1 if i == 4 else i, *r) for i, r in enumerate(plain_result(files, TEXTS)))
    assert alignment.align_tokens(docs.limit(0), *files).collect() == []


def test_long_white_space_is_tokenised(files):
    pair = alignment.tokenizer_pair(*files)
    first, second = pair.encode(" " * 1_200_000 + "x")
    assert sum(len(pair.first_bytes[i]) for i in first) == sum(len(pair.second_bytes[i]) for i in second) == 1_200_002


def test_merging_runs_adds_up_equal_keys():
    rng = np.random.default_rng(1)
    runs = []
    for n in (0, 1, 40_000, 70_000):
        keys = np.unique(rng.integers(0, 90_000, n).astype(np.uint64))
        runs.append((keys, rng.integers(1, 9, len(keys))))
    want = Counter()
    for keys, counts in runs:
        want.update(dict(zip(keys.tolist(), counts.tolist(), strict=True)))
    keys, counts = (np.concatenate(c) for c in zip(*alignment.merge_runs(runs), strict=True))
    assert keys.tolist() == sorted(want) and dict(zip(keys.tolist(), counts.tolist(), strict=True)) == want
