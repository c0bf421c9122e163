"""License texts and notices in documents, found by diagonal voting.

All rolling word k-grams of all texts are joined with the k-grams of the templates. A shared k-gram at
word i of a text and word j of a template votes for the diagonal i - j. Where a text holds a template, the
votes gather on one diagonal, or on neighbouring ones if words were added or left out. Neighbouring
diagonals are therefore taken together, within a fixed reach.

A span is verified by the template: it counts once enough different k-grams of the template stand in it, at
their places. A phrase that a text repeats is one k-gram of the template, however often it occurs.

The templates are a fixed list, so the broadcast table of their k-grams doesn't grow with the data. Only
k-grams that some template has leave the task that reads a text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import doc_texts, read_table
from keyflow.llm.words import ALPHANUMERIC, split_words
from keyflow.session import stage

# Words in a k-gram: of phrases that must stand exactly, and of templates that may differ a little.
EXACT_GRAM, NEAR_GRAM = 2, 3

# Phrases that count wherever their words stand one after the other, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# The passages by which common license texts and notices are told apart. Near matches count. Their other
# paragraphs, such as disclaimers of warranty, are shared between licenses.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2.0",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files the software to deal in the software without restriction",
    "mit-notice": "released under the mit license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
           "following conditions are met",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
                  "public license as published by the free software foundation",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2.0",
    "lgpl": "gnu lesser general public license",
    "agpl": "gnu affero general public license",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense": "this is free and unencumbered software released into the public domain",
}


SPANS = "array<struct<label:string,first:int,last:int,score:double>>"
HITS = pa.struct([("place", pa.int32()), ("gram", pa.int64())])


def template_grams(text: str, size: int) -> np.ndarray:
    """Hashes of the k-grams of a template, in order."""
    return next(split_words(pa.array([text]), lower=True, letters=ALPHANUMERIC)).grams(size)


def shared_grams(docs: DataFrame, known: Mapping[int, np.ndarray]) -> DataFrame:
    """``doc_id``, ``n_words`` and the ``hits`` of every text: place and hash of each k-gram in ``known``.

    ``known`` has the sorted hashes for each number of words in a k-gram.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in split_words(batch.column("text"), lower=True, letters=ALPHANUMERIC):
                places, grams = [], []
                for size, wanted in known.items():
                    found = w.grams(size)
                    at = np.flatnonzero(w.whole(size) & (wanted[np.searchsorted(wanted[:-1], found)] == found))
                    places.append(at)
                    grams.append(found[at])
                place, gram = np.concatenate(places), np.concatenate(grams)
                order = np.argsort(place, kind="stable")
                place, gram = place[order], gram[order].view(np.int64)
                bounds = np.searchsorted(place, w.bounds).astype(np.int32)
                hits = pa.StructArray.from_arrays([pa.array((place - w.bounds[w.row[place]]).astype(np.int32)), pa.array(gram)],
                                                  fields=list(HITS))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(w.first, w.count), pa.array(np.diff(w.bounds), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(bounds), hits)], names=["doc_id", "n_words", "hits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, hits array<struct<place:int,gram:long>>")


def find_spans(docs: DataFrame, templates: Mapping[str, str], *, exact: frozenset[str] = frozenset(),
               share: float = 0.6, drift: int = 8) -> DataFrame:
    """Spans of templates in texts: ``row``, ``doc_id``, ``n_words`` and ``spans`` (label, first, last, score).

    ``first`` and ``last`` are the first and last word of a span that the template explains, from 0;
    ``score`` is the share of the template's k-grams found there. Labels in ``exact`` count only where
    all of their words stand in order; of other templates, a ``share`` of the k-grams and at least two
    must be found, on diagonals up to ``drift`` words apart. A text without spans, also a null one, has
    an empty array. Each template needs at least as many words as a k-gram.
    """
    spark = docs.sparkSession
    rows, known = [], {}
    for label, text in templates.items():
        size = EXACT_GRAM if label in exact else NEAR_GRAM
        grams = template_grams(text, size)
        known[size] = np.union1d(known.get(size, grams), grams)
        least = len(grams) if label in exact else max(2.0, share * len(set(grams.tolist())))
        rows += [(g, label, j, size, float(least), len(grams)) for j, g in enumerate(grams.view(np.int64).tolist())]
    grams = F.broadcast(spark.createDataFrame(rows, "gram long, label string, word int, size int, least double, n int"))

    texts = stage(shared_grams(docs, known).withColumn("row", F.monotonically_increasing_id()), "license-grams")
    of_template = ["row", "label", "size", "least", "n"]
    diagonals = (texts.select("row", F.inline("hits")).join(grams, "gram")
                 .groupBy(*of_template, (F.col("place") - F.col("word")).alias("diagonal"))
                 .agg(F.sort_array(F.collect_set("word")).alias("words")))
    is_exact = F.col("label").isin(*exact)
    whole = diagonals.where(is_exact & (F.size("words") == F.col("n"))).select(
        "row", "label", F.col("diagonal").alias("first"), (F.col("diagonal") + F.col("n") + F.col("size") - 2).alias("last"),
        F.lit(1.0).alias("score"))

    beside = Window.partitionBy("row", "label").orderBy("diagonal")
    after, around = beside.rangeBetween(0, drift), beside.rangeBetween(-drift, drift)
    merged = diagonals.where(~is_exact).select(
        *of_template, "diagonal", F.size(F.array_distinct(F.flatten(F.collect_list("words").over(after)))).alias("found"),
        F.min(F.col("diagonal") + F.array_min("words")).over(after).alias("first"),
        F.max(F.col("diagonal") + F.array_max("words") + F.col("size") - 1).over(after).alias("last"))
    # Of the ways to take neighbours together, the one that explains most of the template stays.
    rank = F.struct("found", (-F.col("diagonal")).alias("order"))
    near = (merged.where("found >= least").withColumn("best", F.max(rank).over(around)).where(F.col("best") == rank)
            .select("row", "label", "first", "last", (F.col("found") / F.col("n")).alias("score")))

    found = whole.unionByName(near).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("label", "first", "last", "score"))).cast(SPANS).alias("spans"))
    return texts.drop("hits").join(found, "row", "left").withColumn("spans", F.coalesce("spans", F.array().cast(SPANS)))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and texts in every row of ``documents``."""
    templates = {**{label: phrase for phrase, label in PHRASES.items()}, **TEMPLATES}
    exact = frozenset(PHRASES.values())
    found = find_spans(doc_texts(read_table(spark, folder, "documents")), templates, exact=exact)
    base = F.filter("spans", lambda s: s.label.isin(*exact))

    def labels(spans: F.Column) -> F.Column:
        return F.array_join(F.sort_array(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda s: s["first"])).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s.score)), F.lit(0.0)).alias("score"))
