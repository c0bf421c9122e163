"""Personal data in text: known forms, and identifiers that appear in the same places.

Built-in Spark expressions only. Known forms (email and IP addresses, card and phone numbers) are
always reported. They also are the seeds of a bootstrap: a label before a value, such as
``contact:``, and the two or three words before or after it, as in ``call me on``, are lexical
patterns, and patterns and values form a graph. A single word without a colon or the like is no
pattern: most numbers after ``the`` may be phone numbers, but that says nothing of the others. A pattern
is trusted as far as its values are, a value as far as its best pattern. After a few rounds, the
values that trusted patterns introduce are reported as well, whatever their form.

Patterns and values stay in tables that are joined, never on one machine. Each link is counted once
before the joins, so a label that half of all texts use doesn't weigh on a round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.matches import find_matches, let, render
from keyflow.llm.tables import doc_texts, read_table
from keyflow.session import stage

_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# A match starts at the first character of its run, or where the last match ended: the places in
# between can't match either, and trying them would take time in the square of a run's length. Where a
# match begins with a digit, that is tested before what stands behind it, as most characters are none.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?=[0-9])(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# These forms always hold their sign. A text without it isn't searched for them.
SIGNS = {"email": "@", "phone": "+"}
# An identifier holds a digit or an @. It may go on after a blank with more groups of digits. White space is
# spelled out: Java looks single characters up in a table, but tests a \s within a class far more slowly.
_ENDS = r"\x20\t\n\x0B\f\r,;:=#"
_RUN = f"[^{_ENDS}]"
VALUE = (rf"(?<!{_RUN})(?=[^{_ENDS}0-9@]*+[0-9@]){_RUN}+(?<![.!?])"
         rf"(?:(?<=[0-9)])\x20\(?[0-9][0-9()/.-]*(?<![.-])(?![^{_ENDS}.!?]))*+")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    backwards = F.split(F.reverse(digits), "")
    terms = F.transform(backwards, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(terms, F.lit(0), lambda s, x: s + F.coalesce(x, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of a kind's pattern is one of its values."""
    if kind == "ip":
        return F.regexp_like(value, F.lit(rf"^{_PART}(?:\.{_PART}){{3}}$"))
    if kind == "card":
        return passes_luhn(_digits(value))
    if kind == "phone":
        return F.char_length(_digits(value)).between(8, 15)
    return value.isNotNull()


def _known(text: Column, rank: int, kind: str) -> Column:
    if kind in SIGNS:
        text = F.when(F.contains(text, F.lit(SIGNS[kind])), text).otherwise("")
    matches = F.filter(find_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m.value))
    return F.transform(matches, lambda m: F.struct(
        F.lit(rank).alias("rank"), m.start.alias("start"), m.end.alias("end"), F.lit(kind).alias("kind")))


def known_data(text: Column) -> Column:
    """Array of structs (rank, start, end, kind) of the known forms, by kind, then place."""
    return F.concat(*(_known(text, rank, kind) for rank, kind in enumerate(PATTERNS)))


def _patterns(before: Column, after: Column) -> Column:
    """Hashes of the patterns that the text before and after a value gives."""

    def given(near: Column) -> Column:
        label = F.substring_index(near.before, " ", -1)
        found = [F.when(label.rlike(r"\p{L}.*[:=#]$"), F.xxhash64(F.lit("label"), label))]
        for side, sign in (("before", -1), ("after", 1)):
            for n in (2, 3):
                words = F.substring_index(near[side], " ", sign * n)
                found.append(F.when(F.size(F.split(words, " ")) == n, F.xxhash64(F.lit(side), words)))
        return F.array_compact(F.array(*found))

    before, after = (F.lower(F.trim(F.regexp_replace(c, r"\s+", " "))) for c in (before, after))
    return let(F.struct(before.alias("before"), after.alias("after")), given)


def _in_context(text: Column, known: str) -> Column:
    """Values of a text that may be identifiers: patterns, value, place, and whether a known form lies in the value."""

    def described(x: Column) -> Column:
        m = x.m
        return F.struct(_patterns(x.before, x.after).alias("patterns"), F.xxhash64(m.value).alias("value"),
                        m.start.alias("start"), m.end.alias("end"),
                        F.exists(known, lambda k: (k.start < m.end) & (m.start < k.end)).alias("seed"))

    def between(matches: Column, gaps: Column) -> Column:
        before = F.zip_with(matches, gaps, lambda m, gap: F.struct(m.alias("m"), gap.alias("before")))
        # The end of this slice overflows, which leaves it empty: words after a value give no patterns yet.
        both = F.zip_with(before, F.slice(gaps, F.lit(2), F.lit(2**31 - 1)), lambda x, gap: F.struct(
            x.m.alias("m"), x.before.alias("before"), F.coalesce(gap, F.lit("")).alias("after")))
        return F.transform(F.filter(both, lambda x: x.m.isNotNull()), described)

    # The pieces between the values are what stands before and after them. A text without values isn't split.
    return let(find_matches(text, VALUE), lambda matches: let(
        F.when(F.size(matches) > 0, F.split(text, VALUE, -1)).otherwise(F.array().cast("array<string>")),
        lambda gaps: between(matches, gaps)))


def trusted_patterns(links: DataFrame, *, rounds: int = 3, support: int = 3, trust: float = 0.5) -> DataFrame:
    """Patterns whose values are personal data, by repeated scoring of the graph of patterns and values.

    ``links`` holds ``pattern``, ``value`` and ``seed``. A seed value scores 1, others the score of
    their best pattern; a pattern scores the mean of its distinct values. Patterns with fewer than
    ``support`` distinct seeds are never trusted. Returns ``pattern`` and ``score``.
    """
    edges = stage(links.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "personal-links")
    seeded = edges.groupBy("pattern").agg(F.count_if("seed").alias("seeds"))
    scored = edges.withColumn("of_value", F.col("seed").cast("double"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg(F.avg("of_value").alias("score"))
        joined = edges.join(patterns, "pattern")
        values = joined.groupBy("value").agg(F.max(F.when(F.col("seed"), 1.0).otherwise(F.col("score"))).alias("of_value"))
        scored = stage(edges.join(values, "value"), "personal-scores")
    final = scored.groupBy("pattern").agg(F.avg("of_value").alias("score")).join(seeded, "pattern")
    return final.where((F.col("seeds") >= support) & (F.col("score") >= trust)).select("pattern", "score")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text: doc_id, ``known`` and ``learnt`` spans (rank, start, end, kind).

    Places count code points from 0, with the end exclusive. A null or empty text has none;
    repeated rows are searched alike.
    """
    text = F.coalesce("text", F.lit(""))
    known = docs.select("doc_id", text.alias("text"), known_data(text).alias("known"))
    found = stage(known.select("doc_id", "known", _in_context(F.col("text"), "known").alias("places"),
                               F.monotonically_increasing_id().alias("row")), "personal-data")
    places = (found.select("row", F.explode("places").alias("p"))
              .select("row", F.explode("p.patterns").alias("pattern"), "p.value", "p.start", "p.end", "p.seed"))
    patterns = stage(trusted_patterns(places.select("pattern", "value", "seed")), "personal-patterns")
    learnt = (places.where("not seed").join(patterns, "pattern").groupBy("row").agg(F.sort_array(F.collect_set(F.struct(
        F.lit(len(PATTERNS)).alias("rank"), "start", "end", F.lit("learnt").alias("kind")))).alias("learnt")))
    none = F.array().cast("array<struct<rank:int,start:int,end:int,kind:string>>")
    return found.join(learnt, "row", "left").select("doc_id", "known", F.coalesce("learnt", none).alias("learnt"))


def _count(kind: str) -> Column:
    return F.size(F.filter("known", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every row of ``documents``: counts per known form, and all spans as text."""
    found = find_personal_data(doc_texts(read_table(spark, folder, "documents")))
    return found.select("doc_id", *map(_count, PATTERNS), F.sha2(render(F.col("known")), 256).alias("base_sha256"),
                        render(F.concat("known", "learnt")).alias("spans"))
