"""Secrets in text: known forms, and random-looking tokens found by a battery of randomness tests.

Built-in Spark expressions only. Known forms (``KINDS``) are always reported. For the rest, every
long token is read in the densest encoding that fits it (hex, base32, lower-case or mixed letters
and digits, base64), and three tests ask whether its characters look drawn at random from that
alphabet: chi-squared uniformity, runs above and below the middle, and serial correlation.

How random an ordinary token can look depends on its length. The limits are therefore set per
length class. Words of letters only are never reported, but they go through the same tests and tell
how often an ordinary token reaches a score. From that and the number of ordinary tokens with
digits follows how many of the reported ones are ordinary, and the lowest score is chosen at which
they make up at most ``rate``. The counts behind the limits cover all texts; they are a table of at
most a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.matches import find_matches, let, render, replace_matches
from keyflow.llm.tables import doc_texts, read_table
from keyflow.session import stage

# Pattern of each known form, and the pattern that a whole match must also meet to count.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]++""",
               r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$"""),
    "access": (r"AKIA[A-Z0-9]{16,}+", None),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}+", None),
}
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"

# Encodings from the densest on: name, pattern of a whole token, alphabet in the order of its values.
_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = (
    ("hex", "^[0-9a-f]+$", _DIGITS + "abcdef"),
    ("base32", "^[A-Z2-7]+$", _UPPER + "234567"),
    ("base36", "^[0-9a-z]+$", _DIGITS + _LOWER),
    ("base62", "^[0-9A-Za-z]+$", _UPPER + _LOWER + _DIGITS),
    ("base64", "", _UPPER + _LOWER + _DIGITS + "+/-_"),
)
# Scores are counted in this many steps, lengths in classes up to twice as long as the one before.
STEPS = 50
LENGTH_CLASSES = 12


def _tail(z: Column) -> Column:
    """Probability that a standard normal value lies further from 0 than ``z`` (logistic fit)."""
    x = F.least(F.abs(z), F.lit(8.0))
    return F.lit(2.0) / (F.lit(1.0) + F.exp(x * 1.5976 + x * x * x * 0.07056))


def randomness(token: Column) -> Column:
    """How well a token passes as random characters of its encoding, from 0 to 1.

    The smallest of the three tests' probabilities, corrected for having chosen the smallest. The
    time grows with the length of the token: all sums come from one pass over its characters.
    """
    alphabet = F.coalesce(*(F.when(token.rlike(p), F.lit(a)) for _, p, a in ENCODINGS[:-1]), F.lit(ENCODINGS[-1][2]))
    zero = F.lit(0.0)
    names = ("sum", "squares", "products", "ups", "turns", "first", "last")

    def sums(x: Column) -> Column:
        """Sums over the values of neighbouring characters; ``last`` is the value before."""
        middle = x.size / 2

        def step(s: Column, v: Column) -> Column:
            start = s.last < 0
            turned = ~start & ((s.last >= middle) != (v >= middle))
            new = (s["sum"] + v, s.squares + v * v, s.products + F.when(start, zero).otherwise(s.last * v),
                   s.ups + (v >= middle).cast("double"), s.turns + turned.cast("double"), F.when(start, v).otherwise(s["first"]), v)
            return F.struct(*(c.alias(n) for n, c in zip(names, new, strict=True)))

        empty = F.struct(*(F.lit(-1.0 if n == "last" else 0.0).alias(n) for n in names))
        return F.struct(F.aggregate(x.values, empty, step).alias("s"), x.size.alias("size"), x.repeats.alias("repeats"),
                        F.size(x.values).cast("double").alias("n"))

    def tests(x: Column) -> Column:
        n, size, s = x.n, x.size, x.s
        uniform = (size / n * x.repeats - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)
        expected = 2 * s.ups * (n - s.ups) / n + 1
        spread = (expected - 1) * (expected - 2) / (n - 1)
        turns = F.when(spread > 0, (s.turns + 1 - expected) / F.sqrt(spread)).otherwise(F.lit(8.0))
        mean = s["sum"] / n
        power = s.squares - n * mean * mean
        lagged = s.products - mean * (2 * s["sum"] - s["first"] - s.last) + (n - 1) * mean * mean
        serial = F.when(power > 0.5, lagged / power * F.sqrt(n)).otherwise(F.lit(8.0))
        # Too even a spread of characters is no sign of a plain word, so only unevenness counts.
        return F.least(F.lit(1.0), 3 * F.least(_tail(F.greatest(uniform, zero)), _tail(turns), _tail(serial)))

    def spelled(x: Column) -> Column:
        values = F.transform(x.chars, lambda c: F.instr(x.letters, c).cast("double") - 1)
        repeats = F.aggregate(F.array_distinct(x.chars), zero, lambda s, c: s + F.pow(
            (F.length(token) - F.length(F.replace(token, c, F.lit("")))).cast("double"), F.lit(2.0)))
        return F.struct(values.alias("values"), F.length(x.letters).cast("double").alias("size"), repeats.alias("repeats"))

    chars = F.filter(F.split(token, ""), lambda c: c != "")
    bound = F.struct(chars.alias("chars"), alphabet.alias("letters"))
    return let(bound, lambda x: let(spelled(x), lambda y: let(sums(y), tests)))


def _length_class(token: Column) -> Column:
    return F.least(F.floor(F.log2(F.char_length(token) / 20.0) * 2), F.lit(LENGTH_CLASSES - 1)).cast("int")


def _scored(token: Column) -> Column:
    return F.struct(_length_class(token).alias("length_class"), F.floor(randomness(token) * STEPS).cast("int").alias("score"),
                    (~token.rlike("[0-9]")).alias("plain"))


def random_limits(tokens: DataFrame, rate: float = 0.01) -> dict[int, int]:
    """Lowest accepted score per length class; a class without one reports nothing.

    ``tokens`` holds one struct column ``scored``. At the limit, ordinary tokens make up at most
    ``rate`` of the tokens with digits that reach it. Random tokens hardly ever get the score 0, so
    the tokens there tell how many ordinary ones with digits there are for each plain word.
    """
    counts = (tokens.groupBy("scored.length_class", "scored.score")
              .agg(F.sum(F.col("scored.plain").cast("long")).alias("plain"), F.count("*").alias("all")).collect())
    limits: dict[int, int] = {}
    for length in {r.length_class for r in counts}:
        lowest = [r for r in counts if r.length_class == length and r.score == 0]
        # One more of each, so that a class with few tokens isn't taken to have no ordinary ones.
        ratio = (sum(r["all"] - r.plain for r in lowest) + 1) / (sum(r.plain for r in lowest) + 1)
        plain = found = 0
        for r in sorted((r for r in counts if r.length_class == length and r.score > 0), key=lambda r: -r.score):
            plain, found = plain + r.plain, found + r["all"] - r.plain
            if ratio * plain <= rate * found:
                limits[length] = r.score
    return limits


def _is_random(scored: Column, limits: dict[int, int]) -> Column:
    reached = [(scored.length_class == k) & (scored.score >= v) for k, v in sorted(limits.items())]
    found = F.lit(False)
    for rule in reached:
        found = found | rule
    return found & ~scored.plain


def _known(text: Column, rank: int, kind: str) -> Column:
    pattern, whole = KINDS[kind]
    matches = find_matches(text, pattern)
    if whole:
        matches = F.filter(matches, lambda m: F.regexp_like(m.value, F.lit(whole)))
    return F.transform(matches, lambda m: F.struct(
        m.start.alias("start"), F.lit(rank).alias("rank"), m.end.alias("end"), F.lit(kind).alias("kind")))


def known_secrets(text: Column) -> Column:
    """Array of structs (start, rank, end, kind) of the known forms, in order of place, then kind."""
    return F.sort_array(F.concat(*(_known(text, rank, kind) for rank, kind in enumerate(KINDS))))


def _count(kind: str) -> Column:
    return F.size(F.filter("known", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def scan_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """Secrets of every text: doc_id, ``known`` and ``random`` spans (start, rank, end, kind).

    Places count code points from 0, with the end exclusive. ``random`` leaves out tokens that
    overlap a known form. A null or empty text has no spans; repeated rows are scanned alike.
    """
    text = F.coalesce("text", F.lit(""))
    tokens = F.transform(find_matches(text, TOKEN), lambda m: F.struct(m.start.alias("start"), m.end.alias("end"),
                                                                       _scored(m.value).alias("scored")))
    found = stage(docs.select("doc_id", known_secrets(text).alias("known"), tokens.alias("tokens")), "secrets")
    limits = random_limits(found.select(F.explode("tokens.scored").alias("scored")), rate)
    new = F.filter("tokens", lambda t: _is_random(t.scored, limits) & ~F.exists(
        "known", lambda k: (k.start < t.end) & (t.start < k.end)))
    return found.select("doc_id", "known", F.transform(new, lambda t: F.struct(
        t.start.alias("start"), F.lit(len(KINDS)).alias("rank"), t.end.alias("end"), F.lit("random").alias("kind"))).alias("random"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every row of ``documents``: counts per known form, and all spans as text."""
    found = scan_secrets(doc_texts(read_table(spark, folder, "documents")))
    return found.select("doc_id", *map(_count, KINDS), F.sha2(render(F.col("known")), 256).alias("base_sha256"),
                        render(F.sort_array(F.concat("known", "random"))).alias("spans"),
                        F.size("random").cast("long").alias("n_random"))


def _meets(whole: str | None) -> Callable[[Column], Column]:
    return lambda value: F.regexp_like(value, F.lit(whole)) if whole else value.isNotNull()


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask`` and ``n_chars`` counted anew.

    All rows stay. Texts without a secret, null ones included, stay as they are.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokens = docs.select(F.explode(F.transform(find_matches(text, TOKEN), lambda m: _scored(m.value))).alias("scored"))
    limits = random_limits(tokens)
    rules = [(pattern, _meets(whole)) for pattern, whole in KINDS.values()]
    rules.append((TOKEN, lambda m: let(_scored(m), lambda scored: _is_random(scored, limits))))

    def masked(text: Column, rules: list) -> Column:
        if not rules:
            return text
        pattern, chosen = rules[0]
        return let(replace_matches(text, pattern, mask, chosen), lambda done: masked(done, rules[1:]))

    changed = docs.select(F.struct(*docs.columns).alias("_row"), masked(F.col("text").cast("string"), rules).alias("_masked"))
    row = F.col("_row")
    same = F.col("_masked").eqNullSafe(row["text"])
    new = {"text": F.col("_masked")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(same, row["n_chars"]).otherwise(F.char_length("_masked")).cast(docs.schema["n_chars"].dataType)
    return changed.select(*(new.get(c, row[c]).alias(c) for c in docs.columns))
