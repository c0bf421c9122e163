"""Regular-expression matches with their positions, in built-in Spark expressions.

``split`` and ``regexp_extract_all`` walk a text alike: leftmost matches that don't overlap. The
pieces between the matches and the matches themselves are therefore enough to give every match its
place, or to write the text anew with some matches replaced, in time linear in the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lengths are summed in blocks, so that a text with many thousand matches doesn't copy one growing
# array for each of them.
_BLOCK = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running_sums(lengths: Column) -> Column:
    """Running sums of an array of ints."""

    def add_block(done: Column, i: Column) -> Column:
        carried = F.coalesce(F.try_element_at(done, F.lit(-1)).total, F.lit(0))
        empty = F.struct(carried.alias("total"), F.array().cast("array<int>").alias("sums"))
        block = F.aggregate(
            F.slice(lengths, i, _BLOCK), empty,
            lambda acc, x: F.struct((acc.total + x).alias("total"), F.concat(acc.sums, F.array(acc.total + x)).alias("sums")))
        return F.concat(done, F.array(block))

    starts = F.sequence(F.lit(1), F.size(lengths), F.lit(_BLOCK))
    blocks = F.aggregate(starts, F.array().cast("array<struct<total:int,sums:array<int>>>"), add_block)
    return F.when(F.size(lengths) > 0, F.flatten(F.transform(blocks, lambda b: b.sums))).otherwise(
        F.array().cast("array<int>"))


def find_matches(text: Column, pattern: str) -> Column:
    """Array of structs (start, end, value) of the matches: code points from 0, end exclusive.

    ``text`` mustn't be null and ``pattern`` mustn't match the empty string.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(found: Column) -> Column:
        lengths = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                             lambda gap, value: F.char_length(gap) + F.char_length(value))
        # The sums use the lengths again and again; the text is split for them once.
        return F.zip_with(let(lengths, running_sums), found, lambda end, value: F.struct(
            (end - F.char_length(value)).alias("start"), end.alias("end"), value.alias("value")))

    return let(values, lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string>>")))


def replace_matches(text: Column, pattern: str, replaced: Column | str, chosen) -> Column:
    """``text`` with each match for which ``chosen(match)`` holds replaced."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    to = F.lit(replaced) if isinstance(replaced, str) else replaced

    def rebuilt(found: Column) -> Column:
        pieces = F.zip_with(F.split(text, pattern, -1), found, lambda gap, value: F.concat(
            gap, F.when(value.isNull(), F.lit("")).when(chosen(value), to).otherwise(value)))
        return F.array_join(pieces, "")

    return let(values, lambda found: F.when(F.exists(found, chosen), rebuilt(found)).otherwise(text))


def render(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the order of the array."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
