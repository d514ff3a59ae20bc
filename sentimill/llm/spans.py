"""Positions of regular-expression matches as column expressions.

Spark's functions return what a pattern matched but not where.  The text cut
at the same pattern gives the gaps between the matches, and the running sum
of gap and match lengths gives each match's place.  All positions are code
points, ends exclusive.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,rank:int,kind:string,value:string>"
_BLOCK = 128
_serial = itertools.count()


def running(values: Column, zero: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Running total of an array under an associative ``add`` with neutral ``zero``.

    Growing an array element by element copies it each time, so long arrays
    are totalled in blocks first; the cost stays in proportion to the length.
    """

    def scan(xs: Column, first: Column) -> Column:
        return F.aggregate(xs, F.array(first), lambda acc, x: F.concat(acc, F.array(add(F.element_at(acc, -1), x))))

    blocks = F.transform(
        F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK))).otherwise(F.array().cast("array<int>")),
        lambda at: F.slice(values, at, _BLOCK),
    )
    before = scan(F.transform(blocks, lambda b: F.aggregate(b, zero, add)), zero)
    return F.flatten(
        F.zip_with(blocks, F.slice(before, 1, F.size(before) - 1), lambda b, first: F.slice(scan(b, first), 2, F.size(b)))
    )


def with_spans(df: DataFrame, out: str, text: str, kind: str, rank: int, pattern: str, keep: Callable[[Column], Column]) -> DataFrame:
    """Add array ``out``: the spans of leftmost, non-overlapping matches that ``keep`` accepts.

    The matches become a column of their own, used more than once, so that
    the optimiser evaluates the pattern once a row.
    """
    found, steps = (f"_{name}_{next(_serial)}" for name in ("found", "steps"))
    df = df.withColumn(found, F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0)))
    gaps = F.transform(F.split(F.col(text), pattern, -1), F.length)
    df = df.withColumn(
        steps,
        F.when(
            F.size(found) > 0,
            F.zip_with(F.slice(gaps, 1, F.size(found)), F.col(found), lambda gap, value: gap + F.length(value)),
        ).otherwise(F.array().cast("array<int>")),
    )
    ends = running(F.col(steps), F.lit(0), lambda a, b: a + b)
    spans = F.zip_with(
        ends,
        F.col(found),
        lambda end, value: F.struct(
            (end - F.length(value)).alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), value.alias("value")
        ),
    )
    return df.withColumn(
        out, F.when(F.size(found) > 0, F.filter(spans, lambda s: keep(s["value"]))).otherwise(F.array().cast(f"array<{SPAN}>"))
    ).drop(found, steps)


def described(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then rank, comma-joined."""
    return F.array_join(
        F.transform(
            F.array_sort(spans),
            lambda s: F.concat(s["kind"], F.lit(":"), s["start"].cast("string"), F.lit(":"), s["end"].cast("string")),
        ),
        ",",
    )


def with_near(df: DataFrame, out: str, spans: Column, others: Column, reach: int) -> DataFrame:
    """Add array ``out``: those of ``spans`` with one of ``others`` within ``reach`` characters.

    An interval join inside the row: both arrays are merged by position, and
    running extremes give each span's nearest neighbour on either side, so a
    text with very many spans costs no more than in proportion.  Rows that
    lack one of the arrays, as most do, skip all steps.
    """
    merged, ends, starts, last, following = (f"_{name}_{next(_serial)}" for name in ("merged", "ends", "starts", "last", "following"))
    far = 1 << 30

    def marked(array: Column, other: int) -> Column:
        return F.transform(
            array, lambda s: F.struct(s["start"].alias("at"), s["end"].alias("to"), F.lit(other).alias("other"), s.alias("span"))
        )

    both = (F.size(spans) > 0) & (F.size(others) > 0)
    df = df.withColumn(merged, F.when(both, F.array_sort(F.concat(marked(spans, 0), marked(others, 1)))))
    df = df.withColumns(
        {
            ends: F.transform(merged, lambda m: F.when(m["other"] == 1, m["to"]).otherwise(-far)),
            starts: F.reverse(F.transform(merged, lambda m: F.when(m["other"] == 1, m["at"]).otherwise(far))),
        }
    )
    df = df.withColumns(
        {
            last: F.when(F.col(merged).isNotNull(), running(F.col(ends), F.lit(-far), lambda a, b: F.greatest(a, b))),
            following: F.when(F.col(merged).isNotNull(), F.reverse(running(F.col(starts), F.lit(far), lambda a, b: F.least(a, b)))),
        }
    )
    close = F.filter(
        F.arrays_zip(F.col(merged).alias("m"), F.col(last).alias("last"), F.col(following).alias("following")),
        lambda z: (z["m"]["other"] == 0) & ((z["m"]["at"] - z["last"] <= reach) | (z["following"] - z["m"]["to"] <= reach)),
    )
    found = F.when(F.col(merged).isNotNull(), F.transform(close, lambda z: z["m"]["span"])).otherwise(F.array().cast(f"array<{SPAN}>"))
    return df.withColumn(out, found).drop(merged, ends, starts, last, following)
