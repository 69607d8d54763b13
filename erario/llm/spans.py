"""Places of regular-expression matches, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters before a match that are kept as its context.
CONTEXT_CHARS = 40
BLOCK = 256
SPAN = "array<struct<start:bigint,end:bigint,value:string,before:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running_totals(values: Column) -> Column:
    """The sums of the first 1, 2, 3, ... of an array of longs.

    Sums are built in blocks, so long arrays take little more than linear time.
    """

    def sums(part: Column) -> Column:
        last = lambda done: F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0).cast("long"))
        none = F.array().cast("array<long>")
        return F.aggregate(part, none, lambda done, x: F.concat(done, F.array(last(done) + x)))

    def joined(blocks: Column) -> Column:
        ends = sums(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return let(
            ends,
            lambda e: F.flatten(
                F.transform(
                    blocks,
                    lambda b, i: F.transform(b, lambda x: x + F.get(e, i) - F.element_at(b, -1)),
                )
            ),
        )

    def blocks_of(all_values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_values), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda s: sums(F.slice(all_values, s, BLOCK)))

    return let(values, lambda v: F.when(F.size(v) > 0, let(blocks_of(v), joined)).otherwise(v))


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of `pattern` in `text`, in order.

    An array of `start, end` (code points, end exclusive), `value` and `before`, the
    characters in front of the match. The pattern must not match empty text. Texts
    are taken apart at the matches, and the lengths of the parts add up to the places.
    """

    def located(gaps: Column, values: Column) -> Column:
        steps = F.transform(values, lambda v, i: (F.length(F.get(gaps, i)) + F.length(v)).cast("long"))
        return let(
            running_totals(steps),
            lambda ends: F.transform(
                values,
                lambda v, i: F.struct(
                    (F.get(ends, i) - F.length(v)).alias("start"),
                    F.get(ends, i).alias("end"),
                    v.alias("value"),
                    F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)).alias("before"),
                ),
            ),
        )

    found = let(
        F.struct(
            F.split(text, pattern, -1).alias("gaps"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"),
        ),
        lambda parts: located(parts["gaps"], parts["values"]),
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array()).cast(SPAN)


def listed(spans: Column) -> Column:
    """`kind:start:end` of each span, joined by commas."""
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(parts, ",")
