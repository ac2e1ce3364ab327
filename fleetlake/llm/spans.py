"""Places of pattern matches in texts, as column expressions.

Spark returns the matches of a pattern but not where they stand. The text between them, from
splitting by the same pattern, gives their places. All places count code points.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:bigint,end:bigint,text:string>>"


def match_spans(text: Column, matches: Column, pattern: Column) -> Column:
    """``SPANS`` of ``matches``, all matches of ``pattern`` in ``text`` in their order.

    The matches are an argument so that they can be a column computed before; only texts with a
    match are split.
    """
    empty = F.array().cast(SPANS)

    def place(done: Column, item: Column) -> Column:
        start = done["end"] + F.length(item["gap"])
        end = start + F.length(item["text"])
        span = F.struct(start.alias("start"), end.alias("end"), item["text"].alias("text"))
        return F.struct(end.alias("end"), F.array_append(done["found"], span).cast(SPANS).alias("found"))

    # The last gap, behind the last match, has no match beside it.
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    pairs = F.zip_with(gaps, matches, lambda gap, found: F.struct(gap.alias("gap"), found.alias("text")))
    start = F.struct(F.lit(0).cast("bigint").alias("end"), empty.alias("found"))
    return F.when(F.size(matches) > 0, F.aggregate(pairs, start, place, lambda done: done["found"])).otherwise(empty)


def listed(spans: dict[str, Column]) -> Column:
    """All spans as 'kind:start:end', joined by commas in the order of start, then of the kinds given."""

    def keyed(kind: str, order: int, found: Column) -> Column:
        span = lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"])
        return F.transform(found, lambda s: F.struct(s["start"], F.lit(order).alias("order"), span(s).alias("span")))

    parts = [keyed(kind, order, found) for order, (kind, found) in enumerate(spans.items())]
    together = reduce(lambda a, b: F.concat(a, b), parts)
    return F.array_join(F.transform(F.array_sort(together), lambda s: s["span"]), ",")
