"""Backward as-of join.

Spark has no public as-of join, so it is composed: the right side becomes a
set of half-open intervals ``[start, next_start)`` per group (the last one
open-ended), and each left row joins the interval that contains its time.
Because intervals never overlap, every left row matches at most one interval
and the left row count is preserved.

With group keys the join is an equi-join on them with the range as a further
condition. Without, the right side must be a calendar: a short table such as one
row per season, which Spark sends whole to every task.

Where both sides are large, :func:`asof_carried` gives the same rows without a range join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_START = "__asof_start"
_NEXT = "__asof_next"


def intervals(right: DataFrame, time_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Right rows with a non-null ``time_col`` as ``[start, next_start)`` intervals.

    The right side must be unique on ``(by, time_col)``; callers resolve equal
    start times beforehand.
    """
    w = Window.partitionBy(*by).orderBy(F.col(time_col)) if by else Window.orderBy(F.col(time_col))
    return (
        right.where(F.col(time_col).isNotNull())
        .withColumn(_START, F.col(time_col))
        .withColumn(_NEXT, F.lead(F.col(time_col)).over(w))
    )


def asof_backward(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    payload: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Left rows with ``payload`` columns of the right row whose ``right_time`` is the
    greatest one at or before ``left_time`` (same ``by`` keys); nulls when none.

    A null ``left_time`` matches nothing. Left columns keep their order; the
    payload columns follow.
    """
    iv = intervals(right.select(*by, right_time, *payload), right_time, by)
    iv = iv.select(*[F.col(b).alias(f"__asof_by_{b}") for b in by], _START, _NEXT, *payload)
    t = F.col(left_time)
    in_range = (t >= F.col(_START)) & (F.col(_NEXT).isNull() | (t < F.col(_NEXT)))
    for b in by:
        in_range = (F.col(b) == F.col(f"__asof_by_{b}")) & in_range
    out = left.join(iv, in_range, "left")
    return out.drop(_START, _NEXT, *[f"__asof_by_{b}" for b in by])


def asof_carried(
    left: DataFrame,
    right: DataFrame,
    left_time: str,
    right_time: str,
    payload: Sequence[str],
    by: Sequence[str],
    span: str = "year",
) -> DataFrame:
    """What :func:`asof_backward` returns, for a right side of any size.

    Of right rows with equal keys and time the one with the greatest payload counts. Both
    sides are laid into one sequence per key, in which the last right row is carried
    forward, so no left row ever meets more than one right row. The sequences are cut at
    every ``span`` (``year``, ``month`` or ``week``), and what a span starts with comes from
    a short table of the last right row in each. A hot key is thus spread over as many
    tasks as it has spans. That table and the matches read the same shuffle of both sides.
    """
    if not by:
        raise ValueError("name the keys of the match; without keys, use asof_backward with a short right side")

    def steps(df: DataFrame, time: str, row: Column, carried: Column) -> DataFrame:
        keys = [F.col(b).alias(f"key{i}") for i, b in enumerate(by)]
        return df.select(*keys, F.trunc(F.col(time).cast("date"), span).alias("span"), F.col(time).alias("time"), row.alias("row"), carried.alias("carried"))

    keys = [f"key{i}" for i in range(len(by))]
    row, carried = F.struct(*[F.col(f"`{c}`") for c in left.columns]), F.struct(*payload)
    row_type = left.select(row.alias("row")).schema["row"].dataType
    carried_type = right.select(carried.alias("carried")).schema["carried"].dataType

    keyed, timed = reduce(and_, [F.col(b).isNotNull() for b in by]), F.col(left_time).isNotNull()
    lefts = steps(left.where(keyed & timed), left_time, row, F.lit(None).cast(carried_type))
    rights = steps(right.where(keyed & F.col(right_time).isNotNull()), right_time, F.lit(None).cast(row_type), carried)

    # Right rows come before the left ones of the same time, the greatest last.
    within = Window.partitionBy(*keys, "span").orderBy("time", F.col("row").isNotNull(), "carried")
    within = within.rowsBetween(Window.unboundedPreceding, 0)
    # Dealt out with whole rows, the sides are shuffled once for both of the uses below.
    dealt = lefts.unionByName(rights).repartition(*keys, "span")
    both = dealt.withColumn("carried", F.last("carried", ignorenulls=True).over(within))
    matched = both.where(F.col("row").isNotNull())
    # What is carried at the end of a span is the row carried at its latest time; there, too, the greatest is the last.
    ends = both.groupBy(*keys, "span").agg(F.max(F.when(F.col("carried").isNotNull(), F.struct("time", "carried"))).alias("end"))
    ends = ends.withColumn("end", F.col("end.carried"))
    earlier = Window.partitionBy(*keys).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(*keys, "span", F.last("end", ignorenulls=True).over(earlier).alias("start"))
    found = matched.join(starts, [*keys, "span"], "left").select("row", F.coalesce("carried", "start").alias("carried"))
    # Taken in two steps, as rows with all keys then come from what the matches already read.
    unmatched = left.where(~keyed).unionByName(left.where(keyed & ~timed)).select(row.alias("row"), F.lit(None).cast(carried_type).alias("carried"))
    return found.unionByName(unmatched).select("row.*", *[F.col(f"carried.{c}").alias(c) for c in payload])
