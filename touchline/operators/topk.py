"""Per-group top-k, its mean and its array form.

``row_number() <= k`` over a window is planned by Spark as a ``WindowGroupLimit``
that runs both before and after the shuffle, so a huge group (for example one
club that holds a tenth of all rows) only ever ships ``k`` rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.arrays import array_mean


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    k: int,
    tiebreak: Sequence[Column | str] = (),
    rank_col: str = "__rank",
) -> DataFrame:
    """At most ``k`` rows per ``keys`` group, largest ``value`` first and nulls last.

    The cut is by position (``row_number``), not by rank, so ties never let a
    group keep more than ``k`` rows. ``rank_col`` holds the 1-based position.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = [F.desc_nulls_last(value), *[F.col(t) if isinstance(t, str) else t for t in tiebreak]]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def mean_if_complete(value: str) -> Column:
    """Mean of a group's values, null as soon as one of them is null."""
    return F.when(F.count(F.col(value)) == F.count(F.lit(1)), F.avg(F.col(value)))


def top_k_mean(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    k: int,
    out: str,
    skip_nulls: bool = False,
    steps: tuple[str, str] | None = None,
) -> DataFrame:
    """Mean of the ``k`` largest ``value`` per group.

    A group with fewer rows averages what it has. By default a null among the
    kept values makes the mean null; with ``skip_nulls`` null values are removed
    before the cut and the mean is null only for a group with no value at all.

    ``steps`` names two integer columns, the first and last step at which a row counts.
    There is then one mean for each step from a group's first to its last, with the
    step under the first column's name. Rows are not copied to their steps, so the
    cost in memory depends on the rows alone.
    """
    if steps:
        return _top_k_mean_by_step(df, keys, value, k, out, skip_nulls, *steps)
    kept = top_k_per_group(df, keys, value, k)
    # Nulls rank last, so the kept non-null values are the group's largest
    # non-null ones; ``avg`` then skips the nulls.
    agg = F.avg(F.col(value)) if skip_nulls else mean_if_complete(value)
    return kept.groupBy(*keys).agg(agg.alias(out))


def _top_k_mean_by_step(
    df: DataFrame, keys: Sequence[str], value: str, k: int, out: str, skip_nulls: bool, first: str, last: str
) -> DataFrame:
    # Of rows with the same steps only the k largest can count, which bounds what is collected from a huge group.
    kept = top_k_per_group(df.where(F.col(first) <= F.col(last)), [*keys, first, last], value, k)
    row = F.struct(F.col(value).alias("value"), F.col(first).alias("first"), F.col(last).alias("last"))
    groups = kept.groupBy(*keys).agg(
        F.sort_array(F.collect_list(row), asc=False).alias("__rows"), F.min(first).alias("__first"), F.max(last).alias("__last")
    )
    by_step = groups.select(*keys, "__rows", F.explode(F.sequence("__first", "__last")).alias(first))
    counting = F.filter("__rows", lambda r: F.col(first).between(r["first"], r["last"]))
    values = F.slice(counting, 1, k)["value"]
    return by_step.select(*keys, first, array_mean(F.array_compact(values) if skip_nulls else values).alias(out))


def top_k_array(df: DataFrame, keys: Sequence[str], value: str, k: int, out: str) -> DataFrame:
    """The ``k`` largest ``value`` of each group as one descending array, nulls last.

    ``collect_list`` drops nulls, so positions and values are collected as
    structs and sorted by position; only ``k`` rows per group reach this step.
    """
    kept = top_k_per_group(df, keys, value, k, rank_col="__pos")
    return kept.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("__pos"), F.col(value).alias("v")))),
            lambda s: s["v"],
        ).alias(out)
    )
