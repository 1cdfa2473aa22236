"""Team-name reconciliation.

Teams carry no shared id across feeds, so they join on display names. Each feed
has its own alias list (``team_aliases``: feed, alias, canonical). A name is
recoded when it equals an alias of its feed byte for byte and that alias has
exactly one distinct canonical name there; ambiguous aliases and unlisted
names pass through unchanged, as do nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


FEEDS = ("stats", "fixtures", "valuations")


def alias_map(aliases: DataFrame, feed: str) -> DataFrame:
    """Unambiguous ``(alias, canonical)`` pairs of one feed, one row per alias."""
    return (
        aliases.where(F.col("feed") == feed)
        .groupBy("alias")
        .agg(F.count_distinct("canonical").alias("n_canonical"), F.min("canonical").alias("canonical"))
        .where(F.col("n_canonical") == 1)
        .select("alias", "canonical")
    )


def recode_names(
    df: DataFrame,
    columns: Sequence[str],
    aliases: DataFrame,
    feed: str,
) -> DataFrame:
    """Replace each of ``columns`` by its canonical spelling for ``feed``, in place.

    The alias map is joined instead of being inlined as a literal, so alias
    lists of any length work and never pass through the Spark driver.
    """
    mapping = alias_map(aliases, feed)
    out = df
    for c in columns:
        m = mapping.select(F.col("alias").alias("__alias"), F.col("canonical").alias("__canonical"))
        out = (
            out.join(m, out[c] == m["__alias"], "left")
            .withColumn(c, F.coalesce(F.col("__canonical"), F.col(c)))
            .drop("__alias", "__canonical")
        )
    return out
