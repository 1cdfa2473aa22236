"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the smallest node reachable.

    Each round points every node at its smallest neighbour, then contracts the
    graph along those pointers, so hubs and chains shrink quickly and only links
    between still separate parts travel on. Self-links and repeats are harmless;
    nodes that have no link to another node are absent.
    """

    def clean(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    links = stored(clean(links), "links")
    roots: DataFrame | None = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        step = stored(step.withColumnRenamed("a", "node"), "components")
        a, b = (step.select(F.col("node").alias(f"n_{c}"), F.col("to").alias(f"to_{c}")) for c in "ab")
        merged = links.join(a, F.col("a") == F.col("n_a")).join(b, F.col("b") == F.col("n_b"))
        links = stored(clean(merged.select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))), "links")
        if roots is None:
            roots = step.select("node", F.col("to").alias("root"))
        else:
            roots = roots.join(a, F.col("root") == F.col("n_a"), "left")
            roots = stored(roots.select("node", F.coalesce("to_a", "root").alias("root")), "components")
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
