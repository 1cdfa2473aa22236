"""Mixing sources to target weights without sorting documents.

Every document has a fixed point on a line, a hash of its id. A source's budget
becomes a threshold on that line: documents below it are taken once more than
those above. To find it, the words of each source are summed by the leading bits
of the point; only the bucket in which the budget runs out is summed again by
the next bits. Thresholds are nested: a larger budget takes all that a smaller
one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.common import WORD, stored

_BITS, _LEVELS = 12, 3


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """``sources`` (source, source_size) with a ``target`` number of words each.

    In code-point order, null last, the sources take the ``weights`` in turn and
    split ``share`` times all words by them. A target stops at ``max_repeats``
    times its source's words, and what is left over goes to the others by weight
    until no target is above. The table has one row per source, which is what
    the two global windows run over.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1
    weighted = sources.select(
        "*",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.lit(float(max_repeats)) * F.col("source_size")).alias("most"),
    )
    # The sources that reach their limit are the first ones by limit per weight.
    ratio = F.col("most") / F.col("weight")
    by_ratio = Window.orderBy(ratio, F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    budget = F.lit(share) * F.sum("source_size").over(everything)
    level = (budget - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    leveled = weighted.select("*", F.row_number().over(by_ratio).alias("at"), level.alias("level"), ratio.alias("ratio"))
    first_open = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("at", "level"))).over(everything)["level"]
    target = F.least("most", F.coalesce(F.col("weight") * first_open, "most"))
    return leveled.select("source", "source_size", target.alias("target"))


def _threshold(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """(source, below): the threshold under which documents hold ``rest`` words of their source."""
    edge = plan.where("rest > 0").select("source", F.lit(0).cast("bigint").alias("bucket"), "rest")
    for level in reversed(range(_LEVELS)):
        own = edge.select(F.col("source").alias("s"), F.col("bucket").alias("b"), "rest")
        parent = F.shiftright("point", _BITS * (level + 1))
        inside = sized.join(own, sized["source"].eqNullSafe(own["s"]) & (parent == F.col("b")))
        words = inside.groupBy("source", "rest", F.shiftright("point", _BITS * level).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        summed = words.select("*", upto.alias("upto")).where("upto >= rest AND upto - words < rest")
        edge = summed.select("source", "bucket", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest"), "words")
    # The last bucket holds one document but for equal hashes: take it if that comes nearer.
    return edge.select(F.col("source").alias("s"), (F.col("bucket") + (2 * F.col("rest") >= F.col("words")).cast("int")).alias("below"))


def mix_sources(
    docs: DataFrame,
    *,
    text_col: str = "text",
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: int = 2,
) -> DataFrame:
    """``docs`` with how often the mix takes each document.

    Adds size (words), source_size, target (words the source should give),
    copies and taken (size times copies), and replaces columns of these names.
    Null texts have no words; null sources form one source. Rows that share an id
    are taken equally often. The same rows and parameters give the same mix.
    A source's words miss its target by half of one document's words at most.
    """
    point = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - _BITS * _LEVELS)
    sized = docs.select(F.col(source_col).alias("source"), point.alias("point"), word_count(F.col(text_col)).alias("size"))
    sized = stored(sized, "mix")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, max_repeats)
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))).otherwise(0)
    plan = targets.select("*", times.cast("int").alias("times"))
    plan = stored(plan.select("*", (F.col("target") - F.col("times") * F.col("source_size")).alias("rest")), "mix")
    cuts = plan.join(_threshold(sized, plan), plan["source"].eqNullSafe(F.col("s")), "left")
    cuts = stored(cuts.select(*[F.col(c).alias(f"__{c}") for c in ("source", "source_size", "target", "times", "below")]), "mix")

    chosen = docs.join(cuts, docs[source_col].eqNullSafe(cuts["__source"]), "left")
    copies = F.col("__times") + F.coalesce(point < F.col("__below"), F.lit(False)).cast("int")
    chosen = chosen.withColumns({"__size": word_count(F.col(text_col)), "__copies": copies})
    added = {
        "size": F.col("__size"),
        "source_size": F.col("__source_size"),
        "target": F.col("__target"),
        "copies": F.col("__copies"),
        "taken": F.col("__size") * F.col("__copies"),
    }
    return chosen.withColumns(added).drop(*[c for c in chosen.columns if c.startswith("__") and c not in docs.columns])


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix in the columns of ``docs``, each as many times as it is taken."""
    mixed = mix_sources(docs.withColumn("__row", F.struct(*docs.columns)), **options)
    return mixed.select(F.col("__row"), F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("__row.*")
