"""Repeated runs of lines, deleted from all but their first copy.

Documents are sequences of line ids, and a run of lines counts from a least number
of words on, be it one line or many. Runs of 1, 2, 4, ... lines are named by prefix
doubling: the name of a run is made from those of its halves. Two such names, which may
overlap, tell a run of any length. The suffixes that start with the same shortest
run that counts form an interval, as in a suffix array. In each interval the first
copy stays. A longer repeated run is made up of such shortest runs, forwards from
each of its lines or backwards, so the later copies join into the maximal repeated
runs, and these are deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import stored


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once and not for each element of an array that ``use`` goes through."""
    return F.transform(F.array(value), use)[0]


def _name(*parts: Column) -> Column:
    """128 bits that stand for ``parts``."""
    return F.struct(F.xxhash64(*parts), F.xxhash64(F.lit("second"), *parts))


def _line_ids(lines: Column) -> Column:
    """array<struct<at, name, words>> of the lines that have a word, with their places in the text."""
    numbered = F.transform(
        lines,
        lambda line, i: F.struct(
            i.alias("at"),
            _name(line).alias("name"),
            F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
        ),
    )
    return F.filter(numbered, lambda x: x["words"] > 0)


def _shortest_runs(line: Column, min_words: int) -> Column:
    """array<struct<place, lines>> of the runs that lose their ``min_words`` words without their first or last line."""

    def taken(lines: Column, finish) -> Column:
        """Lines are taken one by one until they have enough words."""

        def take(done: Column, x: Column) -> Column:
            more = F.struct((done["words"] + x["words"]).alias("words"), (done["lines"] + 1).alias("lines"))
            return F.when(done["words"] >= min_words, done).otherwise(more)

        return F.aggregate(lines, F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines")), take, finish)

    def onwards(x: Column, i: Column) -> Column:
        rest = taken(F.slice(line, i + 1, F.lit(min_words)), lambda done: F.when(done["words"] >= min_words, done["lines"]))
        return F.struct(i.alias("place"), F.when(x["words"] >= min_words, 1).otherwise(rest).alias("lines"))

    def backwards(x: Column, i: Column) -> Column:
        """Only runs that have enough words without their last line; the others are found onwards."""
        count = F.least(i + 1, F.lit(min_words))
        enough = lambda done: F.when(done["words"] - x["words"] >= min_words, done["lines"])
        lines = F.when(x["words"] < min_words, taken(F.reverse(F.slice(line, i + 2 - count, count)), enough))
        return F.struct((i + 1 - lines).alias("place"), lines.alias("lines"))

    return F.filter(F.concat(F.transform(line, onwards), F.transform(line, backwards)), lambda run: run["lines"].isNotNull())


def _doubled(line: Column, min_words: int) -> Column:
    """array<array<name>>: at k and i the name of the 2^k lines from line i on, up to ``min_words`` lines."""
    names = F.array(F.transform(line, lambda x: x["name"]))

    def with_next(k: int) -> Callable[[Column], Column]:
        """The names at k + 1 after those up to k. A run beyond the last line gets a name that is never used."""
        return lambda known: F.concat(known, F.array(F.transform(known[k], lambda x, i: _name(x, F.get(known[k], i + 2**k)))))

    for k in range(min_words.bit_length() - 1):
        names = _once(names, with_next(k))
    return names


def _named_runs(line: Column, min_words: int) -> Column:
    """array<struct<place, covered, name>> of the shortest runs; ``covered`` has the places of their lines in the text."""

    def named(line: Column, names: Column) -> Column:
        def one(run: Column) -> Column:
            start, lines = run["place"], run["lines"]
            halves = [
                F.when(lines >= 2**k, _name(lines, F.get(names[k], start), F.get(names[k], start + lines - 2**k)))
                for k in reversed(range(min_words.bit_length()))
            ]
            covered = F.transform(F.slice(line, start + 1, lines), lambda x: x["at"])
            return F.struct(start.alias("place"), covered.alias("covered"), F.coalesce(*halves).alias("name"))

        return F.transform(_shortest_runs(line, min_words), one)

    return _once(line, lambda own: _once(_doubled(own, min_words), lambda names: named(own, names)))


def repeated_line_runs(docs: DataFrame, *, text_col: str = "text", id_col: str = "doc_id", min_words: int = 2) -> DataFrame:
    """(id, lines): the places, from 0, of the lines of each document that are later copies.

    A run counts if its lines have ``min_words`` words together: by default only
    single lines of one word are spared. The first copy is the one in the document
    with the smallest id, and there the topmost. Lines without a word belong to no
    run and do not interrupt one.
    """
    runs = _named_runs(_line_ids(F.split(text_col, "\n", -1)), min_words)
    runs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.explode(runs).alias("run"))
    suffixes = stored(runs.select("id", "run.*"), "lines")
    here = F.struct("id", "place")
    intervals = suffixes.groupBy("name").agg(F.min(here).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    # Stored, so that the copies of a very common line can be split over many tasks.
    later = suffixes.join(stored(intervals.drop("copies"), "lines"), "name").where(here > F.col("first"))
    return later.groupBy("id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("lines"))


def without_repeated_lines(docs: DataFrame, *, text_col: str = "text", id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with later copies of repeated runs of lines deleted from the text.

    Adds n_lines, n_removed (lines) and n_runs (maximal runs deleted), and
    replaces columns of these names. Null texts stay null, with no lines. Rows
    without an id keep their text and are no one's first copy; rows that share an
    id count as one document. ``options`` are those of ``repeated_line_runs``.
    """
    found = stored(repeated_line_runs(docs, text_col=text_col, id_col=id_col, **options), "lines")
    found = found.select(F.col("id").alias("__id"), F.col("lines").alias("__removed"))
    lines = F.split(text_col, "\n", -1)
    removed = F.coalesce("__removed", F.array().cast("array<int>"))
    # The list grows with the corpus, so it is dealt out with the texts and never sent whole to every executor.
    joined = docs.join(found.hint("merge"), docs[id_col] == found["__id"], "left").withColumn("__removed", removed).drop("__id")
    kept = F.array_except(F.sequence(F.lit(0), F.array_size(lines) - 1), "__removed")
    kept = F.array_join(_once(lines, lambda own: F.transform(kept, lambda i: own[i])), "\n")
    starts = F.array_except("__removed", F.transform("__removed", lambda i: i + 1))
    return joined.withColumns({
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)),
        "n_removed": F.array_size("__removed"),
        "n_runs": F.array_size(starts),
        text_col: F.when(F.array_size("__removed") > 0, kept).otherwise(F.col(text_col)),
    }).drop("__removed")
