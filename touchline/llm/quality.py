"""Quality rules whose cutoffs come with a guarantee.

Simple measures of a text (symbols, repeated lines, repeated passages) reject it
when they exceed a cutoff. Cutoffs are learned per stratum from labelled
documents: they are accepted only if an exact binomial test shows that all rules
together reject few good documents, with the error spread over all tests.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import stored, utf8, workers_ready

SYMBOLS = "#*$%&|<>"
WINDOW = 8
_SPACE = b" \t\n\v\f\r"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 63, WINDOW, np.uint64) | np.uint64(1)

# Shares of a text that speak against it, and the cutoffs that are tried, loosest first.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated passages": "n_repeat_words / greatest(n_words, 1)",
}
CUTOFFS = tuple(round(x, 2) for x in np.arange(0.98, 0.0, -0.02).tolist())


def repeated_words(words: list[bytes]) -> int:
    """Number of words that lie in a window of 8 words found twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    own = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    sums = sum(own[i : i + n] * m for i, m in enumerate(_MULTIPLIERS))
    ordered = np.sort(sums)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    # Equal sums only propose windows; the words themselves decide.
    starts = np.flatnonzero(np.isin(sums, again)).tolist()
    windows = [tuple(words[i : i + WINDOW]) for i in starts]
    times = Counter(windows)
    covered = np.zeros(len(words) + 1, np.int64)
    for i, w in zip(starts, windows):
        if times[w] > 1:
            covered[i] += 1
            covered[i + WINDOW] -= 1
    return int((np.cumsum(covered) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """Words, code points in words, symbols, lines with a word, repeats of earlier lines, repeated words."""
    words = text.split()
    points = len(text.translate(None, _SPACE + bytes(range(0x80, 0xC0))))
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    symbols = sum(text.count(s) for s in SYMBOLS.encode("ascii"))
    return len(words), points, symbols, len(lines), len(lines) - len(set(lines)), repeated_words(words)


def measures(text: Column) -> Column:
    """A column struct of bigints with the measures of each text; null counts as empty."""

    @F.arrow_udf(", ".join(f"{m} bigint" for m in _MEASURES))
    def measured(texts: pa.Array) -> pa.Array:
        columns = list(zip(*map(measure, utf8(texts)))) or [()] * len(_MEASURES)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(_MEASURES))

    return measured(text)


def chance_of_fewer(k: int, n: int, p: float) -> float:
    """P(X <= k) for a binomial X of n trials with chance p."""
    logs = [
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
        for i in range(k + 1)
    ]
    top = max(logs)
    return math.exp(top) * sum(math.exp(x - top) for x in logs)


def accepted_cutoff(n_good: int, rejected: list[int], max_loss: float, error: float) -> float | None:
    """The strictest cutoff of a rule that passes; ``rejected`` has its good documents above each of CUTOFFS.

    Cutoffs are tested from the loosest on, each at the full ``error``, up to the
    first that fails: the order is fixed, so the tests need no further correction.
    """
    best = None
    for cutoff, k in zip(CUTOFFS, rejected):
        if k >= max_loss * n_good or chance_of_fewer(k, n_good, max_loss) > error:
            break
        best = cutoff
    return best


def learn_cutoffs(labelled: DataFrame, *, max_false_rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """(stratum, rule, cutoff) from measured documents with a ``stratum`` and whether they are ``good``.

    With probability 1 - ``error`` no stratum loses more than the share
    ``max_false_rejection`` of its good documents to all rules together. Rules are
    tightened in fixed orders: one rule as far as it goes, then the others at one
    cutoff. Of the orders, one for each rule to begin with, a stratum takes the one
    that rejects most of its poor documents. By default a stratum needs about 110
    good documents if there are 4 strata, and 170 if there are 100; with fewer it
    gets no cutoff. What the tests need is one small row per stratum, order and step.
    """
    workers_ready(labelled.sparkSession)
    tried = F.array(*map(F.lit, CUTOFFS))

    def passed(share: Column) -> Column:
        return F.array_size(F.filter(tried, lambda c: share <= c))

    def steps(first: str) -> Column:
        own, others = F.expr(RULES[first]), F.greatest(*[F.expr(share) for rule, share in RULES.items() if rule != first])
        return F.when(own > CUTOFFS[-1], passed(own)).otherwise(len(CUTOFFS) + passed(others))

    orders = F.explode(F.array(*[F.struct(F.lit(rule).alias("first"), steps(rule).alias("step")) for rule in RULES]))
    counts = labelled.select("stratum", "good", orders.alias("o")).groupBy("stratum", "o.first", "o.step")
    counts = stored(counts.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("poor")), "cutoffs")
    tests = max(counts.select("stratum").distinct().count(), 1) * len(RULES)

    def tested(key: tuple, table: pa.Table) -> pa.Table:
        best = (-1, -1), {}
        for first in RULES:
            rows = table.filter(pc.equal(table["first"], first))
            by_step = np.zeros((2, 2 * len(CUTOFFS) + 1), np.int64)
            by_step[:, rows["step"].to_numpy()] = rows["good"].to_numpy(), rows["poor"].to_numpy()
            good, poor = np.cumsum(by_step, axis=1)  # what passes only the first i steps is rejected by all later ones
            cutoffs, done = {}, 0
            for rules, rejected in (([first], good[: len(CUTOFFS)]), ([r for r in RULES if r != first], good[len(CUTOFFS) : -1])):
                cutoff = accepted_cutoff(int(good[-1]), rejected.tolist(), max_false_rejection, error / tests)
                if cutoff is not None:
                    cutoffs |= dict.fromkeys(rules, cutoff)
                    done += CUTOFFS.index(cutoff) + 1
                if cutoff != CUTOFFS[-1]:
                    break
            best = max(best, ((int(poor[done - 1]) if done else 0, done), cutoffs), key=lambda x: x[0])
        rules, cutoffs = list(best[1]), list(best[1].values())
        stratum = pa.repeat(table["stratum"][0], len(rules))
        return pa.table({"stratum": stratum, "rule": pa.array(rules, pa.string()), "cutoff": pa.array(cutoffs, pa.float64())})

    schema = counts.select("stratum", F.col("first").alias("rule"), F.lit(0.0).alias("cutoff")).schema
    for f in schema.fields:
        f.nullable = True
    return counts.groupBy("stratum").applyInArrow(tested, schema)


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    text_col: str = "text",
    id_col: str = "doc_id",
    stratum_col: str = "lang",
    min_words: int = 20,
    max_repeated_percent: int = 30,
    max_false_rejection: float = 0.05,
) -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) per row of ``docs``.

    Texts of fewer than ``min_words`` words, or with more than
    ``max_repeated_percent`` of their words in repeated passages, always fail.
    The others are kept unless a learned cutoff of their stratum rejects them.
    The cutoffs cost a stratum at most the share ``max_false_rejection`` of its good
    documents; see ``learn_cutoffs``. ``labels`` (id, quality) names good documents
    by quality 1, poor ones by others. Null texts have no words and fail; null
    strata form one stratum; without labels no cutoff is learned. Other columns of
    ``docs`` are ignored.
    """
    workers_ready(docs.sparkSession)
    each = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"), measures(F.col(text_col)).alias("m"))
    each = stored(each.select("id", "stratum", "m.*"), "quality")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    judged = each.withColumn("base_failed", failed)
    labelled = labels.where("quality IS NOT NULL").groupBy(F.col(id_col).alias("id")).agg(F.max(F.col("quality") == 1).alias("good"))
    cutoffs = learn_cutoffs(judged.where("NOT base_failed").join(labelled, "id"), max_false_rejection=max_false_rejection)
    per_stratum = cutoffs.groupBy(F.col("stratum").alias("s")).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    per_stratum = stored(per_stratum, "cutoffs")
    above = [F.coalesce(F.expr(share) > F.element_at("cutoffs", F.lit(rule)), F.lit(False)) for rule, share in RULES.items()]
    rejected = above[0] | above[1] | above[2]
    return judged.join(per_stratum, F.col("stratum").eqNullSafe(F.col("s")), "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"),
    )
