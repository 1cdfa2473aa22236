"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import workers_ready

UNDETERMINED = "und"
BUCKETS = 1 << 16
_CHUNK = 1 << 20
_MIX = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point the lower-case letter it stands for, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if (ch := chr(c)).isalpha():
            table[c] = ord(low) if len(low := ch.lower()) == 1 else c
    return table


def ngram_counts(text: str) -> np.ndarray | None:
    """How often the text has n-grams of 1 to 3 letters in each bucket; None without a letter.

    What is no letter only marks where words begin and end. Long texts are
    counted piece by piece.
    """
    counts = None
    for at in range(0, len(text), _CHUNK):
        points = np.frombuffer(text[at : at + _CHUNK].encode("utf-32-le", "surrogatepass"), np.uint32)
        c = np.concatenate(([0], _letters()[points], [0])).astype(np.uint32)
        is_letter = c[1:-1] != 0
        if not is_letter.any():
            continue
        before, own, after = c[:-2][is_letter], c[1:-1][is_letter], c[2:][is_letter]
        single = own * _MIX[0]
        double = (before * _MIX[1] + own) * _MIX[2]
        triple = (double ^ after) * _MIX[0] + after
        hashed = np.concatenate((single, double, triple)) >> np.uint32(16)
        part = np.bincount(hashed, minlength=BUCKETS)
        counts = part if counts is None else counts + part
    return counts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, bucket, n) of all labelled texts that a task reads."""
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch[0].to_pylist(), batch[1]):
            if (counts := ngram_counts(text.as_py() or "")) is not None:
                total[lang] = total[lang] + counts if lang in total else counts
    for lang, counts in total.items():
        full = np.flatnonzero(counts)
        yield pa.record_batch(
            [pa.array([lang] * len(full), pa.string()), pa.array(full, pa.int32()), pa.array(counts[full], pa.int64())],
            ["lang", "bucket", "n"],
        )


@dataclass
class LanguageModel:
    """Learned languages, and the log-probability of each bucket in each of them."""

    langs: list[str]
    log_p: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability, languages being equally likely beforehand.

        Texts that are null or have no letter are undetermined, with score 0.
        """
        counts = ngram_counts(text or "") if self.langs else None
        if counts is None:
            return UNDETERMINED, 0.0
        seen = np.flatnonzero(counts)
        logs = counts[seen].astype(np.float64) @ self.log_p[seen]
        best = int(logs.argmax())
        return self.langs[best], float(1 / np.exp(logs - logs[best]).sum())


def train(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    max_per_language: int = 10_000,
) -> LanguageModel:
    """A model of the languages in ``labelled``; rows without a label are skipped.

    Of a language with more than ``max_per_language`` rows about that many are used,
    picked by a hash of the id so that reruns pick the same; of others all are, so
    that no rare language is missed. The counts that
    reach the Spark driver are one number per language and hash bucket at most.
    """
    workers_ready(labelled.sparkSession)
    rows = labelled.where(F.col(lang_col).isNotNull())
    lang = F.col(lang_col).cast("string")
    large = rows.groupBy(lang.alias("lang")).agg(F.count("*").alias("n")).where(F.col("n") > max_per_language).collect()
    if large:
        bounds = [F.lit(x) for r in large for x in (r["lang"], float(max_per_language / r["n"]))]
        share = F.coalesce(F.try_element_at(F.create_map(*bounds), lang), F.lit(1.0))
        rows = rows.where(F.xxhash64(id_col) / F.lit(2.0**64) + 0.5 <= share)
    counts = rows.select(lang.alias("lang"), F.col(text_col).alias("text"))
    counts = counts.mapInArrow(_counted, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    langs = sorted(set(found["lang"].to_pylist()))
    table = np.full((BUCKETS, len(langs)), 0.5)
    column = {lang: i for i, lang in enumerate(langs)}
    table[found["bucket"].to_numpy(), [column[x] for x in found["lang"].to_pylist()]] += found["n"].to_numpy()
    return LanguageModel(langs, np.log(table / table.sum(axis=0)) if langs else table)


def predict(docs: DataFrame, text: Column, model: LanguageModel) -> Column:
    """A column struct<lang_pred, score> for ``text``; the model is broadcast once."""
    workers_ready(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        langs, scores = zip(*(shared.value.predict(t.as_py()) for t in texts)) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predicted(text)
