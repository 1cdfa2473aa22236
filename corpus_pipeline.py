"""From raw documents to training tokens.

Each stage reads what the one before it wrote. All but the last return the
columns of ``documents``; the last adds the token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import language
from touchline.llm.common import stored, without_ids
from touchline.llm.exact import exact_duplicates
from touchline.llm.mixing import mixed_documents
from touchline.llm.queries import RANK_FILE
from touchline.llm.simhash import near_duplicates
from touchline.llm.tokens import ByteBpe
from touchline.sources.tables import read_table

# A text whose likeliest language is less likely than this is in none of the known ones.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts that are null or have no letter go."""
    model = language.train(docs)
    judged = docs.withColumn("__language", language.predict(docs, F.col("text"), model))
    kept = (F.col("__language.lang_pred") != language.UNDETERMINED) & (F.col("__language.score") >= LEAST_LANGUAGE_SCORE)
    return judged.where(kept).drop("__language")


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text that is equal but for white space."""
    dropped = exact_duplicates(docs).where("NOT kept").select("doc_id")
    return without_ids(docs, stored(dropped, "dropped"), "doc_id")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies."""
    dropped = near_duplicates(docs, shingle_words=4, max_distance=4).where("doc_id <> component_id").select("doc_id")
    return without_ids(docs, stored(dropped, "dropped"), "doc_id")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: some not at all, some twice."""
    return mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with ``token_ids`` and the byte at which each token ends, ``token_ends``."""
    bpe = ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    coded = docs.withColumn("__tokens", bpe.encode(F.col("text")))
    return coded.withColumns({"token_ids": F.col("__tokens.ids"), "token_ends": F.col("__tokens.ends")}).drop("__tokens")


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``, each stored before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline")
    return docs
