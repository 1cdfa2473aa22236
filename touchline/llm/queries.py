"""Corpus jobs over the stored ``documents`` table, one row per document.

Each applies one operator with its production parameters and returns digests of
what the operator makes, so that results can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import language
from touchline.llm.alignment import Vocabularies, align_tokens
from touchline.llm.exact import exact_duplicates
from touchline.llm.licenses import scan_licenses
from touchline.llm.lines import without_repeated_lines
from touchline.llm.mixing import mix_sources
from touchline.llm.manifest import build_manifest, field_digest, folded, proof_digests
from touchline.llm.passages import without_repeated_passages
from touchline.llm.personal import ADDED_KINDS, BASE_KINDS, find_personal_data, listed
from touchline.llm.quality import judge_quality
from touchline.llm.simhash import near_duplicates
from touchline.llm.tokens import ByteBpe
from touchline.llm.wordbpe import WordBpe
from touchline.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_FILE = "word_bpe_49k.json"
ALIGNED_FILES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Texts less the later copies of repeated runs of lines."""
    cleaned = without_repeated_lines(_documents(spark, folder))
    return cleaned.select("doc_id", "n_lines", "n_removed", "n_runs", "text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document."""
    return mix_sources(_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = near_duplicates(_documents(spark, folder), shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    return scan_licenses(_documents(spark, folder).select("doc_id", "text")).select("doc_id", "licenses.*")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in each document, with counts by kind."""
    found = find_personal_data(_documents(spark, folder).select("doc_id", "text"))
    size = {k.name: F.array_size(f"{k.name}_spans").cast("bigint").alias(f"n_{k.name}") for k in BASE_KINDS + ADDED_KINDS}
    return found.select(
        "doc_id",
        *[size[k.name] for k in BASE_KINDS],
        F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        *[size[k.name] for k in ADDED_KINDS],
        F.round(F.array_max(F.transform("spans", lambda s: s["score"])), 2).alias("top_score"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    return judge_quality(_documents(spark, folder), read_table(spark, folder, "labels"))


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of each document and the text they decode to, as digests.

    ``tokenizers`` is the folder of the rank file; by default TOKENIZER_DIR.
    """
    bpe = ByteBpe(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    coded = _documents(spark, folder).select("doc_id", bpe.encode(F.col("text"), decoded=True).alias("tokens"))
    return coded.select(
        "doc_id",
        F.array_size("tokens.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def exact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of its text each document gives way to."""
    return exact_duplicates(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Texts less the passages that documents with smaller ids have."""
    cut = without_repeated_passages(_documents(spark, folder))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.train(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language.predict(docs, F.col("text"), model).alias("p"))
    return predicted.select("doc_id", "held_out", "p.lang_pred", "p.score")


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of each document, tried on a copy of the table in which some rows were changed.

    In the copy, documents whose id has a checksum that 7 divides have one more in
    ``n_chars``. ``verified`` tells whether the copy's row still leads to the root.
    """
    docs = _documents(spark, folder)
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    received = field_digest(*[F.col(f) + changed.cast("int") if f == "n_chars" else F.col(f) for f in fields])
    proved = build_manifest(docs, fields=fields, extra={"received": received})
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(proof_digests(F.col("proof")), 256).alias("proof_sha256"),
        folded(F.col("received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def word_token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Word-level token ids of each document and the text they decode to, as digests.

    ``tokenizers`` is the folder of the tokenizer's file; by default TOKENIZER_DIR.
    """
    bpe = WordBpe(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], WORD_FILE))
    coded = _documents(spark, folder).select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies lie over each other in each document.

    ``tokenizers`` is the folder of their files; by default TOKENIZER_DIR.
    """
    paths = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_FILES]
    aligned = align_tokens(_documents(spark, folder), Vocabularies(spark, *paths), digests=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
