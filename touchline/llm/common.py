"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchline.session import run_dir, ship_package

# Characters that part words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    This cuts the lineage in a way that survives lost executors, and gives the
    planner the true size of the data. The shuffle files behind it are freed once
    it is written, not when the Spark driver next collects its garbage.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def workers_ready(spark: SparkSession) -> None:
    """Make this package importable in the Python workers."""
    ship_package(spark)


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """The texts of a column as UTF-8, null as empty, one at a time."""
    for value in texts.cast(pa.binary() if pa.types.is_string(texts.type) else pa.large_binary()):
        yield value.as_py() or b""


def text_groups(batches: Iterator[pa.Array], characters: int = 1 << 20) -> Iterator[list[str]]:
    """The texts of a column in groups of about so many characters, null as empty; a longer text is alone."""
    for batch in batches:
        held: list[str] = []
        size = 0
        for value in batch:
            text = value.as_py() or ""
            if held and size + len(text) > characters:
                yield held
                held, size = [], 0
            held.append(text)
            size += len(text)
        if held:
            yield held


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """``docs`` less the rows whose id is in ``dropped``; rows without an id stay.

    ``dropped`` is best a stored table: the planner then broadcasts it exactly
    when its real size allows.
    """
    gone = dropped.select(dropped[id_col].alias("__gone"))
    return docs.join(gone, docs[id_col] == gone["__gone"], "left_anti")
