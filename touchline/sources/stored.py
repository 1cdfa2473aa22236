"""Tables of Parquet folders that are replaced or merged into without a moment of being incomplete.

A write puts its rows into a folder of its own and then adds one file to the
table's log, which names the folders that make up the table. Readers follow the
log. A job that stops before the log entry leaves the table as it was; run again,
it writes anew, so no row is lost or doubled. One job writes to a table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# ``fresh``: this write replaces all before it. ``part``: it replaces this part only; null adds rows.
_LOG = "version bigint, fresh boolean, part int, folder string"


@dataclass(frozen=True)
class StoredTable:
    """The table under ``root``; ``parts`` is the number of parts that :meth:`merge` divides it into."""

    root: str
    parts: int = 32

    def _entries(self, spark: SparkSession) -> list:
        """The log's entries that still hold, oldest first."""
        try:
            log = spark.read.schema(_LOG).parquet(f"{self.root}/log").orderBy("version").collect()
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        start = max((e.version for e in log if e.fresh), default=0)
        newest = {e.part: e.version for e in log}
        return [e for e in log if e.version >= start and (e.part is None or newest[e.part] == e.version)]

    def _commit(self, spark: SparkSession, entries: list[tuple]) -> None:
        """Adds one file with ``entries`` (fresh, part, folder): either all of them count or none."""
        version = max((e.version for e in self._entries(spark)), default=0) + 1
        rows = spark.createDataFrame([(version, *e) for e in entries], _LOG)
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def folders(self, spark: SparkSession) -> list[str]:
        """The folders that make up the table now."""
        return [e.folder for e in self._entries(spark) if e.folder]

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame | None:
        """The table as it is now; None before the first write.

        Without a ``schema``, Spark guesses the types of the columns that folders are named by.
        """
        return self._read(spark, self._entries(spark), schema)

    @staticmethod
    def _read(spark: SparkSession, entries: list, schema: StructType | None = None) -> DataFrame | None:
        reader = spark.read.schema(schema) if schema else spark.read
        tables = [reader.parquet(e.folder) for e in entries if e.part is None]
        if parts := [e.folder for e in entries if e.part is not None and e.folder]:
            # The part is in the folders' names only, where this reader doesn't look.
            tables.append(reader.option("recursiveFileLookup", "true").parquet(*parts))
        return reduce(DataFrame.unionByName, tables) if tables else None

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> tuple[str, int]:
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        written = Observation()
        rows = df.observe(written, F.count(F.lit(1)).alias("rows"))
        if partition_by:
            # Rows of one partition meet in few files; a very large partition is still split.
            rows = rows.hint("rebalance", *partition_by)
        rows.write.partitionBy(*partition_by).parquet(folder)
        return folder, int(written.get["rows"])

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Make ``df`` the table's only rows; returns their number. ``df`` may read the table itself."""
        folder, rows = self._write(df, partition_by)
        self._commit(df.sparkSession, [(True, None, folder)])
        return rows

    def append(self, df: DataFrame) -> int:
        """Add the rows of ``df``; returns their number."""
        folder, rows = self._write(df, ())
        self._commit(df.sparkSession, [(False, None, folder)])
        return rows

    def merge(self, incoming: DataFrame, key: str | Sequence[str], combine: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Put ``incoming`` into the table and return how many parts were written anew.

        The table is divided by a hash of ``key``. Parts that no incoming key falls
        into keep their files. In the others ``combine(stored, incoming)`` gives the
        new rows; it must keep rows with equal keys apart from those with other keys.
        """
        spark = incoming.sparkSession
        keys = [key] if isinstance(key, str) else key
        part = F.pmod(F.xxhash64(*keys), F.lit(self.parts)).cast("int")
        touched = sorted(row[0] for row in incoming.select(part).distinct().collect())
        if not touched:
            return 0
        held = self._read(spark, [e for e in self._entries(spark) if e.part in touched])
        rows = combine(incoming.limit(0) if held is None else held, incoming)
        folder, _ = self._write(rows.withColumn("part", part), ["part"])
        written = {row[0] for row in spark.read.parquet(folder).select("part").distinct().collect()}
        self._commit(spark, [(False, p, f"{folder}/part={p}" if p in written else None) for p in touched])
        return len(touched)
