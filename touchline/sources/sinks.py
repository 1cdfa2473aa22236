"""Table sinks: JDBC databases or Parquet folders, in replace, append or fail mode.

A folder table is swapped only when all its rows are written, so a failed write
leaves the old table. In a database, Spark empties or drops the table first.

The number of rows written is observed on the write itself
(``DataFrame.observe``), so reporting it costs no second pass. Errors are
raised, never printed and swallowed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.sources.stored import StoredTable

# Write modes by their user-facing names.
MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


@dataclass(frozen=True)
class JdbcTarget:
    """A JDBC database. Use a ``jdbc:mysql:`` URL for MariaDB so Spark picks its MySQL dialect."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    batchsize: int = 10_000
    num_partitions: int | None = None


@dataclass(frozen=True)
class FolderTarget:
    """Tables stored as Parquet folders under ``<root>/<table>``."""

    root: str

    def table(self, name: str) -> StoredTable:
        return StoredTable(f"{self.root.rstrip('/')}/{name}")


Target = JdbcTarget | FolderTarget


def write_table(df: DataFrame, target: Target, table: str, mode: str = "replace") -> int:
    """Write ``df`` as ``table`` and return the number of rows written."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}")
    if isinstance(target, FolderTarget):
        stored = target.table(table)
        if mode == "fail" and stored.folders(df.sparkSession):
            raise FileExistsError(f"table {table} already exists")
        return stored.append(df) if mode == "append" else stored.replace(df)
    obs = Observation(f"written_{table}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    props = {**target.properties, "batchsize": str(target.batchsize)}
    if target.num_partitions:
        observed = observed.coalesce(target.num_partitions)
    observed.write.jdbc(target.url, table, mode=MODES[mode], properties=props)
    return int(obs.get["rows"])


def read_back(spark: SparkSession, target: Target, table: str) -> DataFrame:
    """The stored table, for checks after a write."""
    if isinstance(target, JdbcTarget):
        return spark.read.jdbc(target.url, table, properties=dict(target.properties))
    rows = target.table(table).read(spark)
    if rows is None:
        raise FileNotFoundError(f"no table {table} under {target.root}")
    return rows


def table_exists(spark: SparkSession, target: Target, table: str) -> bool:
    try:
        read_back(spark, target, table).schema
    except Exception:
        return False
    return True
