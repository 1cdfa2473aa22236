"""Stored feed tables, one Parquet dataset per feed under a common folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = (
    "competitions",
    "team_aliases",
    "match_results",
    "match_stats",
    "player_valuations",
    "fixture_responses",
    "valuation_leagues",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored feed table; Parquet gives column pruning and filter pushdown for free."""
    return spark.read.parquet(table_path(folder, name))


@dataclass
class Feeds:
    """The landed feeds of one deployment, read lazily from ``folder``."""

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def competitions(self) -> DataFrame:
        return self._get("competitions")

    @property
    def team_aliases(self) -> DataFrame:
        return self._get("team_aliases")

    @property
    def match_results(self) -> DataFrame:
        return self._get("match_results")

    @property
    def match_stats(self) -> DataFrame:
        return self._get("match_stats")

    @property
    def player_valuations(self) -> DataFrame:
        return self._get("player_valuations")

    @property
    def fixture_responses(self) -> DataFrame:
        return self._get("fixture_responses")

    @property
    def valuation_leagues(self) -> DataFrame:
        return self._get("valuation_leagues")
