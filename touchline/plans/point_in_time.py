"""Leak-free squad values: each side's value from valuations dated strictly before kickoff.

For a team's sorted kickoffs ``k_1 < k_2 < ... < k_m`` in a season, a
valuation dated ``d`` counts for match ``j`` exactly when ``d < k_j``, that
is when fewer than ``j`` kickoffs are at or before ``d``. A backward as-of
join gives every valuation that count ``i``; valuations are then collapsed to
one peak per (player, i), and each peak that raises its player's maximum counts
for the matches up to the next such peak, where the usual top-k cut and mean
apply. No peak is copied to its matches. Clubs that never appear in a played
match (such as the large ``Without Club`` group) are removed by a join before
any of this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.names import recode_names
from touchline.functions.parsing import season_label
from touchline.operators.asof import asof_backward
from touchline.operators.topk import top_k_mean
from touchline.plans.squads import SQUAD_SIZE


def squad_values_before(kicks: DataFrame, valued: DataFrame, aliases: DataFrame, k: int = SQUAD_SIZE) -> DataFrame:
    """(season, team, kickoff, value): squad value of each of ``kicks`` from the season's earlier valuations."""
    kicks = kicks.select("season", "team", "kickoff").distinct()
    kicks = kicks.withColumn("kick_no", F.dense_rank().over(Window.partitionBy("season", "team").orderBy("kickoff")))
    n_kicks = kicks.groupBy("season", "team").agg(F.max("kick_no").alias("n_kicks"))

    vals = recode_names(
        valued.where(F.col("season").isNotNull() & F.col("player_id").isNotNull() & F.col("current_club_name").isNotNull()),
        ["current_club_name"],
        aliases,
        "valuations",
    ).select("season", F.col("current_club_name").alias("team"), "player_id", "date", "market_value_in_eur")
    vals = vals.join(n_kicks, ["season", "team"])
    counted = asof_backward(
        vals,
        kicks,
        left_time="date",
        right_time="kickoff",
        payload=["kick_no"],
        by=["season", "team"],
    ).withColumn("kick_no", F.coalesce(F.col("kick_no"), F.lit(0)))
    peaks = (
        counted.where(F.col("kick_no") < F.col("n_kicks"))
        # A player is valued a few times a season, so aggregating before the shuffle would merge hardly any rows.
        .repartition("season", "team", "player_id")
        .groupBy("season", "team", "player_id", "kick_no")
        # With a struct among the aggregates Spark merges sorted rows instead of filling hash tables. One sort then serves the window below, too.
        .agg(F.max("market_value_in_eur").alias("peak"), F.max(F.struct("n_kicks")).alias("season_total"))
        .select("season", "team", "player_id", "kick_no", "peak", "season_total.n_kicks")
    )
    # Only a peak that raises its player's maximum counts, and only until the next one does.
    player = Window.partitionBy("season", "team", "player_id").orderBy("kick_no")
    before = F.max("peak").over(player.rowsBetween(Window.unboundedPreceding, -1))
    raising = peaks.withColumn("before", before).where("before IS NULL OR peak > before")
    raising = raising.withColumn("until", F.coalesce(F.lead("kick_no").over(player), F.col("n_kicks")))
    per_player = raising.select("season", "team", F.col("peak").alias("peak_value"), (F.col("kick_no") + 1).alias("kick_no"), "until")
    values = top_k_mean(per_player, ["season", "team"], "peak_value", k, "value", steps=("kick_no", "until"))
    return kicks.join(values, ["season", "team", "kick_no"]).select("season", "team", "kickoff", "value")


def point_in_time_squad_value(upserted: DataFrame, valued: DataFrame, aliases: DataFrame, k: int = SQUAD_SIZE) -> DataFrame:
    """Per result: home and away squad value from valuations of the season dated before kickoff."""
    matches = upserted.where(F.col("game_datetime").isNotNull()).select(
        "result_id", season_label("season_year").alias("season"), "home_team", "away_team", F.col("game_datetime").alias("kickoff")
    )
    both = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{side}_team").alias("team")) for side in ("home", "away")])
    sides = matches.select("result_id", "season", "kickoff", F.explode(both).alias("s")).select("result_id", "season", "kickoff", "s.*")
    values = squad_values_before(sides.where("team IS NOT NULL"), valued, aliases, k)
    joined = sides.join(values, ["season", "team", "kickoff"], "left")
    return joined.groupBy("result_id").agg(
        *[F.max(F.when(F.col("side") == side, F.col("value"))).alias(f"{side}_value_before") for side in ("home", "away")]
    )


def point_in_time_squad_value_sql(upsert_sql: str, valued_sql: str, alias_map_sql: str, k: int = SQUAD_SIZE) -> str:
    """DuckDB reference: the same values by a direct range join of valuations to kickoffs."""
    return f"""
WITH am AS ({alias_map_sql}),
m AS (SELECT result_id, CAST(season_year AS VARCHAR) || '-' || CAST(season_year + 1 AS VARCHAR) AS season,
             home_team, away_team, game_datetime AS kickoff FROM ({upsert_sql}) WHERE game_datetime IS NOT NULL),
s AS (SELECT result_id, 'home' AS side, season, home_team AS team, kickoff FROM m WHERE home_team IS NOT NULL
      UNION ALL SELECT result_id, 'away', season, away_team, kickoff FROM m WHERE away_team IS NOT NULL),
v AS (SELECT x.season, coalesce(a.canonical, x.current_club_name) AS team, x.player_id, x.date, x.market_value_in_eur
      FROM ({valued_sql}) x LEFT JOIN am a ON a.feed = 'valuations' AND a.alias = x.current_club_name
      WHERE x.season IS NOT NULL AND x.player_id IS NOT NULL AND x.current_club_name IS NOT NULL),
p AS (SELECT s.result_id, s.side, v.player_id, max(v.market_value_in_eur) AS peak
      FROM s JOIN v ON v.season = s.season AND v.team = s.team AND v.date < s.kickoff
      GROUP BY s.result_id, s.side, v.player_id),
r AS (SELECT *, row_number() OVER (PARTITION BY result_id, side ORDER BY peak DESC NULLS LAST) AS rn FROM p),
val AS (SELECT result_id, side, CASE WHEN count(peak) = count(*) THEN avg(peak) END AS value
        FROM r WHERE rn <= {k} GROUP BY result_id, side)
SELECT m.result_id, h.value AS home_value_before, a.value AS away_value_before
FROM m LEFT JOIN val h ON h.result_id = m.result_id AND h.side = 'home'
LEFT JOIN val a ON a.result_id = m.result_id AND a.side = 'away'
"""
