"""What the chances of each match deserved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.plans.results import SETTLED_SQL


def score_chances(home: Column, away: Column) -> Column:
    """struct<home, draw, away>: probabilities of the outcomes of two independent Poisson scores with these means.

    Scores are added up until what is left is below the precision of a double.
    """
    larger = F.greatest(home, away)
    scores = F.sequence(F.lit(0), F.ceil(larger + 12 * F.sqrt(larger) + 40).cast("int"))
    # A mean of 0 has no logarithm; its every further goal is as good as impossible.
    steps = [F.coalesce(F.ln(mean), F.lit(-1e300)) for mean in (home, away)]

    def add(sums: Column, goals: Column) -> Column:
        p, q = F.exp(sums["log_home"]), F.exp(sums["log_away"])
        return F.struct(
            (sums["log_home"] + steps[0] - F.ln(goals + 1)).alias("log_home"),
            (sums["log_away"] + steps[1] - F.ln(goals + 1)).alias("log_away"),
            (sums["home_below"] + p).alias("home_below"),
            (sums["away_below"] + q).alias("away_below"),
            (sums["home"] + p * sums["away_below"]).alias("home"),
            (sums["draw"] + p * q).alias("draw"),
            (sums["away"] + q * sums["home_below"]).alias("away"),
        )

    zeros = [F.lit(0.0).alias(name) for name in ("home_below", "away_below", "home", "draw", "away")]
    start = F.struct((-home).alias("log_home"), (-away).alias("log_away"), *zeros)
    return F.aggregate(scores, start, add, lambda sums: F.struct(*[sums[name].alias(name) for name in ("home", "draw", "away")]))


def expected_points(settled: DataFrame) -> DataFrame:
    """Per league, season and team, the points won and those that the expected goals of the same matches deserved."""
    matches = settled.where("home_team_xg IS NOT NULL AND away_team_xg IS NOT NULL AND home_team <> away_team")
    matches = matches.withColumn("chance", score_chances(F.col("home_team_xg"), F.col("away_team_xg")))

    def side(own: str, other: str) -> Column:
        ahead = F.col(f"{own}_team_goals") - F.col(f"{other}_team_goals")
        return F.struct(
            F.col(f"{own}_team").alias("team"),
            F.when(ahead > 0, 3).when(ahead == 0, 1).otherwise(0).alias("won"),
            (3 * F.col(f"chance.{own}") + F.col("chance.draw")).alias("deserved"),
        )

    sides = matches.select("league", "season_year", F.inline(F.array(side("home", "away"), side("away", "home"))))
    return sides.groupBy("league", "season_year", "team").agg(
        F.count("*").alias("matches"), F.sum("won").alias("points"), F.sum("deserved").alias("expected_points")
    )


def _poisson_sql(mean: str, goals: str) -> str:
    return f"CASE WHEN {mean} = 0 THEN ({goals} = 0)::DOUBLE ELSE exp({goals} * ln({mean}) - {mean} - lgamma({goals} + 1)) END"


# Scores up to 50 goals a side, which is enough for means below 15.
EXPECTED_POINTS_SQL = f"""
WITH m AS (SELECT * FROM ({SETTLED_SQL}) WHERE home_team_xg IS NOT NULL AND away_team_xg IS NOT NULL AND home_team <> away_team),
sides AS (
  SELECT league, season_year, home_team AS team, home_team_goals - away_team_goals AS ahead, home_team_xg AS x, away_team_xg AS y FROM m
  UNION ALL SELECT league, season_year, away_team, away_team_goals - home_team_goals, away_team_xg, home_team_xg FROM m
), goals AS (SELECT unnest(range(51))::DOUBLE AS g),
pairs AS (SELECT DISTINCT x, y FROM sides),
deserved AS (
  SELECT x, y, sum(({_poisson_sql("x", "a.g")}) * ({_poisson_sql("y", "b.g")}) * CASE WHEN a.g > b.g THEN 3 ELSE 1 END) AS points
  FROM pairs, goals a, goals b WHERE a.g >= b.g GROUP BY x, y
)
SELECT league, season_year, team, count(*) AS matches,
  sum(CASE WHEN ahead > 0 THEN 3 WHEN ahead = 0 THEN 1 ELSE 0 END)::BIGINT AS points, sum(d.points) AS expected_points
FROM sides JOIN deserved d USING (x, y) GROUP BY league, season_year, team
"""
