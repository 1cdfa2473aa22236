"""What was known before kickoff: features for outcome models, and a test of one such model.

``match_features`` puts played matches and coming fixtures into one table. The
record of a team is a window over its earlier matches of the season; the window
ends before the kickoff itself, so matches that start together don't see each
other. ``win_model_backtest`` fits a home-win model to the seasons before each
season and scores it on that season.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.parsing import season_label
from touchline.plans.point_in_time import squad_values_before
from touchline.session import shared_dir

SIDES = ("home", "away")
RECORD = ["played", "points", "goals_for", "goals_against", "xg_for", "xg_against", "rest_days", "squad_value"]
BACKTEST_SCHEMA = "season_year int, n_train bigint, n_test bigint, log_loss double, baseline_log_loss double"


def _seconds(t: str) -> Column:
    """Seconds of a time without zone, for distances that no clock change distorts."""
    return F.datediff(t, F.lit("1970-01-01")) * F.lit(86400).cast("bigint") + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def match_features(settled: DataFrame, upcoming: DataFrame, valued: DataFrame, aliases: DataFrame) -> DataFrame:
    """Settled matches and coming fixtures with both sides' record, rest and squad value before kickoff.

    A record covers the season's settled matches of any league, home and away,
    that started earlier. Means of nothing are null. A fixture has no result_id and
    no outcome. Matches without a kickoff are left out.
    """
    goals = F.col("home_team_goals") - F.col("away_team_goals")
    played = settled.where("home_team <> away_team").select(
        "result_id",
        season_label("season_year").alias("season"),
        "game_datetime",
        "home_team",
        "away_team",
        F.when(goals > 0, "home").when(goals < 0, "away").otherwise("draw").alias("outcome"),
        "home_team_goals",
        "away_team_goals",
        "home_team_xg",
        "away_team_xg",
    )
    fixtures = upcoming.select("competition_code", "position", "season", "game_datetime", "home_team", "away_team")
    matches = played.unionByName(fixtures, allowMissingColumns=True).where("game_datetime IS NOT NULL")

    def side(own: str, other: str) -> Column:
        points = F.when(F.col("outcome") == own, 3).when(F.col("outcome") == "draw", 1).when(F.col("outcome") == other, 0)
        fields = {
            "side": F.lit(own),
            "team": F.col(f"{own}_team"),
            "points": points,
            "goals_for": F.col(f"{own}_team_goals"),
            "goals_against": F.col(f"{other}_team_goals"),
            "xg_for": F.col(f"{own}_team_xg"),
            "xg_against": F.col(f"{other}_team_xg"),
        }
        return F.struct(*[column.alias(name) for name, column in fields.items()])

    match = ["result_id", "competition_code", "position", "season", "game_datetime", "home_team", "away_team", "outcome"]
    sides = matches.select(*match, _seconds("game_datetime").alias("at"), F.explode(F.array(side(*SIDES), side(*SIDES[::-1]))).alias("s"))
    sides = sides.select(*match, "at", "s.*")
    earlier = Window.partitionBy("season", "team").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    is_played = F.col("result_id").isNotNull()
    known = sides.select(
        *match,
        "side",
        "team",
        F.count(F.when(is_played, 1)).over(earlier).alias("played"),
        *[F.avg(c).over(earlier).alias(c) for c in RECORD[1:6]],
        ((F.col("at") - F.max(F.when(is_played, F.col("at"))).over(earlier)) / 86400.0).alias("rest_days"),
    )
    kicks = sides.where("team IS NOT NULL").select("season", "team", F.col("game_datetime").alias("kickoff"))
    values = squad_values_before(kicks, valued, aliases).select(
        F.col("season").alias("s"), F.col("team").alias("t"), F.col("kickoff").alias("k"), F.col("value").alias("squad_value")
    )
    same = (F.col("season") == F.col("s")) & (F.col("team") == F.col("t")) & (F.col("game_datetime") == F.col("k"))
    known = known.join(values, same, "left")
    # Both sides of a match back in one row; a fixture is told by its place in the reply.
    wide = known.groupBy(*match).agg(
        *[F.max(F.when(F.col("side") == s, F.col(c))).alias(f"{s}_{c}") for s in SIDES for c in RECORD]
    )
    return wide.drop("competition_code", "position")


def match_features_sql(settled_sql: str, upcoming_sql: str, valued_sql: str, alias_map_sql: str, k: int = 23) -> str:
    """DuckDB reference: each side's earlier matches and valuations looked up one match at a time."""

    def side(own: str) -> str:
        record = f"""
  SELECT m.id, count(h.result_id) AS played, avg(h.points) AS points, avg(h.gf) AS goals_for, avg(h.ga) AS goals_against,
         avg(h.xf) AS xg_for, avg(h.xa) AS xg_against,
         date_diff('second', max(h.t), any_value(m.game_datetime)) / 86400.0 AS rest_days
  FROM m LEFT JOIN h ON h.season = m.season AND h.team = m.{own}_team AND h.t < m.game_datetime GROUP BY m.id"""
        value = f"""
  SELECT id, CASE WHEN count(peak) = count(*) THEN avg(peak) END AS squad_value FROM (
    SELECT m.id, max(v.market_value_in_eur) AS peak,
           row_number() OVER (PARTITION BY m.id ORDER BY max(v.market_value_in_eur) DESC NULLS LAST) AS rn
    FROM m JOIN v ON v.season = m.season AND v.team = m.{own}_team AND v.date < m.game_datetime
    GROUP BY m.id, v.player_id) WHERE rn <= {k} GROUP BY id"""
        return f"{own}_record AS ({record}), {own}_value AS ({value})"

    columns = ", ".join(f"{s}_{'value' if c == 'squad_value' else 'record'}.{c} AS {s}_{c}" for s in SIDES for c in RECORD)
    joins = " ".join(f"LEFT JOIN {s}_{t} ON {s}_{t}.id = m.id" for s in SIDES for t in ("record", "value"))
    return f"""
WITH am AS ({alias_map_sql}),
p AS (SELECT *, CAST(season_year AS VARCHAR) || '-' || CAST(season_year + 1 AS VARCHAR) AS season
      FROM ({settled_sql}) WHERE home_team <> away_team AND game_datetime IS NOT NULL),
m AS (SELECT row_number() OVER () AS id, * FROM (
  SELECT result_id, season, game_datetime, home_team, away_team,
         CASE sign(home_team_goals - away_team_goals) WHEN 1 THEN 'home' WHEN -1 THEN 'away' ELSE 'draw' END AS outcome FROM p
  UNION ALL SELECT NULL, season, game_datetime, home_team, away_team, NULL FROM ({upcoming_sql}) WHERE game_datetime IS NOT NULL)),
h AS (
  SELECT result_id, season, game_datetime AS t, home_team AS team, home_team_goals AS gf, away_team_goals AS ga, home_team_xg AS xf,
         away_team_xg AS xa, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points FROM p
  UNION ALL SELECT result_id, season, game_datetime, away_team, away_team_goals AS gf, home_team_goals AS ga, away_team_xg,
         home_team_xg, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END FROM p),
v AS (SELECT x.season, coalesce(a.canonical, x.current_club_name) AS team, x.player_id, x.date, x.market_value_in_eur
      FROM ({valued_sql}) x LEFT JOIN am a ON a.feed = 'valuations' AND a.alias = x.current_club_name
      WHERE x.season IS NOT NULL AND x.player_id IS NOT NULL AND x.current_club_name IS NOT NULL),
{side("home")}, {side("away")}
SELECT m.result_id, m.season, m.game_datetime, m.home_team, m.away_team, m.outcome, {columns} FROM m {joins}
"""


def win_model_backtest(upserted: DataFrame, values_before: DataFrame, max_steps: int = 200) -> DataFrame:
    """Per season, the log loss of a home-win model fitted to all earlier seasons, beside that of their home-win rate.

    The model is a logistic curve over the log of home to away squad value before
    kickoff. All seasons' models are fitted together: each step of Newton's method is
    one aggregation over the matches, whatever the number of seasons. A step that
    lowers the likelihood is halved. ``log_loss`` is null where the earlier seasons
    have no finite or no single best model.
    """
    spark = upserted.sparkSession
    shared_dir(spark)
    usable = "home_team_goals IS NOT NULL AND away_team_goals IS NOT NULL AND home_value_before > 0 AND away_value_before > 0"
    points = upserted.join(values_before, "result_id").where(usable).select(
        "season_year",
        F.log(F.col("home_value_before") / F.col("away_value_before")).alias("x"),
        (F.col("home_team_goals") > F.col("away_team_goals")).cast("int").alias("y"),
    )
    points = points.groupBy("season_year", "x", "y").agg(F.count("*").alias("w")).checkpoint()
    ends = [f(F.when(F.col("y") == y, F.col("x"))).alias(f"{name}{y}") for y in (0, 1) for name, f in (("min", F.min), ("max", F.max))]
    seasons = points.groupBy("season_year").agg(F.sum("w").alias("n"), F.sum(F.col("w") * F.col("y")).alias("wins"), *ends)
    seasons = seasons.orderBy("season_year").collect()

    fits: dict[int, _Fit] = {}
    rates: dict[int, tuple[int, int]] = {}
    for i, season in enumerate(seasons):
        before = seasons[:i]
        n, wins = sum(s.n for s in before), sum(s.wins for s in before)
        rates[season.season_year] = n, wins
        if 0 < wins < n:
            low, high = ([f(v for s in before if (v := s[f"{name}{y}"]) is not None) for y in (0, 1)] for name, f in (("min", min), ("max", max)))
            # Where one outcome has all the greater values, ever steeper curves fit ever better.
            if high[0] > low[1] and high[1] > low[0]:
                fits[season.season_year] = _Fit(math.log(wins / (n - wins)))

    z = F.col("a") + F.col("b") * F.col("x")
    loss = F.col("w") * (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - F.col("y") * z)
    p = 1 / (1 + F.exp(-z))
    slope, bend = F.col("w") * (F.col("y") - p), F.col("w") * p * (1 - p)
    sums = [F.sum(e) for e in (loss, slope, slope * F.col("x"), bend, bend * F.col("x"), bend * F.col("x") * F.col("x"))]

    def curves(years: list[int]) -> DataFrame:
        return F.broadcast(spark.createDataFrame([(y, fits[y].a, fits[y].b) for y in years], "model int, a double, b double"))

    for _ in range(max_steps):
        if not (open_ := [y for y, fit in fits.items() if not fit.done]):
            break
        for year, *found in points.join(curves(open_), F.col("season_year") < F.col("model")).groupBy("model").agg(*sums).collect():
            fits[year].step(*found)
    fitted = [y for y, fit in fits.items() if fit.done]
    losses = {}
    if fitted:
        own = points.join(curves(fitted), F.col("season_year") == F.col("model"))
        losses = dict(own.groupBy("season_year").agg(F.sum(loss) / F.sum("w")).collect())
    rows = []
    for season in seasons:
        n, wins = rates[season.season_year]
        rate = wins / n if 0 < wins < n else None
        base = rate and -(season.wins * math.log(rate) + (season.n - season.wins) * math.log(1 - rate)) / season.n
        rows.append((season.season_year, n, season.n, losses.get(season.season_year), base))
    return spark.createDataFrame(rows, BACKTEST_SCHEMA)


class _Fit:
    """The state of one model's fit: the curve to try next and the best one so far."""

    def __init__(self, a: float) -> None:
        self.a, self.b, self.done = a, 0.0, False
        self._best, self._loss, self._move = (a, 0.0), math.inf, (0.0, 0.0)

    def step(self, loss: float, g0: float, g1: float, h00: float, h01: float, h11: float) -> None:
        """Take the tried curve if it is better, and choose the next; otherwise go half as far."""
        if loss <= self._loss:
            det = h00 * h11 - h01 * h01
            self._best, self._loss = (self.a, self.b), loss
            self._move = ((h11 * g0 - h01 * g1) / det, (h00 * g1 - h01 * g0) / det) if det > 0 else (g0, g1)
        else:
            self._move = self._move[0] / 2, self._move[1] / 2
        self.done = max(map(abs, self._move)) <= 1e-10 * max(1.0, *map(abs, self._best))
        self.a, self.b = (own if self.done else own + move for own, move in zip(self._best, self._move))
