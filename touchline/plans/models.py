"""Statistical models over matches and valuations.

Per-league-season models (Elo, Poisson team strength) run as grouped pandas
functions (``applyInPandas``): a league-season is a bounded unit (one
schedule), the groups are independent, and the sequential Elo update or the
small Newton solve has no set-based equivalent. The home-win logit is fitted
over all matches with Newton's method, each iteration a distributed
aggregation of gradient and Hessian sums; only those few numbers reach the
Spark driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.session import ship_package

# --- Elo ---------------------------------------------------------------------------

ELO_START = 1500.0
ELO_K = 20.0

ELO_SCHEMA = T.StructType(
    [
        T.StructField("league", T.StringType()),
        T.StructField("season_year", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("matches", T.LongType()),
    ]
)


def _elo_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["game_datetime", "result_id"], kind="mergesort")
    rating: dict[str, float] = {}
    played: dict[str, int] = {}
    for home, away, hg, ag in zip(pdf["home_team"], pdf["away_team"], pdf["home_team_goals"], pdf["away_team_goals"]):
        h = rating.get(home, ELO_START)
        a = rating.get(away, ELO_START)
        expected = 1.0 / (1.0 + 10.0 ** ((a - h) / 400.0))
        score = 1.0 if hg > ag else (0.5 if hg == ag else 0.0)
        delta = ELO_K * (score - expected)
        rating[home] = h + delta
        rating[away] = a - delta
        played[home] = played.get(home, 0) + 1
        played[away] = played.get(away, 0) + 1
    league, season_year = pdf["league"].iloc[0], int(pdf["season_year"].iloc[0])
    return pd.DataFrame(
        {
            "league": [league] * len(rating),
            "season_year": [season_year] * len(rating),
            "team": list(rating),
            "rating": [rating[t] for t in rating],
            "matches": [played[t] for t in rating],
        }
    )


def elo_ratings(settled: DataFrame) -> DataFrame:
    """Each team's Elo rating after its last settled match of a league-season (K = 20, start 1500)."""
    ship_package(settled.sparkSession)
    rows = settled.where(F.col("game_datetime").isNotNull()).select(
        "league", "season_year", "result_id", "game_datetime", "home_team", "away_team", "home_team_goals", "away_team_goals"
    )
    return rows.groupBy("league", "season_year").applyInPandas(_elo_group, ELO_SCHEMA)


# --- Poisson team strength --------------------------------------------------------------

POISSON_SCHEMA = T.StructType(
    [
        T.StructField("league", T.StringType()),
        T.StructField("season_year", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("attack_strength", T.DoubleType()),
        T.StructField("defence_strength", T.DoubleType()),
        T.StructField("base_rate", T.DoubleType()),
        T.StructField("home_factor", T.DoubleType()),
    ]
)


def _effect_coding(n: int) -> np.ndarray:
    """n x (n-1) matrix mapping free parameters to n effects that sum to zero."""
    a = np.zeros((n, n - 1))
    a[: n - 1] = np.eye(n - 1)
    a[n - 1] = -1.0
    return a


def fit_poisson_strengths(home: np.ndarray, away: np.ndarray, hg: np.ndarray, ag: np.ndarray, n_teams: int):
    """Maximum-likelihood (mu, h, attack, defence) of the double-Poisson model, or None.

    Newton's method on the concave log-likelihood with step halving; None when
    the maximum is not finite (a team that never scored or conceded, or a
    side that never scored) or the solve does not converge.
    """
    if n_teams < 2:
        return None
    scored = np.bincount(home, weights=hg, minlength=n_teams) + np.bincount(away, weights=ag, minlength=n_teams)
    conceded = np.bincount(home, weights=ag, minlength=n_teams) + np.bincount(away, weights=hg, minlength=n_teams)
    if (scored <= 0).any() or (conceded <= 0).any() or hg.sum() <= 0 or ag.sum() <= 0:
        return None
    a = _effect_coding(n_teams)
    m = len(home)
    p = 2 + 2 * (n_teams - 1)
    x = np.zeros((2 * m, p))
    x[:, 0] = 1.0
    x[:m, 1] = 1.0
    x[:m, 2 : 1 + n_teams] = a[home]
    x[:m, 1 + n_teams :] = -a[away]
    x[m:, 2 : 1 + n_teams] = a[away]
    x[m:, 1 + n_teams :] = -a[home]
    if np.linalg.matrix_rank(x) < p:
        return None  # for instance groups of teams that never met
    y = np.concatenate([hg, ag]).astype(float)
    beta = np.zeros(p)
    beta[0] = math.log(y.mean())

    def loglik(b):
        eta = x @ b
        return float(np.sum(y * eta - np.exp(eta)))

    ll = loglik(beta)
    for _ in range(200):
        mu = np.exp(x @ beta)
        grad = x.T @ (y - mu)
        hess = (x * mu[:, None]).T @ x
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            return None
        t = 1.0
        while True:
            cand = beta + t * step
            new_ll = loglik(cand)
            if new_ll >= ll - 1e-12 or t < 1e-10:
                break
            t /= 2
        beta, ll = cand, new_ll
        if np.max(np.abs(t * step)) < 1e-12:
            break
    else:
        return None
    # Without a finite maximum the fit runs off towards means of zero.
    if not np.all(np.isfinite(beta)) or np.min(x @ beta) < -15:
        return None
    attack = a @ beta[2 : 1 + n_teams]
    defence = a @ beta[1 + n_teams :]
    return beta[0], beta[1], attack, defence


def _poisson_group(pdf: pd.DataFrame) -> pd.DataFrame:
    teams = sorted(set(pdf["home_team"]) | set(pdf["away_team"]))
    idx = {t: i for i, t in enumerate(teams)}
    home = pdf["home_team"].map(idx).to_numpy(dtype=int)
    away = pdf["away_team"].map(idx).to_numpy(dtype=int)
    fit = fit_poisson_strengths(
        home, away, pdf["home_team_goals"].to_numpy(float), pdf["away_team_goals"].to_numpy(float), len(teams)
    )
    if fit is None:
        return pd.DataFrame({f.name: pd.Series(dtype=object) for f in POISSON_SCHEMA.fields})
    mu, h, attack, defence = fit
    n = len(teams)
    return pd.DataFrame(
        {
            "league": [pdf["league"].iloc[0]] * n,
            "season_year": [int(pdf["season_year"].iloc[0])] * n,
            "team": teams,
            "attack_strength": np.exp(attack),
            "defence_strength": np.exp(defence),
            "base_rate": [math.exp(mu)] * n,
            "home_factor": [math.exp(h)] * n,
        }
    )


def poisson_team_strength(settled: DataFrame) -> DataFrame:
    """Attack and defence strengths per team and league-season from a double-Poisson fit."""
    ship_package(settled.sparkSession)
    rows = settled.select("league", "season_year", "home_team", "away_team", "home_team_goals", "away_team_goals")
    return rows.groupBy("league", "season_year").applyInPandas(_poisson_group, POISSON_SCHEMA)


# --- home-win logit -----------------------------------------------------------------------

LOGIT_SCHEMA = T.StructType(
    [
        T.StructField("n_rows", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("slope", T.DoubleType()),
    ]
)


def logit_points(enriched: DataFrame) -> DataFrame:
    """(x, y, weight): log value ratio, home-win label and how many rows share them."""
    rows = enriched.where(
        F.col("home_team_goals").isNotNull()
        & F.col("away_team_goals").isNotNull()
        & (F.col("home_team_avg_squad_value") > 0)
        & (F.col("away_team_avg_squad_value") > 0)
    )
    pts = rows.select(
        F.log(F.col("home_team_avg_squad_value") / F.col("away_team_avg_squad_value")).alias("x"),
        (F.col("home_team_goals") > F.col("away_team_goals")).cast("double").alias("y"),
    )
    return pts.groupBy("x", "y").agg(F.count(F.lit(1)).cast("double").alias("w"))


def fit_logit(spark: SparkSession, points: DataFrame, max_iter: int = 100, tol: float = 1e-12) -> DataFrame:
    """Unpenalised maximum-likelihood logistic regression of y on x.

    Both coefficients are null when no finite maximum exists: a single class,
    (quasi-)separable classes, or no spread in x.
    """
    pts = points.persist()
    s = pts.agg(
        F.sum("w").alias("n"),
        F.sum(F.col("w") * F.col("y")).alias("n1"),
        F.max(F.when(F.col("y") == 0, F.col("x"))).alias("max0"),
        F.min(F.when(F.col("y") == 0, F.col("x"))).alias("min0"),
        F.max(F.when(F.col("y") == 1, F.col("x"))).alias("max1"),
        F.min(F.when(F.col("y") == 1, F.col("x"))).alias("min1"),
    ).first()
    n = int(s["n"] or 0)
    b0 = b1 = None
    separable = (
        n == 0
        or s["n1"] in (0, n)
        or s["max0"] <= s["min1"]
        or s["max1"] <= s["min0"]
    )
    if not separable:
        b0, b1 = math.log(s["n1"] / (n - s["n1"])), 0.0
        for _ in range(max_iter):
            eta = F.lit(b0) + F.lit(b1) * F.col("x")
            p = 1.0 / (1.0 + F.exp(-eta))
            wv = F.col("w") * p * (1.0 - p)
            r = F.col("w") * (F.col("y") - p)
            g = pts.agg(
                F.sum(r).alias("g0"),
                F.sum(r * F.col("x")).alias("g1"),
                F.sum(wv).alias("h00"),
                F.sum(wv * F.col("x")).alias("h01"),
                F.sum(wv * F.col("x") * F.col("x")).alias("h11"),
            ).first()
            det = g["h00"] * g["h11"] - g["h01"] ** 2
            if not det > 0:
                b0 = b1 = None
                break
            d0 = (g["h11"] * g["g0"] - g["h01"] * g["g1"]) / det
            d1 = (g["h00"] * g["g1"] - g["h01"] * g["g0"]) / det
            b0, b1 = b0 + d0, b1 + d1
            if max(abs(d0), abs(d1)) <= tol * max(1.0, abs(b0), abs(b1)):
                break
    pts.unpersist()
    return spark.createDataFrame([(n, b0, b1)], LOGIT_SCHEMA)


# --- outcome probabilities for upcoming fixtures -------------------------------------------

OUTCOMES_PRIOR = 1.0


def outcome_probabilities(enriched: DataFrame, upcoming_games: DataFrame, max_bucket: int = 3) -> DataFrame:
    """Home-win, draw and away-win probabilities for each upcoming fixture.

    Played matches are grouped by the clamped base-2 log of the home-to-away
    squad value ratio; each bucket's outcome shares, smoothed towards the
    overall shares by one pseudo-match per outcome, give the probabilities of
    the fixtures in that bucket. Fixtures without both values get the overall
    shares.
    """
    ratio = F.col("home_team_avg_squad_value") / F.col("away_team_avg_squad_value")
    has_values = (F.col("home_team_avg_squad_value") > 0) & (F.col("away_team_avg_squad_value") > 0)
    bucket = F.when(has_values, F.least(F.lit(max_bucket), F.greatest(F.lit(-max_bucket), F.floor(F.log2(ratio)))).cast("int"))
    played = enriched.where(F.col("home_team_goals").isNotNull() & F.col("away_team_goals").isNotNull())
    hg, ag = F.col("home_team_goals"), F.col("away_team_goals")
    outcome = played.select(
        bucket.alias("bucket"),
        (hg > ag).cast("double").alias("hw"),
        (hg == ag).cast("double").alias("dr"),
        (hg < ag).cast("double").alias("aw"),
    )
    overall = outcome.agg(F.avg("hw").alias("o_hw"), F.avg("dr").alias("o_dr"), F.avg("aw").alias("o_aw"))
    per_bucket = outcome.where(F.col("bucket").isNotNull()).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("hw").alias("s_hw"), F.sum("dr").alias("s_dr"), F.sum("aw").alias("s_aw")
    )
    model = per_bucket.crossJoin(F.broadcast(overall))
    prior = OUTCOMES_PRIOR * 3
    model = model.select(
        F.col("bucket").alias("__b"),
        ((F.col("s_hw") + prior * F.col("o_hw")) / (F.col("n") + prior)).alias("__p_hw"),
        ((F.col("s_dr") + prior * F.col("o_dr")) / (F.col("n") + prior)).alias("__p_dr"),
        ((F.col("s_aw") + prior * F.col("o_aw")) / (F.col("n") + prior)).alias("__p_aw"),
    )
    fx = upcoming_games.withColumn("bucket", bucket).crossJoin(F.broadcast(overall))
    out = fx.join(F.broadcast(model), fx["bucket"] == model["__b"], "left")
    return out.select(
        "season",
        "game_datetime",
        "home_team",
        "away_team",
        "home_team_avg_squad_value",
        "away_team_avg_squad_value",
        "bucket",
        F.coalesce("__p_hw", "o_hw").alias("p_home_win"),
        F.coalesce("__p_dr", "o_dr").alias("p_draw"),
        F.coalesce("__p_aw", "o_aw").alias("p_away_win"),
    )


# --- next valuation forecast ------------------------------------------------------------------

FORECAST_SHRINK = 5.0
FORECAST_RECENT_CHANGES = 5
ACTIVE_DAYS = 365

FORECAST_COLUMNS = [
    "player_id",
    "last_date",
    "last_value",
    "current_club_id",
    "n_history",
    "player_growth",
    "club_growth",
    "forecast_value",
]


def valuation_forecast(accepted: DataFrame) -> DataFrame:
    """Forecast each active player's next valuation.

    A player's growth is the mean log change over their last five valuation
    steps; it is shrunk towards the mean step of their current club over the
    last year (weight five steps), and the forecast is the latest value times
    the exponential of that growth. Active players have a valuation within a
    year of the table's latest date. Everything is windows over one player's
    history and grouped means, so no history ever leaves its partition.
    """
    # A valuation listed under two club spellings is one valuation.
    valued = F.max(F.struct("market_value_in_eur", "current_club_id")).alias("v")
    rows = accepted.where(F.col("market_value_in_eur").isNotNull()).groupBy("player_id", "date").agg(valued)
    rows = rows.select("player_id", "date", "v.market_value_in_eur", "v.current_club_id")
    w = Window.partitionBy("player_id").orderBy("date", "market_value_in_eur")
    steps = rows.withColumn("__prev", F.lag("market_value_in_eur").over(w)).withColumn(
        "__step",
        F.when(
            (F.col("__prev") > 0) & (F.col("market_value_in_eur") > 0),
            F.log(F.col("market_value_in_eur") / F.col("__prev")),
        ),
    ).withColumn("__n", F.row_number().over(w))
    latest = rows.agg(F.max("date").alias("__t"))
    recent_w = w.rowsBetween(-(FORECAST_RECENT_CHANGES - 1), 0)
    per_row = steps.select(
        "*",
        F.avg("__step").over(recent_w).alias("player_growth"),
        F.count("__step").over(recent_w).alias("__k"),
        F.count(F.lit(1)).over(Window.partitionBy("player_id")).alias("n_history"),
    )
    last = per_row.where(F.col("__n") == F.col("n_history")).crossJoin(F.broadcast(latest))
    active = last.where(F.col("date") >= F.col("__t") - F.expr(f"INTERVAL {ACTIVE_DAYS} DAYS"))
    club = (
        steps.crossJoin(F.broadcast(latest))
        .where(F.col("__step").isNotNull() & (F.col("date") >= F.col("__t") - F.expr(f"INTERVAL {ACTIVE_DAYS} DAYS")))
        .groupBy("current_club_id")
        .agg(F.avg("__step").alias("club_growth"))
    )
    out = active.join(club, "current_club_id", "left")
    g_p = F.coalesce(F.col("player_growth"), F.lit(0.0))
    g_c = F.coalesce(F.col("club_growth"), F.lit(0.0))
    growth = (F.col("__k") * g_p + FORECAST_SHRINK * g_c) / (F.col("__k") + FORECAST_SHRINK)
    return out.select(
        "player_id",
        F.col("date").alias("last_date"),
        F.col("market_value_in_eur").alias("last_value"),
        "current_club_id",
        "n_history",
        "player_growth",
        "club_growth",
        F.round(F.col("market_value_in_eur") * F.exp(growth)).cast("bigint").alias("forecast_value"),
    )
