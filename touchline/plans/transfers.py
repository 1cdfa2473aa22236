"""What transfers move: players and their value, in and out of every club."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.asof import asof_backward, asof_carried
from touchline.plans.valuations import PLAYER_TRANSFERS_SQL, player_transfers, season_calendar_sql, season_starts


def club_transfer_balance(valuations: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per season and club id, transfers in and out and the sums of the players' values.

    A transfer falls in the season in force when the player is first listed at the new
    club. The player is worth their latest known value up to the last listing
    at the old one; a transfer without such a value counts but adds nothing.
    """
    worth = valuations.where(F.col("market_value_in_eur").isNotNull()).select("player_id", "date", F.col("market_value_in_eur").alias("value"))
    moves = asof_backward(
        player_transfers(valuations), season_starts(calendar), left_time="first_date_to", right_time="game_datetime_min", payload=["season"]
    ).where(F.col("season").isNotNull())
    valued = asof_carried(moves, worth, left_time="last_date_from", right_time="date", payload=["value"], by=["player_id"])

    none = F.lit(0).cast("bigint")
    one, value = F.lit(1).cast("bigint"), F.coalesce("value", none)

    def side(club: str, arrivals, departures, value_in, value_out):
        return F.struct(
            F.col(club).alias("club_id"), arrivals.alias("arrivals"), departures.alias("departures"), value_in.alias("value_in"), value_out.alias("value_out")
        )

    sides = F.array(side("to_club_id", one, none, value, none), side("from_club_id", none, one, none, value))
    sums = ["arrivals", "departures", "value_in", "value_out"]
    return valued.select("season", F.inline(sides)).groupBy("season", "club_id").agg(*[F.sum(c).alias(c) for c in sums])


def club_transfer_balance_sql(clean_results_sql: str) -> str:
    return f"""
WITH starts AS (SELECT game_datetime_min AS start, max(season) AS season FROM ({season_calendar_sql(clean_results_sql)})
                WHERE game_datetime_min IS NOT NULL GROUP BY 1),
moves AS (
  SELECT t.*, (SELECT arg_max(s.season, s.start) FROM starts s WHERE s.start <= t.first_date_to) AS season,
         (SELECT max(v.market_value_in_eur) FROM player_valuations v
          WHERE v.player_id = t.player_id AND v.date = (
            SELECT max(w.date) FROM player_valuations w
            WHERE w.player_id = t.player_id AND w.date <= t.last_date_from AND w.market_value_in_eur IS NOT NULL)) AS value
  FROM ({PLAYER_TRANSFERS_SQL}) t
), sides AS (
  SELECT season, to_club_id AS club_id, 1 AS arrived, value FROM moves
  UNION ALL SELECT season, from_club_id, 0, value FROM moves
)
SELECT season, club_id, count(*) FILTER (WHERE arrived = 1) AS arrivals, count(*) FILTER (WHERE arrived = 0) AS departures,
  coalesce(sum(value) FILTER (WHERE arrived = 1), 0)::BIGINT AS value_in,
  coalesce(sum(value) FILTER (WHERE arrived = 0), 0)::BIGINT AS value_out
FROM sides WHERE season IS NOT NULL GROUP BY season, club_id
"""
