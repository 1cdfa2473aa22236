"""Default team-name alias lists for the English top flight, as (feed, alias, canonical).

The results feed's names are canonical; the statistics file abbreviates some
clubs, and the fixtures API and the valuations dataset append club suffixes.
They are data, not rules: an unlisted name is left alone. Deployments
normally load their own ``team_aliases`` table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Statistics file spelling -> results spelling.
STATS_ALIASES = [
    ("Wolves", "Wolverhampton Wanderers"),
    ("Nottm Forest", "Nottingham Forest"),
    ("Man City", "Manchester City"),
    ("Man United", "Manchester United"),
    ("Leeds", "Leeds United"),
    ("Newcastle", "Newcastle United"),
]

# Fixtures API spelling -> results spelling.
FIXTURES_ALIASES = [
    ("Arsenal FC", "Arsenal"),
    ("Aston Villa FC", "Aston Villa"),
    ("AFC Bournemouth", "Bournemouth"),
    ("Brentford FC", "Brentford"),
    ("Brighton & Hove Albion FC", "Brighton"),
    ("Burnley FC", "Burnley"),
    ("Chelsea FC", "Chelsea"),
    ("Crystal Palace FC", "Crystal Palace"),
    ("Everton FC", "Everton"),
    ("Fulham FC", "Fulham"),
    ("Leeds United FC", "Leeds"),
    ("Liverpool FC", "Liverpool"),
    ("Manchester City FC", "Manchester City"),
    ("Manchester United FC", "Manchester United"),
    ("Newcastle United FC", "Newcastle United"),
    ("Nottingham Forest FC", "Nottingham Forest"),
    ("Sunderland AFC", "Sunderland"),
    ("Tottenham Hotspur FC", "Tottenham"),
    ("West Ham United FC", "West Ham"),
    ("Wolverhampton Wanderers FC", "Wolverhampton Wanderers"),
]

# Valuations dataset spelling -> results spelling: the fixtures list plus these.
VALUATIONS_EXTRA_ALIASES = [
    ("West Ham United", "West Ham"),
    ("Brighton & Hove Albion", "Brighton"),
    ("Leeds United", "Leeds"),
    ("Tottenham Hotspur", "Tottenham"),
    ("Swansea City", "Swansea"),
    ("Leicester City", "Leicester"),
    ("Hull City", "Hull"),
    ("Norwich City", "Norwich"),
    ("Watford FC", "Watford"),
    ("Middlesbrough FC", "Middlesbrough"),
    ("Huddersfield Town", "Huddersfield"),
    ("Cardiff City", "Cardiff"),
    ("Luton Town", "Luton"),
    ("Ipswich Town", "Ipswich"),
    ("Southampton FC", "Southampton"),
    ("Stoke City", "Stoke"),
]


def default_alias_rows() -> list[tuple[int, str, str, str]]:
    """All default aliases as ``team_aliases`` rows (alias_id, feed, alias, canonical)."""
    rows = [("stats", a, c) for a, c in STATS_ALIASES]
    rows += [("fixtures", a, c) for a, c in FIXTURES_ALIASES]
    rows += [("valuations", a, c) for a, c in FIXTURES_ALIASES + VALUATIONS_EXTRA_ALIASES]
    return [(i + 1, *r) for i, r in enumerate(rows)]


def default_alias_table(spark: SparkSession) -> DataFrame:
    """The default aliases as a ``team_aliases`` DataFrame."""
    return spark.createDataFrame(
        default_alias_rows(), "alias_id bigint, feed string, alias string, canonical string"
    )
