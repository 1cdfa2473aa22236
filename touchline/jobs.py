"""Ready-to-run jobs: each takes a session and the folder of stored feeds and returns a DataFrame.

These wire the plan functions to the landed tables (see
:class:`touchline.sources.tables.Feeds`); the plans themselves take and return
DataFrames and know nothing about storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import (
    chances,
    enriched,
    features,
    fixtures,
    history,
    matchups,
    models,
    point_in_time,
    publish,
    resolution,
    results,
    squads,
    standings,
    stats,
    transfers,
    valuations,
)
from touchline.session import run_dir
from touchline.sources.sinks import FolderTarget, Target
from touchline.sources.stored import StoredTable
from touchline.sources.tables import Feeds


# --- shared building blocks ------------------------------------------------------


def _clean_results(f: Feeds) -> DataFrame:
    return results.clean_results(f.match_results)


def _clean_stats(f: Feeds) -> DataFrame:
    return stats.clean_match_stats(f.match_stats, f.competitions, f.team_aliases)


def _calendar(f: Feeds) -> DataFrame:
    return valuations.season_calendar(_clean_results(f))


def _valued(f: Feeds, bounded: bool = False) -> DataFrame:
    return valuations.valuation_seasons(f.player_valuations, _calendar(f), bounded=bounded)


def _peaks(f: Feeds, bounded: bool = False) -> DataFrame:
    return valuations.player_season_peaks(_valued(f, bounded))


def _squad_value(f: Feeds, **kw) -> DataFrame:
    return squads.squad_value(_peaks(f), f.team_aliases, **kw)


def _upserted(f: Feeds) -> DataFrame:
    return results.results_upsert(f.match_results)


def _settled(f: Feeds) -> DataFrame:
    return results.settled_matches(_upserted(f))


def _match_data(f: Feeds) -> DataFrame:
    return enriched.match_data(_clean_results(f), _clean_stats(f), _squad_value(f))


def _upcoming(f: Feeds, pick: str = "first") -> DataFrame:
    return fixtures.upcoming_fixtures(f.fixture_responses, f.team_aliases, pick=pick)


# --- results feed -------------------------------------------------------------------


def clean_results(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_results(Feeds(spark, folder))


def results_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store accepted and rejected results rows under ``root``, by default a new folder."""
    raw = Feeds(spark, folder).match_results
    accepted, rejected = results.results_ingest(raw), results.results_quarantine(raw)
    return publish.ingest(accepted, rejected, root or run_dir(spark, "results"), ["league", "season_year"])


def results_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return results.results_quarantine(Feeds(spark, folder).match_results)


def results_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge all fetches into the stored table of latest versions under ``root``, by default a new one."""
    table = StoredTable(root or run_dir(spark, "latest_results"))
    accepted = results.results_ingest(Feeds(spark, folder).match_results)
    results.merge_results(table, accepted)
    stored = table.read(spark)
    return results.latest_versions(accepted) if stored is None else stored


def results_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Add all fetches to the stored history of match versions under ``root``, by default a new one."""
    raw = Feeds(spark, folder).match_results
    table = StoredTable(root or run_dir(spark, "results_history"))
    history.add_fetches(table, raw)
    stored = table.read(spark)
    return (history.fetched_versions(raw) if stored is None else stored).select(*history.HISTORY_COLUMNS)


def results_fetch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return results.results_fetch_summary(Feeds(spark, folder).match_results)


def late_results(spark: SparkSession, folder: str) -> DataFrame:
    return results.late_results(Feeds(spark, folder).match_results)


def xg_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return results.xg_revisions(Feeds(spark, folder).match_results)


# --- statistics file ------------------------------------------------------------------


def clean_match_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_stats(Feeds(spark, folder))


def stats_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store accepted and rejected statistics rows under ``root``, by default a new folder."""
    raw = Feeds(spark, folder).match_stats
    return publish.ingest(stats.stats_ingest(raw), stats.stats_quarantine(raw), root or run_dir(spark, "stats"))


def stats_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return stats.stats_quarantine(Feeds(spark, folder).match_stats)


def stats_conflicting_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.stats_conflicting_repeats(stats.stats_ingest(Feeds(spark, folder).match_stats))


def stats_without_results(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return stats.stats_without_results(_clean_stats(f), _clean_results(f))


def results_with_stats_strict(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return enriched.results_with_stats(_clean_results(f), _clean_stats(f), null_safe=False)


# --- valuations and squads ---------------------------------------------------------------


def season_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return _calendar(Feeds(spark, folder))


def valuation_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return _valued(Feeds(spark, folder))


def player_season_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return _peaks(Feeds(spark, folder))


def squad_value(spark: SparkSession, folder: str) -> DataFrame:
    return _squad_value(Feeds(spark, folder))


def squad_value_top_k(spark: SparkSession, folder: str, k: int = 11) -> DataFrame:
    return _squad_value(Feeds(spark, folder), k=k)


def squad_value_bounded(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return squads.squad_value(_peaks(f, bounded=True), f.team_aliases)


def squad_value_skip_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return _squad_value(Feeds(spark, folder), skip_nulls=True)


def squad_value_alias_first(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return squads.squad_value_alias_first(_valued(f), f.team_aliases)


def squad_top_values(spark: SparkSession, folder: str) -> DataFrame:
    return squads.squad_top_values(_peaks(Feeds(spark, folder)))


def squad_depth(spark: SparkSession, folder: str) -> DataFrame:
    return squads.squad_depth(_peaks(Feeds(spark, folder)))


def squad_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return squads.squad_name_collisions(squads.squad_value_by_spelling(_peaks(f), f.team_aliases))


def richest_squads(spark: SparkSession, folder: str) -> DataFrame:
    return squads.richest_squads(_squad_value(Feeds(spark, folder)))


def club_value_trend(spark: SparkSession, folder: str) -> DataFrame:
    return squads.club_value_trend(_squad_value(Feeds(spark, folder)))


def player_value_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    return valuations.player_value_trajectory(_valued(Feeds(spark, folder)))


def top_players_per_season(spark: SparkSession, folder: str) -> DataFrame:
    return valuations.top_players_per_season(_valued(Feeds(spark, folder)))


def valuation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return valuations.valuation_quantiles(_valued(Feeds(spark, folder)))


def approx_valuation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return valuations.approx_valuation_quantiles(_valued(Feeds(spark, folder)))


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    return valuations.approx_distinct_players(Feeds(spark, folder).player_valuations)


def valuations_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store accepted and rejected valuations under ``root``, by default a new folder."""
    raw = Feeds(spark, folder).player_valuations
    accepted, rejected = valuations.valuations_ingest(raw), valuations.valuations_quarantine(raw)
    return publish.ingest(accepted, rejected, root or run_dir(spark, "valuations"))


def valuations_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return valuations.valuations_quarantine(Feeds(spark, folder).player_valuations)


def duplicate_valuations(spark: SparkSession, folder: str) -> DataFrame:
    return valuations.duplicate_valuations(Feeds(spark, folder).player_valuations)


def player_club_tenures(spark: SparkSession, folder: str) -> DataFrame:
    return valuations.player_club_tenures(Feeds(spark, folder).player_valuations)


def player_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return valuations.player_transfers(Feeds(spark, folder).player_valuations)


def club_transfer_balance(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return transfers.club_transfer_balance(f.player_valuations, _calendar(f))


def latest_player_value(spark: SparkSession, folder: str) -> DataFrame:
    return valuations.latest_player_value(Feeds(spark, folder).player_valuations)


def valuation_activity(spark: SparkSession, folder: str) -> DataFrame:
    return valuations.valuation_activity(Feeds(spark, folder).player_valuations)


# --- fixtures ---------------------------------------------------------------------------


def fixtures_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Store the matches of all replies, and the failed requests, under ``root``, by default a new folder."""
    raw = Feeds(spark, folder).fixture_responses
    accepted, rejected = fixtures.fixtures_ingest(raw), fixtures.fixtures_failed_requests(raw)
    return publish.ingest(accepted, rejected, root or run_dir(spark, "fixtures"))


def fixtures_failed_requests(spark: SparkSession, folder: str) -> DataFrame:
    return fixtures.fixtures_failed_requests(Feeds(spark, folder).fixture_responses)


def upcoming_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    return _upcoming(Feeds(spark, folder))


def next_matchday_min(spark: SparkSession, folder: str) -> DataFrame:
    return _upcoming(Feeds(spark, folder), pick="min")


def postponed_listings(spark: SparkSession, folder: str) -> DataFrame:
    return fixtures.postponed_listings(fixtures.fixtures_ingest(Feeds(spark, folder).fixture_responses))


def fixture_schedule_changes(spark: SparkSession, folder: str) -> DataFrame:
    r = Feeds(spark, folder).fixture_responses
    return fixtures.fixture_schedule_changes(r, fixtures.fixtures_ingest(r))


# --- published tables and views over them -------------------------------------------------


def match_data(spark: SparkSession, folder: str, target: Target | None = None) -> DataFrame:
    """Replace the table ``match_data`` in ``target``, by default Parquet under the shared folder."""
    target = target or FolderTarget(publish.default_target_root(spark))
    return publish.publish_table(_match_data(Feeds(spark, folder)), target, "match_data")


def unplayed_games(spark: SparkSession, folder: str, target: Target | None = None) -> DataFrame:
    """Replace the table ``unplayed_games`` in ``target``, by default Parquet under the shared folder."""
    f = Feeds(spark, folder)
    target = target or FolderTarget(publish.default_target_root(spark))
    return publish.publish_table(enriched.unplayed_games(_upcoming(f), _squad_value(f)), target, "unplayed_games")


def match_data_coverage(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return enriched.match_data_coverage(_clean_results(f), _match_data(f))


def team_season_stats(spark: SparkSession, folder: str) -> DataFrame:
    return enriched.team_season_stats(_match_data(Feeds(spark, folder)))


def shot_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return enriched.shot_conversion(_match_data(Feeds(spark, folder)))


def value_gap_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return enriched.value_gap_outcomes(_match_data(Feeds(spark, folder)))


# --- standings -------------------------------------------------------------------------------


def league_table(spark: SparkSession, folder: str) -> DataFrame:
    return standings.league_table(_settled(Feeds(spark, folder)))


def expected_points(spark: SparkSession, folder: str) -> DataFrame:
    return chances.expected_points(_settled(Feeds(spark, folder)))


def team_form(spark: SparkSession, folder: str) -> DataFrame:
    return standings.team_form(_settled(Feeds(spark, folder)))


def home_advantage(spark: SparkSession, folder: str) -> DataFrame:
    return standings.home_advantage(_settled(Feeds(spark, folder)))


def xg_performance(spark: SparkSession, folder: str) -> DataFrame:
    return standings.xg_performance(_settled(Feeds(spark, folder)))


def season_summary(spark: SparkSession, folder: str) -> DataFrame:
    return standings.season_summary(_upserted(Feeds(spark, folder)))


def value_vs_points(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return standings.value_vs_points(standings.league_table(_settled(f)), _squad_value(f))


def xg_goal_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return standings.xg_goal_calibration(_settled(Feeds(spark, folder)))


# --- names, point-in-time values and models ---------------------------------------------------


def team_name_resolution(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return resolution.team_name_resolution(
        f.match_stats, f.competitions, f.player_valuations, f.fixture_responses, f.team_aliases, _clean_results(f)
    )


def point_in_time_squad_value(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return point_in_time.point_in_time_squad_value(_upserted(f), _valued(f), f.team_aliases)


def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return models.elo_ratings(_settled(Feeds(spark, folder)))


def poisson_team_strength(spark: SparkSession, folder: str) -> DataFrame:
    return models.poisson_team_strength(_settled(Feeds(spark, folder)))


def value_win_logit(spark: SparkSession, folder: str) -> DataFrame:
    return models.fit_logit(spark, models.logit_points(_match_data(Feeds(spark, folder))))


def outcome_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    sv = _squad_value(f)
    return models.outcome_probabilities(
        enriched.match_data(_clean_results(f), _clean_stats(f), sv), enriched.unplayed_games(_upcoming(f), sv)
    )


def valuation_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.valuation_forecast(valuations.valuations_ingest(Feeds(spark, folder).player_valuations))


# --- meetings, names and leagues ------------------------------------------------------------


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return matchups.head_to_head(_settled(Feeds(spark, folder)))


def fixture_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return matchups.fixture_outcomes(fixtures.fixtures_ingest(f.fixture_responses), _upserted(f), f.competitions, f.team_aliases)


def alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return resolution.alias_suggestions(_clean_results(f), _clean_stats(f), fixtures.fixtures_ingest(f.fixture_responses), f.team_aliases)


def squad_value_by_league(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    starts = squads.league_season_starts(f.match_results)
    return squads.squad_value_by_league(f.player_valuations, f.valuation_leagues, f.competitions, starts, f.team_aliases)


def match_features(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return features.match_features(_settled(f), _upcoming(f), _valued(f), f.team_aliases)


def win_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    values = point_in_time.point_in_time_squad_value(_upserted(f), _valued(f), f.team_aliases)
    return features.win_model_backtest(_upserted(f), values)


# --- publishing -------------------------------------------------------------------------------


def refresh_all(spark: SparkSession, folder: str, target: Target | None = None) -> DataFrame:
    """Rebuild and replace both published tables; by default as Parquet under the shared folder."""
    f = Feeds(spark, folder)
    target = target or FolderTarget(publish.default_target_root(spark))
    return publish.refresh_all(spark, _clean_results(f), _clean_stats(f), _squad_value(f), _upcoming(f), target)


def export_match_data_modes(
    spark: SparkSession,
    folder: str,
    mode: str = "replace",
    table: str = "match_data_export",
    target: Target | None = None,
) -> DataFrame:
    """Write ``match_data`` to ``table`` in the given mode and report the target's row count."""
    target = target or FolderTarget(publish.default_target_root(spark))
    return publish.export_table(spark, _match_data(Feeds(spark, folder)), target, table, mode)
