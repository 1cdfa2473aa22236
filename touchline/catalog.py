"""Reference SQL for the jobs whose results can be stated exactly.

Each entry is DuckDB SQL over the feed tables registered as views under
their own names. The SQL is an independent formulation of the same rules
(DuckDB's own ``ASOF JOIN`` for season assignment, plain window functions for
the top-k cuts); the tests run both and compare the rows.
"""

from __future__ import annotations

from touchline.plans import chances, enriched, features, fixtures, history, matchups, point_in_time, resolution, results, squads, standings, stats, transfers, valuations

_RESULTS = results.CLEAN_RESULTS_SQL
_STATS = stats.CLEAN_MATCH_STATS_SQL
_ALIASES = stats.ALIAS_MAP_SQL
_VALUED = valuations.valuation_seasons_sql(_RESULTS)
_VALUED_BOUNDED = valuations.valuation_seasons_sql(_RESULTS, bounded=True)
_PEAKS = valuations.player_season_peaks_sql(_VALUED)
_SQUAD = squads.squad_value_sql(_PEAKS, _ALIASES)
_MATCH_DATA = enriched.match_data_sql(_RESULTS, _STATS, _SQUAD)
_UPCOMING = fixtures.upcoming_fixtures_sql(_ALIASES)
_UPSERT = results.RESULTS_UPSERT_SQL
_SETTLED = results.SETTLED_SQL

REFERENCE_SQL: dict[str, str] = {
    "clean_results": _RESULTS,
    "results_quarantine": results.RESULTS_QUARANTINE_SQL,
    "results_ingest": results.RESULTS_INGEST_SQL,
    "results_upsert": _UPSERT,
    "expected_points": chances.EXPECTED_POINTS_SQL,
    "results_history": history.RESULTS_HISTORY_SQL,
    "results_fetch_summary": results.RESULTS_FETCH_SUMMARY_SQL,
    "late_results": results.LATE_RESULTS_SQL,
    "xg_revisions": results.XG_REVISIONS_SQL,
    "clean_match_stats": _STATS,
    "stats_quarantine": stats.STATS_QUARANTINE_SQL,
    "stats_ingest": stats.STATS_INGEST_SQL,
    "stats_conflicting_repeats": stats.STATS_CONFLICTING_REPEATS_SQL,
    "season_calendar": valuations.season_calendar_sql(_RESULTS),
    "valuation_seasons": _VALUED,
    "player_season_peaks": _PEAKS,
    "player_value_trajectory": valuations.player_value_trajectory_sql(_VALUED),
    "top_players_per_season": valuations.top_players_per_season_sql(_VALUED),
    "valuation_quantiles": valuations.valuation_quantiles_sql(_VALUED),
    "valuations_quarantine": valuations.VALUATIONS_QUARANTINE_SQL,
    "valuations_ingest": valuations.VALUATIONS_INGEST_SQL,
    "duplicate_valuations": valuations.DUPLICATE_VALUATIONS_SQL,
    "player_club_tenures": valuations.PLAYER_CLUB_TENURES_SQL,
    "player_transfers": valuations.PLAYER_TRANSFERS_SQL,
    "club_transfer_balance": transfers.club_transfer_balance_sql(_RESULTS),
    "latest_player_value": valuations.LATEST_PLAYER_VALUE_SQL,
    "valuation_activity": valuations.VALUATION_ACTIVITY_SQL,
    "squad_value": _SQUAD,
    "squad_value_skip_nulls": squads.squad_value_sql(_PEAKS, _ALIASES, skip_nulls=True),
    "squad_value_bounded": squads.squad_value_sql(valuations.player_season_peaks_sql(_VALUED_BOUNDED), _ALIASES),
    "squad_value_alias_first": squads.squad_value_alias_first_sql(_VALUED, _ALIASES),
    "squad_top_values": squads.squad_top_values_sql(_PEAKS),
    "squad_depth": squads.squad_depth_sql(_PEAKS),
    "squad_name_collisions": squads.squad_name_collisions_sql(squads.squad_value_sql(_PEAKS, _ALIASES, with_spelling=True)),
    "richest_squads": squads.richest_squads_sql(_SQUAD),
    "club_value_trend": squads.club_value_trend_sql(_SQUAD),
    "fixtures_ingest": fixtures.FIXTURES_INGEST_SQL,
    "fixtures_failed_requests": fixtures.FIXTURES_FAILED_REQUESTS_SQL,
    "upcoming_fixtures": _UPCOMING,
    "next_matchday_min": fixtures.upcoming_fixtures_sql(_ALIASES, pick="min"),
    "postponed_listings": fixtures.POSTPONED_LISTINGS_SQL,
    "fixture_schedule_changes": fixtures.FIXTURE_SCHEDULE_CHANGES_SQL,
    "results_with_stats_strict": enriched.results_with_stats_sql(_RESULTS, _STATS, null_safe=False),
    "match_data": _MATCH_DATA,
    "unplayed_games": enriched.unplayed_games_sql(_UPCOMING, _SQUAD),
    "match_data_coverage": enriched.match_data_coverage_sql(_RESULTS, _MATCH_DATA),
    "team_season_stats": enriched.team_season_stats_sql(_MATCH_DATA),
    "shot_conversion": enriched.shot_conversion_sql(_MATCH_DATA),
    "value_gap_outcomes": enriched.value_gap_outcomes_sql(_MATCH_DATA),
    "league_table": standings.league_table_sql(_SETTLED),
    "team_form": standings.team_form_sql(_SETTLED),
    "home_advantage": standings.home_advantage_sql(_SETTLED),
    "xg_performance": standings.xg_performance_sql(_SETTLED),
    "season_summary": standings.season_summary_sql(_UPSERT),
    "value_vs_points": standings.value_vs_points_sql(_SETTLED, _SQUAD),
    "xg_goal_calibration": standings.xg_goal_calibration_sql(_SETTLED),
    "stats_without_results": stats.stats_without_results_sql(_STATS, _RESULTS),
    "squad_value_top_k": squads.squad_value_sql(_PEAKS, _ALIASES, k=11),
    "team_name_resolution":resolution.team_name_resolution_sql(_RESULTS, _ALIASES),
    "point_in_time_squad_value": point_in_time.point_in_time_squad_value_sql(_UPSERT, _VALUED, _ALIASES),
    "match_features": features.match_features_sql(_SETTLED, _UPCOMING, _VALUED, _ALIASES),
    "head_to_head": matchups.head_to_head_sql(_SETTLED),
    "fixture_outcomes": matchups.fixture_outcomes_sql(fixtures.FIXTURES_INGEST_SQL, _UPSERT, _ALIASES),
    "alias_suggestions": resolution.alias_suggestions_sql(_RESULTS, _STATS, fixtures.FIXTURES_INGEST_SQL, _ALIASES),
    "squad_value_by_league": squads.squad_value_by_league_sql(_ALIASES),
}
