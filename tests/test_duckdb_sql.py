"""Spark plans against DuckDB SQL that states what each query returns, on the
small edge-case tables (nulls, repeated rows and keys) and on sf0.001."""

from __future__ import annotations

import pytest

from tests.duckdb_compare import assert_same_rows
from touchline.operators import audit, fixtures, form, history, league, standings, venue
from touchline.plans import queries as q

CASES = [
    (q.raw_fixture_table, fixtures.RAW_FIXTURES_SQL),
    (q.raw_standings_table, standings.RAW_STANDINGS_SQL),
    (q.raw_scorers_table, standings.RAW_SCORERS_SQL),
    (q.top_scorers_overall, standings.TOP_SCORERS_OVERALL_SQL),
    (q.quarantine_invalid_matches, audit.QUARANTINE_INVALID_MATCHES_SQL),
    (q.team_name_variants, audit.TEAM_NAME_VARIANTS_SQL),
    (q.venue_stats_fanout, audit.VENUE_STATS_FANOUT_SQL),
    (q.standings_reconciliation, league.STANDINGS_RECONCILIATION_SQL),
    (q.standings_as_of_kickoff, history.STANDINGS_AS_OF_KICKOFF_SQL),
    (q.stage_fixtures, fixtures.STAGE_FIXTURES_SQL),
    (q.finished_fixtures, fixtures.FINISHED_FIXTURES_SQL),
    (q.upcoming_fixtures, fixtures.UPCOMING_FIXTURES_SQL),
    (q.team_match_results, form.TEAM_MATCH_RESULTS_SQL),
    (q.recent_matches_by_venue, form.RECENT_MATCHES_BY_VENUE_SQL),
    (q.recent_matches_overall, form.RECENT_MATCHES_OVERALL_SQL),
    (q.team_form_strings, form.TEAM_FORM_STRINGS_SQL),
    (q.home_venue_stats, venue.HOME_VENUE_STATS_SQL),
    (q.away_venue_stats, venue.AWAY_VENUE_STATS_SQL),
    (q.recompute_league_table, league.RECOMPUTE_LEAGUE_TABLE_SQL),
    (q.head_to_head, league.HEAD_TO_HEAD_SQL),
    (q.home_advantage_by_league, league.HOME_ADVANTAGE_BY_LEAGUE_SQL),
    (q.scoreline_frequency, league.SCORELINE_FREQUENCY_SQL),
    (q.clean_sheets_and_btts, league.CLEAN_SHEETS_AND_BTTS_SQL),
    (q.kickoff_hour_profile, league.KICKOFF_HOUR_PROFILE_SQL),
    (q.rest_days_between_matches, league.REST_DAYS_BETWEEN_MATCHES_SQL),
    (q.rolling_points_form, league.ROLLING_POINTS_FORM_SQL),
    (q.duplicate_feed_records, audit.DUPLICATE_FEED_RECORDS_SQL),
    (q.status_transitions, audit.STATUS_TRANSITIONS_SQL),
    (q.postponement_report, audit.POSTPONEMENT_REPORT_SQL),
    (q.score_corrections, audit.SCORE_CORRECTIONS_SQL),
    (q.late_arriving_results, audit.LATE_ARRIVING_RESULTS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), data_dir, sql) >= 0
