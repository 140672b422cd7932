"""The declared check suite over the nine models of the refresh."""

from __future__ import annotations

from touchline.operators.fixtures import STAGED_FIXTURE_COLUMNS
from touchline.operators.marts import (
    FIXTURE_PREVIEW_COLUMNS,
    PLAYER_PERFORMANCE_COLUMNS,
    TEAM_PERFORMANCE_COLUMNS,
)
from touchline.operators.quality import ModelChecks
from touchline.operators.standings import STAGED_SCORER_COLUMNS, STAGED_STANDING_COLUMNS
from touchline.operators.venue import AWAY_KEYS, HOME_KEYS

_VENUE_VALUES = ["wins", "draws", "losses", "goals_scored", "goals_conceded"]

# 122 checks: 117 not_null, 2 unique and 3 accepted_values.
SUITE = [
    ModelChecks(
        "stage_fixtures", STAGED_FIXTURE_COLUMNS,
        error_not_null=["fixture_id"],
        unchecked=["matchday", "home_goals_fulltime", "away_goals_fulltime"],
        unique=["fixture_id"],
    ),
    ModelChecks(
        "stage_standings", STAGED_STANDING_COLUMNS,
        error_not_null=["league_code", "team_id"], unchecked=["team_crest_url"],
    ),
    ModelChecks("stage_scorers", STAGED_SCORER_COLUMNS, error_not_null=["league_code", "player_id"]),
    ModelChecks(
        "home_venue_stats", HOME_KEYS + [f"home_{v}" for v in _VENUE_VALUES],
        error_not_null=["home_team_id", "league_code"], unchecked=["home_team_name"],
    ),
    ModelChecks(
        "away_venue_stats", AWAY_KEYS + [f"away_{v}" for v in _VENUE_VALUES],
        error_not_null=["away_team_id", "league_code"], unchecked=["away_team_name"],
    ),
    ModelChecks(
        "recent_matches_by_venue", ["team_id", "fixture_id", "fixture_date", "is_home", "match_result"],
        error_not_null=["team_id", "is_home"], unchecked=["fixture_id"],
        accepted={"match_result": ["W", "D", "L"], "is_home": [0, 1]},
    ),
    ModelChecks(
        "team_performance", TEAM_PERFORMANCE_COLUMNS,
        error_not_null=["team_id"], unchecked=["team_crest_url", "league_code"],
    ),
    ModelChecks(
        "player_performance", PLAYER_PERFORMANCE_COLUMNS,
        error_not_null=["league_code", "player_name"],
        unchecked=[
            "total_player_penalties", "matches_won", "matches_drawn", "matches_lost", "assists_per_match",
            "penalty_dependency_ratio",
        ],
    ),
    ModelChecks(
        "fixture_previews", FIXTURE_PREVIEW_COLUMNS,
        error_not_null=["fixture_id"], unchecked=["matchday"], unique=["fixture_id"],
        accepted={"fixture_status": ["TIMED", "SCHEDULED"]},
    ),
]
