"""Runnable queries: each takes a SparkSession and the folder of landed
tables, and returns the query's result as a lazy DataFrame.

These are the entry points a scheduler or notebook calls. They only wire
landed tables to operators; the work is in `touchline.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import (audit, coverage, form, history, key_inventory, league, mart_changes, outlook, quality,
                                 serving, standings)
from touchline.operators import fixtures as fx
from touchline.operators.versions import VERSION_COLUMNS
from touchline.plans import backfill, refresh, reload, storage, upsert, version_history
from touchline.streaming import feed as feed_streams
from touchline.plans.models import Models
from touchline.sources import documents, landing


def _models(spark: SparkSession, data_dir: str) -> Models:
    return Models.from_landing(spark, data_dir)


def _written(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Writes an intermediate used on both sides of a join once, to a fresh
    folder under the shared root, and reads it back.

    Both join sides prune different columns, so Spark would otherwise compute
    the intermediate twice; the written copy is computed once and scanned twice.
    """
    folder = f"{storage.new_run_dir(spark, name)}/{name}"
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def _shared(spark: SparkSession, data_dir: str) -> Models:
    """Models whose current match state is computed once and shared by all branches."""
    folder = f"{storage.new_run_dir(spark, 'current_fixtures')}/fixtures"
    return Models.from_landing(spark, data_dir).share_current_fixtures(folder)


def stage_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every match with its UTC match date, staging names."""
    return _models(spark, data_dir).stage_fixtures


def stage_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each league's current TOTAL table with staging names."""
    return _models(spark, data_dir).stage_standings


def stage_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each competition's current scorers with totals renamed."""
    return _models(spark, data_dir).stage_scorers.select(*standings.STAGED_SCORER_COLUMNS)


def finished_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged fixtures whose current status is FINISHED."""
    return _models(spark, data_dir).finished


def upcoming_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged fixtures whose current status is TIMED or SCHEDULED."""
    return _models(spark, data_dir).upcoming


def team_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finished fixture from both sides with W, D or L."""
    return _models(spark, data_dir).team_results


def home_venue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home records per league, team, team name and season."""
    return _models(spark, data_dir).home_venue_stats


def away_venue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Away records per league, team, team name and season."""
    return _models(spark, data_dir).away_venue_stats


def recent_matches_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's five newest finished matches at home and five away."""
    return _models(spark, data_dir).recent_by_venue


def recent_matches_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's five newest finished matches, ranked from newest."""
    return form.recent_overall(_models(spark, data_dir).team_results)


def team_form_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """W/D/L form strings per team: overall, home and away."""
    return _models(spark, data_dir).form_strings


def team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team mart."""
    return _shared(spark, data_dir).team_performance


def player_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player mart."""
    return _models(spark, data_dir).player_performance


def fixture_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixture mart, built over the written team mart."""
    m = _shared(spark, data_dir)
    return m.fixture_previews(_written(m.team_performance, spark, "team_performance"))


def raw_standings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw standings table (each league's current TOTAL table), not written."""
    m = _models(spark, data_dir)
    return m.raw_standings


def raw_scorers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw top-scorers table (each competition's current list), not written."""
    return _models(spark, data_dir).raw_scorers


def raw_fixture_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw fixtures table (current state of each match), not written."""
    return fx.raw_fixtures(Models.from_landing(spark, data_dir).feed)


# ingestion and refresh ---------------------------------------------------

def ingest_match_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the raw fixtures table from the landed match feed (every code
    present) into a fresh run folder and returns the written table."""
    out = storage.new_run_dir(spark, "ingest_match_feed")
    done = refresh.ingest_match_feed(spark, landing.match_feed(spark, data_dir), out)
    return storage.read_table(spark, done.table_dir).select(*fx.RAW_FIXTURE_COLUMNS)


def ingest_standings_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the raw standings table from the landed standings documents."""
    out = storage.new_run_dir(spark, "ingest_standings_feed")
    done = refresh.ingest_standings_feed(
        spark, landing.standing_docs(spark, data_dir), landing.competitions(spark, data_dir), out
    )
    return storage.read_table(spark, done.table_dir).select(*standings.RAW_STANDING_COLUMNS)


def ingest_scorers_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the raw top-scorers table from the landed scorer documents."""
    out = storage.new_run_dir(spark, "ingest_scorers_feed")
    done = refresh.ingest_scorers_feed(spark, landing.scorer_docs(spark, data_dir), out)
    return storage.read_table(spark, done.table_dir).select(*standings.RAW_SCORER_COLUMNS)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of every code present, empty leagues allowed, into a fresh
    run folder; returns the check report. A failed error-severity check
    raises after the report is written; the report is then returned from
    where it was written."""
    out = storage.new_run_dir(spark, "daily_refresh")
    try:
        return refresh.refresh(spark, data_dir, out, allow_empty=True)
    except refresh.DataCheckFailure as failure:
        return storage.read_table(spark, failure.report_dir)


def run_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 122 declared checks over the nine models built from the landed tables."""
    m = _shared(spark, data_dir)
    team_mart = _written(m.team_performance, spark, "team_performance")
    models = {
        "stage_fixtures": m.stage_fixtures,
        "stage_standings": m.stage_standings,
        "stage_scorers": m.stage_scorers.select(*standings.STAGED_SCORER_COLUMNS),
        "home_venue_stats": m.home_venue_stats,
        "away_venue_stats": m.away_venue_stats,
        "recent_matches_by_venue": m.recent_by_venue,
        "team_performance": team_mart,
        "player_performance": m.player_performance,
        "fixture_previews": m.fixture_previews(team_mart),
    }
    out = storage.new_run_dir(spark, "run_data_checks")
    try:
        return refresh.run_data_checks(models, f"{out}/report")
    except refresh.DataCheckFailure as failure:
        return storage.read_table(spark, failure.report_dir)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every column of the staged fixtures."""
    return quality.check_not_null(_models(spark, data_dir).stage_fixtures)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ids that occur in more than one match feed row."""
    return quality.check_unique(landing.match_feed(spark, data_dir), "id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged fixture statuses other than TIMED and SCHEDULED, with counts."""
    return quality.check_accepted_values(_models(spark, data_dir).stage_fixtures, "fixture_status", fx.UPCOMING_STATUSES)


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows ingested per requested competition and feed, with totals."""
    return refresh.feed_row_counts(spark, _shared(spark, data_dir))


# serving -----------------------------------------------------------------

SAMPLE_TEAM = "Montevar Athletic Club"


def team_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct team names and crests of the team mart, by name."""
    return serving.team_directory(_shared(spark, data_dir).team_performance)


def team_summary(spark: SparkSession, data_dir: str, team: str = SAMPLE_TEAM) -> DataFrame:
    """Team page summary for one team name."""
    return serving.team_summary(_shared(spark, data_dir).team_performance, team)


def team_schedule(spark: SparkSession, data_dir: str, team: str = SAMPLE_TEAM) -> DataFrame:
    """Upcoming previewed fixtures of one team name."""
    m = _shared(spark, data_dir)
    return serving.team_schedule(m.fixture_previews(_written(m.team_performance, spark, "team_performance")), team)


def league_table(spark: SparkSession, data_dir: str, league: str | None = None) -> DataFrame:
    """League tables of every league (or one) from the team mart."""
    return serving.league_table(_shared(spark, data_dir).team_performance, league)


def scorer_leaderboard(spark: SparkSession, data_dir: str, league: str | None = None) -> DataFrame:
    """Scorers of every league (or one) by goals."""
    return serving.scorer_leaderboard(_models(spark, data_dir).player_performance, league)


def team_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline cards per team name."""
    return serving.team_cards(_shared(spark, data_dir).team_performance)


def goals_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away goals per team for charting."""
    return serving.goals_by_venue(_shared(spark, data_dir).team_performance)


def result_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, draws and losses per team for charting."""
    return serving.result_distribution(_shared(spark, data_dir).team_performance)


def team_profile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five 0-100 profile scores per team."""
    return serving.team_profile_scores(_shared(spark, data_dir).team_performance)


def publish_team_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the team and fixture marts into a fresh run folder, and from
    them every team's dashboard page."""
    out, m = storage.new_run_dir(spark, "publish_team_pages"), _shared(spark, data_dir)
    dirs = refresh.table_dirs(out)
    storage.replace_table(m.team_performance, dirs["team_performance"])
    storage.replace_table(m.fixture_previews(storage.read_table(spark, dirs["team_performance"])), dirs["fixture_previews"])
    return refresh.publish_team_pages(spark, out)


# feed audits -------------------------------------------------------------

def duplicate_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match objects delivered more than once by one fetch."""
    return audit.duplicate_feed_records(landing.match_feed(spark, data_dir))


def quarantine_invalid_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates every fetched match row, writes the invalid ones with their
    reasons to a quarantine table in a fresh run folder, ingests the others
    beside it, and returns the quarantine table."""
    out = storage.new_run_dir(spark, "quarantine_invalid_matches")
    checked = refresh.quarantine_matches(spark, landing.match_feed(spark, data_dir), out)
    refresh.ingest_match_feed(spark, checked.valid, out)
    return storage.read_table(spark, checked.quarantine_dir)


def invalid_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable standings and scorer documents with their reason."""
    return audit.invalid_feed_documents(
        documents.standing_documents(landing.standing_docs(spark, data_dir)),
        documents.scorer_documents(landing.scorer_docs(spark, data_dir)),
    )


def feed_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key of the landed standings and scorer responses, with its types and how often it is absent or null."""
    feeds = {"standings": landing.standing_docs(spark, data_dir), "scorers": landing.scorer_docs(spark, data_dir)}
    named = [docs.withColumn("feed", F.lit(feed)) for feed, docs in feeds.items()]
    return key_inventory.feed_key_inventory(named[0].unionByName(named[1]))


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams fetched under several spellings of their name."""
    return audit.team_name_variants(landing.match_feed(spark, data_dir))


def score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished matches whose reported score changed between fetches."""
    return audit.score_corrections(landing.match_feed(spark, data_dir))


def late_arriving_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches whose first final result came over 48 hours after kickoff."""
    return audit.late_arriving_results(landing.match_feed(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of status changes between consecutive fetches of a match."""
    return audit.status_transitions(landing.match_feed(spark, data_dir))


def postponement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches ever postponed per competition and what became of them."""
    return audit.postponement_report(landing.match_feed(spark, data_dir))


def venue_stats_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings teams whose venue records split into several groups."""
    m = _shared(spark, data_dir)
    return audit.venue_stats_fanout(m.stage_standings, m.home_venue_stats, m.away_venue_stats)


def rows_missing_from_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings teams, scorers and upcoming fixtures that the marts leave out, with the reason."""
    m = _shared(spark, data_dir)
    team_mart = _written(m.team_performance, spark, "team_performance")
    return coverage.rows_missing_from_marts(m.stage_standings, m.stage_scorers, m.finished, m.upcoming, team_mart)


CHANGES_SINCE = "2026-01-20T00:00:00Z"


def refresh_changes(spark: SparkSession, data_dir: str, since: str = CHANGES_SINCE) -> DataFrame:
    """What the marts of everything fetched hold differently from those of what was fetched before `since`."""
    m, marts = _models(spark, data_dir), []
    before = [df.where(F.col("fetched_at") < F.to_timestamp(F.lit(since))) for df in (m.feed, m.standing_docs, m.scorer_docs)]
    for state in (Models(*before, m.competitions), m):
        state.share_current_fixtures(f"{storage.new_run_dir(spark, 'current_fixtures')}/fixtures")
        state.share_standing_entries(f"{storage.new_run_dir(spark, 'standing_entries')}/standings")
        team_mart = _written(state.team_performance, spark, "team_performance")
        marts.append({"team_performance": team_mart, "player_performance": state.player_performance,
                      "fixture_previews": state.fixture_previews(team_mart)})
    return mart_changes.refresh_changes(*marts)


# league analytics --------------------------------------------------------

def recompute_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """League tables rebuilt from current results."""
    m = _models(spark, data_dir)
    return league.recompute_league_table(m.finished, m.competitions)


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the provider's table and the recomputed table disagree."""
    m = _models(spark, data_dir)
    feed_side = standings.first_entry_per_team(m.staged_standing_entries)
    return league.standings_reconciliation(feed_side, league.recompute_league_table(m.finished, m.competitions))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head record of every pair of teams that met."""
    return league.head_to_head(_models(spark, data_dir).finished)


def longest_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest winning and unbeaten runs and the current run per team."""
    return league.longest_streaks(_models(spark, data_dir).team_results)


def rolling_points_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per match and over the last five matches per team."""
    return league.rolling_points_form(_models(spark, data_dir).finished)


def rest_days_between_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rest days before every played or scheduled match per team."""
    return league.rest_days_between_matches(_models(spark, data_dir).stage_fixtures)


def home_advantage_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home advantage per competition."""
    return league.home_advantage_by_league(_models(spark, data_dir).finished)


def scoreline_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoreline counts and shares per competition."""
    return league.scoreline_frequency(_models(spark, data_dir).finished)


def clean_sheets_and_btts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sheets, blanks, both-scored and over-2.5 counts per team."""
    return league.clean_sheets_and_btts(_models(spark, data_dir).team_results)


def kickoff_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current fixtures per competition and UTC kickoff hour."""
    return league.kickoff_hour_profile(_models(spark, data_dir).raw_fixtures)


def upcoming_opponent_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upcoming fixtures per mart team and the strength of its opponents."""
    m = _shared(spark, data_dir)
    return league.upcoming_opponent_difficulty(_written(m.team_performance, spark, "team_performance"), m.upcoming)


# past states -------------------------------------------------------------

RELOAD_AFTER = "2026-01-01T00:00:00Z"


def backfill_team_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team mart as it stood at the end of every month, written as a history table into a fresh run folder."""
    return backfill.backfill_team_mart(spark, _models(spark, data_dir), storage.new_run_dir(spark, "backfill_team_mart"))


def reload_tracked_leagues(spark: SparkSession, data_dir: str, since: str = RELOAD_AFTER) -> DataFrame:
    """Loads what was fetched before `since` for all leagues into a fresh run
    folder, reloads the tracked leagues from everything, and reports what the
    raw tables then hold."""
    out, m = storage.new_run_dir(spark, "reload_tracked_leagues"), _models(spark, data_dir)
    before = [df.where(F.col("fetched_at") < F.to_timestamp(F.lit(since))) for df in (m.feed, m.standing_docs, m.scorer_docs)]
    reload.load_raw_tables(spark, Models(*before, m.competitions), out)
    tracked = [r.code for r in m.competitions.where("tracked").select("code").collect()]
    reload.reload_leagues(spark, Models.from_landing(spark, data_dir, tracked), out)
    return reload.load_report(spark, m.competitions, out, tracked)


# histories ---------------------------------------------------------------

def dedupe_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the duplicate-free match history to a history table in a fresh
    run folder (partitioned by fetch day, sorted by league) and returns the table."""
    out = storage.new_run_dir(spark, "dedupe_feed_history")
    table_dir = refresh.append_feed_history(spark, landing.match_feed(spark, data_dir), f"{out}/history")
    return spark.read.parquet(table_dir).select(*history.HISTORY_COLUMNS)


def fixture_version_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every version each match went through and when it was current, from a
    stored history (by default a fresh one) to which the match feed is added."""
    table_dir = table_dir or f"{storage.new_run_dir(spark, 'fixture_version_history')}/versions"
    return version_history.add_fetches(spark, landing.match_feed(spark, data_dir), table_dir).select(*VERSION_COLUMNS)


def flatten_standings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the first TOTAL table of every usable standings document."""
    docs = documents.standing_documents(landing.standing_docs(spark, data_dir))
    return documents.standing_entries(docs, landing.competitions(spark, data_dir))


def flatten_scorers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements of the scorers array of every usable scorers document."""
    return documents.scorer_entries(documents.scorer_documents(landing.scorer_docs(spark, data_dir)))


def standings_as_of_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides' published table figures in the last fetch before kickoff."""
    m = _models(spark, data_dir)
    docs = documents.standing_documents(m.standing_docs)
    usable = docs.where(F.col("reason").isNull())
    return history.standings_as_of_kickoff(
        m.raw_fixtures, m.competitions, documents.standing_entries(docs, m.competitions),
        usable.select("doc_id", "league_code", "fetched_at"),
    )


def standings_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each team's published position moved across fetches."""
    return history.standings_movement(flatten_standings_history(spark, data_dir))


def scorer_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scorer's goals at the first and latest fetch."""
    return history.scorer_progress(flatten_scorers_history(spark, data_dir))


def top_scorers_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty leading scorers over all competitions, ties included."""
    return history.top_scorers_overall(_models(spark, data_dir).scorer_entries)


# sketches and ratings ----------------------------------------------------

SAMPLE_SEED = 20250801


# incremental and streaming ingestion -------------------------------------

def upsert_fixture_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the match feed into an empty fixtures table one fetch day at a
    time (newest fetch wins) and returns the table after the last day."""
    out = storage.new_run_dir(spark, "upsert_fixture_state")
    return upsert.ingest_by_fetch_day(spark, landing.match_feed(spark, data_dir), f"{out}/fixture_state")


def resume_match_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Restartable fetch-day ingestion: a run resumes from the batches its
    table log records as committed. Returns the table after the last day."""
    out = run_dir or storage.new_run_dir(spark, "resume_match_ingest")
    return upsert.ingest_by_fetch_day(spark, landing.match_feed(spark, data_dir), f"{out}/fixture_state")


def _feed_files(data_dir: str) -> str:
    """A pattern that a stream accepts both for one file and for a folder of part files."""
    return f"{landing.table_path(data_dir, 'match_feed')[:-1]}[t]"


def stream_fixture_state(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streams the match feed into a continuously upserted match-state table."""
    out = run_dir or storage.new_run_dir(spark, "stream_fixture_state")
    return feed_streams.stream_fixture_state(spark, _feed_files(data_dir), out).select(
        *upsert.STATE_COLUMNS
    )


def stream_team_form(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streams the match feed into continuously upserted team form strings."""
    out = run_dir or storage.new_run_dir(spark, "stream_team_form")
    return feed_streams.stream_team_form(spark, _feed_files(data_dir), out).select(
        "team_id", "team_form", "team_form_home", "team_form_away"
    )


def stream_league_table(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streams the match feed into continuously recomputed league tables."""
    out = run_dir or storage.new_run_dir(spark, "stream_league_table")
    return feed_streams.stream_league_table(
        spark, _feed_files(data_dir), landing.competitions(spark, data_dir), out
    )


def stream_fetch_volume(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streams the match feed into row and match counts per competition and fetch day."""
    out = run_dir or storage.new_run_dir(spark, "stream_fetch_volume")
    return feed_streams.stream_fetch_volume(spark, _feed_files(data_dir), out).select(
        "league_code", "fetch_date", "rows", "matches"
    )


# added -------------------------------------------------------------------

def standings_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, results the current published table cannot include yet."""
    m = _models(spark, data_dir)
    docs = documents.standing_documents(m.standing_docs).where(F.col("reason").isNull())
    return history.standings_staleness(m.raw_fixtures, m.competitions, docs.select("doc_id", "league_code", "fetched_at"))
