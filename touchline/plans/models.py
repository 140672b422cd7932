"""The model graph, from landed feeds to marts, as lazy DataFrames.

    match_feed    -> raw fixtures  -> stage_fixtures -> finished / upcoming
    standing_docs -> raw standings -> stage_standings
    scorer_docs   -> raw scorers   -> stage_scorers
    finished      -> venue stats, team results -> recent matches -> forms
    standings + venue totals + forms -> team mart
    scorers + standings              -> player mart
    upcoming + team mart             -> fixture mart

Every attribute is built on first use and shared after that, so a plan that
needs the finished fixtures twice refers to one logical subtree, and Spark
reuses its exchange instead of recomputing it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import fixtures as fx
from touchline.operators import form, marts, standings, venue
from touchline.sources import landing


class Models:
    """Lazily built models over four landed tables.

    `leagues` restricts all three feeds to requested competition codes; None
    ingests every code present.
    """

    def __init__(
        self,
        feed: DataFrame,
        standing_docs: DataFrame,
        scorer_docs: DataFrame,
        competitions: DataFrame,
        leagues: Iterable[str] | None = None,
    ):
        self.feed = feed
        self.standing_docs = standing_docs
        self.scorer_docs = scorer_docs
        self.competitions = competitions
        self.leagues = None if leagues is None else list(leagues)
        if self.leagues is not None:
            wanted = F.col("league_code").isin(self.leagues)
            self.standing_docs, self.scorer_docs = standing_docs.where(wanted), scorer_docs.where(wanted)

    @classmethod
    def from_landing(cls, spark: SparkSession, data_dir: str, leagues: Iterable[str] | None = None) -> Models:
        """Models over the landed tables found in `data_dir`."""
        return cls(
            landing.match_feed(spark, data_dir),
            landing.standing_docs(spark, data_dir),
            landing.scorer_docs(spark, data_dir),
            landing.competitions(spark, data_dir),
            leagues,
        )

    @classmethod
    def from_raw(
        cls, current_fixtures: DataFrame, standing_entries: DataFrame, scorer_entries: DataFrame
    ) -> Models:
        """Models over published raw tables instead of landed feeds.

        The raw tables carry their lineage columns (fetched_at; doc_id and
        entry_index), as written by the ingestion jobs.
        """
        models = cls(None, None, None, None)
        models.__dict__.update(
            current_fixtures=current_fixtures, standing_entries=standing_entries, scorer_entries=scorer_entries
        )
        return models

    def share_current_fixtures(self, folder: str) -> Models:
        """Computes the current state of every match once, for plans that use it
        in several branches.

        Each branch prunes different columns, so Spark would otherwise run the
        latest-fetch window (a shuffle of the whole feed) once per branch. The
        state is written as Parquet to `folder` (on shared storage) and read
        back, which also cuts the lineage. Call before building any model.
        The standings and scorer documents are small and stay lazy: writing
        them measured slower than parsing them again.
        """
        spark = self.feed.sparkSession
        fx.current_fixtures(self.feed, self.leagues).write.parquet(folder)
        self.__dict__["current_fixtures"] = spark.read.parquet(folder)
        return self

    def share_standing_entries(self, folder: str) -> Models:
        """Parses the standings once, for plans that build several marts of many leagues. Call before building any model."""
        spark = self.standing_docs.sparkSession
        standings.current_standing_entries(self.standing_docs, self.competitions).write.parquet(folder)
        self.__dict__["standing_entries"] = spark.read.parquet(folder)
        return self

    # raw layer -----------------------------------------------------------
    @cached_property
    def current_fixtures(self) -> DataFrame:
        """Raw fixtures plus fetched_at of the kept row."""
        return fx.current_fixtures(self.feed, self.leagues)

    @cached_property
    def raw_fixtures(self) -> DataFrame:
        return self.current_fixtures.select(*fx.RAW_FIXTURE_COLUMNS)

    @cached_property
    def standing_entries(self) -> DataFrame:
        """Raw standings plus doc_id, entry_index and fetched_at."""
        return standings.current_standing_entries(self.standing_docs, self.competitions)

    @cached_property
    def raw_standings(self) -> DataFrame:
        return self.standing_entries.select(*standings.RAW_STANDING_COLUMNS)

    @cached_property
    def scorer_entries(self) -> DataFrame:
        """Raw scorers plus doc_id, entry_index and fetched_at."""
        return standings.current_scorer_entries(self.scorer_docs)

    @cached_property
    def raw_scorers(self) -> DataFrame:
        return self.scorer_entries.select(*standings.RAW_SCORER_COLUMNS)

    # staging -------------------------------------------------------------
    @cached_property
    def stage_fixtures(self) -> DataFrame:
        return fx.stage_fixtures(self.raw_fixtures)

    @cached_property
    def staged_standing_entries(self) -> DataFrame:
        """Staged standings with entry_index kept for first-entry selection."""
        return standings.stage_standings(self.standing_entries.drop("doc_id", "fetched_at"))

    @cached_property
    def stage_standings(self) -> DataFrame:
        return self.staged_standing_entries.select(*standings.STAGED_STANDING_COLUMNS)

    @cached_property
    def stage_scorers(self) -> DataFrame:
        return standings.stage_scorers(self.raw_scorers)

    @cached_property
    def finished(self) -> DataFrame:
        return fx.finished_fixtures(self.stage_fixtures)

    @cached_property
    def upcoming(self) -> DataFrame:
        return fx.upcoming_fixtures(self.stage_fixtures)

    # intermediate --------------------------------------------------------
    @cached_property
    def home_venue_stats(self) -> DataFrame:
        return venue.home_venue_stats(self.finished)

    @cached_property
    def away_venue_stats(self) -> DataFrame:
        return venue.away_venue_stats(self.finished)

    @cached_property
    def team_results(self) -> DataFrame:
        return form.team_match_results(self.finished)

    @cached_property
    def recent_by_venue(self) -> DataFrame:
        return form.recent_by_venue(self.team_results)

    @cached_property
    def recent_overall(self) -> DataFrame:
        return form.recent_overall(self.recent_by_venue)

    @cached_property
    def form_strings(self) -> DataFrame:
        return form.form_strings(self.recent_by_venue)

    # marts ---------------------------------------------------------------
    @cached_property
    def team_mart_standings(self) -> DataFrame:
        """One staged standings row per (league_code, team_id): its first entry."""
        return standings.first_entry_per_team(self.staged_standing_entries)

    @cached_property
    def team_performance(self) -> DataFrame:
        return marts.team_performance(self.team_mart_standings, self.finished, self.form_strings)

    @cached_property
    def player_performance(self) -> DataFrame:
        return marts.player_performance(self.stage_scorers, self.stage_standings)

    def fixture_previews(self, team_mart: DataFrame | None = None) -> DataFrame:
        """Fixture mart, over a published team mart when one is given."""
        return marts.fixture_previews(self.upcoming, self.team_performance if team_mart is None else team_mart)
