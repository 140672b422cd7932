"""Parsing of landed standings and scorer documents.

Each document body is parsed once into a VARIANT with `try_parse_json`, which
keeps an absent key apart from an explicit JSON null (scorer counts need that
distinction) and turns malformed text into NULL instead of failing the job.
Typed fields are then read out with `try_variant_get` under declared types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import season_year

# Declared type of one entry of a standings table.
STANDING_ENTRY_TYPE = (
    "struct<position:bigint, team:struct<id:bigint, name:string, crest:string>, "
    "playedGames:bigint, won:bigint, draw:bigint, lost:bigint, points:bigint, "
    "goalsFor:bigint, goalsAgainst:bigint, goalDifference:bigint>"
)
STANDINGS_TYPE = f"array<struct<type:string, table:array<{STANDING_ENTRY_TYPE}>>>"

HTTP_OK = 200


def _evaluated_once(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Projects `columns` as the output of a generator.

    Filters on parsed fields would otherwise be pushed below this projection,
    inlining the JSON parse into the filter and evaluating it twice (once in
    the scan's task, before the documents are spread). Predicates are not
    pushed past a generator's output, so each document is parsed once.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def _parsed(docs: DataFrame) -> DataFrame:
    """Adds `doc`, the parsed body of every HTTP 200 document (NULL if malformed).

    Documents are first spread by league_code: parsing is the costly step and
    a landed file may hold few row groups, and the latest-document window is
    keyed by league_code too, so it reuses this partitioning.
    """
    spread = docs.repartition("league_code")
    return _evaluated_once(
        spread,
        [F.col(c) for c in docs.columns]
        + [F.when(F.col("http_status") == HTTP_OK, _one_json_value(F.col("body"))).alias("doc")],
    )


def _one_json_value(body: Column) -> Column:
    """The body as VARIANT, or NULL unless it is exactly one JSON value.

    The parser stops after the first value. Inside an object with a known end,
    text after the value makes the object malformed or adds keys to it.
    """
    whole = F.try_parse_json(F.concat(F.lit('{"doc":'), body, F.lit(',"end":1}')))
    members = F.try_variant_get(whole, "$", "map<string,variant>")
    return F.when(F.size(members) == 2, F.try_variant_get(whole, "$.doc", "variant"))


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def standing_documents(docs: DataFrame) -> DataFrame:
    """Every standings document with its first TOTAL table and a reason if unusable.

    Columns: doc_id, league_code, fetched_at, http_status, season, total_table,
    reason (NULL for a usable document).
    """
    parsed = _parsed(docs)
    standings = F.try_variant_get(F.col("doc"), "$.standings", STANDINGS_TYPE)
    total = F.get(F.filter(standings, lambda s: s["type"] == F.lit("TOTAL")), 0)
    out = _evaluated_once(
        parsed,
        [
            F.col("doc_id"),
            F.col("league_code"),
            F.col("fetched_at"),
            F.col("http_status"),
            F.col("doc").isNull().alias("_malformed"),
            season_year(F.try_variant_get(F.col("doc"), "$.season.startDate", "string")).alias("season"),
            total.alias("_total"),
        ],
    )
    reason = _first_reason(
        [
            (F.col("http_status").isNull() | (F.col("http_status") != HTTP_OK), "http_error"),
            (F.col("_malformed"), "malformed_json"),
            (F.col("_total").isNull(), "no_total_table"),
        ]
    )
    return out.select(
        "doc_id",
        "league_code",
        "fetched_at",
        "http_status",
        "season",
        F.col("_total")["table"].alias("total_table"),
        reason.alias("reason"),
    )


def scorer_documents(docs: DataFrame) -> DataFrame:
    """Every scorers document with its scorer elements and a reason if unusable.

    Columns: doc_id, league_code, fetched_at, http_status, season, league_name,
    scorers (array of VARIANT), reason (NULL for a usable document).
    """
    parsed = _parsed(docs)
    doc = F.col("doc")
    name_value = F.variant_get(doc, "$.competition.name", "variant")
    out = _evaluated_once(
        parsed,
        [
            F.col("doc_id"),
            F.col("league_code"),
            F.col("fetched_at"),
            F.col("http_status"),
            doc.isNull().alias("_malformed"),
            season_year(F.try_variant_get(doc, "$.season.startDate", "string")).alias("season"),
            # An absent competition or name reads as the empty string; a JSON null stays null.
            F.when(name_value.isNull(), F.lit("")).otherwise(
                F.try_variant_get(doc, "$.competition.name", "string")
            ).alias("league_name"),
            F.try_variant_get(doc, "$.scorers", "array<variant>").alias("scorers"),
        ],
    )
    reason = _first_reason(
        [
            (F.col("http_status").isNull() | (F.col("http_status") != HTTP_OK), "http_error"),
            (F.col("_malformed"), "malformed_json"),
            (F.col("scorers").isNull(), "no_scorers"),
        ]
    )
    return out.select(
        "doc_id", "league_code", "fetched_at", "http_status", "season", "league_name", "scorers",
        reason.alias("reason"),
    )


def latest_usable(documents: DataFrame) -> DataFrame:
    """The usable document with the latest fetch per league_code (ties: greatest doc_id)."""
    w = Window.partitionBy("league_code").orderBy(F.col("fetched_at").desc(), F.col("doc_id").desc())
    return (
        documents.where(F.col("reason").isNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def standing_entries(documents: DataFrame, competitions: DataFrame) -> DataFrame:
    """One row per entry of the first TOTAL table of each given usable document.

    `league_name` is the league's configured slug from `competitions`.
    """
    slugs = competitions.select(F.col("code").alias("league_code"), F.col("slug").alias("league_name"))
    entries = documents.where(F.col("reason").isNull()).select(
        "doc_id", "league_code", "fetched_at", "season", F.posexplode("total_table").alias("entry_index", "e")
    )
    e = F.col("e")
    return entries.join(slugs, "league_code", "left").select(
        "doc_id",
        "entry_index",
        "fetched_at",
        "league_code",
        "league_name",
        "season",
        e["position"].alias("position"),
        e["team"]["id"].alias("team_id"),
        e["team"]["name"].alias("team_name"),
        e["playedGames"].alias("played_games"),
        e["won"].alias("won"),
        e["draw"].alias("draw"),
        e["lost"].alias("lost"),
        e["points"].alias("points"),
        e["goalsFor"].alias("goals_for"),
        e["goalsAgainst"].alias("goals_against"),
        e["goalDifference"].alias("goal_difference"),
        e["team"]["crest"].alias("team_crest_url"),
    )


def _count(element: Column, key: str) -> Column:
    """A scorer count: 0 when the key is absent, NULL when it is a JSON null."""
    return F.when(F.variant_get(element, f"$.{key}", "variant").isNull(), F.lit(0).cast("bigint")).otherwise(
        F.try_variant_get(element, f"$.{key}", "bigint")
    )


def scorer_entries(documents: DataFrame) -> DataFrame:
    """One row per element of the scorers array of each given usable document."""
    entries = documents.where(F.col("reason").isNull()).select(
        "doc_id", "league_code", "fetched_at", "season", "league_name",
        F.posexplode("scorers").alias("entry_index", "e"),
    )
    e = F.col("e")
    return entries.select(
        "doc_id",
        "entry_index",
        "fetched_at",
        "league_code",
        "league_name",
        "season",
        F.try_variant_get(e, "$.player.id", "bigint").alias("player_id"),
        F.try_variant_get(e, "$.player.name", "string").alias("player_name"),
        F.try_variant_get(e, "$.team.id", "bigint").alias("team_id"),
        F.try_variant_get(e, "$.team.name", "string").alias("team_name"),
        _count(e, "goals").alias("goals"),
        _count(e, "assists").alias("assists"),
        _count(e, "penalties").alias("penalties"),
    )
