"""What differs between two states of a mart, item by item and column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mart_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """`keys`, change (added, removed or changed) and changed_columns of every item that differs.

    An item is all rows with equal keys, null keys included. A column has changed if the item's distinct values
    differ, null being a value, so repeated rows change nothing. Both states are grouped together instead of
    joined, and distinct values are gathered before the shuffle.
    """
    def values(column: str, is_new: bool) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("_new") == is_new, F.struct(column))))

    both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    differing = F.array(*[F.when(values(c, True) != values(c, False), c) for c in sorted(set(new.columns) - set(keys))])
    items = both.groupBy(*keys).agg(
        F.bool_and("_new").alias("_added"), (~F.bool_or("_new")).alias("_removed"), F.array_compact(differing).alias("_columns"))
    change = F.when(F.col("_added"), "added").when(F.col("_removed"), "removed").when(F.size("_columns") > 0, "changed")
    return items.select(*keys, change.alias("change"), F.when(change == "changed", F.col("_columns")).alias("changed_columns")).where(
        F.col("change").isNotNull())


def refresh_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Changes of the team, player and fixture marts, given by name, in one table."""
    nothing = lambda kind: F.lit(None).cast(kind)
    items = {
        "team_performance": (["league_code", "team_id"], F.col("league_code"), F.col("team_id"), nothing("string")),
        "player_performance": (["league_code", "player_name"], F.col("league_code"), nothing("long"), F.col("player_name")),
        "fixture_previews": (["fixture_id"], nothing("string"), F.col("fixture_id"), nothing("string")),
    }
    found = None
    for mart, (keys, league, item_id, name) in items.items():
        part = mart_changes(old[mart], new[mart], keys).select(
            F.lit(mart).alias("mart"), league.alias("league_code"), item_id.alias("item_id"), name.alias("item_name"), "change", "changed_columns")
        found = part if found is None else found.unionByName(part)
    return found
