"""The key inventory on small responses made up for the test."""

from __future__ import annotations

from tests.conftest import ts
from touchline.operators.key_inventory import feed_key_inventory, key_counts
from touchline.plans import queries

SCHEMA = "feed string, fetched_at timestamp, http_status int, body string"


def test_keys_types_and_gaps(spark):
    first, second, third = (ts(f"2025-10-0{k}T07:00:00Z") for k in (1, 2, 3))
    rows = [
        ("standings", second, 200, '{"a": [{"id": 1, "b": null}, {"id": "x"}, 5, [{"id": 2.5}]], "A": true}'),
        ("standings", first, 200, '{"a": {"id": {}}}'),
        ("standings", first, 200, '{"a": null}'),
        ("scorers", third, 200, '[{"a.b": 1, "a": {"b": []}}]'),
        *[("scorers", first, 200, body) for body in ('{"late": 1} text', '{"n": NaN}', "", None, "7", '{"cut": ')],
        ("scorers", first, 500, '{"error": 1}'),
    ]
    found = {(r.feed, r.path): tuple(r)[2:7] for r in feed_key_inventory(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        ("standings", "a"): (3, 3, 0, 1, ["array", "object"]),
        ("standings", "A"): (3, 1, 2, 0, ["boolean"]),
        ("standings", "a[].id"): (2, 2, 0, 0, ["number", "string"]),
        ("standings", "a[].b"): (2, 1, 1, 1, []),
        ("standings", "a[][].id"): (1, 1, 0, 0, ["number"]),
        ("standings", "a.id"): (1, 1, 0, 0, ["object"]),
        ("scorers", "[].a"): (1, 1, 0, 0, ["object"]),
        ("scorers", "[].a.b"): (2, 2, 0, 0, ["array", "number"]),
    }
    times = feed_key_inventory(spark.createDataFrame(rows, SCHEMA)).where("path = 'a'").selectExpr(
        "first_fetched_at = timestamp'2025-10-01 07:00:00'", "last_fetched_at = timestamp'2025-10-02 07:00:00'").first()
    assert all(times)
    assert feed_key_inventory(spark.createDataFrame([], SCHEMA)).count() == 0


def test_deep_nesting_and_long_numbers():
    assert not key_counts("[" * 200_000)
    assert key_counts('{"n": ' + "9" * 10_000 + "}")["", "n", "number"] == 1


def test_landed_responses(spark, data_root):
    rows = {(r.feed, r.path): r for r in queries.feed_key_inventory(spark, f"{data_root}/sf0.001").collect()}
    team = rows["standings", "standings[].table[].team.id"]
    assert team.value_types == ["number"] and team.present + team.missing == team.parents
    assert any(feed == "scorers" for feed, _ in rows)
