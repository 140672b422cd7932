"""Inventory of the keys in landed JSON responses.

A feed that renames a key, drops it or changes its type shows here before typed parsing turns it into nulls.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import ship_by_value
from touchline.sources.documents import HTTP_OK

ship_by_value(__name__)

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", float: "number", type(None): "null"}


def _reject(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


def key_counts(body: str) -> Counter:
    """How often each (place, key, type) occurs in a JSON text; without key and type, the objects at a place.

    A place is the path of an object up to the names of its keys. Text that is not one valid JSON value has
    no keys.
    """
    found = Counter()
    try:
        left = [(None, json.loads(body, parse_int=float, parse_constant=_reject))]
    except (ValueError, RecursionError):
        return found
    while left:
        path, value = left.pop()
        if isinstance(value, list):
            left.extend((f"{path or ''}[]", entry) for entry in value)
        elif isinstance(value, dict):
            place = "" if path is None else f"{path}."
            found[place, None, None] += 1
            for key, member in value.items():
                key = key.encode("utf-8", "replace").decode()
                found[place, key, TYPES[type(member)]] += 1
                left.append((f"{place}{key}", member))
    return found


def feed_key_inventory(docs: DataFrame) -> DataFrame:
    """One row per feed and path of a key, from (feed, fetched_at, http_status, body).

    parents counts the objects that could hold the key, present those that do, and nulls those where it is
    null. Responses other than HTTP 200, null bodies and bodies that are not one JSON value are left out.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(k, *found, n) for k, body in enumerate(batch["body"]) for found, n in key_counts(body.as_py()).items()]
            at, places, keys, types, n = zip(*rows) if rows else [()] * 5
            source = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["feed"].take(source), batch["fetched_at"].take(source),
                 pa.array(places, pa.string()), pa.array(keys, pa.string()), pa.array(types, pa.string()), pa.array(n, pa.int64())],
                names=["feed", "fetched_at", "place", "key", "type", "n"])

    usable = docs.where((F.col("http_status") == HTTP_OK) & F.col("body").isNotNull()).select("feed", "fetched_at", "body")
    counts = usable.mapInArrow(counted, "feed string, fetched_at timestamp, place string, key string, type string, n long")
    is_null = F.col("type") == "null"
    keys = counts.groupBy("feed", "place", "key").agg(
        F.sum("n").alias("present"), F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("nulls"),
        F.collect_set(F.when(~is_null, F.col("type"))).alias("types"),
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    objects = keys.where("key is null").select("feed", "place", F.col("present").alias("parents"))
    # A key with a dot in its name can have the path of a nested one; both then share a row.
    paths = keys.where("key is not null").join(objects, ["feed", "place"]).groupBy("feed", F.concat("place", "key").alias("path"))
    return paths.agg(
        F.sum("parents").alias("parents"), F.sum("present").alias("present"), (F.sum("parents") - F.sum("present")).alias("missing"),
        F.sum("nulls").alias("nulls"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("value_types"),
        F.min("first").alias("first_fetched_at"), F.max("last").alias("last_fetched_at"))
