"""How filters on a corpus interact: what each removes in every order, from decision diagrams of their failures.

Which filters a document fails is its failure mask. Spark counts the masks of each part of the corpus, at most
2^n rows for n filters, whatever the size of the part. Each part's counts become a decision diagram with one
level per filter: a node divides its documents into those that fail the filter and those that pass. Swapping two
adjacent levels gives the diagram of another order, and a walk through all orders needs one such swap for each.
In any order, the path on which every filter is passed shows the steps: at each node, the documents of the failing
side are removed there, and those of the other side are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.workspace import rekeyed, ship_package

MOST_FILTERS = 7
"""Seven filters have 5,040 orders, all of which are returned."""


class Node(NamedTuple):
    """The documents that meet at a level: their weights, and the nodes of those that fail and pass its filter."""

    weights: tuple[int, ...]
    failing: Node | None = None
    passing: Node | None = None


class Diagram:
    """A decision diagram of weighted failure masks, one level per filter; equal nodes are shared."""

    def __init__(self, n: int, masks: dict[int, tuple[int, ...]]):
        """`masks` maps failure masks to weights; bit i stands for filter i."""
        self.order = list(range(n))
        self._nodes: dict = {}
        none = (0,) * len(next(iter(masks.values())))

        def below(level: int, mask: int) -> Node:
            if level == n:
                return self._shared(Node(masks.get(mask, none)))
            return self._node(below(level + 1, mask | 1 << level), below(level + 1, mask))

        self.root = below(0, 0)

    def _shared(self, node: Node) -> Node:
        key = (node.weights, id(node.failing), id(node.passing))
        return self._nodes.setdefault(key, node)

    def _node(self, failing: Node, passing: Node) -> Node:
        weights = tuple(a + b for a, b in zip(failing.weights, passing.weights))
        return self._shared(Node(weights, failing, passing))

    def swap(self, level: int) -> None:
        """Exchanges the filters of `level` and the next one."""

        def changed(node: Node, depth: int) -> Node:
            f, p = node.failing, node.passing
            if depth:
                return self._node(changed(f, depth - 1), changed(p, depth - 1))
            return self._node(self._node(f.failing, p.failing), self._node(f.passing, p.passing))

        self.root = changed(self.root, level)
        self.order[level: level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """(filter, weights removed, weights kept) along the path on which every filter is passed."""
        node = self.root
        for at in self.order:
            yield at, node.failing.weights, node.passing.weights
            node = node.passing


def adjacent_swaps(n: int) -> Iterator[int]:
    """Levels to swap with the next one, one after the other, to pass through all orders of n levels once.

    The last level moves through all places of each order of the others, up and down by turns.
    """
    if n < 2:
        return
    inner, up = adjacent_swaps(n - 1), True
    while True:
        yield from range(n - 2, -1, -1) if up else range(n - 1)
        step = next(inner, None)
        if step is None:
            return
        yield step + up  # while the moving level stands first, the others stand one level lower
        up = not up


def all_orders(names: list[str], masks: dict[int, tuple[int, int, int]]) -> list[tuple]:
    """(order, step, filter, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley), for one part.

    The weights of a mask are its documents, and how many of them are good and toxic.
    """
    n = len(names)
    diagram, swaps, found = Diagram(n, masks), adjacent_swaps(n), []
    failing, alone, total = [0] * n, [0] * n, [0] * n
    for _ in range(factorial(n)):
        steps = list(diagram.steps())
        found.append(("".join(names[i] for i in diagram.order), steps))
        failing[steps[0][0]] = steps[0][1][0]  # the first filter removes all that fail it,
        alone[steps[-1][0]] = steps[-1][1][0]  # and the last one what fails no other
        for i, removed, _ in steps:
            total[i] += removed[0]
        if (level := next(swaps, None)) is not None:
            diagram.swap(level)
    return [(order, step, names[i], kept[0], gone[0], failing[i] - gone[0], alone[i], gone[1], gone[2], total[i])
            for order, steps in found for step, (i, gone, kept) in enumerate(steps, 1)]


def audit_filters(docs: DataFrame, part: Column, filters: dict[str, Column], good: Column, toxic: Column) -> DataFrame:
    """What each filter removes in every order of the filters, for each part of `docs`.

    `filters` maps names to conditions that hold for documents that the filter removes; `good` and `toxic` are
    conditions too. A null condition does not hold, and a null part is the empty string. Returns for each part,
    filter_order (the names, joined) and step (from 1), with zeros: filter, the name at this step; kept, documents
    left after it; removed, here; redundant, those that fail it but were removed before; unique_fails, those that
    fail no other; good_lost and toxic_lost, of those removed here; shapley, what the filter removes over all orders
    together. Rows count as often as they occur. An empty table gives an empty result.
    """
    if not 1 <= len(filters) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be compared")
    names = list(filters)
    holds = lambda c: F.coalesce(c.cast("int"), F.lit(0))
    mask = sum((holds(c) * (1 << i) for i, c in enumerate(filters.values())), F.lit(0))
    rows = docs.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
                       holds(good).alias("good"), holds(toxic).alias("toxic"))
    counts = rows.groupBy("part", "mask").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))

    def orders(masks: pd.DataFrame) -> pd.DataFrame:
        weights = {m: (n, g, t) for m, n, g, t in zip(*(masks[c].tolist() for c in ("mask", "n", "good", "toxic")))}
        table = pd.DataFrame(all_orders(names, weights), columns=columns[1:])
        table.insert(0, "part", masks["part"].iloc[0])
        return table

    columns = ["part", "filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost",
               "toxic_lost", "shapley"]
    types = ["string", "string", "int", "string"] + ["long"] * 7
    ship_package(docs.sparkSession)
    return counts.groupBy("part").applyInPandas(orders, ", ".join(f"{c} {t}" for c, t in zip(columns, types)))


def _text_failures(text: Column) -> dict[str, Column]:
    """Conditions on a text that is not null, by name."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return {
        "few_words": F.size(words) < 50,
        "repetitive": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "capitals": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 5 * F.length(text),
        "symbols": text.rlike(r"[#$%&*|]"),
    }


def quality_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(source, few_words, repetitive, capitals, symbols, copy, good, toxic), a row per document.

    few_words: under 50 words, which are what stands between ASCII white space. repetitive: fewer than 65 distinct
    words of 100. capitals: more than 5 characters of 100 are A-Z. symbols: one of #$%&*| occurs. copy: a document
    with a smaller doc_id has the same text. good and toxic: so labelled (quality or toxic 1) in `labels`.

    A null text is an empty one. Rows that repeat a doc_id are judged each on their own and are no copies of each
    other; a row without a doc_id is no copy and has no label. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string").alias("source"), F.unhex(F.sha2(text, 256)).alias("digest"),
                       F.struct(*(c.alias(k) for k, c in _text_failures(text).items())).alias("fails"))
    # A text in a third of all rows is no burden: its copies meet in a minimum, and the join is on the doc_id as well.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
    rows = rows.join(rekeyed(firsts, "doc_id").withColumn("first", F.lit(True)), ["digest", "doc_id"], "left")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1)).alias("good"), F.max((F.col("toxic") == 1)).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(rekeyed(marks, "doc_id"), "doc_id", "left").select("source", "fails.*", copy.alias("copy"), "good", "toxic")
