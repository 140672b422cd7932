"""License notices in documents: fixed phrases, and templates found by an exact set-similarity join.

Base phrases are counted wherever their words stand in a row. Longer notices are often reworded, so a
document is also cut into overlapping blocks of words, and a block that holds a large enough share of a
template's distinct words carries its label. To find every such block without comparing all:

* words are ordered by their frequency in the whole corpus, rarest first;
* a block that holds enough of a template holds one of its first few words (prefix filter);
* a block with too few words cannot hold enough (length filter);
* where the first shared word stands late in the template, too few words are left (positional filter).

Templates are a short fixed list, so each document is compared with them in place, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.workspace import written

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "mit": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license",
    "cc0": "this work has been dedicated to the public domain under the creative commons cc0 waiver",
    "cc-by-notice": "this work is licensed under a creative commons attribution license",
}
"""Opening words of well-known public notices."""

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK, STRIDE = 48, 24
"""Words in a block and between the starts of two blocks; every run of 24 words lies within one block."""


def words_of(text: Column) -> Column:
    """Runs of digits, letters and signs beyond ASCII, with A-Z in lower case; empty for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, SEPARATORS), lambda w: w != "")


def _places(words: Column, phrase: str) -> Column:
    """Starts of the phrase's words in a row, counted from 0."""
    first, *rest = phrase.split(" ")
    starts = F.filter(F.transform(words, lambda w, i: F.when(w == first, i)), lambda i: i.isNotNull())
    follows = lambda i: [F.coalesce(F.get(words, i + k) == w, F.lit(False)) for k, w in enumerate(rest, 1)]

    def all_follow(i: Column) -> Column:
        found = F.lit(True)
        for condition in follows(i):
            found = found & condition
        return found

    return F.filter(starts, all_follow)


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
                  threshold: float = 0.8) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base counts the places where a phrase's words stand in a row, and first_word and last_word are the
    smallest and largest start among them, or null. labels adds those of the templates of which some block
    holds `threshold` of the distinct words or more. score is 1 with a phrase and otherwise the largest such
    share, 0 without one. Null texts count as empty. Repeated rows get a row each, other columns are not
    read, and an empty table gives an empty result.
    """
    sets = {label: sorted(set(text.split())) for label, text in templates.items()}
    needed = {label: math.ceil(threshold * len(s) - 1e-9) for label, s in sets.items()}
    literals = lambda s: F.array(*map(F.lit, s))

    # One pass over all texts: word counts, and the words of phrases and templates that each text holds.
    # lower() also changes letters beyond ASCII, which can only add to what is looked at again below.
    split = docs.select(F.col("doc_id").cast("long"), "text", F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS).alias("split"))
    vocabulary = sorted(set().union(*sets.values(), *(phrase.split() for phrase in phrases)))
    blank = lambda at: F.when(F.element_at("split", at) == "", 1).otherwise(0)
    n_words = F.when(F.size("split") == 1, 1 - blank(1)).otherwise(F.size("split") - blank(1) - blank(-1))
    held = split.select("doc_id", "text", n_words.cast("long").alias("n_words"),
                        F.array_intersect(literals(vocabulary), "split").alias("held"))
    enough = [F.size(F.array_intersect("held", literals(s))) >= n for s, n in (
        *((sorted(set(p.split())), len(set(p.split()))) for p in phrases), *((s, needed[label]) for label, s in sets.items()))]
    possible = F.array_contains(F.array(*enough), True)
    texts = written(held.select("doc_id", "n_words", "held", F.when(possible, F.col("text")).alias("text")), "licenses")

    frequency = texts.select(F.explode("held").alias("word")).groupBy("word").count().collect()  # the vocabulary at most
    frequency = {r["word"]: r["count"] for r in frequency}
    sets = {label: sorted(s, key=lambda w: (frequency.get(w, 0), w)) for label, s in sets.items()}
    prefixes = {label: s[: len(s) - needed[label] + 1] for label, s in sets.items()}
    words = texts.select("doc_id", "n_words", words_of(F.col("text")).alias("words"))

    starts = {label: (phrase, _places(F.col("words"), phrase)) for phrase, label in phrases.items()}
    base = words.withColumn("places", F.array(*[F.when(F.array_contains("words", phrase.split(" ")[0]), places).otherwise(
        F.array().cast("array<int>")) for phrase, places in starts.values()]))

    block_at = lambda i: F.slice("words", i * STRIDE + 1, BLOCK)
    last = F.greatest(F.lit(0), F.ceil((F.size("words") - BLOCK) / STRIDE)).cast("int")

    def share(label: str) -> Column:
        """The largest share of the template in a block, if it reaches the threshold."""
        tokens, need = sets[label], needed[label]

        def held(block: Column) -> Column:
            first = F.array_min(F.transform(F.array_intersect(literals(prefixes[label]), block),
                                            lambda w: F.array_position(literals(tokens), w)))
            enough_left = F.lit(len(tokens) + 1) - first >= need
            return F.when((F.size(block) >= need) & enough_left, F.size(F.array_intersect(literals(tokens), block)))

        most = F.array_max(F.transform(F.sequence(F.lit(0), last), lambda i: held(block_at(i))))
        possible = F.size(F.array_intersect(literals(tokens), F.col("words"))) >= need
        return F.when(F.arrays_overlap("words", literals(prefixes[label])) & possible, F.when(most >= need, most / len(tokens)))

    found = base.withColumn("shares", F.array(*[F.struct(F.lit(label).alias("label"), share(label).alias("share")) for label in sets]))
    found = found.withColumn("shares", F.filter("shares", lambda x: x["share"].isNotNull()))
    all_places = F.flatten("places")
    named = F.filter(F.transform("places", lambda p, k: F.when(F.size(p) > 0, F.get(literals(starts), k))), lambda x: x.isNotNull())
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size(all_places).cast("long").alias("n_base"),
        F.array_min(all_places).cast("long").alias("first_word"), F.array_max(all_places).cast("long").alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, F.transform("shares", lambda x: x["label"]))).alias("labels"),
        F.when(F.size(all_places) > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.transform("shares", lambda x: x["share"])), F.lit(0.0))).cast("double").alias("score"))
