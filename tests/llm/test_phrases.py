"""Collocations against plain counting, and the summaries' guarantee."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from touchline.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_loops(rows, threshold, top):
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            piece = [w for w in re.split("[ \t]", piece) if w]
            words[lang] += len(piece)
            for n in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(piece[i: i + n]) for i in range(len(piece) - n + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        ranked = []
        for p, a in candidates.items():
            inside = any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i: i + len(p)] == p for i in range(len(q))) for q, b in candidates.items())
            if not inside:
                score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return sorted(found)


def test_collocations_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "HELD_COUNTERS", 500)
    monkeypatch.setattr(phrases, "PARTITION_MASS", 5_000)
    rng = random.Random(6)
    some = [f"w{k}" for k in range(40)] + ["New York", "in spite of", "été", "\U0001f600", "a b", "x\x00y", "THE", "The"]
    rows = [(None, None), ("en", ""), (None, " \t "), ("en", "of the. " * 3000), ("xx", "once"), ("fr", "la la la la la la la la la la la la")]
    for _ in range(400):
        text = "".join(rng.choice(some) + rng.choice([" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r"]) for _ in range(rng.randint(1, 60)))
        rows.append((rng.choice(["en", "en", "de", None]), text))
    rows += rows[:20]  # repeated rows
    docs = spark.createDataFrame([(k, t, g, "clash", 1) for k, (g, t) in enumerate(rows)], "doc_id long, text string, lang string, phrase string, size int")
    assert sorted(map(tuple, phrases.collocations(docs.repartition(5), 3, 10, 50).collect())) == by_loops(rows, 10, 50)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_a_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(1)
    for threshold in (5, 30):
        keys = np.concatenate([rng.integers(0, 50_000, 60_000), rng.zipf(1.3, 20_000) % 1000]).astype(np.uint32)
        rng.shuffle(keys)
        summary = phrases.Summary(len(keys) // threshold + 1)
        for part in np.array_split(keys, 9):
            summary.merge(*phrases.summed(part, np.ones(len(part), np.int64)))
        true, counts = np.unique(keys, return_counts=True)
        assert summary.lowered < threshold and len(summary.keys) <= summary.capacity
        assert np.isin(true[counts >= threshold], summary.may_reach(threshold)).all()


def test_words_are_cut_as_split_would():
    text = b" A b\t\tC.d,,e \n f\xc3\x89 .".replace(b",", b", ")
    assert phrases._words(text).to_pylist() == [b"a", b"b", b"c", b"\xff", b"d", b"\xff", b"\xff", b"e", b"\xff", b"f\xc3\x89", b"\xff"]
    assert phrases._words(b"").to_pylist() == []
