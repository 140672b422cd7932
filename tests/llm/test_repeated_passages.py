"""Removal of repeated passages against a comparison of all windows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from touchline.llm import repeated_passages as rp


def by_windows(texts, length):
    """Per text, the removed stretches and what is left."""
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[i: i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for t in texts:
        gone = np.zeros(len(t) + 2, np.int8)
        for i in range(len(t) - length + 1):
            if count[t[i: i + length]] > 1:
                gone[i + 1: i + length + 1] = 1
        edges = np.flatnonzero(np.diff(gone)).tolist()
        found.append((len(t), tuple(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(t, gone[1:]) if not g)))
    return found


def removed(spark, texts, length):
    docs = spark.createDataFrame([(k, t, "clash", 1) for k, t in enumerate(texts)], "doc_id long, text string, content string, last int")
    rows = rp.remove_repeated_passages(docs.repartition(4), length).collect()
    return [(r.n_bytes, tuple((s.start, s.end) for s in r.spans), bytes(r.kept)) for r in sorted(rows, key=lambda r: r.doc_id)]


def noise(rng, n):
    return "".join(rng.choices("abcdefgh é", k=n))


@pytest.mark.parametrize("most", [2_000, 3])
def test_equals_a_comparison_of_all_windows(spark, monkeypatch, most):
    monkeypatch.setattr(rp, "MOST_SURROUNDINGS", most)
    monkeypatch.setattr(rp, "SYMBOLS", 3_000)
    rng, length = random.Random(most), 130
    shared = [noise(rng, n) for n in (100, 129, 130, 131, 200, 700)]
    texts = [None, "", "short", "a" * 129, "a" * 131, "ab" * 300, "x" * 20_000, shared[5], shared[5], shared[4]]
    for _ in range(60):
        text = noise(rng, rng.choice([0, 1, 50, 400]))
        for _ in range(rng.randint(0, 3)):
            part = rng.choice(shared)
            a = rng.randint(0, 40) if rng.random() < 0.5 else 0
            text += part[a: len(part) - rng.choice([0, 0, 5, 30])] + noise(rng, rng.choice([0, 1, 3, 90]))
        texts.append(text)
    words = noise(rng, 3000)
    texts += [words[:k] + "#" + words[k + 1:] for k in (0, 700, 1500, 2999)]  # near copies
    assert removed(spark, texts, length) == by_windows(texts, length)


def test_portions_change_no_run(monkeypatch):
    rng = random.Random(9)
    texts = [noise(rng, n).encode()[:n] for n in (5_000, 0, 399, 400, 401, 3, 2_000)] + [b"ab" * 900]
    everything = np.full(1 << 21, -1)
    runs = lambda: [c.tolist() for c in rp.runs_of(rp.Texts(pa.array(texts, pa.binary())), 400, (64, 8), [everything] * 2)]
    whole = runs()
    assert set(whole[0]) == {0, 3, 4, 6, 7}
    for portion in (1_000, 1_003, 37):
        monkeypatch.setattr(rp, "PORTION", portion)
        assert runs() == whole


def test_an_empty_table_gives_an_empty_result(spark):
    assert rp.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_starts_equal_a_count():
    rng = np.random.default_rng(2)
    for length in (1, 2, 5, 13):
        symbols = np.append(rng.integers(0, 3, 400), [7])  # a last symbol of its own
        strings = Counter(tuple(symbols[i: i + length]) for i in range(len(symbols) - length + 1))
        expected = [i for i in range(len(symbols) - length + 1) if strings[tuple(symbols[i: i + length])] > 1]
        assert sorted(rp.repeated_starts(symbols, length)) == expected
