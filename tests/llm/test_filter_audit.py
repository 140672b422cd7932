"""Filter interactions against plain loops over all orders."""

from __future__ import annotations

import itertools
import random
import re

from touchline.llm import filter_audit

NAMES = {"A": "few_words", "B": "repetitive", "C": "capitals", "D": "symbols", "E": "copy"}


def failures(rows):
    """Failure letters of each row (doc_id, text, source), by plain Python."""
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = [w for w in re.split(r"[ \t-\r]+", text) if w]
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, _ in rows)}
        found.append({k for k, v in fails.items() if v})
    return found


def by_loops(rows, good, toxic):
    fails, out = failures(rows), {}
    for part in {s or "" for _, _, s in rows}:
        docs = [(f, d in good, d in toxic) for f, (d, _, s) in zip(fails, rows) if (s or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                failing = sum(name in d[0] for d in docs)
                total[name] += len(gone)
                out[part, "".join(order), step] = [name, len(left), len(gone), failing - len(gone),
                                                   sum(d[0] == {name} for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[row[0]])
    return out


def audited(spark, rows, labels):
    docs = spark.createDataFrame([(d, t, s, "clash", 7) for d, t, s in rows], "doc_id long, text string, source string, digest string, mask int")
    checked = filter_audit.quality_failures(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    cols = {k: checked[v] for k, v in NAMES.items()}
    return filter_audit.audit_filters(checked, checked["source"], cols, checked["good"], checked["toxic"]).collect()


def test_every_order_equals_a_loop(spark):
    rng = random.Random(4)
    texts = [None, "", " ", " ", "a # b", "WORD " * 60, " ".join(f"w{k}" for k in range(50)), "\n".join(f"w{k}" for k in range(49)),
             "é\U0001f600 " * 70, "long text " * 50_000]
    rows = []
    for k in range(120):
        text = rng.choice(texts) if rng.random() < 0.6 else " ".join(rng.choices("abc de fg% H ij klm nop".split() + [f"x{i}" for i in range(80)], k=rng.randint(30, 90)))
        rows.append((rng.choice([k, k, k, None]), text, rng.choice([None, "", "web", "news"])))
    rows += rows[:5]  # repeated rows
    labels = [(k, k % 2, k % 3 == 0) for k in range(0, 120, 2)] + [(0, None, None), (None, 1, 1)]
    labels = [(d, q, None if t is None else int(t)) for d, q, t in labels]
    good, toxic = ({d for d, *v in labels if d is not None and v[i] == 1} for i in (0, 1))
    found = {(r.part, r.filter_order, r.step): list(r)[3:] for r in audited(spark, rows, labels)}
    assert found == by_loops(rows, good, toxic)


def test_an_empty_table_gives_an_empty_result(spark):
    assert audited(spark, [], []) == []


def test_swaps_pass_through_every_order_once():
    for n in range(1, 7):
        order = list(range(n))
        seen = {tuple(order)}
        for level in filter_audit.adjacent_swaps(n):
            order[level: level + 2] = order[level + 1], order[level]
            seen.add(tuple(order))
        assert len(seen) == len(list(filter_audit.adjacent_swaps(n))) + 1 == len(list(itertools.permutations(range(n))))
