"""Corpus operators against plain Python, on small invented rows with nulls, repeats and blanks."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from touchline.llm import (components, decontamination, embedding_dedup, language_id, license_scan, line_dedup,
                           lm_scoring, near_dedup, packing, queries, toxicity, url_filter, wordhash)

SCHEMA = "doc_id long, text string, lang string, score string, words string"


def documents(spark, texts):
    """Rows with columns whose names the operators also use themselves."""
    return spark.createDataFrame([(k, t, "xx", "clash", "clash") for k, t in enumerate(texts)], SCHEMA)


def sentence(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def test_components_of_a_chain_and_odd_edges(spark):
    top = 2**63 - 1
    edges = [(k, k + 1) for k in range(100)] + [(500, 400), (400, 300), (7, 7), (9, None), (top, top - 1), (top - 2, top - 1), (top - 3, top - 2)]
    found = {r["id"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {k: found[k] for k in range(1, 101)} == dict.fromkeys(range(1, 101), 0)
    assert found[500] == found[400] == 300 and found[top] == found[top - 1] == top - 3
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_word_hashes_do_not_depend_on_place():
    text = "One two\tTWO\nthree \u00e9t\u00e9"
    one, two, again, three, last = wordhash.word_hashes(text)
    assert two == again and len({one, two, three, last}) == 4
    assert wordhash.word_hashes("\u00e9t\u00e9")[0] == last
    assert len(wordhash.word_hashes(None)) == len(wordhash.word_hashes(" \n")) == 0
    long = "word " * 500_000
    assert len(wordhash.word_hashes(long)) == 500_000 and len(set(wordhash.word_hashes(long).tolist())) == 1


def pair_sets_and_groups(texts):
    """Each text's set of word pairs, and the least text that it reaches over links of four fifths."""
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        k = min(2, len(w))
        sets.append({tuple(w[i: i + k]) for i in range(len(w) - k + 1)} if k else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least, most = sorted((root[a], root[b]))
                    root = [least if r == most else r for r in root]
    return sets, root


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", "  ", "one", "One", "a b", "A  b"]
    for _ in range(25):
        words = sentence(rng, 60).split()
        for edits in (0, 0, 1, 3, 6, 9):
            copy = list(words)
            for at in rng.sample(range(60), edits):
                copy[at] = "zz" + str(rng.random())
            texts.append(" ".join(copy))
    sets, root = pair_sets_and_groups(texts)
    rows = near_dedup.near_duplicates(documents(spark, texts), 2, 80).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {
        (k, len(s), root[k], root[k] == k) for k, s in enumerate(sets)}
    assert near_dedup.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_a_large_group_of_loosely_linked_copies_keeps_every_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 10_000)
    rng = random.Random(5)
    texts = [sentence(rng, 60)]
    for _ in range(150):  # copies of copies drift away from the first text
        words = rng.choice(texts).split()
        for at in rng.sample(range(60), 4):
            words[at] = "zz" + str(rng.random())
        texts.append(" ".join(words))
    _, root = pair_sets_and_groups(texts)
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(documents(spark, texts), 2, 80).collect()}
    assert found == dict(enumerate(root))


def test_shared_counts_equal_set_intersections():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 300, n)) for n in (1, 50, 200, 400, 3)]
    found = near_dedup.shared_counts(sets, np.array([1, 3]), portion=7)
    for row, i in zip(found, (1, 3)):
        assert all(row[j] == len(np.intersect1d(sets[i], sets[j])) for j in range(len(sets)) if j != i)


def test_registers_of_a_union_are_the_larger_ones():
    a, b = wordhash.word_hashes("a b c d e"), wordhash.word_hashes("d e f g")
    both = near_dedup.registers(np.union1d(a, b))
    assert (both == np.maximum(near_dedup.registers(a), near_dedup.registers(b))).all()


def test_repeated_lines(spark):
    line = "one two three four five six seven eight nine ten"
    texts = [f"{line}\nshort line", f"X\n{line.upper()} ", line.replace("five", "5"), line + " eleven", line.replace(" one", "").replace("two ", ""),
             line.replace("two", "2").replace("nine", "9"), None, "", "short line", "a b c d e\na b c d e\na b c d f"]
    found = {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no) for r in line_dedup.repeated_lines(documents(spark, texts)).collect()}
    assert found == {(1, 1): (0, 0), (2, 0): (0, 0), (3, 0): (0, 0), (9, 1): (9, 0)}
    left = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}
    assert left[1] == "X" and 2 not in left and left[6] is None and left[7] == "" and left[9] == "a b c d e\na b c d f"
    assert line_dedup.repeated_lines(documents(spark, texts).limit(0)).count() == 0


def test_long_lines_repeat_with_one_other_word(spark):
    rng, texts, expected = random.Random(10), [], {}
    for n in (99, 100, 101, 102, 150, 1000, 3001):
        words = sentence(rng, n).split()
        first = len(texts)
        texts.append(" ".join(words))
        for at in (0, n // 2, n - 1, rng.randrange(n)):
            for changed in (words[:at] + ["other"] + words[at + 1:], words[:at] + ["more"] + words[at:], words[:at] + words[at + 1:]):
                expected[len(texts)] = first
                texts.append(" ".join(changed))
        texts.append(" ".join(["two", *words[1:-1], "others"]))
    found = {r.doc_id: r.first_doc_id for r in line_dedup.repeated_lines(documents(spark, texts)).collect()}
    assert found == expected


def test_a_process_forgets_tokenized_words_once_it_does_other_work(spark):
    def held(batches):
        import gc

        gc.collect()
        n = sum(type(o).__name__ == "WordIds" for o in gc.get_objects())
        yield from (pa.RecordBatch.from_arrays([pa.array([n] * b.num_rows, pa.int64())], ["n"]) for b in batches)

    docs = documents(spark, ["some words"] * 8).repartition(4)
    assert packing.pack_documents(docs, queries.tokenizer_path()).count() > 0
    assert {r["n"] for r in spark.range(0, 8, 1, 8).mapInArrow(held, "n long").collect()} == {0}


def test_packing_gives_back_every_token(spark):
    from tokenizers import Tokenizer

    path = queries.tokenizer_path()
    rng = random.Random(2)
    texts = [None, "", " ", "it's 12 o'clock,\nOK?", "\u00aaa \u0130x. e\u0301t\u00e9 \u03a3\u03b1\u03c2", sentence(rng, 4000), sentence(rng, 40)]
    rows = packing.pack_documents(documents(spark, texts), path).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    tokenizer = Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [i for p in pieces for i in p.tokens] == ids
        for p in pieces:
            assert p.length & (p.length - 1) == 0 and p.length <= 4096 and p.offset == 0 and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(np.array(p.tokens, "<u4").tobytes())


def test_sequences_are_written_by_length(spark, tmp_path):
    rng = random.Random(11)
    packed = packing.pack_documents(documents(spark, [sentence(rng, n) for n in (3, 40, 700)]), queries.tokenizer_path())
    packing.write_by_length(packed, str(tmp_path / "sequences"))
    rows = {(r.sequence_id, r.length, tuple(r.tokens)) for r in packed.collect()}
    found = set()
    for folder in (tmp_path / "sequences").glob("length=*"):
        length = int(folder.name.split("=")[1])
        found |= {(r.sequence_id, length, tuple(r.tokens)) for r in spark.read.parquet(str(folder)).collect()}
    assert found == rows and all(len(tokens) == length for _, length, tokens in found)


def test_lexicon_accepts_one_edit():
    match = toxicity.Lexicon(["idiot"], ["abcd"]).match
    assert [match(w) for w in ("idiot", "idot", "idjot", "idiiot", "diot", "idiots", "idi", "idjjot", "abcdxyz", "abc", "")] == [1, 3, 3, 3, 3, 3, 0, 0, 2, 0, 0]


def test_toxicity_on_held_out_texts(spark):
    # The insults and texts are made up for the test.
    rng, rows, labels = random.Random(3), [], []
    for k in range(400):
        words = sentence(rng, 40, "abcde").split()
        if k % 5 == 0:
            for _ in range(3):
                words.insert(rng.randrange(40), rng.choice(["grobnik", "zarfling"] if k < 390 else ["grobnlk"]))
        rows.append(" ".join(words))
        labels.append((k, int(k % 5 == 0)))
    rows += [None, ""]
    docs = documents(spark, rows)
    marks = spark.createDataFrame(labels + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, marks, F.col("doc_id") % 4 != 2).collect()
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found)
    assert all(r.predicted == (r.doc_id % 5 == 0) for r in found if r.doc_id < 390)
    assert {r.doc_id for r in toxicity.without_toxic(docs, marks).collect()} >= {1, 2, 400, 401}
    assert toxicity.score_toxicity(docs, marks.limit(0), F.col("doc_id") > 0).where("score > 0.5").count() == 0


def test_beginnings_count_word_forms_that_come_late(spark):
    # The insults and texts are made up for the test.
    bad = [f"before{k} grobnik{'a' if k < 40 else 'eiou'[k % 4]}" for k in range(48)]
    rows = [(text, 1) for text in bad] + [(f"harmless{k} text", 0) for k in range(200)]
    _, beginnings = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int").coalesce(1))
    assert any("grobnik".startswith(b) for b in beginnings)


def test_quotation_is_told_from_abuse():
    model = toxicity.ToxicityModel(["grobnik"], [], set())
    kind = lambda text: [m[2] for m in model.matches(text)]
    assert kind("you grobnik") == ["plain"] and kind('the "grobnik" thing') == ["quoted"] and kind("you grobnjk") == ["edited"]


def test_license_phrases_and_templates(spark):
    texts = [None, "", "All Rights  reserved. all rights reserved", "CC-BY, cc by", "General public\nlicense",
             "x " * 100 + "Permission is hereby granted, free of charge, to any person getting a copy of this software " + "y " * 100]
    rows = sorted(license_scan.scan_licenses(documents(spark, texts)).collect(), key=lambda r: r.doc_id)
    for row, text in zip(rows, texts):
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        assert row.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower))
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == [
        (0, None, None, ""), (0, None, None, ""), (2, 0, 3, "reserved"), (2, 0, 2, "cc-by"), (1, 0, 0, "gpl"), (0, None, None, "")]
    assert rows[5].labels == "mit-grant" and 0.8 <= rows[5].score < 1


def test_domain_scores_prefer_the_target(spark):
    rng = random.Random(4)
    texts = [sentence(rng, 50, "abc" if k % 2 else "xyz") for k in range(200)] + [None, ""]
    target = spark.createDataFrame([(k,) for k in range(1, 100, 2)] + [(None,), (1,)], "doc_id long")
    rows = {r.doc_id: r for r in lm_scoring.score_by_cross_entropy(documents(spark, texts), target).collect()}
    assert max(rows[k].score for k in range(101, 200, 2)) < min(rows[k].score for k in range(100, 200, 2))
    assert rows[200].score is None and rows[201].n_words == 0


def test_domain_scores_equal_plain_counts(spark, monkeypatch):
    rng = random.Random(12)
    texts = [sentence(rng, rng.randint(1, 40), "ab") for _ in range(60)] + [None, " ", "one", "One", "long " * 3000]
    wanted = set(range(0, 65, 3))
    monkeypatch.setattr(lm_scoring, "PORTION_WORDS", 100)
    monkeypatch.setattr(lm_scoring, "RANGE_WORDS", 500)
    target = spark.createDataFrame([(k,) for k in wanted], "doc_id long")
    rows = {r.doc_id: r for r in lm_scoring.score_by_cross_entropy(documents(spark, texts), target).collect()}

    split = [(t or "").lower().split() for t in texts]
    grams = [Counter([*w, *([None] if w else []), *zip([None, *w], w)]) for w in split]
    vocabulary = len({w for words in split for w in words})
    size = [sum(len(split[k]) for k in ids) for ids in (wanted, range(len(texts)))]
    for k, words in enumerate(split):
        assert rows[k].n_words == len(words)
        for ids, read, loss in ((wanted, size[0], rows[k].target_loss), (range(len(texts)), size[1], rows[k].background_loss)):
            others, scale, total = [i for i in ids if i != k or ids is not wanted], size[0] / read, 0.0
            n = Counter()
            for i in others:
                n.update(grams[i])
            length = sum(len(split[i]) for i in others)
            for before, word in zip([None, *words], words):
                single = (scale * n[word] + 1) / (scale * length + vocabulary)
                total -= math.log((scale * n[before, word] + 50 * single) / (scale * n[before] + 50))
            assert loss is None if not words else loss == pytest.approx(total / len(words))


def test_domain_scores_know_rare_words_of_a_large_vocabulary(spark):
    common = [" ".join(f"common{k + i}" for i in range(1000)) for k in range(0, 40_000, 1000)] * 3
    rare = [" ".join(f"rare{k}x{i}" for i in range(50)) for k in range(40)]
    target = spark.createDataFrame([(120 + k,) for k in range(0, 40, 2)], "doc_id long")
    rows = {r.doc_id: r.score for r in lm_scoring.score_by_cross_entropy(documents(spark, common + rare + rare), target).collect()}
    assert len(rows) == 200 and max(rows[160 + k] for k in range(0, 40, 2)) < min(rows[160 + k] for k in range(1, 40, 2))
    assert lm_scoring.score_by_cross_entropy(documents(spark, rare).limit(0), target).count() == 0


def test_languages_on_held_out_texts(spark):
    rng = random.Random(5)
    texts = [(k, sentence(rng, 30, ("abcde", "vwxyz")[k % 2]), ("aa", "vv")[k % 2] if k % 7 else None) for k in range(300)]
    docs = spark.createDataFrame(texts + [(300, None, "aa"), (301, "12 !", "vv")], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in language_id.identify_language(docs, F.col("doc_id") % 3 != 1).collect()}
    assert all(rows[k].lang_pred == ("aa", "vv")[k % 2] and rows[k].score > 0.9 for k in range(300))
    assert rows[300].lang_pred == rows[301].lang_pred == "und"
    assert language_id.identify_language(docs.limit(0), F.lit(True)).count() == 0


def test_benchmark_items_are_found_reworded_and_only_they(spark):
    rng = random.Random(6)
    items = [sentence(rng, 30) for _ in range(10)]
    reworded = items[3].split()
    reworded[4], reworded[11], reworded[17] = "other", "words", "here"
    texts = [sentence(rng, 300) for _ in range(30)] + [sentence(rng, 90) + " " + items[1] + "\n" + sentence(rng, 200), " ".join(reworded), None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "too short")], "item_id long, text string")
    found = decontamination.contaminated(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(30, 1), (31, 3)}
    assert decontamination.contaminated(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_a_thousand_verbatim_benchmark_items_are_all_found(spark):
    rng = random.Random(9)
    items = [sentence(rng, 30) for _ in range(1000)]
    texts = [" ".join(sentence(rng, 70) + " " + item for item in items[k: k + 4]) for k in range(0, 1000, 4)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.contaminated(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k // 4, k) for k in range(1000)}


def test_common_subsequence():
    a, b = np.array([1, 2, 3, 4, 5], np.uint64), np.array([9, 2, 1, 3, 5, 4], np.uint64)
    assert decontamination.common_words(a, b) == 3 and decontamination.common_words(a, a) == 5


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 60)
    rng = np.random.default_rng(7)
    base = rng.standard_normal((40, 16))
    rows = np.concatenate([base, base[:20] + 0.12 * rng.standard_normal((20, 16)), base[:20] + 0.11 * rng.standard_normal((20, 16)), 3 * base[:5], base[:9]])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    root, before = np.arange(len(rows)), None
    while before is None or (root != before).any():
        before, root = root, np.array([root[link].min() for link in linked])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]
    table = spark.createDataFrame([(k, r.tolist()) for k, r in enumerate(rows)] + [(1000 + k, v) for k, v in enumerate(odd)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert [(found[k].n_links, found[k].component_id) for k in range(len(rows))] == [*zip(linked.sum(axis=1) - 1, root)]
    assert all(found[1000 + k].n_links == 0 and found[1000 + k].kept for k in range(len(odd)))
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_url_rules_and_learned_templates(spark):
    urls = ["http://A.example.ORG/en/12?x", "https://example.org/es/", "http://b.com/fr/1#t", "http://b.com/de/2", "http://notexample.org/es/",
            None, "no address", "http://b.com", "x://h.net?a=http://b.com/de/", *[f"http://spam.com/de/{k}" for k in range(20)], "http://spam.com/en/1"]
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls)], "page_id long, url string, host string")
    rows = sorted(url_filter.judge_urls(pages).collect(), key=lambda r: r.page_id)
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows[:5]] == [
        ("a.example.org", "/en/12", "example.org/en/1", "block"), ("example.org", "/es/", "example.org/es/", "block"),
        ("b.com", "/fr/1", "com/fr/", "allow"), ("b.com", "/de/2", "com/de/", "block"), ("notexample.org", "/es/", "org/", "allow")]
    assert [(r.host, r.path, r.rule) for r in rows[5:9]] == [("", "", None), ("", "", None), ("b.com", "", None), ("h.net", "", None)]
    assert rows[-1].rule is None and rows[-1].verdict == "block"
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


@pytest.mark.parametrize("size", ["sf0.001"])
def test_pipeline_ends_in_sequences_without_leaks(spark, size):
    import corpus_pipeline

    found = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], size))
    assert found.count() > 0 and found.where("length > 4096").count() == 0


def test_mild_texts_are_sent_back_in_portions(spark, monkeypatch):
    sent, model = [], toxicity.ToxicityModel(["grumblefoot"], [], set(), np.array([-3.0, 9.0, 0.0, 0.0]))
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda docs, labels: model)
    monkeypatch.setattr(toxicity, "map_batches", lambda df, function, schema: sent.append(function))
    toxicity.without_toxic(spark.createDataFrame([], "doc_id long, text string"), None)
    texts = ["you grumblefoot" if k % 3 == 0 else "a calm line" for k in range(1_300)]  # invented abuse
    found = list(sent[0]([pa.record_batch({"doc_id": pa.array(range(1_300)), "text": pa.array(texts)})]))
    assert [i for b in found for i in b["doc_id"].to_pylist()] == [k for k in range(1_300) if k % 3]
    assert max(b.num_rows for b in found) <= toxicity.PORTION
