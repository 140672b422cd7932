"""Toxicity scores from a learned lexicon, matched with spelling errors and weighed by context.

Labelled texts give the lexicon: words, and beginnings of words, that stand in several toxic texts and
next to nowhere else. The lexicon is a trie. Its intersection with Levenshtein automata, built state by
state as words are read, accepts every word within one edit of an entry. Each match then gets a context:
quotation marks or words of reporting around it speak for quotation rather than abuse. A logistic
regression on the matches of a text, by kind, gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.workspace import map_batches

WORD = re.compile(r"\w+")
QUOTES = re.compile("[\"“”„«»‘’`]")
REPORTING = frozenset("said says say wrote writes called calls quote quoted word term means insult reported "
                      "sagte schrieb nannte dit écrit appelle dijo escribió llamó".split())
"""Words that often stand beside a quotation."""
WINDOW = 40
"""Characters on each side of a match that are its context."""
STEMS = (4, 5, 6, 7, 8)
"""Lengths of the beginnings of words that may enter the lexicon."""
FUZZY_FROM = 5
"""Entries with fewer letters are matched as they are."""
REMEMBERED = 300_000
PORTION = 500
"""Texts that are sent back at a time, which bounds what Python and Spark hold outside their heaps."""
EXACT, STEM, EDITED = 1, 2, 3
CLASSES = ("plain", "quoted", "edited")


@dataclass
class Lexicon:
    """A trie of words and word beginnings, read together with Levenshtein automata for one edit.

    A state is a set of (trie node, edits so far). States and their steps are kept once found, so a word
    costs one lookup for each letter.
    """

    words: list[str]
    stems: list[str]
    steps: list[dict[str, int]] = field(default_factory=list, repr=False)

    def __post_init__(self):
        self.children, self.entry = [{}], [0]
        for text, kind in [(w, EXACT) for w in self.words] + [(s, STEM) for s in self.stems]:
            node = 0
            for letter in text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.entry.append(0)
                node = self.children[node][letter]
            self.entry[node] = max(self.entry[node], kind)
        self.depth = [0] * len(self.children)
        for node, below in enumerate(self.children):
            for child in below.values():
                self.depth[child] = self.depth[node] + 1
        self.states, self.numbers, self.results = [], {}, []
        self._number({(0, 0)})

    def _number(self, state: set[tuple[int, int]]) -> int:
        # A letter of the entry may be missing in the word.
        state = state | {(c, 1) for n, e in state if not e for c in self.children[n].values()}
        key = frozenset(s for s in state if not s[1] or (s[0], 0) not in state)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
            exact = max((self.entry[n] for n, e in key if not e), default=0)
            edited = any(e and self.entry[n] == EXACT and self.depth[n] >= FUZZY_FROM for n, e in key)
            self.results.append(exact or (EDITED if edited else 0))
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.states[state]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in self.children[node].values())
        self.steps[state][letter] = found = self._number(after) if after else -1
        return found

    def match(self, word: str) -> int:
        """EXACT for an entry, STEM for a word that begins with one, EDITED for one edit from an entry, else 0."""
        state, stem = 0, False
        for letter in word:
            after = self.steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if state < 0:
                break
            stem = stem or self.results[state] == STEM
        if state >= 0 and self.results[state] == EXACT:
            return EXACT
        return STEM if stem else self.results[state] if state >= 0 else 0


@dataclass
class ToxicityModel:
    words: list[str]
    stems: list[str]
    harmless: set[str]
    weights: np.ndarray = None

    def __post_init__(self):
        self.lexicon, self.seen = Lexicon(self.words, self.stems), {}

    def _match(self, word: str) -> int:
        if word not in self.seen:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            found = self.lexicon.match(word)
            self.seen[word] = 0 if found == EDITED and word in self.harmless else found
        return self.seen[word]

    def matches(self, text: str | None) -> list[tuple[int, int, str]]:
        """(start, end, class) of each match; classes are plain, quoted and edited."""
        lower = (text or "").lower()
        hits = {w for w in set(WORD.findall(lower)) if self._match(w)}
        if not hits:
            return []
        found = []
        for at in re.finditer(rf"\b(?:{'|'.join(map(re.escape, sorted(hits, key=len, reverse=True)))})\b", lower):
            left, right = lower[max(0, at.start() - WINDOW): at.start()], lower[at.end(): at.end() + WINDOW]
            quoted = QUOTES.search(left) and QUOTES.search(right) or not REPORTING.isdisjoint(WORD.findall(left + " " + right))
            kind = "edited" if self._match(at[0]) == EDITED else "quoted" if quoted else "plain"
            found.append((at.start(), at.end(), kind))
        return found

    def features(self, text: str | None) -> np.ndarray:
        count = Counter(kind for _, _, kind in self.matches(text))
        return np.array([1.0, *(np.log1p(count[c]) for c in CLASSES)])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.features(text) @ self.weights)))


def _terms(text: str) -> Iterator[tuple[str, bool, str, str]]:
    """Each word and its beginnings as (term, whether it is a beginning, word before, word)."""
    words = WORD.findall(text.lower())
    for before, word in zip(["", *words], words):
        if len(word) > 2 and not word.isdigit():
            yield word, False, before, word
            for n in STEMS:
                if len(word) >= n:
                    yield word[:n], True, before, word


def learn_lexicon(texts: DataFrame, least: int = 2, odds: float = 20.0) -> tuple[list[str], list[str]]:
    """Words and beginnings that mark toxic texts, from (text, toxic).

    An entry stands in `least` toxic texts or more, and its smoothed odds of toxic against other texts are
    at least `odds` times those of all texts. It also follows so many different words in toxic texts that
    chance would hardly give that to any word of the vocabulary; copies of one text count once in this. A
    beginning must open three different words.
    """
    total = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not total.get(1) or not total.get(0):
        return [], []

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, bool], tuple[set, set, set]] = {}
            for k, text in enumerate(batch["text"]):
                for term, stem, before, word in _terms(text.as_py() or ""):
                    docs, befores, words = found.setdefault((term, stem), (set(), set(), set()))
                    docs.add(k)
                    if len(befores) < 32:
                        befores.add(before)
                    if len(words) < 3:
                        words.add(word)
            rows = [(*key, len(x), list(y), list(z)) for key, (x, y, z) in found.items()]
            kinds = [pa.string(), pa.bool_(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             ["term", "stem", "texts", "before", "words"])

    found = map_batches(texts.where("toxic = 1").select("text"), gathered,
                        "term string, stem boolean, texts long, before array<string>, words array<string>")
    different = lambda c: F.size(F.array_distinct(F.flatten(F.collect_list(c))))
    found = found.groupBy("term", "stem").agg(F.sum("texts").alias("bad"), different("before").alias("before"),
                                              different("words").alias("words")).where(F.col("bad") >= least)
    found = found.collect()  # terms of the bounded sample
    chance = total[1] / (total[1] + total[0])
    contexts = min(32, math.ceil((math.log(1 + len(found)) + 5) / -math.log(chance)))
    bad = {(r["term"], r["stem"]): r["bad"] for r in found
           if r["before"] >= max(least, contexts) and (r["words"] >= 3 or not r["stem"])}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                words = set(WORD.findall((text.as_py() or "").lower()))
                count.update({(w, False) for w in words} & bad.keys())
                count.update({(w[:n], True) for w in words for n in STEMS if len(w) >= n} & bad.keys())
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in count], pa.string()), pa.array(
            [k[1] for k in count], pa.bool_()), pa.array(list(count.values()), pa.int64())], ["term", "stem", "texts"])

    good = map_batches(texts.where("toxic = 0").select("text"), counted, "term string, stem boolean, texts long")
    good = {(r[0], r[1]): r[2] for r in good.groupBy("term", "stem").agg(F.sum("texts")).collect()}
    chosen = [k for k, n in bad.items() if n / total[1] >= odds * (good.get(k, 0) + 0.5) / total[0]]
    return sorted(t for t, stem in chosen if not stem), sorted(t for t, stem in chosen if stem)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> ToxicityModel:
    """Learns from the texts of `docs` that `labels` (doc_id, toxic) marks with 0 or 1.

    At most about `sample` labelled texts are read, drawn by a hash of doc_id.
    """
    labels = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    share = min(1.0, sample / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    drawn = drawn.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # The sample bounds what is broadcast.
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    model = ToxicityModel(*learn_lexicon(texts), set())

    # Words of harmless texts that are one edit from an entry are words of their own.
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = set()
            for text in batch["text"]:
                words.update(w for w in set(WORD.findall((text.as_py() or "").lower())) if model._match(w) == EDITED)
            yield pa.RecordBatch.from_arrays([pa.array(sorted(words), pa.string())], ["word"])

    model.harmless = {r["word"] for r in map_batches(texts.where("toxic = 0"), near, "word string").distinct().collect()}
    model.seen = {}

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [model.features(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch["toxic"]], ["x", "toxic"])

    rows = map_batches(texts, featured, "x array<double>, toxic int").groupBy("x", "toxic").count().collect()
    model.weights = _logistic(np.array([r["x"] for r in rows]).reshape(-1, 1 + len(CLASSES)),
                              np.array([r["toxic"] for r in rows], float), np.array([r["count"] for r in rows], float))
    model.seen = {}
    return model


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps; evidence of abuse never lowers a score."""
    w, penalty = np.zeros(x.shape[1]), np.diag([0.01, *[0.1] * len(CLASSES)])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (n * (chance - y)) + penalty @ w
        w = w - np.linalg.solve((x * (n * chance * (1 - chance))[:, None]).T @ x + penalty, gradient)
    w[1:] = np.maximum(w[1:], 0)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted, which is 1 from `threshold` on.

    The model learns from labelled documents for which `may_learn`, an expression of doc_id, holds;
    held_out marks all others. A score reads the text alone. Null and empty texts get the score of a text
    without a match. Labels that are null or neither 0 nor 1 are passed over; without any, all scores
    are 0.5 or less. Repeated rows get a row each; an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels.where(may_learn)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.value.score(t.as_py()) for t in batch["text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], scores], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(~may_learn, F.lit(True)).alias("held_out"), "text")
    found = map_batches(rows, scored, "doc_id long, held_out boolean, score double")
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of `docs` whose texts score below `threshold`, with all their columns; every label is learned from."""
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))

    def mild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PORTION):
                some = batch.slice(start, PORTION)
                yield some.filter(pa.array([model.value.score(t.as_py()) < threshold for t in some["text"]], pa.bool_()))

    return map_batches(docs, mild, docs.schema)
