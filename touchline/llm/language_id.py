"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are the TF-IDF weights of hashed runs of one to three letters, over the whole text. Document
frequencies come from all documents that may be learned from. The weights are trained online with
follow-the-regularised-leader and an elastic net, which leaves most of them at zero, on a bounded sample.
Part of the sample is held back to fit the temperature that makes the probabilities honest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.workspace import map_batches

FEATURES = 1 << 14
PORTION = 1 << 20
UNDETERMINED = "und"


def letter_runs(text: str | None) -> np.ndarray:
    """How often each hashed run of one to three letters or spaces occurs; all zero without a letter."""
    counts = np.zeros(FEATURES, np.int64)
    for k in range(0, len(text or ""), PORTION):
        code = np.frombuffer(text[k: k + PORTION].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        # ASCII signs and digits count as one space; all else is told apart by its code.
        code = np.where((code < 128) & ((code < 97) | (code > 122)), np.uint32(32), code)
        code = code[np.concatenate([[True], (code[1:] != 32) | (code[:-1] != 32)])].astype(np.uint64)
        for n in (1, 2, 3):
            run = np.zeros(max(0, len(code) - n + 1), np.uint64)
            for i in range(n):
                run = (run + code[i: len(code) - n + 1 + i] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            counts += np.bincount((run >> np.uint64(50)).astype(np.int64), minlength=FEATURES)
    return counts


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Weights of length one; damped counts, so that length and repetition matter little."""
    weights = np.sqrt(counts) * idf
    return weights / max(np.sqrt(weights @ weights), 1e-12)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int = 4, alpha: float = 1.0,
               beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights by feature and class, from rows of (feature numbers, values, class).

    Per-coordinate follow-the-regularised-leader: l1 keeps a weight at zero until its gradients add up to
    more, l2 shrinks the rest.
    """
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(6)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at, values, label = rows[k]
            w = weights(at)
            chance = softmax(values @ w)
            chance[label] -= 1
            gradient = values[:, None] * chance
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(slice(None))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits, on a fine grid, with the least loss on rows that were not trained on."""
    grid = np.exp(np.linspace(math.log(0.05), math.log(20), 121))
    loss = [-np.log(np.clip(softmax(logits / t)[np.arange(len(labels)), labels], 1e-12, 1)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; `und` and 0 for a text without a letter."""
        if not has_letter(text) or not self.languages:
            return UNDETERMINED, 0.0
        chance = softmax(tf_idf(letter_runs(text), self.idf) @ self.weights / self.temperature)
        return self.languages[int(chance.argmax())], float(chance.max())


def fit_language_model(docs: DataFrame, sample: int = 2_000) -> LanguageModel:
    """Learns from the text and lang columns of `docs`.

    Rows with a null lang or text are passed over. Document frequencies count every other row; the
    classifier sees about `sample` whole texts at most, in equal parts by language, drawn by a hash of the text.
    """
    known = docs.where("text is not null and lang is not null").select("text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found += letter_runs(text.as_py()) > 0
                texts += 1
        at = np.flatnonzero(found)
        columns = [pa.array([*at, -1], pa.int64()), pa.array([*found[at], texts], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["feature", "n"])

    counted = map_batches(known.select("text"), frequencies, "feature long, n long")
    counted = dict(counted.groupBy("feature").agg(F.sum("n")).collect())  # one row per feature at most
    idf = np.log((1 + counted.pop(-1, 0)) / (1 + np.array([counted.get(i, 0) for i in range(FEATURES)]))) + 1

    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)), 1.0)
    share = lambda lang: min(1.0, sample / len(languages) / sizes[lang])
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, share(lang))])
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < shares[F.col("lang")] * 1_000_003)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [tf_idf(letter_runs(t.as_py()), idf) for t in batch["text"]]
            at = [np.flatnonzero(r) for r in rows]
            values = [r[i].astype(np.float32) for r, i in zip(rows, at)]
            columns = [batch["lang"], pa.array(at, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "at", "values"])

    rows = map_batches(drawn, featured, "lang string, at array<int>, values array<float>").toArrow()
    number = {lang: k for k, lang in enumerate(languages)}
    rows = [(a.values.to_numpy(), v.values.to_numpy().astype(float), number[lang.as_py()])
            for lang, a, v in zip(rows["lang"], rows["at"], rows["values"]) if len(a)]
    rows.sort(key=lambda r: (r[2], len(r[0]), float(r[1][0]), float(r[1][-1])))
    held = rows[::5] if len(rows) >= 50 else rows
    weights = train_ftrl([r for k, r in enumerate(rows) if k % 5 or len(rows) < 50], len(languages))
    logits = np.array([v @ weights[a] for a, v, _ in held]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(logits, np.array([r[2] for r in held], int)) if held else 1.0)


def identify_language(docs: DataFrame, may_learn: Column, sample: int = 2_000) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score, the probability of lang_pred.

    The model learns from rows where `may_learn` holds and lang is known; held_out marks the others.
    Predictions read the text alone: `und` with score 0 where it is null or has no letter, or if there
    was nothing to learn from. Repeated rows get a row each; an empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text", "lang", F.coalesce(may_learn, F.lit(False)).alias("may_learn"))
    model = docs.sparkSession.sparkContext.broadcast(fit_language_model(rows.where("may_learn"), sample))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.value.predict(t.as_py()) for t in batch["text"]]
            columns = [batch["doc_id"], batch["held_out"], pa.array([f[0] for f in found], pa.string()),
                       pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "lang_pred", "score"])

    plain = rows.select(F.col("doc_id").cast("long"), (~F.col("may_learn")).alias("held_out"), "text")
    return map_batches(plain, predicted, "doc_id long, held_out boolean, lang_pred string, score double")
