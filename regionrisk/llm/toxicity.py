"""Toxicity scores by multiple-instance learning: documents are labelled, sentences are scored.

A sentence is toxic with the probability that a logistic model gives its words; a document
is toxic if any of its sentences is, so the sentence scores combine by noisy-or.  The model
is trained on document labels alone and then points to the sentences behind a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.llm.frames import row_key, saved

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
#: Words count as a whole and by their first letters, which inflected forms share.
STEMS = (4, 5)


def word_features(word: str) -> list[str]:
    return [word] + [f"{word[:n]}-" for n in STEMS if len(word) > n]


class Weights(dict):
    """The summed weight of a word's features, worked out once per word while there is room."""

    def __init__(self, features: dict[str, float], room: int = 200_000):
        super().__init__()
        self.features, self.room = features, room

    def __missing__(self, word: str) -> float:
        found = sum(self.features.get(f, 0.0) for f in word_features(word))
        if len(self) >= self.room:
            self.clear()
        self[word] = found
        return found


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weight of each feature of each word."""

    bias: float
    features: dict[str, float]

    def score(self, text: str, weights: Weights) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's score, and (start, end, score) of each sentence of at least 0.5."""
        calm, spans = 0.0, []
        for m in SENTENCE.finditer(text):
            odds = self.bias + sum(map(weights.__getitem__, WORD.findall(m[0].lower())))
            calm -= np.log1p(np.exp(odds)) if odds < 30 else odds
            if odds >= 0:
                spans.append((m.start(), m.end(), float(1 / (1 + np.exp(-odds)))))
        return float(-np.expm1(calm)), spans


def fit(documents: DataFrame, labels: DataFrame, max_documents: int = 16_000, max_features: int = 4_000,
        min_documents: int = 5, steps: int = 300) -> SentenceModel:
    """Train on ``labels`` (doc_id, toxic; null is no label).

    At most ``max_documents`` labelled documents are used, chosen by a hash of their id, and
    the ``max_features`` features that tell their labels apart best.  Without labels of both
    kinds every sentence gets odds of one in a million.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id", F.lit("toxic")), "doc_id").limit(max_documents))
    texts = saved(documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return SentenceModel(-14.0, {})

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                found = {f for w in set(WORD.findall(text.lower())) for f in word_features(w)}
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([toxic] * len(found), pa.int32())], ["feature", "toxic"])

    share = lambda y: (F.sum((F.col("toxic") == y).cast("int")) + 0.5) / (sizes[y] + 1)
    strength = F.abs(F.log(share(1) / share(0))) * F.sqrt(F.count("*"))
    vocabulary = [r.feature for r in texts.select("text", F.col("toxic").cast("int").alias("toxic"))
                  .mapInArrow(present, "feature string, toxic int").groupBy("feature")
                  .agg(F.count("*").alias("n"), strength.alias("strength")).where(F.col("n") >= min_documents)
                  .orderBy(F.desc("strength"), "feature").limit(max_features).collect()]
    number = {f: i for i, f in enumerate(vocabulary)}

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                sentences = [[number[f] for w in WORD.findall(s.lower()) for f in word_features(w) if f in number] for s in SENTENCE.findall(text)]
                rows.append({"toxic": toxic, "plain": sum(not s for s in sentences), "sentences": [s for s in sentences if s]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("toxic", pa.int32()), ("plain", pa.int32()), ("sentences", pa.list_(pa.list_(pa.int32())))]))

    rows = texts.orderBy("doc_id").select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        encoded, "toxic int, plain int, sentences array<array<int>>").toArrow()  # bounded by max_documents
    return _train(rows, vocabulary, steps)


def _train(rows: pa.Table, vocabulary: list[str], steps: int, rate: float = 0.1, decay: float = 1e-5) -> SentenceModel:
    """Fit weights and bias to the noisy-or likelihood by Adam over all rows at once."""
    toxic = rows["toxic"].to_numpy() == 1
    plain = rows["plain"].to_numpy().astype(float)
    sentences = rows["sentences"].combine_chunks()
    doc_of = np.repeat(np.arange(len(toxic)), np.diff(sentences.offsets.to_numpy()))
    words = sentences.flatten()
    sentence_of = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
    feature = words.flatten().to_numpy()
    n, m = len(toxic), len(vocabulary)
    theta = np.zeros(m + 1)
    theta[m] = -6.0
    mean, square = np.zeros(m + 1), np.zeros(m + 1)
    for step in range(1, steps + 1):
        odds = theta[m] + np.bincount(sentence_of, theta[feature], len(words))
        calm = np.bincount(doc_of, np.logaddexp(0, odds), n) + plain * np.logaddexp(0, theta[m])  # -log P(no toxic sentence)
        pull = np.where(toxic, -1 / np.maximum(np.expm1(np.minimum(calm, 50)), 1e-9), 1.0)  # d loss / d calm
        p = np.exp(-np.logaddexp(0, -odds))
        slope = pull[doc_of] * p
        grad = np.append(np.bincount(feature, slope[sentence_of], m), slope.sum() + (pull * plain).sum() / (1 + np.exp(-theta[m]))) / n
        grad[:m] += decay * theta[:m]
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return SentenceModel(float(theta[m]), dict(zip(vocabulary, theta[:m].tolist(), strict=True)))


def score(documents: DataFrame, model: SentenceModel) -> DataFrame:
    """One row per row of ``documents``: doc_id, text_hash, score and the offending sentences.

    ``offending`` has start, end (code points of the text) and score of each sentence that is
    toxic on its own.  Null and empty texts have no sentence and score 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = Weights(model.features)
        for batch in batches:
            found = [model.score(text or "", weights) for text in batch["text"].to_pylist()]
            spans = pa.array([[{"start": a, "end": b, "score": s} for a, b, s in x[1]] for x in found],
                             pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array([x[0] for x in found], pa.float64()), spans],
                                             ["doc_id", "text_hash", "score", "offending"])

    rows = documents.select("doc_id", row_key()["text_hash"].alias("text_hash"), "text")
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, text_hash long, score double, "
                                "offending array<struct<start: int, end: int, score: double>>")
