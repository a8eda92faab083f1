"""Toxicity classifier by non-negative positive-unlabelled learning.

Only confirmed toxic documents serve as labelled examples; all other text is
unlabelled and holds toxic documents too. The risk of a classifier on clean text
is therefore estimated from unlabelled text, minus the part that toxic examples
contribute by the class prior. Where this difference would fall below zero, the
classifier has begun to fit single examples, and a step back is taken.

Features are words and beginnings of words that occur in toxic examples far more often than elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.llm.hashed_counts import feature_totals
from procurelens.llm.words import NOT_LETTERS, text_bytes, word_hashes
from procurelens.sources.tables import Tables

BUCKETS = 1 << 18
FEATURES = 300
BEGINNINGS = (5, 6, 7, 8)
# Standard deviations by which a feature occurs more often in toxic examples than in all documents.
MIN_EXCESS = 4
# Documents of each kind that the classifier is trained on, at most; chosen by a hash of their ids.
TOXIC_EXAMPLES, UNLABELLED_EXAMPLES = 10_000, 40_000
THRESHOLD = 0.3
STEPS, STEP_SIZE, PENALTY = 600, 0.1, 1e-4


@dataclass(frozen=True)
class Classifier:
    """A linear model over the presence of words, given by their buckets, and its curve of probabilities."""

    buckets: np.ndarray
    weights: np.ndarray
    margins: np.ndarray
    chances: np.ndarray

    def score(self, text: np.ndarray) -> float:
        present = np.isin(self.buckets, _word_buckets(text))
        return float(np.interp(self.weights[present].sum(), self.margins, self.chances))


def _word_buckets(text: np.ndarray) -> np.ndarray:
    """Buckets of all words and of their beginnings, which stay the same when words are inflected or joined."""
    hashes = np.concatenate([word_hashes(text, NOT_LETTERS, size) for size in (None, *BEGINNINGS)])
    return np.unique(hashes % np.uint64(BUCKETS)).astype(np.int64)


def _without_words(prior: float) -> Classifier:
    """Gives every text the class prior as its score."""
    return Classifier(np.zeros(0, np.int64), np.zeros(0), np.zeros(1), np.array([prior]))


def _sample(ids: DataFrame, size: int) -> set[int]:
    return {row[0] for row in ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size).collect()}


def fit_non_negative(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the class-prior-corrected risk under the sigmoid loss."""
    toxic, unlabelled = (np.hstack([x, np.ones((len(x), 1))]).astype(np.float32) for x in (toxic, unlabelled))
    weights = np.zeros(toxic.shape[1])
    momentum, scale = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        on_toxic, on_unlabelled = _sigmoid(toxic @ weights), _sigmoid(unlabelled @ weights)
        rise_toxic = prior * toxic.T @ (on_toxic * (1 - on_toxic)) / len(toxic)
        rise_clean = unlabelled.T @ (on_unlabelled * (1 - on_unlabelled)) / len(unlabelled) - rise_toxic
        clean_risk = on_unlabelled.mean() - prior * on_toxic.mean()
        slope = (rise_clean - rise_toxic if clean_risk >= 0 else -rise_clean) + PENALTY * weights
        momentum = 0.9 * momentum + 0.1 * slope
        scale = 0.999 * scale + 0.001 * slope**2
        weights -= STEP_SIZE * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def calibrate(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Points of a rising curve from margins to the probability of being toxic.

    The probability is the prior times the density of toxic margins over that of
    all margins. Neighbouring ranges are joined until it never falls.
    """
    margins = np.concatenate([toxic, unlabelled])
    order = np.argsort(margins, kind="stable")
    found = np.concatenate([np.full(len(toxic), prior / len(toxic)), np.zeros(len(unlabelled))])[order]
    seen = np.concatenate([np.zeros(len(toxic)), np.full(len(unlabelled), 1 / len(unlabelled))])[order]
    values, firsts = np.unique(margins[order], return_index=True)
    blocks: list[list[float]] = []
    for value, hits, all_ in zip(values, np.add.reduceat(found, firsts), np.add.reduceat(seen, firsts)):
        blocks.append([hits, all_, value, value])
        while len(blocks) > 1 and blocks[-1][0] * blocks[-2][1] <= blocks[-2][0] * blocks[-1][1]:
            hits, all_, _, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + hits, blocks[-1][1] + all_, blocks[-1][2], last]
    chances = [min(1.0, hits / all_) if all_ else 1.0 for hits, all_, _, _ in blocks]
    return np.array([end for block in blocks for end in block[2:]]), np.repeat(chances, 2)


def train(documents: DataFrame, labels: DataFrame) -> Classifier:
    """Classifier from ``labels(doc_id, toxic)`` 1 and unlabelled ``documents(doc_id, text)``.

    The class prior is the share of toxic documents among ``labels``. Null
    labels and ids teach nothing. Without toxic examples, or words typical of them, every score is the
    prior.
    """
    known = labels.where("toxic is not null and doc_id is not null")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = _sample(known.where("toxic = 1").select("doc_id"), TOXIC_EXAMPLES)
    if not toxic:
        return _without_words(prior)
    unlabelled = _sample(documents.where("doc_id is not null").select("doc_id"), UNLABELLED_EXAMPLES)

    every, held = feature_totals(documents, [toxic], _word_buckets, BUCKETS)
    expected = every * len(toxic) / max(1, documents.count())
    excess = (held - expected) / np.sqrt(expected + 0.5)
    buckets = np.argsort(-excess)[:FEATURES]
    buckets = np.sort(buckets[(excess[buckets] > MIN_EXCESS) & (held[buckets] > 3 * expected[buckets])])

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, np.isin(buckets, _word_buckets(text)).tobytes())
                    for i, text in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"])) if i in toxic or i in unlabelled]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in rows], pa.int64()), pa.array([x for _, x in rows], pa.binary())], ["doc_id", "present"])

    rows = _texts(documents).mapInArrow(present, "doc_id long, present binary").collect()
    held_by = [np.frombuffer(b"".join(x for i, x in rows if i in ids), dtype=bool) for ids in (toxic, unlabelled)]
    if not all(map(len, held_by)):
        return _without_words(prior)
    present_in = [x.reshape(-1, len(buckets)) for x in held_by]
    weights, _ = fit_non_negative(*present_in, prior)
    return Classifier(buckets, weights, *calibrate(*[x @ weights for x in present_in], prior))


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def score_toxicity(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row; null and empty texts score as texts without known words."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([classifier.score(text) for text in text_bytes(batch["text"])], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    return _texts(documents).mapInArrow(score, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: one of ``parts`` equal parts by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == part, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a quarter of them, marked ``held_out``, teaches nothing."""
    tables = Tables(spark, root)
    apart = held_out(4, 2)
    classifier = train(tables.documents.where(~apart), tables.labels.where(~apart))
    return score_toxicity(tables.documents, classifier).select(
        "doc_id", apart.alias("held_out"), "score", "predicted")
