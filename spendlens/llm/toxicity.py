"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the model learns a short vector for it; the products of two terms'
vectors score their standing together, which no sum of single weights can.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import word_arrays as wa
from spendlens.llm.shared import read

#: The model is fitted to at most so many labelled documents, those with the smallest hashed ids.
SAMPLE = 16_000
HASH_BITS = 20
FACTORS = 4
EPOCHS = 30
_BETWEEN = wa.table(lambda b: b < 48 or 58 <= b < 97 or 123 <= b < 128)


@dataclass
class Model:
    place: np.ndarray  # of each hashed term among the model's terms, -1 for the others
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probabilities of texts with ``sizes`` terms each, ``terms`` one after the other."""
        rows = np.repeat(np.arange(len(sizes)), sizes)
        linear = np.bincount(rows, self.weights[terms], len(sizes))
        total = np.stack([np.bincount(rows, v, len(sizes)) for v in self.vectors[terms].T], 1)
        own = np.bincount(rows, (self.vectors[terms] ** 2).sum(1), len(sizes))
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + ((total ** 2).sum(1) - own) / 2, -30, 30)))


def hashed_terms(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The distinct hashed words of each whole text."""
    for rows, data, at in wa.groups(batch):
        data = wa.fold(data)
        begin, end, before = wa.pieces(data, at, _BETWEEN)
        cells = (wa.hashes(data, begin, end) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
        yield rows, [np.unique(cells[a:b]) for a, b in zip(before, before[1:])]


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> tuple[np.ndarray, list[np.ndarray]]:
    """Labels and terms of at most ``size`` labelled documents."""
    chosen = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ``size`` rows of two numbers

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells in hashed_terms(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), part.column("toxic").cast(pa.int32()),
                     pa.array([c.astype("<i4").tobytes() for c in cells], pa.binary())], ["doc_id", "toxic", "cells"])

    found = sorted(rows.mapInArrow(terms, "doc_id bigint, toxic int, cells binary").collect())
    return np.array([r["toxic"] for r in found], float), [np.frombuffer(r["cells"], "<i4") for r in found]


def fit(toxic: np.ndarray, cells: list[np.ndarray]) -> Model:
    """Logistic loss and AdaGrad on every term that tells about the label more than chance would.

    With one label only, its share is the score; with none, the score is 1/4.
    """
    n, positive = len(toxic), float(toxic.sum())
    share = (positive + 0.5) / (n + 2)
    count = lambda chosen: np.bincount(np.concatenate([np.zeros(0, np.int64), *chosen]), minlength=1 << HASH_BITS)
    inside, everywhere = count([c for c, t in zip(cells, toxic) if t]), count(cells)
    expected = everywhere * share
    gain = np.where(everywhere > 2, (inside - expected) ** 2 / np.maximum(expected * (1 - share), 1e-9), 0)
    best = np.flatnonzero(gain > 10.8)  # chi-squared at 0.1 %
    place = np.full(1 << HASH_BITS, -1, np.int32)
    place[best] = np.arange(len(best))
    rng = np.random.default_rng(0)
    model = Model(place, float(np.log(share / (1 - share))), np.zeros(len(best)), rng.normal(0, 0.01, (len(best), FACTORS)))
    if not len(best):
        return model
    terms = [t[t >= 0] for t in (place[c] for c in cells)]
    seen = [1e-6, np.full(len(best), 1e-6), np.full((len(best), FACTORS), 1e-6)]
    for _ in range(EPOCHS):
        order = rng.permutation(n)
        for batch in np.array_split(order, max(1, n // 256)):
            sizes = np.array([len(terms[i]) for i in batch])
            flat, rows = np.concatenate([terms[i] for i in batch]), np.repeat(np.arange(len(batch)), sizes)
            error = model.scores(flat, sizes) - toxic[batch]
            total = np.stack([np.bincount(rows, v, len(batch)) for v in model.vectors[flat].T], 1)
            slope = error[rows]
            weights = np.bincount(flat, slope, len(best)) / len(batch) + 1e-5 * model.weights
            vectors = np.zeros_like(model.vectors)
            np.add.at(vectors, flat, slope[:, None] * (total[rows] - model.vectors[flat]))
            vectors = vectors / len(batch) + 1e-4 * model.vectors
            bias = error.mean()
            seen = [s + g ** 2 for s, g in zip(seen, (bias, weights, vectors))]
            model.bias -= 0.2 * bias / np.sqrt(seen[0])
            model.weights -= 0.2 * weights / np.sqrt(seen[1])
            model.vectors -= 0.02 * vectors / np.sqrt(seen[2])
    return model


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of each row; null and empty texts get the score of a text without known terms."""
    # some megabytes, whatever the data; plain arrays, so that executors can read them without this package
    parts = docs.sparkSession.sparkContext.broadcast((model.place, model.bias, model.weights, model.vectors))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*parts.value)
        for batch in batches:
            for rows, cells in hashed_terms(batch):
                terms = [t[t >= 0] for t in (model.place[c] for c in cells)]
                scores = model.scores(np.concatenate(terms).astype(np.int64), np.array([len(t) for t in terms]))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the ids is never learned from and measures the model."""
    docs, labels = read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(*labelled_sample(docs, labels.filter(~held_out)))
    return scored(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted"))
