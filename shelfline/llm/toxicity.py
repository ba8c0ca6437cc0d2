"""Toxicity: a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

An n-gram counts as present or absent in a text.  How much more often it is present in toxic than in
clean texts gives its log-count ratio; the n-grams that tell the classes apart best become features,
each worth its ratio where present, and logistic regression weighs them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.texts import slices, text_bytes

SIZES = (4, 5, 6)
BUCKETS = 1 << 18
FEATURES = 1024
# The classifier is fitted on at most this many labelled texts, read in this many tasks.
TRAINING_TEXTS = 12_000
TRAINING_TASKS = 16


def _ngrams(data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the bucket of the n-gram at each character, and the first character of each row.

    A-Z count as a-z, digits and white space each as one character.  N-grams that run past their text are
    given the bucket BUCKETS, which no feature has.
    """
    text = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    first = rows if len(text) == len(data) else np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), rows)
    fold = np.arange(128, dtype=np.uint32)
    fold[65:91] += 32
    fold[48:58] = 48
    fold[9:14] = 32
    small = text < 128
    text = np.where(small, fold[np.where(small, text, 0)], text)
    hashes = np.zeros(len(text), np.uint32)
    for n in range(1, max(SIZES) + 1):
        m = max(len(text) - n + 1, 0)
        hashes = hashes[:m] * np.uint32(0x01000193) + text[n - 1 :]
        if n in SIZES:
            mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B) + np.uint32(n)
            buckets = np.append(mixed >> np.uint32(32 - 18), np.full(len(text) - m, BUCKETS, np.uint32))
            for k in range(1, n):
                ends = first[1:] - k
                buckets[ends[ends >= first[:-1]]] = BUCKETS
            yield buckets, first


def _present(batch: pa.RecordBatch, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every feature present in a text, each once; ``feature`` maps buckets, -1 is none."""
    size = int(feature.max(initial=0)) + 1
    found = []
    for buckets, first in _ngrams(*text_bytes(batch.column("text"))):
        hits = feature[buckets]
        at = np.flatnonzero(hits >= 0)
        found.append((np.searchsorted(first, at, side="right") - 1) * size + hits[at])
    keys = np.unique(np.concatenate(found))
    return keys // size, keys % size


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic texts each bucket is present: one row a task."""
    every = np.append(np.arange(BUCKETS), -1)
    total = np.zeros((2, BUCKETS), np.int32)
    for batch in slices(batches, "text"):
        row, bucket = _present(batch, every)
        toxic = batch.column("toxic").to_numpy()[row]
        for label in (0, 1):
            total[label] += np.bincount(bucket[toxic == label], minlength=BUCKETS).astype(np.int32)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["counts"])


def _rows(feature: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each training text as its label and one bit for each feature."""
    for batch in slices(batches, "text"):
        row, which = _present(batch, feature)
        bits = np.zeros((batch.num_rows, FEATURES), bool)
        bits[row, which] = True
        packed = [x.tobytes() for x in np.packbits(bits, axis=1)]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(packed)], names=["toxic", "bits"])


def _regression(x: np.ndarray, y: np.ndarray, steps: int = 150, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps; returns weights and the constant."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    rate = 4 / max(float((x**2).sum(axis=1).mean()), 1.0)
    w = before = np.zeros(x.shape[1], np.float32)
    w[-1] = np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    for step in range(1, steps + 1):
        ahead = w + (step - 1) / (step + 2) * (w - before)
        error = 1 / (1 + np.exp(-(x @ ahead))) - y
        before, w = w, ahead - rate * (x.T @ error / len(y) + penalty * np.append(ahead[:-1], 0)).astype(np.float32)
    return w[:-1], float(w[-1])


class ToxicityModel:
    """What each bucket adds to a text's score where it is present.

    ``informed`` tells whether the model has seen both toxic and clean texts; otherwise its scores tell nothing apart.
    """

    def __init__(self, feature: np.ndarray, weights: np.ndarray, constant: float, informed: bool) -> None:
        self.feature, self.weights, self.constant, self.informed = feature, weights, constant, informed

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, which = _present(batch, self.feature)
            total = np.bincount(row, self.weights[which], minlength=batch.num_rows) + self.constant
            scores = pa.array(1 / (1 + np.exp(-total)))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on texts of ``documents`` whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Of more than TRAINING_TEXTS labelled ids, those with the lowest hashes are taken.  An id that is
    labelled both ways counts as toxic.  With no labelled text every score is 0.5.
    """
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_TEXTS)
    )
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    sample = sample.repartition(TRAINING_TASKS).persist()
    counts = np.zeros((2, BUCKETS))
    for row in sample.mapInArrow(_counts, "counts binary").collect():  # TRAINING_TASKS rows
        counts += np.frombuffer(row[0], np.int32).reshape(2, -1)
    texts = [max(n, 1) for n in (sample.where(f"toxic = {label}").count() for label in (0, 1))]
    clean, toxic = ((counts[k] + 1) / (texts[k] + 2) for k in (0, 1))
    ratio = np.log(toxic / clean)
    pooled = (counts.sum(axis=0) + 1) / (sum(texts) + 2)
    strength = np.abs(toxic - clean) / np.sqrt(pooled * (1 - pooled) + 1e-9)
    strongest = np.argsort(-strength, kind="stable")[:FEATURES]
    feature = np.full(BUCKETS + 1, -1, np.int32)
    feature[strongest] = np.arange(FEATURES)
    rows = sample.mapInArrow(partial(_rows, feature), "toxic int, bits binary").collect()  # at most TRAINING_TEXTS
    sample.unpersist()
    if not rows:
        return ToxicityModel(feature, np.zeros(FEATURES), 0.0, informed=False)
    bits = np.unpackbits(np.frombuffer(b"".join(r[1] for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    scale = ratio[strongest].astype(np.float32)
    truth = np.array([r[0] for r in rows], np.float32)
    weights, constant = _regression(bits * scale, truth)
    return ToxicityModel(feature, weights * scale, constant, informed=truth.min() != truth.max())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score``, the probability from 0 to 1 that a text is toxic.

    Whole texts are read.  Null and empty texts get the score of a text without features.  A column
    that is already called ``score`` is replaced.
    """
    documents = documents.drop("score")
    schema = documents.withColumn("score", F.lit(0.0)).schema
    return documents.mapInArrow(model.score, schema)
