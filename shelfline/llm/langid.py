"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's bytes forwards and backwards and gives every position a probability for
each language; a text's probabilities are their mean.  Texts are cut into segments of SEGMENT bytes
that are read side by side, so a task's memory does not depend on the length of a text.  The network
is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.texts import slices, text_bytes

SEGMENT = 64
STATES = 8
UNKNOWN = "und"
LETTER = r"\p{L}"
# The network is trained on about this many texts of each language at most, all of them whole.
TEXTS_PER_LANGUAGE = 1_000
BATCH = 256
STEPS = 350


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read_segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes (steps, segments) from each start, and which of them are before its end; the others are spaces."""
    at = starts + np.arange(SEGMENT)[:, None]
    inside = at < ends
    return np.where(inside, data[np.minimum(at, len(data) - 1)], np.uint8(0x20)), inside


class Direction:
    """One gated recurrent layer; arrays have one column for each segment."""

    def __init__(self, rng: np.random.Generator) -> None:
        self.weights = {
            "input": rng.normal(0, 0.3, (3 * STATES, 256)).astype(np.float32),
            "state": rng.normal(0, STATES**-0.5, (3 * STATES, STATES)).astype(np.float32),
        }

    def forward(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each of the steps of ``data`` (steps, segments); ``keep`` collects what training needs."""
        h = np.zeros((STATES, data.shape[1]), np.float32)
        out = np.empty((len(data), *h.shape), np.float32)
        for t, step in enumerate(data):
            x, u = self.weights["input"].take(step, axis=1), self.weights["state"] @ h
            gates = _sigmoid(x[: 2 * STATES] + u[: 2 * STATES])
            update, reset = gates[:STATES], gates[STATES:]
            new = np.tanh(x[2 * STATES :] + reset * u[2 * STATES :])
            if keep is not None:
                keep.append((h, update, reset, u[2 * STATES :], new))
            h = new + update * (h - new)
            out[t] = h
        return out

    def backward(self, data: np.ndarray, kept: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of both weights, given the loss's slope at every state."""
        grads = {k: np.zeros_like(w) for k, w in self.weights.items()}
        one_hot = np.eye(256, dtype=np.float32)
        dh = np.zeros_like(slope[0])
        for t in range(len(data) - 1, -1, -1):
            h, update, reset, inner, new = kept[t]
            dh = dh + slope[t]
            d_new = dh * (1 - update) * (1 - new**2)
            d_update = dh * (h - new) * update * (1 - update)
            d_reset = d_new * inner * reset * (1 - reset)
            grads["input"] += np.concatenate((d_update, d_reset, d_new)) @ one_hot[data[t]]
            d_state = np.concatenate((d_update, d_reset, d_new * reset))
            grads["state"] += d_state @ h.T
            dh = dh * update + self.weights["state"].T @ d_state
        return grads


class LanguageModel:
    """The network and its languages."""

    def __init__(self, languages: list[str], seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = Direction(rng), Direction(rng)
        self.top = {"output": np.zeros((len(languages), 2 * STATES + 1), np.float32)}

    def _positions(self, states: np.ndarray) -> np.ndarray:
        """Probabilities (steps, languages, segments) from both directions' states."""
        logits = self.top["output"][:, :-1] @ states + self.top["output"][:, -1:]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def positions(self, data: np.ndarray) -> np.ndarray:
        return self._positions(np.concatenate((self.ahead.forward(data), self.back.forward(data[::-1])[::-1]), axis=1))

    def fit(self, texts: np.ndarray, rows: np.ndarray, labels: np.ndarray, seed: int = 2) -> None:
        """Adam over random segments of random texts; every position bears its text's label.

        ``texts`` holds the bytes of all texts, which start at ``rows`` (with the end as a last entry).
        """
        rng = np.random.default_rng(seed)
        groups = (self.ahead.weights, self.back.weights, self.top)
        moments = [{k: (np.zeros_like(w), np.zeros_like(w)) for k, w in g.items()} for g in groups]
        parts = -(-np.diff(rows) // SEGMENT)
        for step in range(1, STEPS + 1):
            some = rng.integers(0, len(labels), BATCH)
            data, inside = read_segments(texts, rows[some] + SEGMENT * rng.integers(0, parts[some]), rows[some + 1])
            truth = labels[some]
            kept_ahead: list = []
            kept_back: list = []
            states = np.concatenate(
                (self.ahead.forward(data, kept_ahead), self.back.forward(data[::-1], kept_back)[::-1]), axis=1
            )
            error = self._positions(states)
            error[:, truth, np.arange(BATCH)] -= 1
            error *= inside[:, None] / np.float32(inside.sum())
            slope = self.top["output"][:, :-1].T @ error
            with_one = np.concatenate((states, np.ones_like(states[:, :1])), axis=1)
            grads = (
                self.ahead.backward(data, kept_ahead, slope[:, :STATES]),
                self.back.backward(data[::-1], kept_back, slope[::-1, STATES:]),
                {"output": np.einsum("tcb,tsb->cs", error, with_one, optimize=True)},
            )
            rate = 0.02 * min(1.0, 2 * (1 - step / (STEPS + 1)))
            for weights, grad, moment in zip(groups, grads, moments, strict=True):
                for k, g in grad.items():
                    m, v = moment[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    weights[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def predict(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each text's likeliest language and that one's mean probability over all positions."""
        for batch in slices(batches, "text", 1 << 18):
            data, rows = text_bytes(batch.column("text"))
            lengths = np.diff(rows)
            parts = -(-lengths // SEGMENT)
            row = np.repeat(np.arange(len(parts)), parts)
            start = rows[row] + SEGMENT * (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts))
            pooled = np.zeros((len(lengths), len(self.languages)))
            for first in range(0, len(row), 2048):
                part = slice(first, first + 2048)
                steps, inside = read_segments(data, start[part], rows[row[part] + 1])
                sums = (self.positions(steps) * inside[:, None]).sum(axis=0)
                np.add.at(pooled, row[part], sums.T)
            pooled /= np.maximum(lengths, 1)[:, None]
            best = pooled.argmax(axis=1)
            names = pa.array(self.languages, pa.string()).take(pa.array(best))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, names, pa.array(pooled[np.arange(len(best)), best])],
                names=[*batch.schema.names, "lang_pred", "score"],
            )


def train_languages(documents: DataFrame) -> LanguageModel | None:
    """Fit a network on texts with a letter and a ``lang``; None if there are none.

    All texts of a language count if it has at most TEXTS_PER_LANGUAGE; of more, about that many are
    taken by the hash of their ``doc_id``, so a rare language is learnt beside common ones.
    """
    known = documents.where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n_texts"))
    sample = (
        known.select("doc_id", "text", "lang")
        .join(F.broadcast(counts), "lang")
        .where(F.pmod(F.xxhash64("doc_id"), "n_texts") < TEXTS_PER_LANGUAGE)
        .select("text", "lang")
    )
    found = sorted(tuple(r) for r in sample.collect())  # bounded by TEXTS_PER_LANGUAGE
    if not found:
        return None
    texts, langs = zip(*found, strict=True)
    languages, labels = np.unique(langs, return_inverse=True)
    model = LanguageModel(languages.tolist())
    model.fit(*text_bytes(pa.array(texts, pa.large_string())), labels)
    return model


def identify_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, its probability from 0 to 1, read from ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a model.
    Columns that already bear these names are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    nothing = {"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)}
    if model is None:
        return documents.withColumns(nothing)
    letters = F.coalesce(F.col("text").rlike(LETTER), F.lit(False))
    schema = documents.withColumns({"lang_pred": F.lit(None).cast("string"), "score": F.lit(None).cast("double")}).schema
    return documents.mapInArrow(model.predict, schema).withColumns(
        {k: F.when(letters, F.col(k)).otherwise(v) for k, v in nothing.items()}
    )
