"""Substring de-duplication by words, with suffix automata of reference shards.

An automaton of a shard's text reads a document word by word and knows at each word how long the
longest match that ends there is.  Where it reaches the window, the words are a repeated span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.passages import Passages, covered, with_spans, words
from shelfline.llm.texts import slices, text_bytes, word_spans

WINDOW = 50


class SuffixAutomaton:
    """All substrings of some sequences; every state stands for substrings with the same continuations."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for item in sequence:
                last = self._extend(last, item)

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _split(self, state: int, item: int, target: int) -> int:
        """Give the shorter substrings of ``target`` that ``state`` leads to a state of their own."""
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(item) == target:
            self.next[state][item] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, item: int) -> int:
        target = self.next[last].get(item)
        if target is not None:  # an earlier sequence has this substring
            return target if self.length[target] == self.length[last] + 1 else self._split(last, item, target)
        new = self._state(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and item not in self.next[state]:
            self.next[state][item] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][item]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, item, target)
        return new

    def matches(self, sequence: list[int]) -> list[int]:
        """For each item, the length of the longest match that ends with it."""
        following, link, lengths = self.next, self.link, self.length
        state = size = 0
        out = []
        for item in sequence:
            target = following[state].get(item)
            while target is None and state:
                state = link[state]
                size = lengths[state]
                target = following[state].get(item)
            if target is not None:
                state, size = target, size + 1
            out.append(size)
        return out


def in_references(references: list[np.ndarray], window: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function that says for each window of a sequence whether one of the references has it."""
    automaton = SuffixAutomaton([r.tolist() for r in references])
    return lambda items: np.array(automaton.matches(items.tolist())[window - 1 :]) >= window


def _removed(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, rows = text_bytes(batch.column("text"))
        starts, ends, first = word_spans(data, rows)
        raw = data.tobytes()
        kept, removed = [], []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            a, b = first[i], first[i + 1]
            gone = covered(b - a, spans, window)
            keep = ~gone
            kept.append(b" ".join([raw[s:e] for s, e in zip(starts[a:b][keep].tolist(), ends[a:b][keep].tolist(), strict=True)]))
            removed.append(int(gone.sum()))
        given = [c for c in batch.schema.names if c != "spans"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in given), pa.array(np.diff(first)), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=[*given, "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_words(documents: DataFrame, window: int = WINDOW, keep_rows: bool = False) -> DataFrame:
    """Remove from each text every word in a run of ``window`` words that also starts in an earlier document.

    "Earlier" means a smaller ``doc_id``; runs are judged on the texts as given.  Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept_text``, the other words joined by one space.  With ``keep_rows``
    also ``text`` and, in the struct ``row``, all other columns.  A null text has no words.  Rows without
    a ``doc_id`` keep all their words.  If an id has several texts, one of them takes part, the same in
    every run, and rows with the others keep all their words too.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "text")).alias("row")
    texts = documents.select("doc_id", "text", *([row] if keep_rows else []))
    joined = with_spans(Passages(words, in_references, window, 256, "uint64"), texts)
    if not keep_rows:
        texts = texts.select("doc_id")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _removed(window, batches):
            yield batch if keep_rows else batch.drop_columns(["text"])

    added = {"n_words": "long", "n_removed": "long", "kept_text": "string"}
    schema = texts.select("*", *(F.lit(None).cast(kind).alias(c) for c, kind in added.items())).schema
    return joined.mapInArrow(remove, schema)
