"""Substring de-duplication by bytes, with suffix arrays sorted by bucket-pointer refinement.

Suffixes first fall into buckets by their leading bytes.  A bucket is then refined by sorting it on
the buckets of the suffixes that start where the known part ends, which doubles the known part, and
refined buckets serve the next refinement.  It stops once the known part is the window: suffixes
that then share a bucket start with the same window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfline.llm.passages import ANCHOR_CUT, Passages, covered, plain_bytes, with_spans
from shelfline.llm.texts import SpanHasher, slices, text_bytes

WINDOW = 50
# Suffixes are first put into buckets by so many bytes.
LEADING = 7
# Fragments are sorted together in slices of about this many bytes.
SLICE = 1 << 18
# References are cut to about this many bytes of an earlier document.
SHARD = 512


def window_buckets(data: np.ndarray, window: int) -> np.ndarray:
    """A bucket number for every window of ``data``; equal windows, and only they, have the same number."""
    known = min(LEADING, window)
    n = len(data) - known + 1
    keys = np.zeros(n, np.int64)
    for k in range(known):
        keys = keys << 8 | data[k : k + n]
    buckets = np.unique(keys, return_inverse=True)[1]
    while known < window:
        step = min(known, window - known)
        n = len(buckets) - step
        pairs = buckets[:n] * np.int64(len(data) + 1) + buckets[step:]
        # A suffix that is alone in its bucket stays so; only shared buckets are sorted again.
        shared = np.bincount(buckets[:n])[buckets[:n]] > 1
        refined = np.empty(n, np.int64)
        keys, refined[shared] = np.unique(pairs[shared], return_inverse=True)
        refined[~shared] = len(keys) + np.arange(n - int(shared.sum()))
        buckets, known = refined, known + step
    return buckets


class BytePassages(Passages):
    """Looks up all fragments of a batch in their references at once: one refinement sorts them together."""

    def matched(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, grams, runs = self.window, SpanHasher(11), SpanHasher(13)
        for batch in slices(batches, "items", SLICE):
            items, rows = text_bytes(batch.column("items"))
            docs, first = (batch.column(c).to_numpy().astype(np.int64) for c in ("doc_id", "first"))
            owner, shard = (batch.column(c).to_numpy().astype(np.int64) for c in ("owner", "shard"))
            # Fragments of one shard have the same reference.
            once = np.unique(np.stack((owner, shard)), axis=1, return_index=True)[1]
            references = batch.column("reference").take(pa.array(once))
            known, ends = text_bytes(references.flatten())
            ids = np.concatenate((np.repeat(owner[once], pc.list_value_length(references).to_numpy()), docs))
            data, bounds = np.concatenate((known, items)), np.concatenate((ends[:-1], rows + len(known)))
            row = np.repeat(np.arange(len(ids)), np.diff(bounds))
            at = np.flatnonzero(np.arange(len(data)) + window <= bounds[row + 1])
            buckets = window_buckets(data, window)[at]
            smallest = np.full(int(buckets.max(initial=0)) + 1, np.iinfo(np.int64).max)
            np.minimum.at(smallest, buckets, ids[row[at]])
            found = smallest[buckets] < ids[row[at]]
            own = at >= len(known)

            inside = np.zeros(len(items) + 2, np.int8)
            inside[at[own & found] - len(known) + 1] = 1
            edge = np.flatnonzero(np.diff(inside))
            begin, end = edge[::2], edge[1::2]
            # A window whose anchor no reference has is not in any other document.
            sums = grams.sums(data)
            rest = at[own & ~found]
            places = self._places(grams, sums)[rest]
            anchors = grams.spans(sums, places, places + self.gram) >> np.uint64(ANCHOR_CUT)
            places = np.arange(min(len(known), len(data) - self.gram + 1))
            shared = np.isin(anchors, grams.spans(sums, places, places + self.gram) >> np.uint64(ANCHOR_CUT))
            rest = rest[shared] - len(known)
            starts = np.concatenate((begin, rest))
            part = np.searchsorted(rows, starts, side="right") - 1
            keys = np.zeros(len(starts), np.int64)
            keys[len(begin) :] = runs.spans(runs.sums(items), rest, rest + window).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, mask=np.arange(len(starts)) < len(begin)), pa.array(docs[part]),
                 pa.array((starts - rows[part] + first[part]).astype(np.int32)),
                 pa.array(np.concatenate((end - begin, np.ones(len(rest), int))).astype(np.int32))],
                names=["anchor", "doc_id", "start", "count"],
            )


def _removed(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, rows = text_bytes(batch.column("text"))
        kept, removed, runs = [], [], []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            text = data[rows[i] : rows[i + 1]]
            gone = covered(len(text), spans, window)
            kept.append(text[~gone].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(rows)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"],
        )


def remove_repeated_bytes(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from each text every byte in a string of ``window`` bytes that also starts in an earlier document.

    "Earlier" means a smaller ``doc_id``; strings are judged on the texts as given and do not cross
    documents.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_bytes``, which need not be valid UTF-8.  A null text is empty.  Rows without a ``doc_id``
    keep all their bytes.  If an id has several texts, one of them takes part, the same in every run, and
    rows with the others keep all their bytes too.
    """
    joined = with_spans(BytePassages(plain_bytes, None, window, SHARD, "uint8"), documents.select("doc_id", "text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _removed(window, batches)

    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
