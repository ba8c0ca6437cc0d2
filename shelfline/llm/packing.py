"""Packing documents into as few token sequences of a fixed length as possible.

Lengths are whole numbers up to the capacity, so the packing is planned on their histogram, which
is small whatever the corpus.  Large pieces are put into groups of about equal cardinality and each
counts as long as the longest of its group.  That leaves few sizes, for which the best mix of
configurations (sets of sizes that fit into one sequence) is a small linear program.  Actual pieces,
which are at most that long, then take the places of their group, and what is left over and the
small pieces go where they fit best.  The plan is a table of ranges, "pieces number a to b of length
l stand in sequences from s at offset o"; Spark numbers the pieces of each length and joins them to it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.bpe import ByteBpe
from shelfline.llm.texts import slices, text_bytes
from shelfline.operators.ranking import rank_rows

# Pieces above this part of a sequence are large; at most two of them fit into one.
LARGE = 0.45
GROUPS = 16
PLAN_SCHEMA = "length long, first long, last long, sequence long, each long, offset long"


def _piece_batches(
    bpe: ByteBpe, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 2 << 20):
        ids, rows = bpe.encode(*text_bytes(batch.column("text")))
        ids = np.insert(ids, rows[1:], end_id).astype("<u4")
        rows = rows + np.arange(len(rows))
        lengths = np.diff(rows)
        pieces = -(-lengths // capacity)
        which = np.repeat(np.arange(len(pieces)), pieces)
        number = np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        head = (lengths - (pieces - 1) * capacity)[which]
        start = np.where(number == 0, 0, head + (number - 1) * capacity)
        length = np.where(number == 0, head, capacity)
        data, at = memoryview(ids.view(np.uint8)), (rows[which] + start) * 4
        crc = [zlib.crc32(data[a : a + n]) for a, n in zip(at.tolist(), (length * 4).tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(which)), *map(pa.array, (number.astype(np.int32), start, length)),
             pa.array(crc, pa.int64())],
            names=["doc_id", "piece", "start", "length", "ids_crc32"],
        )


def token_pieces(documents: DataFrame, bpe: ByteBpe, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Cut every text's tokens, closed by ``end_id``, into pieces of at most ``capacity``.

    Only the first piece of a document can be shorter.  A null or empty text is the end token alone.
    ``ids_crc32`` is the checksum of the piece's ids as little-endian unsigned 32-bit integers.
    Repeated rows give repeated pieces; columns other than ``doc_id`` and ``text`` are left out.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        partial(_piece_batches, bpe, capacity, end_id),
        f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long",
    )


def _group_sizes(counts: np.ndarray, large: int, groups: int) -> list[tuple[int, int]]:
    """(lowest, highest) length of each group of large pieces; groups hold about equally many pieces."""
    lengths = np.flatnonzero(counts)
    lengths = lengths[lengths > large]
    if not len(lengths):
        return []
    total = np.cumsum(counts[lengths])
    of = np.minimum((total - 1) * groups // total[-1], groups - 1)
    return [(int(lengths[of == g][0]), int(lengths[of == g][-1])) for g in np.unique(of)]


def _configurations(sizes: np.ndarray, need: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Which sets of sizes to fill sequences with, and how often: a linear program's solution, rounded down.

    The simplex method starts from one size a sequence.  All configurations are listed, so the most
    useful one to bring in is found by adding up the present worth of its sizes.
    """
    n = len(sizes)
    padded = np.append(sizes, 0)
    most = int(capacity // sizes.min())
    every = np.array(list(combinations_with_replacement(range(n + 1), most)))
    every = every[padded[every].sum(axis=1) <= capacity]
    basis, chosen, amount = np.eye(n), [(i,) for i in range(n)], need.astype(float)
    for _ in range(200 * n):
        worth = np.append(np.linalg.solve(basis.T, np.ones(n)), 0)
        gain = worth[every].sum(axis=1)
        best = int(gain.argmax())
        if gain[best] <= 1 + 1e-9:
            break
        members = tuple(int(i) for i in every[best] if i < n)
        column = np.bincount(members, minlength=n).astype(float)
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        amount = np.maximum(amount - step * change, 0)
        amount[out], basis[:, out], chosen[out] = step, column, members
    return [(members, int(x + 1e-6)) for members, x in zip(chosen, amount, strict=True) if int(x + 1e-6)]


class _Plan:
    """Ranges of pieces placed so far, and the open sequences by free space, as ranges too."""

    def __init__(self, counts: np.ndarray, capacity: int) -> None:
        self.left, self.used = counts.copy(), np.zeros_like(counts)
        self.capacity, self.sequences = capacity, 0
        self.ranges: list[tuple[int, int, int, int, int, int]] = []
        self.free: dict[int, list[tuple[int, int]]] = {}
        self.sizes: list[int] = []

    def place(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        first = int(self.used[length])
        self.ranges.append((length, first, first + count, sequence, each, offset))
        self.used[length] += count
        self.left[length] -= count

    def open(self, space: int, sequence: int, count: int) -> None:
        if space and count:
            if space not in self.free:
                insort(self.sizes, space)
            self.free.setdefault(space, []).append((sequence, count))

    def fill(self, members: list[tuple[int, int]], times: int) -> None:
        """Put actual pieces, longest first, into ``times`` new sequences with places for these groups."""
        done = 0
        while done < times:
            lengths, run = [], times - done
            taken: dict[int, int] = {}
            for low, high in members:
                length = high
                while length >= low and self.left[length] <= taken.get(length, 0):
                    length -= 1
                if length < low:
                    continue
                lengths.append(length)
                taken[length] = taken.get(length, 0) + 1
            if not lengths:
                return
            run = min(run, *(int(self.left[x]) // k for x, k in taken.items()))
            offset = 0
            for length in lengths:
                self.place(length, run, self.sequences, 1, offset)
                offset += length
            self.open(self.capacity - offset, self.sequences, run)
            self.sequences += run
            done += run

    def best_fit(self, length: int) -> None:
        """Put all remaining pieces of this length where the least space stays free."""
        while count := int(self.left[length]):
            at = bisect_left(self.sizes, length)
            if at == len(self.sizes):
                each = self.capacity // length
                self.open(self.capacity, self.sequences, -(-count // each))
                self.sequences += -(-count // each)
                continue
            space = self.sizes[at]
            sequence, some = self.free[space].pop()
            if not self.free[space]:
                del self.free[space], self.sizes[at]
            each = min(space // length, count)
            full = min(some, count // each)
            self.place(length, full * each, sequence, each, self.capacity - space)
            self.open(space - each * length, sequence, full)
            self.open(space, sequence + full, some - full)


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[l]`` pieces of each length l; ranges as in PLAN_SCHEMA, ``each`` pieces to a sequence."""
    plan = _Plan(counts, capacity)
    large = int(capacity * LARGE)
    plan.fill([(capacity, capacity)], int(counts[capacity]))
    groups = _group_sizes(plan.left, large, GROUPS)
    if groups:
        need = np.array([plan.left[low : high + 1].sum() for low, high in groups])
        for members, times in _configurations(np.array([high for _, high in groups]), need, capacity):
            plan.fill([groups[i] for i in members], times)
    for length in range(capacity, 0, -1):
        plan.best_fit(length)
    return plan.ranges


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Pieces stand in their sequence without gaps, from offset 0.  No rows in, no rows out; repeated
    rows get places of their own.  ``doc_id`` and ``piece`` order the pieces of equal length.
    """
    spark = pieces.sparkSession
    ranked = rank_rows(pieces, ["length"], [F.col("doc_id").asc_nulls_first(), F.col("piece")], "__rank", rank_type="long")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in ranked.groupBy("length").count().collect():  # at most one row for each length
        counts[length] = n
    plan = spark.createDataFrame(plan_sequences(counts, capacity), PLAN_SCHEMA).withColumnRenamed("length", "__length")
    plan = plan.withColumnRenamed("offset", "__offset")
    index = F.col("__rank") - 1 - F.col("first")
    # The plan has a few ranges for each length up to the capacity, however many pieces there are.
    return (
        ranked.join(
            F.broadcast(plan),
            (F.col("length") == F.col("__length")) & (F.col("__rank") > F.col("first")) & (F.col("__rank") <= F.col("last")),
        )
        .withColumn("sequence_id", F.col("sequence") + F.floor(index / F.col("each")))
        .withColumn("offset", F.col("__offset") + index % F.col("each") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )
