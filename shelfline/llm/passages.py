"""Passages that recur in other documents: find where they may be, without comparing documents in pairs.

A document is a sequence of items (words or bytes), and a window is ``window`` consecutive items.  In
every window one run of ``gram`` items is its anchor.  Its place follows from where the few items with
the lowest hash stand in the window (a mod-minimizer), so equal windows have equal anchors, and few
runs become anchors.  For each anchor that more than one document has, the first of
them (the smallest ``doc_id``) is the owner.  Documents send the text around such an anchor to a shard
of the owner's text, where it is matched with the owner's own.  Windows that are near an anchor but
not in the owner's text are few; they meet once more by the hash of the whole window.  A window
thus is compared with every document that has it.

An anchor that many documents of one slice of the input have gets an owner within that slice.  Only this
owner goes on to meet the rest of the corpus, so a frequent anchor is never one task's work.  Windows
that a slice's owner lacks may still be in the text of the anchor's first owner, so that one
sends the hashes of its own windows there as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.texts import SpanHasher, mix, slices, text_bytes, word_spans
from shelfline.session import ensure_checkpoint_dir, new_output_dir

POSITION_BITS = 32
# An anchor's place is chosen by runs of about so many items.
CHOOSER = 5
# Anchors only tell where to look, so they go without these bits of their hash, which saves disk.
ANCHOR_CUT = 16
# An anchor that at least so many places in other texts of one slice have gets an owner within that slice.
FREQUENT = 64
ANCHOR_ROWS = "anchor long, doc_id long, start int, owner long, place int"
Batches = Iterator[pa.RecordBatch]


def words(hasher: SpanHasher, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the number of each text's first word."""
    data, rows = text_bytes(column)
    starts, ends, first = word_spans(data, rows)
    return hasher.spans(hasher.sums(data), starts, ends), first


def plain_bytes(hasher: SpanHasher, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return text_bytes(column)


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def thinned(at: np.ndarray, hashes: np.ndarray, width: int) -> np.ndarray:
    """Which anchors to keep where one run of items repeats closely, as in a word written over and over.

    There every place is an anchor.  Some of them are enough, as long as any ``width`` neighbouring
    places that hold one of them still do.
    """
    head = np.ones(len(at), bool)
    head[1:] = (hashes[1:] != hashes[:-1]) | (np.diff(at) > width // 6)
    part = (at - at[np.maximum.accumulate(np.where(head, np.arange(len(at)), 0))]) // max(width // 3, 1)
    keep = head.copy()
    keep[1:] |= part[1:] != part[:-1]
    keep[:-1] |= head[1:]
    keep[-1:] = True
    return keep


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder: like a checkpoint, but compressed."""
    folder = new_output_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class Passages:
    """What tasks do to find windows that start in an earlier document too; it is sent to them as a whole.

    ``items`` turns a text column into items; ``match`` is given one shard's reference sequences and
    one sequence to look up, and says for each of its windows whether a reference has it.  A subclass
    that looks up whole batches needs none.
    """

    def __init__(
        self, items: Callable, match: Callable | None, window: int, shard: int, item_type: str
    ) -> None:
        self.items, self.match = items, match
        self.window, self.shard, self.item_type = window, shard, np.dtype(item_type)
        # The number of places that an anchor can have in a window, and its length.
        self.places = max((window + 1 - CHOOSER) // 2, 1)
        self.gram = window - self.places + 1

    def _places(self, runs: SpanHasher, sums: np.ndarray) -> np.ndarray:
        """Where the anchor of every window starts."""
        size = self.gram - self.places
        at = np.arange(len(sums) - size)
        keys = runs.spans(sums, at, at + size) >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS) | at.astype(np.uint64)
        best = (lowest(keys, self.window - size + 1) & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
        start = at[: len(best)]
        return start + (best - start) % self.places

    def anchors(self, batches: Batches) -> Batches:
        hasher, runs = SpanHasher(), SpanHasher(11)
        for batch in slices(batches, "text"):
            items, rows = self.items(hasher, batch.column("text"))
            n = len(items) - self.window + 1
            if n < 1:
                continue
            sums = runs.sums(items)
            row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[:n]
            chosen = np.unique(self._places(runs, sums)[np.arange(n) + self.window <= rows[row + 1]])
            hashes = runs.spans(sums, chosen, chosen + self.gram)
            keep = thinned(chosen, hashes, self.places)
            chosen, hashes = chosen[keep], hashes[keep]
            row = np.searchsorted(rows, chosen, side="right") - 1
            docs = batch.column("doc_id").to_numpy().astype(np.int64)[row]
            yield from owned_here((hashes >> np.uint64(ANCHOR_CUT)).view(np.int64), docs, chosen - rows[row])

    def fragments(self, batches: Batches) -> Batches:
        """The items around each shared anchor; those of one shard that overlap are one fragment."""
        hasher = SpanHasher()
        reach = self.window - self.gram
        for batch in slices(batches, "text"):
            items, rows = self.items(hasher, batch.column("text"))
            spots = batch.column("spots")
            row = np.repeat(np.arange(batch.num_rows), np.diff(spots.offsets.to_numpy()))
            start, owner, place = (f.to_numpy(zero_copy_only=False) for f in spots.flatten().flatten())
            shard = place // self.shard
            order = np.lexsort((start, shard, owner, row))
            row, owner, shard = row[order], owner[order], shard[order]
            first = np.maximum(start[order] - reach, 0) + rows[row]
            last = np.minimum(start[order] + self.window + rows[row], rows[row + 1])
            new = np.ones(len(row), bool)
            new[1:] = (np.diff(row) != 0) | (np.diff(owner) != 0) | (np.diff(shard) != 0) | (first[1:] > last[:-1])
            heads = np.flatnonzero(new)
            tails = np.append(heads[1:], len(row)) - 1
            parts = [items[a:b].tobytes() for a, b in zip(first[heads].tolist(), last[tails].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner[heads]), pa.array(shard[heads].astype(np.int32)), batch.column("doc_id").take(pa.array(row[heads])),
                 pa.array((first[heads] - rows[row[heads]]).astype(np.int32)), pa.array(parts, pa.binary())],
                names=["owner", "shard", "doc_id", "first", "items"],
            )

    def hashed(self, batches: Batches) -> Batches:
        """The hash of every window of the fragments."""
        runs = SpanHasher(13)
        for batch in batches:
            for doc, first, part in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "first", "items")), strict=True):
                items = np.frombuffer(part, self.item_type)
                at = np.arange(max(len(items) - self.window + 1, 0))
                hashes = runs.spans(runs.sums(items), at, at + self.window).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), pa.array(np.full(len(at), doc)), pa.array((at + first).astype(np.int32))],
                    names=["anchor", "doc_id", "start"],
                )

    def matched(self, batches: Batches) -> Batches:
        """Runs of windows found in the reference (``anchor`` null), and the hash of each other window."""
        runs = SpanHasher(13)
        key, reference = None, None
        for batch in batches:
            ids, starts, counts, hashes = [], [], [], []
            columns = [batch.column(c) for c in ("owner", "shard", "doc_id", "first", "items")]
            for i, (owner, shard, doc, first, part) in enumerate(zip(*(c.to_pylist() for c in columns), strict=True)):
                if (owner, shard) != key:
                    key = (owner, shard)
                    known = [np.frombuffer(x, self.item_type) for x in batch.column("reference")[i].as_py()]
                    reference = self.match(known, self.window)
                items = np.frombuffer(part, self.item_type)
                found = reference(items)
                edge = np.flatnonzero(np.diff(np.concatenate(([0], found.view(np.int8), [0]))))
                begin, end = edge[::2], edge[1::2]
                rest = np.flatnonzero(~found)
                ids += [doc] * (len(begin) + len(rest))
                starts += [begin + first, rest + first]
                counts += [end - begin, np.ones(len(rest), int)]
                hashes += [np.zeros(len(begin), np.int64), runs.spans(runs.sums(items), rest, rest + self.window).view(np.int64)]
            if ids:
                counts, hashes = np.concatenate(counts), np.concatenate(hashes)
                # A window that an earlier text of the batch has too is found; only the first text's goes on.
                hashes[later_here(hashes, np.array(ids))] = 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes, mask=hashes == 0), pa.array(ids, pa.int64()),
                     pa.array(np.concatenate(starts).astype(np.int32)), pa.array(counts.astype(np.int32))],
                    names=["anchor", "doc_id", "start", "count"],
                )


def later_here(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which rows have a hash that a row with a smaller document id has too."""
    names, group = np.unique(hashes, return_inverse=True)
    smallest = np.full(len(names), np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, docs)
    return smallest[group] < docs


def one_text_per_id(documents: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``documents`` with one text for each ``doc_id``, and the rows that give an id another text, if there are any.

    Which text counts follows from its hash, so it is the same in every run.  Rows without an id are in the first part.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.xxhash64("text")
    hashes = documents.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high"))
    several = hashes.where("low != high").select(F.col("doc_id").alias("__id"), F.col("low").alias("__text")).checkpoint()
    if several.isEmpty():
        return documents, None
    marked = documents.join(several, documents["doc_id"] == F.col("__id"), "left")
    other = F.coalesce(F.col("__text") != text, F.lit(False))
    return marked.where(~other).select(documents.columns), marked.where(other).select(documents.columns)


def repeated_windows(finder: Passages, texts: DataFrame) -> DataFrame:
    """(doc_id, spans): runs of windows (start, count) that also start in a document with a smaller id.

    ``texts`` has one text for each ``doc_id``.
    """
    texts = texts.select("doc_id", "text").where("doc_id is not null")
    anchors = texts.mapInArrow(finder.anchors, ANCHOR_ROWS)
    spots = with_owner(anchors).groupBy("doc_id").agg(F.collect_list(F.struct("start", "owner", "place")).alias("spots"))
    fragments = texts.join(spots, "doc_id").mapInArrow(
        finder.fragments, "owner long, shard int, doc_id long, first int, items binary"
    )
    fragments = saved(fragments, "fragments")
    # A reference is at most the owner's own text near one shard.
    reference = fragments.where("doc_id = owner and shard >= 0").groupBy("owner", "shard").agg(F.collect_list("items").alias("reference"))
    matched = (
        fragments.where("doc_id != owner")
        .join(reference, ["owner", "shard"])
        .mapInArrow(finder.matched, "anchor long, doc_id long, start int, count int")
    )
    matched = saved(matched, "matches")
    rest = matched.where("anchor is not null").select("anchor", "doc_id", "start")
    rest = rest.union(fragments.where("shard < 0").mapInArrow(finder.hashed, rest.schema))
    rest = rest.select("*", F.lit(None).cast("long").alias("owner"), F.lit(0).alias("place"))
    rest = with_owner(rest).where("doc_id != owner").select("doc_id", "start", F.lit(1).alias("count"))
    found = matched.where("anchor is null").select("doc_id", "start", "count").union(rest)
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))


def with_spans(finder: Passages, documents: DataFrame) -> DataFrame:
    """``documents`` with the ``spans`` of ``repeated_windows``.

    Where an id has several texts, one of them takes part; rows with another one have no spans.
    """
    texts, others = one_text_per_id(documents)
    joined = texts.join(repeated_windows(finder, texts), "doc_id", "left").select(*documents.columns, "spans")
    return joined if others is None else joined.unionByName(others, allowMissingColumns=True)


def owned_here(anchor: np.ndarray, doc: np.ndarray, start: np.ndarray) -> Batches:
    """ANCHOR_ROWS of one slice: frequent anchors have their owner already, and that owner's rows go on as well.

    Rows that go on have no ``owner``, and their ``place`` is 1 if they stand for others.  Rows with an
    owner need not meet, so they go to any task.
    """
    order = np.lexsort((start, doc, anchor))
    anchor, doc, start = anchor[order], doc[order], start[order]
    heads = np.flatnonzero(np.concatenate((np.ones(min(len(anchor), 1), bool), anchor[1:] != anchor[:-1])))
    group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(anchor))))
    owner, place = doc[heads][group], start[heads][group]
    frequent = (np.bincount(group, doc != owner, len(heads)) >= FREQUENT)[group]
    on = ~frequent | (doc == owner)
    anywhere = mix(mix(doc[frequent].view(np.uint64)) + start[frequent].astype(np.uint64)).view(np.int64)
    columns = [
        np.concatenate((anchor[on], anywhere)),
        np.concatenate((doc[on], doc[frequent])),
        np.concatenate((start[on], start[frequent])).astype(np.int32),
        np.concatenate((np.zeros(on.sum(), np.int64), owner[frequent])),
        np.concatenate((frequent[on], place[frequent])).astype(np.int32),
    ]
    arrays = [pa.array(c) for c in columns]
    arrays[3] = pa.array(columns[3], mask=np.arange(len(columns[3])) < on.sum())
    yield pa.RecordBatch.from_arrays(arrays, names=["anchor", "doc_id", "start", "owner", "place"])


def _owners(batches: Batches) -> Batches:
    """For rows sorted by anchor, doc_id and start: those whose anchor several documents have, with its first place.

    Rows that have an owner stay as they are.  Where a row stands for others, the owner's own rows come
    once more with ``place`` -1.
    """
    names = ["doc_id", "start", "owner", "place"]
    held = np.zeros((5, 0), np.int64)
    for batch in batches:
        decided = batch.column("owner").is_valid()
        settled = batch.filter(decided)
        yield pa.RecordBatch.from_arrays([settled.column(c) for c in names], names=names)
        batch = batch.filter(pc.invert(decided))
        if not batch.num_rows:
            continue
        rows = np.zeros((5, batch.num_rows), np.int64)
        for i, name in enumerate(("anchor", "doc_id", "start", "place")):
            rows[i] = batch.column(name).to_numpy()
        # Besides the row's own values: whether it stands for others, and how often it was put out.
        rows = np.concatenate((held, rows), axis=1)
        anchor, doc, start, leads, done = rows
        heads = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(anchor))))
        owner, place = doc[heads][group], start[heads][group]
        shared = np.bincount(group, doc != owner, len(heads)) > 0
        led = shared & (np.bincount(group, leads, len(heads)) > 0)
        out = shared[group] & (done == 0)
        again = led[group] & (doc == owner) & (done < 2)
        place = np.concatenate((place[out], np.full(again.sum(), -1)))
        out = np.concatenate((np.flatnonzero(out), np.flatnonzero(again)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[out]), pa.array(start[out].astype(np.int32)), pa.array(owner[out]), pa.array(place.astype(np.int32))],
            names=names,
        )
        # The last anchor may go on in the next batch: its owner's rows are enough to go on with.
        last = group == len(heads) - 1
        held = rows[:, last & (doc == owner)].copy()
        held[3] = leads[last].any()
        held[4] = np.maximum(held[4], int(shared[-1]) + int(led[-1]))


def with_owner(anchors: DataFrame) -> DataFrame:
    """(doc_id, start, owner, place) of anchors (ANCHOR_ROWS) in more than one document.

    ``owner`` is the smallest ``doc_id`` that has the anchor and ``place`` its first start there; for
    rows that have an owner already, it is that one.
    """
    ordered = anchors.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    return ordered.mapInArrow(_owners, "doc_id long, start int, owner long, place int")


def covered(length: int, spans: list | None, window: int) -> np.ndarray:
    """Which of a document's items stand in one of the windows of ``spans``."""
    steps = np.zeros(length + 1, np.int32)
    if spans:
        start = np.array([s["start"] for s in spans])
        np.add.at(steps, start, 1)
        np.add.at(steps, start + np.array([s["count"] for s in spans]) + window - 1, -1)
    return np.cumsum(steps[:-1]) > 0
