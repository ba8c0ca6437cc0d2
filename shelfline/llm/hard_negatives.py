"""Hard negatives for training embeddings, found with an inverted multi-index.

For each anchor, positives are its best-scoring rows of the same label, and hard negatives the best
rows of other labels that score somewhat lower than a positive.  A score is an inner product.

Vectors are cut into two halves with a codebook each, and a row lies in the cell of its two nearest
codes.  No row of a cell can score higher than the sum of two bounds, one for each half: the code's
own score and the anchor's length times the radius of the code's rows.  A heap visits the cells from
the highest bound down, and the search ends once the bound is below every score still looked for.  So
the result is exact, however coarse the codebooks are.

Rows lie in shards and anchors in blocks; each shard meets each block in one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.session import ensure_checkpoint_dir

# Codes for each half; they are fitted on this many rows.
CODES = 16
CODEBOOK_ROWS = 5_000
SHARD = 1 << 14
ANCHORS = 1 << 12
# Cells are scored together once they hold this many rows.
SCORED = 1_024
# Products of components below this, added up, are exact in double precision.
EXACT = float(1 << 53)


def codebook(points: np.ndarray, codes: int = CODES) -> np.ndarray:
    """Centres of ``points`` by a few rounds of k-means."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(codes, len(distinct))).astype(int)].astype(float)
    for _ in range(8):
        nearest = nearest_code(points, centres)
        for code in np.unique(nearest):
            centres[code] = points[nearest == code].mean(axis=0)
    return centres


def nearest_code(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


class MultiIndex:
    """The rows of one shard by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> None:
        self.half = books[0].shape[1]
        halves = vectors[:, : self.half].astype(float), vectors[:, self.half :].astype(float)
        codes = [nearest_code(x, book) for x, book in zip(halves, books, strict=True)]
        self.used, self.radii = [], []
        for x, book, code in zip(halves, books, codes, strict=True):
            radius = np.zeros(len(book))
            np.maximum.at(radius, code, np.linalg.norm(x - book[code], axis=1))
            used = np.unique(code)
            self.used.append((used, book[used]))
            self.radii.append(radius[used])
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        names, first, count = np.unique(cell[order], return_index=True, return_counts=True)
        self.cells = {divmod(int(c), len(books[1])): (a, a + n) for c, a, n in zip(names, first, count, strict=True)}

    def cells_by_bound(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(bound, first row, last row) of the cells with rows, the highest bound first."""
        bounds, codes = [], []
        for part, (used, book), radii in zip((anchor[: self.half], anchor[self.half :]), self.used, self.radii, strict=True):
            bound = book @ part + np.linalg.norm(part) * radii
            order = np.argsort(-bound, kind="stable")
            bounds.append(bound[order].tolist())
            codes.append(used[order].tolist())
        # Each pair of places comes from one other: the same first half and the next second one, or the next
        # first half with the best second one.
        heap = [(-bounds[0][0] - bounds[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if span := self.cells.get((codes[0][i], codes[1][j])):
                yield -bound, *span
            if j + 1 < len(codes[1]):
                heapq.heappush(heap, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(codes[0]):
                heapq.heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))

    def best(
        self, anchor: np.ndarray, takes: list[tuple[int | None, int | None]], allowed: np.ndarray, count: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest, highest) of scores, ids and scores of its ``count`` best ``allowed`` rows.

        None leaves a window open; of equal scores the smaller ids win.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(takes)
        open_windows = set(range(len(takes)))
        spans: list[np.ndarray] = []
        waiting = 0
        real = anchor.astype(float)
        # Room for rounding in the bounds; scores themselves are whole numbers.
        slack = 0.5 + 1e-9 * np.linalg.norm(real) * float(np.abs(self.vectors).max(initial=0))

        def score() -> None:
            rows = np.concatenate(spans)
            rows = rows[allowed[rows]]
            scores = (self.vectors[rows] @ anchor).astype(np.int64)
            for w in open_windows:
                low, high = takes[w]
                fits = np.ones(len(rows), bool)
                if high is not None:
                    fits &= scores <= high
                if low is not None:
                    fits &= scores >= low
                ids, points = (np.concatenate(x) for x in zip(found[w], (self.ids[rows[fits]], scores[fits]), strict=True))
                order = np.lexsort((ids, -points))[:count]
                found[w] = ids[order], points[order]

        for bound, first, last in self.cells_by_bound(real):
            if waiting >= SCORED:
                score()
                spans, waiting = [], 0
            # Rows that wait for their scores can only end more windows.
            for w in list(open_windows):
                low, scores = takes[w][0], found[w][1]
                full = len(scores) == count and bound + slack < scores[-1]
                if full or (low is not None and bound + slack < low):
                    if spans:
                        score()
                        spans, waiting = [], 0
                    open_windows.discard(w)
            if not open_windows:
                break
            spans.append(np.arange(first, last))
            waiting += last - first
        if spans and open_windows:
            score()
        return found


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(lengths), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    # Integer products are slow; doubles hold them exactly unless components are very large.
    return out.astype(float) if size * float(np.abs(out).max(initial=0)) ** 2 < EXACT else out


def _search(
    books: tuple[np.ndarray, np.ndarray], count: int, windows: tuple[float, float] | None, rows: pa.Table, anchors: pa.Table
) -> pa.Table:
    """The best rows of a shard for each anchor: of its own label, or of others within each positive's window."""
    size = books[0].shape[1] + books[1].shape[1]
    out: list[tuple[np.ndarray, ...]] = []
    if rows.num_rows and anchors.num_rows:
        vectors, wanted = _matrix(rows["vector"], size), _matrix(anchors["anchor"], size)
        if vectors.dtype != wanted.dtype:
            vectors, wanted = vectors.astype(np.int64), wanted.astype(np.int64)
        index = MultiIndex(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors, books)
        ids, labels = anchors["anchor_id"].to_numpy(), anchors["anchor_label"].to_numpy()
        positives = anchors["positives"].to_pylist() if windows else [[None]] * len(ids)
        for own, label, anchor, others in zip(ids.tolist(), labels.tolist(), wanted, positives, strict=True):
            same = index.labels == label
            if windows:
                low, high = windows
                # Lowest and highest whole score, by whole numbers alone.
                takes = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in others]
                names = [p["vec_id"] for p in others]
                found = index.best(anchor, takes, ~same, count)
            else:
                names = [None]
                found = index.best(anchor, [(None, None)], same & (index.ids != own), count)
            for name, (best, scores) in zip(names, found, strict=True):
                out.append((np.full(len(best), own), np.full(len(best), name if name is not None else 0), best, scores))
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 4
    return pa.table(dict(zip(("anchor_id", "positive_id", "vec_id", "score"), columns, strict=True)))


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """``best``: the ``count`` best rows of all shards for each of ``keys``, in order."""
    order = F.struct((-F.col("score")).alias("below"), "vec_id", "score")
    best = F.slice(F.array_sort(F.collect_list(order)), 1, count)
    return found.groupBy(*keys).agg(F.transform(best, lambda x: F.struct(x["vec_id"].alias("vec_id"), x["score"].alias("score"))).alias("best"))


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)
) -> DataFrame:
    """The best negatives that score from ``window[0]`` to ``window[1]`` percent of a positive's score.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (an array of long, whose products must fit a
    long); ``is_anchor`` chooses anchors by these columns.  An anchor's positives are the ``positives``
    best other rows of its label, and for each of them the ``negatives`` best rows of other labels in
    the window are returned: anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Higher scores come first, and the smaller ``vec_id`` among equal ones.

    Rows with a null id, label, vector or component take no part.  Shorter vectors count as if they
    ended in zeros.  If a ``vec_id`` repeats, the row with the smallest label and vector counts.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    whole = F.forall("vector", lambda x: x.isNotNull())
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
    usable = usable.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row")).select("vec_id", "row.*")
    usable = usable.withColumn("anchor", F.coalesce(is_anchor, F.lit(False)))
    rows, anchors, size = usable.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(F.size("vector"))).first()
    size = max(size or 0, 2)
    sample = usable.orderBy(F.xxhash64("vec_id")).limit(CODEBOOK_ROWS).select("vector").toArrow()  # at most CODEBOOK_ROWS
    known = _matrix(sample["vector"], size).astype(float) if sample.num_rows else np.zeros((1, size))
    books = codebook(known[:, : size // 2]), codebook(known[:, size // 2 :])
    shards, blocks = max(-(-rows // SHARD), 1), max(-(-anchors // ANCHORS), 1)

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    stored = usable.select("vec_id", "label", "vector", shard.alias("shard"), numbers(blocks).alias("block"))

    def search(asked: DataFrame, count: int, percent: tuple[int, int] | None) -> DataFrame:
        asked = asked.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int")).withColumn("shard", numbers(shards))
        both = stored.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
        return both.applyInArrow(partial(_search, books, count, percent), "anchor_id long, positive_id long, vec_id long, score long")

    # Names of their own: both sides of a cogroup come from the same table.
    names = {"vec_id": "anchor_id", "label": "anchor_label", "vector": "anchor"}
    asked = usable.where("anchor").select(*(F.col(c).alias(name) for c, name in names.items()))
    best = _first(search(asked, positives, None), ["anchor_id"], positives).withColumnRenamed("best", "positives").checkpoint()
    found = _first(search(asked.join(best, "anchor_id"), negatives, window), ["anchor_id", "positive_id"], negatives)
    scores = best.select("anchor_id", F.inline("positives").alias("positive_id", "positive_score"))
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "positive_score", F.posexplode("best").alias("place", "negative")
    ).select(
        "anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("negative.vec_id").alias("negative_id"),
        "positive_score", F.col("negative.score").alias("negative_score"),
    )
