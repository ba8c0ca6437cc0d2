"""Near-duplicate embeddings: all pairs of vectors whose cosine reaches a threshold, tile by tile.

Vectors are scaled to length one and rotated so that their principal components come first.  Two
tiles are compared on the leading dimensions; what the others could still add to a cosine is at most
the product of the vectors' remaining norms.  Pairs that cannot reach the threshold drop out, and a
tile is left as soon as no pair remains.  Pairs that remain are computed in double precision.

Equal vectors count as one until the end, however many there are.  The others are dealt into cells by
the centre that is most like them, and a vector is only compared with cells that may hold a partner:
those whose border with its own cell is near enough.  So the work follows how densely vectors lie;
it grows with the square of their number only where they lie close together or have no structure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.components import connected_components
from shelfline.llm.texts import mix
from shelfline.session import ensure_checkpoint_dir

# Cells hold about this many vectors; larger ones are split into blocks of this size.
BLOCK = 4096
# There are at most this many cells, so their centres are small enough to send to every task.
CELLS = 1000
TILE = 1024
# Dimensions are added in steps of this many.
LEADING = 16
# The rotation is fitted on this many vectors; any rotation gives the same links.
PCA_VECTORS = 5_000


def principal_axes(vectors: np.ndarray, size: int) -> np.ndarray:
    """An orthogonal matrix whose first columns span most of the vectors' variation."""
    if not len(vectors):
        return np.eye(size)
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def tile_links(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (rotated unit vectors) whose cosine is at least ``threshold``."""
    size = a.shape[1]
    short_a, short_b = a.astype(np.float32), b.astype(np.float32)
    norms = [np.sqrt(np.maximum(np.cumsum(x[:, ::-1] ** 2, axis=1)[:, ::-1], 0)).astype(np.float32) for x in (a, b)]
    so_far = np.zeros((len(a), len(b)), np.float32)
    for first in range(0, size, LEADING):
        last = min(first + LEADING, size)
        so_far += short_a[:, first:last] @ short_b[:, first:last].T
        rest = np.outer(norms[0][:, last], norms[1][:, last]) if last < size else np.float32(0)
        left = np.flatnonzero((so_far + rest).ravel() >= threshold - 1e-4)
        if len(left) * size <= so_far.size:
            break
    i, j = np.divmod(left, len(b))
    keep = np.zeros(len(left), bool)
    for some in range(0, len(left), 1 << 16):
        part = slice(some, some + (1 << 16))
        keep[part] = np.einsum("ij,ij->i", a[i[part]], b[j[part]]) >= threshold
    return i[keep], j[keep]


def smallest_linked(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each row, the smallest id that it reaches over the links (i, j)."""
    best = ids.copy()
    while True:
        before = best.copy()
        np.minimum.at(best, i, before[j])
        np.minimum.at(best, j, before[i])
        if (best == before).all():
            return best


def unit_vectors(embeddings: pd.Series, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors scaled to length one and filled up with zeros to ``size``, and their own sizes."""
    sizes = embeddings.map(len).to_numpy()
    vectors = np.zeros((len(sizes), size))
    for n in np.unique(sizes):
        vectors[sizes == n, :n] = np.stack(embeddings[sizes == n])
    # Dividing by the largest component first keeps squares from running over or vanishing.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True), sizes


def nearest_cells(vectors: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Each unit vector's cell, and which cells may hold a vector whose cosine with it reaches ``threshold``.

    Such a vector is at most ``reach`` away, and it lies on its own cell's side of the plane between
    the two centres; so a cell is out of the question if that plane is farther away than ``reach``.
    """
    likeness = vectors @ centres.T
    cell = likeness.argmax(axis=1)
    reach = np.sqrt(max(2 - 2 * threshold, 0))
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    ahead = likeness[np.arange(len(cell)), cell][:, None] - likeness
    return cell, ahead <= reach * apart[cell] + 1e-6


def _placed(threshold: float, centres: np.ndarray, parts: np.ndarray | None, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cell of every vector; or, given each cell's number of blocks, its block and the blocks to compare it with."""
    for frame in frames:
        for first in range(0, len(frame), TILE):
            some = frame.iloc[first : first + TILE].reset_index(drop=True)
            cell, near = nearest_cells(unit_vectors(some["embedding"], centres.shape[1])[0], centres, threshold)
            if parts is None:
                yield pd.DataFrame({"cell": cell})
                continue
            dealt = mix(some["id"].to_numpy().view(np.uint64)) % parts[cell].astype(np.uint64)
            some["block"] = (np.cumsum(parts) - parts)[cell] + dealt.astype(np.int64)
            some["others"] = [np.flatnonzero(blocks) for blocks in np.repeat(near, parts, axis=1)]
            yield some


def _compare(threshold: float, axes: np.ndarray, key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    """All links between two blocks (or within one): per vector their number and the smallest id reached.

    A vector that stands for ``n`` equal ones is ``n`` links for each of its partners.
    """
    left, right = key
    group = group.sort_values("id", ignore_index=True)
    ids, block, copies = (group[c].to_numpy() for c in ("id", "block", "n"))
    vectors, sizes = unit_vectors(group["embedding"], len(axes))
    vectors = np.hstack([vectors @ axes, np.zeros((len(ids), 1))])
    rows, columns = np.flatnonzero(block == left), np.flatnonzero(block == right)
    found = []
    for r in range(0, len(rows), TILE):
        for c in range(r if left == right else 0, len(columns), TILE):
            some, others = rows[r : r + TILE], columns[c : c + TILE]
            i, j = tile_links(vectors[some], vectors[others], threshold)
            i, j = some[i], others[j]
            found.append(np.stack([i, j])[:, ((i < j) | (left != right)) & (sizes[i] == sizes[j])])
    i, j = np.concatenate(found, axis=1) if found else np.zeros((2, 0), int)
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, i, copies[j])
    np.add.at(links, j, copies[i])
    out = pd.DataFrame({"id": ids, "n_links": links, "smallest": smallest_linked(ids, i, j)})
    return out[links > 0]


def link_embeddings(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per ``vec_id``: how many others it is linked with, its component, and whether it is kept.

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing, and
    vectors of different sizes do not link.  If a ``vec_id`` repeats, its smallest vector counts.
    Rows without a ``vec_id`` are left out; other columns are not read.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    vectors = embeddings.where("vec_id is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    # Two hashes name a vector: equal vectors, and in practice only they, have equal names.
    name = F.struct(F.xxhash64("embedding").alias("first"), F.xxhash64(F.lit(1), "embedding").alias("second"))
    vectors = vectors.withColumn("name", F.when(usable, name)).checkpoint()
    distinct = (
        vectors.where("name is not null")
        .groupBy("name")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n"), F.first("embedding").cast("array<double>").alias("embedding"))
        .checkpoint()
    )
    count, size = distinct.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not count:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = distinct.where(F.size("embedding") == size).orderBy(F.xxhash64("id")).limit(PCA_VECTORS)
    known, _ = unit_vectors(sample.select("embedding").toPandas()["embedding"], size)  # at most PCA_VECTORS
    axes = principal_axes(known, size)
    centres = known[: min(-(-count // BLOCK), CELLS)]

    def cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _placed(threshold, centres, None, frames)

    parts = np.ones(len(centres), np.int64)
    if len(centres) > 1:
        for cell, members in distinct.select("embedding").mapInPandas(cells, "cell int").groupBy("cell").count().collect():
            parts[cell] = -(-members // BLOCK)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _placed(threshold, centres, parts, frames)

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return _compare(threshold, axes, key, group)

    compared = (
        distinct.select("id", "n", "embedding")
        .mapInPandas(place, "id long, n long, embedding array<double>, block int, others array<int>")
        .select("id", "n", "embedding", "block", F.explode("others").alias("other"))
        .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
        .drop("other")
        .groupBy("left", "right")
        .applyInPandas(compare, "id long, n_links long, smallest long")
        .checkpoint()
    )
    components = connected_components(compared.select(F.col("id").alias("a"), F.col("smallest").alias("b")))
    links = compared.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    found = (
        distinct.select("name", "id", "n")
        .join(links.hint("merge"), "id", "left")
        .join(components.hint("merge"), "id", "left")
        .select(
            "name",
            (F.col("n") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    return (
        vectors.select("vec_id", "name")
        .join(found.hint("merge"), "name", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
