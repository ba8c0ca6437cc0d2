"""Token ids of a corpus in binary files, in which frequent ids take less space.

Ids are written in frames.  A frame lists its distinct ids, the most frequent first, and then writes each
id as its place in that list, so it can be read alone and its common ids take one byte, whatever its
language.  Places take one to four whole bytes.  How many is said in a control byte for every four ids,
and control bytes stand apart from the others, so a table turns each of them into the places of sixteen
bytes at once.

A folder of ``write_token_files`` holds

- ``ids/``: the files, in ascending ``doc_id``.  A file is a row of frames, each followed by a line
  feed.  A frame is five 64-bit integers (its documents, ids, distinct ids, and the bytes of data of the
  list and of the places), then for all documents their ``doc_id``, their number of ids (64-bit integers)
  and whether they have a ``doc_id`` (a byte), then the list and the places, each as control bytes and
  data.  All integers are little-endian.
- ``files``: for each file how many ids stand in the files before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.bpe import ByteBpe, binary_rows
from shelfline.llm.texts import slices, text_bytes

# A frame holds the ids of about this many bytes of text, or of one longer text, and a file so many frames.
FRAME_BYTES = 1 << 20
FRAMES_PER_FILE = 32

CODES = np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3
GROUP_BYTES = CODES.sum(axis=1) + 4
# For each control byte, where each of the 16 bytes of four integers stands in their data; -1 for a zero.
PLACES = np.where(
    np.arange(4) <= CODES[:, :, None], (np.cumsum(CODES + 1, axis=1) - CODES - 1)[:, :, None] + np.arange(4), -1
).reshape(256, 16)


def pack_integers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit integers."""
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for limit in (0xFF, 0xFFFF, 0xFFFFFF):
        codes[: len(values)] += values > limit
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    used = np.arange(4) <= codes[: len(values), None]
    return (codes.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8), data[used]


def unpack_integers(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` integers that ``pack_integers`` wrote."""
    sizes = GROUP_BYTES[control]
    places = PLACES[control]
    at = np.where(places < 0, -1, places + (np.cumsum(sizes) - sizes)[:, None])
    # The last group may be short; what it reads beyond the data is cut off.
    padded = np.append(data, np.zeros(5, np.uint8))
    return padded[at].view("<u4").ravel()[:count]


def _frames(bpe: ByteBpe, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", FRAME_BYTES):
        ids, rows = bpe.encode(*text_bytes(batch.column("text")))
        ids = np.insert(ids, rows[1:], end_id)
        counts = np.bincount(ids)
        listed = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype(np.uint32)
        place = np.zeros(len(counts), np.uint32)
        place[listed] = np.arange(len(listed))
        packed = [*pack_integers(listed), *pack_integers(place[ids])]
        docs = batch.column("doc_id")
        head = np.array([len(docs), len(ids), len(listed), len(packed[1]), len(packed[3])])
        numbers = [x.astype("<i8") for x in (head, docs.fill_null(0).to_numpy(), np.diff(rows) + 1)]
        parts = [*numbers, docs.is_valid().to_numpy(zero_copy_only=False), *packed]
        yield pa.RecordBatch.from_arrays([pa.array([b"".join(x.tobytes() for x in parts)], pa.binary())], names=["frame"])


class Frame:
    """A frame that starts at byte ``at`` of a file."""

    def __init__(self, content: np.ndarray, at: int) -> None:
        docs, self.n_ids, self.n_listed, *sizes = np.frombuffer(content[at : at + 40].tobytes(), "<i8").tolist()
        lengths = [8 * docs, 8 * docs, docs, -(-self.n_listed // 4), sizes[0], -(-self.n_ids // 4), sizes[1]]
        ends = at + 40 + np.cumsum(lengths)
        names, counts, given, *self.packed = np.split(content[at + 40 : ends[-1]], ends[:-1] - at - 40)
        self.doc_ids, self.counts = (np.frombuffer(x.tobytes(), "<i8") for x in (names, counts))
        self.given, self.end = given > 0, int(ends[-1]) + 1

    def ids(self) -> np.ndarray:
        listed = unpack_integers(*self.packed[:2], self.n_listed)
        return listed[unpack_integers(*self.packed[2:], self.n_ids)]


def read_frames(content: np.ndarray) -> Iterator[Frame]:
    at = 0
    while at < len(content):
        frame = Frame(content, at)
        yield frame
        at = frame.end


def _file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, rows = text_bytes(batch.column("content"))
        sizes = [sum(f.n_ids for f in read_frames(data[a:b])) for a, b in zip(rows[:-1], rows[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(sizes, pa.int64())], names=["name", "n_ids"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content, rows = text_bytes(batch.column("content"))
        for name, a, b in zip(batch.column("name"), rows[:-1].tolist(), rows[1:].tolist(), strict=True):
            before = 0
            for frame in read_frames(content[a:b]):
                ends = np.append(0, np.cumsum(frame.counts))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(name, len(ends) - 1), pa.array(frame.doc_ids, mask=~frame.given), pa.array(before + ends[:-1]),
                     pa.array(frame.counts), binary_rows(frame.ids().astype("<u4").view(np.uint8), ends * 4)],
                    names=["name", "doc_id", "place", "n_tokens", "ids"],
                )
                before += frame.n_ids


def _files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{path}/ids")
    return files.select(F.substring_index("path", "/", -1).alias("name"), "content")


def write_token_files(documents: DataFrame, bpe: ByteBpe, path: str, end_id: int = 2) -> None:
    """Write the ids of every text, closed by ``end_id``, to the new folder ``path`` in ascending ``doc_id``.

    Strings that look like special tokens are ordinary text.  A null or empty text has the end id alone.  Rows without a
    ``doc_id`` come first, and rows that repeat one all stay, ordered by text.  Other columns are not read.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _frames(bpe, end_id, batches)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    # The text writer writes bytes as they are and ends each frame with a line feed.
    frames = ordered.mapInArrow(write, "frame binary").select(F.col("frame").cast("string"))
    frames.write.option("maxRecordsPerFile", FRAMES_PER_FILE).text(f"{path}/ids")

    # One row for each file.
    sizes = {name: n for name, n in _files(spark, path).mapInArrow(_file_sizes, "name string, n_ids long").collect()}
    names = sorted(sizes, key=lambda name: [int(n) for n in re.fullmatch(r"part-(\d+)-.*c(\d+)\.txt", name).groups()])
    before = np.cumsum([0, *(sizes[n] for n in names)]).tolist()
    starts = spark.createDataFrame(list(zip(names, before, strict=False)), "name string, start long")
    starts.coalesce(1).write.parquet(f"{path}/files")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` is binary, each id a little-endian unsigned 32-bit integer.
    """
    rows = _files(spark, path).mapInArrow(_documents, "name string, doc_id long, place long, n_tokens long, ids binary")
    starts = spark.read.parquet(f"{path}/files")
    return rows.join(starts, "name").select("doc_id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", "ids")
