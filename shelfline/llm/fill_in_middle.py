"""Fill-in-the-middle training texts, made from texts that are stored in seekable compressed frames.

A text is stored as zstandard frames that can be read alone, each with the number of lines and
characters before it.  To move a text's middle to its end, only the frames in which it is cut are read;
all others are passed on as they are.  The result is a list of frames again, which joined are one
zstandard stream, so no step holds more than a frame of a text in plain form.

The text is cut after whole lines into prefix, middle and suffix.  Which lines, and the order in which
the parts are written, follow from the hash of a seed and the ``doc_id``.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.texts import slices, text_bytes

# Frames hold about this many bytes of text.
FRAME = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
FRAMES_TYPE = "array<struct<lines:long,chars:long,data:binary>>"


def _stored(frame: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor()
    for batch in slices(batches, "text"):
        data, rows = text_bytes(batch.column("text"))
        raw = data.tobytes()
        lines = np.append(0, np.cumsum(data == 0x0A))
        heads = (data & 0xC0) != 0x80
        chars = np.append(0, np.cumsum(heads))
        lengths = np.diff(rows)
        parts = -(-lengths // frame)
        row = np.repeat(np.arange(len(parts)), parts)
        starts = rows[row] + frame * (np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts))
        # A frame starts with a whole character; the last few bytes may then leave a last frame empty.
        at = np.flatnonzero(heads)
        starts = np.minimum(np.append(at, len(data))[np.searchsorted(at, starts)], rows[row + 1])
        ends = np.minimum(np.append(starts[1:], len(data)), rows[row + 1])
        frames = [compressor.compress(raw[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        stored = pa.StructArray.from_arrays(
            [pa.array(lines[starts] - lines[rows[row]]), pa.array(chars[starts] - chars[rows[row]]), pa.array(frames, pa.binary())],
            names=["lines", "chars", "data"],
        )
        open_end = (lengths > 0) & (np.append(data, 0)[np.maximum(rows[1:] - 1, 0)] != 0x0A)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("marked"), pa.array(np.diff(lines[rows]) + open_end), pa.array(np.diff(chars[rows])),
             pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(parts)).astype(np.int32)), stored)],
            names=["doc_id", "marked", "n_lines", "n_chars", "frames"],
        )


def store_texts(documents: DataFrame, frame: int = FRAME) -> DataFrame:
    """Each text in compressed frames: ``doc_id``, ``marked``, ``n_lines``, ``n_chars`` and ``frames``.

    ``marked`` says whether the text holds one of the MARKS.  A line ends with its line feed, and the last
    one may have none.  A null text is empty and has no frames.  Every row is stored, repeated ones and
    those without a ``doc_id`` too; other columns are not read.
    """
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | F.coalesce(F.contains("text", F.lit(mark)), F.lit(False))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _stored(frame, batches)

    texts = documents.select(F.col("doc_id").cast("long"), "text", marked.alias("marked"))
    return texts.mapInArrow(store, f"doc_id long, marked boolean, n_lines long, n_chars long, frames {FRAMES_TYPE}")


class StoredText:
    """One text's frames, of which only those asked for are read."""

    def __init__(self, frames: list[dict], compressor: zstandard.ZstdCompressor, reader: zstandard.ZstdDecompressor) -> None:
        self.frames = [f["data"] for f in frames]
        self.lines, self.chars = [f["lines"] for f in frames], [f["chars"] for f in frames]
        self.compressor, self.reader = compressor, reader
        self.last: tuple[int, bytes] = (-1, b"")

    def read(self, number: int) -> bytes:
        if self.last[0] != number:
            self.last = number, self.reader.decompress(self.frames[number])
        return self.last[1]

    def after_lines(self, count: int, n_lines: int, n_chars: int) -> tuple[int, int, int]:
        """Where the first ``count`` lines end: frame, byte in it, and characters before."""
        if count == 0:
            return 0, 0, 0
        if count == n_lines:
            return len(self.frames), 0, n_chars
        number = bisect_left(self.lines, count) - 1
        text = self.read(number)
        end = int(np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A)[count - self.lines[number] - 1]) + 1
        return number, end, self.chars[number] + len(text[:end].decode("utf-8", "replace"))

    def between(self, first: tuple[int, int, int], last: tuple[int, int, int]) -> list[bytes]:
        """Frames of the text from one place to another; whole ones are not read."""
        out, (number, begin, _), (end_number, end, _) = [], first, last
        while number < end_number:
            out.append(self.compressor.compress(self.read(number)[begin:]) if begin else self.frames[number])
            number, begin = number + 1, 0
        if end > begin:
            out.append(self.compressor.compress(self.read(number)[begin:end]))
        return out


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor, reader = zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()
    marks = {m: [compressor.compress(m.encode())] for m in MARKS}
    for batch in batches:
        out, prefixes, middles = [], [], []
        columns = [batch.column(c) for c in ("form", "n_lines", "n_chars", "first_cut", "second_cut", "frames")]
        for row in zip(*columns, strict=True):
            form, n_lines, n_chars, first, second, frames = (x.as_py() for x in row)
            text = StoredText(frames, compressor, reader)
            if form == "plain":
                out.append(text.frames)
                prefixes.append(None)
                middles.append(None)
                continue
            a, b = text.after_lines(first, n_lines, n_chars), text.after_lines(second, n_lines, n_chars)
            prefix, middle, suffix = text.between((0, 0, 0), a), text.between(a, b), text.between(b, (len(frames), 0, n_chars))
            head = marks[PREFIX] + prefix + marks[SUFFIX] + suffix if form == "psm" else marks[SUFFIX] + suffix + marks[PREFIX] + prefix
            out.append(head + marks[MIDDLE] + middle)
            prefixes.append(a[2])
            middles.append(b[2] - a[2])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_lines"), batch.column("form"), pa.array(prefixes, pa.int64()),
             pa.array(middles, pa.int64()), pa.array(out, pa.list_(pa.binary()))],
            names=["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output"],
        )


def fill_in_middle(stored: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Texts of ``store_texts`` with their middle moved to the end, as far as ``rate`` percent of them.

    Returns ``doc_id``, ``n_lines``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, the new
    text's frames.  The form ``psm`` is PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle; ``spm``, for
    ``suffix_first`` percent, has the suffix before the prefix.  Empty texts, texts that hold one of the
    MARKS and those beyond ``rate`` are ``plain``: unchanged, without lengths.  Parts may be empty.  Rows
    without a ``doc_id`` share one hash.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))

    def number(group: int) -> Column:
        """One 32-bit number of the hash."""
        return F.conv(F.substring(F.sha2(name, 256), 8 * group + 1, 8), 16, 10).cast("long")

    cuts = number(0) % (F.col("n_lines") + 1), number(1) % (F.col("n_lines") + 1)
    plain = (F.col("n_chars") == 0) | F.col("marked") | (number(2) % 100 >= rate)
    form = F.when(plain, "plain").when(number(3) % 100 < suffix_first, "spm").otherwise("psm")
    asked = stored.select(
        "doc_id", "n_lines", "n_chars", form.alias("form"), F.least(*cuts).alias("first_cut"), F.greatest(*cuts).alias("second_cut"), "frames"
    )
    return asked.mapInArrow(
        _rearranged, "doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, output array<binary>"
    )


def original_order(frames: list[bytes], form: str, reader: zstandard.ZstdDecompressor) -> list[bytes]:
    """The frames of the text that ``fill_in_middle`` was given, from its output and form alone."""
    if form == "plain":
        return frames
    parts: dict[str, list[bytes]] = {}
    current: list[bytes] = []
    for frame in frames:
        # Only a mark is this short and reads as one, as other texts stay plain.
        text = reader.decompress(frame).decode("utf-8", "replace") if len(frame) < 32 else ""
        if text in MARKS:
            current = parts.setdefault(text, [])
        else:
            current.append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def _digest(frames: list[bytes], reader: zstandard.ZstdDecompressor) -> str:
    digest = hashlib.sha256()
    for frame in frames:
        digest.update(reader.decompress(frame))
    return digest.hexdigest()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = zstandard.ZstdDecompressor()
    for batch in batches:
        whole, restored = [], []
        for form, frames in zip(batch.column("form").to_pylist(), batch.column("output"), strict=True):
            frames = frames.as_py()
            whole.append(_digest(frames, reader))
            restored.append(_digest(original_order(frames, form, reader), reader))
        kept = [c for c in batch.schema.names if c != "output"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array(whole), pa.array(restored)], names=[*kept, "output_sha256", "restored_sha256"]
        )


def with_digests(filled: DataFrame) -> DataFrame:
    """Rows of ``fill_in_middle`` with the SHA-256 of the output and of the text rebuilt from it, frame by frame."""
    schema = "doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    return filled.mapInArrow(_digests, schema)
