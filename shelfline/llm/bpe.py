"""Byte-level BPE: texts to token ids and back, in numpy over whole batches.

A batch's texts are split into pieces by character class, equal pieces are encoded once, and the
ids are laid out again in text order.  Pieces are encoded in matrices of similar length, one piece
a row: in each round every row merges its leftmost pair of lowest rank, until no pair is left.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from shelfline.llm.texts import SpanHasher, ragged, slices, text_bytes

OTHER, LETTER, NUMBER, SPACE = range(4)
NO_RANK = np.int32(2**31 - 1)
# What may follow an apostrophe to form a piece of its own.
SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a rank file (``.tiktoken``) or a tokenizer's ``.json`` of a byte-level BPE.

    The ids of the ``.json`` must stand in merge order, as they do in a trained vocabulary.
    """
    with open(path, "rb") as f:
        data = f.read()
    if not path.endswith(".json"):
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
    model = json.loads(data)
    special = {t["content"] for t in model["added_tokens"]}
    # Byte-level vocabularies write a byte as itself where it prints, and as 256, 257, ... otherwise.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in shown} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)
    }
    return {
        bytes(letters[c] for c in token): rank for token, rank in model["model"]["vocab"].items() if token not in special
    }


def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for match in regex.finditer(pattern, every):
            first, last = ord(every[match.start()]), ord(every[match.end() - 1])
            classes[first : last + 1] = kind
    classes[0xD800:0xE000] = OTHER
    return classes


class ByteBpe:
    """A vocabulary's tables; built once where the file can be read, then sent to the tasks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.classes = character_classes()
        tokens = sorted(ranks, key=ranks.get)
        ids = np.array([ranks[t] for t in tokens])
        lengths = np.zeros(ids.max() + 1, np.int64)
        lengths[ids] = [len(t) for t in tokens]
        self.token_lengths, self.token_starts = lengths, np.cumsum(lengths) - lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.hasher = SpanHasher()
        self.whole_hashes, self.whole_ids = self._whole_tokens(ids)
        pairs = [
            (ranks[t[:i]] << 32 | ranks[t[i:]], ranks[t])
            for t in tokens
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        ]
        self._fill_pairs(np.array(pairs, np.int64).reshape(-1, 2))

    def _whole_tokens(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hasher = SpanHasher()
        starts = self.token_starts[ids]
        hashes = hasher.spans(hasher.sums(self.token_bytes), starts, starts + self.token_lengths[ids])
        order = np.argsort(hashes)
        return hashes[order], ids[order].astype(np.int32)

    def _fill_pairs(self, pairs: np.ndarray) -> None:
        """A hash table of (left id, right id) to the merged token's rank, with linear probing."""
        self.bits = max(4, int(len(pairs) * 4).bit_length())
        size = 1 << self.bits
        self.pair_keys, self.pair_ranks = np.full(size, -1, np.int64), np.full(size, NO_RANK, np.int32)
        slots = self._slot(pairs[:, 0])
        left = np.arange(len(pairs))
        while len(left):
            free = left[self.pair_keys[slots[left]] < 0]
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.pair_keys[slots[placed]], self.pair_ranks[slots[placed]] = pairs[placed, 0], pairs[placed, 1]
            left = left[self.pair_keys[slots[left]] != pairs[left, 0]]
            slots[left] = (slots[left] + 1) % size

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each merged pair; NO_RANK where the pair is no token or one side is padding (-1)."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slot(keys)
        found = self.pair_keys[slots]
        ranks = np.where(found == keys, self.pair_ranks[slots], NO_RANK)
        ask = np.flatnonzero((found != keys) & (found >= 0) & (keys >= 0))
        while len(ask):
            slots[ask] = (slots[ask] + 1) % len(self.pair_keys)
            found = self.pair_keys[slots[ask]]
            ranks[ask] = np.where(found == keys[ask], self.pair_ranks[slots[ask]], NO_RANK)
            ask = ask[(found != keys[ask]) & (found >= 0)]
        return np.where((left < 0) | (right < 0), NO_RANK, ranks)

    def split(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The first byte of every piece, where the texts (from ``rows``) stand one after the other.

        Pieces are runs of letters, of numbers or of other characters, each with one leading space
        if there is one; an apostrophe with one of SUFFIXES; and the white space that remains.
        """
        text = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
        ascii_only = len(text) == len(data)
        if ascii_only:
            at, first = None, rows
        else:
            at = np.flatnonzero((data & 0xC0) != 0x80)
            first = np.searchsorted(at, rows)
        n = len(text)
        kind = self.classes[text]
        new = np.zeros(n + 1, bool)
        new[first] = True
        begin = new[:-1].copy()
        begin[1:] |= kind[1:] != kind[:-1]
        # The last white space before another character stands alone; if it is a space, it leads the next piece.
        last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~new[1:-1])
        begin[last] = True
        begin[last[text[last] == 0x20] + 1] = False
        marks = np.flatnonzero((text == 0x27) & begin)
        for suffix in SUFFIXES if len(marks) else ():
            fits = marks[marks + len(suffix) < n]
            for i, letter in enumerate(suffix, 1):
                fits = fits[(text[fits + i] == ord(letter)) & ~new[fits + i]]
            begin[fits + 1] = False
            after = fits + len(suffix) + 1
            begin[after[after < n]] = True
        starts = np.flatnonzero(begin)
        return starts if ascii_only else at[starts]

    def encode(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's ids start."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(rows), np.int64)
        starts = self.split(data, rows)
        ends = np.append(starts[1:], len(data))
        hashes = self.hasher.spans(self.hasher.sums(data), starts, ends)
        distinct, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        ids, counts = self._encode_pieces(data, starts[where], ends[where], distinct)
        firsts = np.cumsum(counts) - counts
        lengths = counts[which]
        out = ids[ragged(firsts[which], lengths)]
        before = np.append(0, np.cumsum(lengths))
        return out, before[np.searchsorted(starts, rows)]

    def _encode_pieces(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each distinct piece, one piece after the other, and how many each has."""
        lengths = ends - starts
        at = np.minimum(np.searchsorted(self.whole_hashes, hashes), len(self.whole_hashes) - 1)
        whole = self.whole_hashes[at] == hashes
        counts = np.ones(len(starts), np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = [(np.flatnonzero(whole), self.whole_ids[at[whole]][:, None])]
        rest = np.flatnonzero(~whole)
        # Rows of one matrix differ in length by less than a quarter, so padding stays small.
        bucket = np.ceil(np.log(np.maximum(lengths[rest], 1)) / np.log(1.25)).astype(int)
        for b in np.unique(bucket):
            members = rest[bucket == b]
            width = int(lengths[members].max())
            for some in np.array_split(members, 1 + len(members) * width // (1 << 20)):
                span = starts[some][:, None] + np.arange(width)
                inside = np.arange(width) < lengths[some][:, None]
                ids = np.where(inside, self.byte_ids[data[np.minimum(span, len(data) - 1)]], np.int32(-1))
                done += self._merge(some, ids)
        for members, ids in done:
            counts[members] = (ids >= 0).sum(axis=1)
        firsts = np.cumsum(counts) - counts
        out = np.empty(int(counts.sum()), np.int32)
        for members, ids in done:
            out[ragged(firsts[members], counts[members])] = ids[ids >= 0]
        return out, counts

    def _merge(self, members: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge one pair in every row and round; yield rows, with their padding, once none is left."""
        ranks = self.rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while ids.shape[1] > 1 and len(ids):
            best = ranks.argmin(axis=1)
            rows = np.arange(len(ids))
            merged = ranks[rows, best]
            over = merged == NO_RANK
            if over.any():
                yield members[over], ids[over]
                members, ids, ranks, best, merged = (x[~over] for x in (members, ids, ranks, best, merged))
                rows = np.arange(len(ids))
            n, width = ids.shape
            ids[rows, best] = merged
            keep = np.ones((n, width), bool)
            keep[rows, best + 1] = False
            ids = ids[keep].reshape(n, width - 1)
            keep = np.ones((n, width - 1), bool)
            keep[rows, best] = False
            ranks = ranks[keep].reshape(n, width - 2)
            r, c = np.concatenate((rows, rows)), np.concatenate((best - 1, best))
            inside = (c >= 0) & (c < width - 2)
            r, c = r[inside], c[inside]
            ranks[r, c] = self.rank(ids[r, c], ids[r, c + 1])
        if len(ids):
            yield members, ids

    def decode(self, ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and where each row's bytes start."""
        lengths = self.token_lengths[ids]
        data = self.token_bytes[ragged(self.token_starts[ids], lengths)]
        return data, np.append(0, np.cumsum(lengths))[rows]


def binary_rows(data: np.ndarray, rows: np.ndarray) -> pa.Array:
    """An Arrow binary column from bytes and row starts."""
    return pa.Array.from_buffers(
        pa.binary(), len(rows) - 1, [None, pa.py_buffer(rows.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )


def _replaced(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    names = batch.schema.names
    return pa.RecordBatch.from_arrays([column if n == name else batch.column(n) for n in names], names=names)


def _encode_batches(bpe: ByteBpe, column: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, column, 2 << 20):
        ids, rows = bpe.encode(*text_bytes(batch.column(column)))
        yield _replaced(batch, column, binary_rows(ids.astype("<u4").view(np.uint8), rows * 4))


def _decode_batches(bpe: ByteBpe, column: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, column):
        data, rows = text_bytes(batch.column(column))
        yield _replaced(batch, column, binary_rows(*bpe.decode(np.ascontiguousarray(data).view("<u4"), rows // 4)))


def _with_binary(df: DataFrame, column: str) -> StructType:
    return StructType([StructField(f.name, BinaryType()) if f.name == column else f for f in df.schema])


def encode_text(df: DataFrame, column: str, bpe: ByteBpe) -> DataFrame:
    """Replace a text column by its token ids: binary, each id a little-endian unsigned 32-bit integer.

    Null and empty texts have no ids (an empty value).  Strings that look like special tokens are
    ordinary text.  Other columns and repeated rows stay as they are.
    """
    return df.mapInArrow(partial(_encode_batches, bpe, column), _with_binary(df, column))


def decode_ids(df: DataFrame, column: str, bpe: ByteBpe) -> DataFrame:
    """Replace a column of ids, as ``encode_text`` writes them, by the bytes that they stand for."""
    return df.mapInArrow(partial(_decode_batches, bpe, column), _with_binary(df, column))
