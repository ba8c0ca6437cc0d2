import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfline.llm.bpe import ByteBpe, decode_ids, encode_text, read_ranks
from shelfline.llm.packing import pack_sequences, plan_sequences, token_pieces

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken"))


def made_up_texts():
    """Texts made up for these tests, many of them deliberately odd."""
    rng = random.Random(3)
    alphabet = " '  strevmlldThe\n\t1é中.!\xa0😀"
    fixed = [None, "", " ", "\n\n a", "a" * 3000, "it's we'll 's't 're\t's x're's", "<|endoftext|> plain", "word " * 5000]
    return fixed + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(300)]


def test_ids_equal_a_public_encoder_and_decode_to_the_text(spark, bpe):
    encoder = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken"), special_tokens={})
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    encoded = encode_text(df, "text", bpe)
    assert encoded.columns == df.columns
    got = {r.doc_id: np.frombuffer(r.text, "<u4").tolist() for r in encoded.collect()}
    assert got == {i: encoder.encode_ordinary(t or "") for i, t in enumerate(texts)}
    back = {r.doc_id: bytes(r.text).decode() for r in decode_ids(encoded, "text", bpe).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}


def test_rank_file_and_tokenizer_file_hold_the_same_vocabulary():
    assert read_ranks(f"{FOLDER}/byte_bpe_50k.json") == read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")


def test_pieces_hold_all_ids_and_fill_sequences_without_gaps(spark, bpe):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    texts = made_up_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_sequences(token_pieces(df, bpe, capacity=64), capacity=64).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted(by_doc[doc], key=lambda r: r.piece)
        assert [p.piece for p in pieces] == list(range(-(-len(ids) // 64)))
        assert all(p.length == 64 for p in pieces[1:])
        assert sum(p.length for p in pieces) == len(ids)
        for p in pieces:
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes())
    for members in by_sequence.values():
        end = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    assert len(by_sequence) <= 1.02 * sum(r.length for r in rows) / 64 + 1


def test_no_documents_give_no_sequences(spark, bpe):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert pack_sequences(token_pieces(df, bpe)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(5 + seed, 1, 5000).astype(int) + 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    placed, space = np.zeros_like(counts), {}
    for length, first, last, sequence, each, _ in plan_sequences(counts, 2048):
        assert first == placed[length]
        placed[length] = last
        for k in range(last - first):
            space[sequence + k // each] = space.get(sequence + k // each, 2048) - length
    assert (placed == counts).all()
    assert min(space.values()) >= 0
    # More than half a sequence each, pieces cannot share one.
    assert len(space) <= max(1.02 * lengths.sum() / 2048 + 1, 1.02 * (lengths > 1024).sum() + 1)


def test_repeated_rows_are_encoded_alike(spark, bpe):
    df = spark.createDataFrame([(1, "the same"), (1, "the same")], "doc_id long, text string")
    assert encode_text(df, "text", bpe).select(F.sha2("text", 256)).distinct().count() == 1
