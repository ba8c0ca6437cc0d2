import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfline.llm import hard_negatives, token_files
from shelfline.llm.fill_in_middle import fill_in_middle, store_texts, with_digests
from shelfline.llm.hard_negatives import mine_hard_negatives
from shelfline.llm.queries import store_token_ids, vocabulary
from shelfline.llm.token_files import pack_integers, read_frames, read_token_files, unpack_integers, write_token_files


def odd_texts(seed):
    """Made-up texts: blank ones, one long line, many lines, several scripts, and strings that look like marks."""
    rng = random.Random(seed)
    words = ["a", "Haus", "straße", "été", "l'été", "it's", "12", "3456", "…", "<P>", "<M", "語彙", "🙂", "\t", "<|endoftext|>", "  ", "\n", "\n\n", " \n"]
    texts = [None, "", "\n", "no end", "x" * 5000, "é" * 3000, "ab\n" * 2000, "tail<S>", "\n\n\nlast"]
    return texts + [" ".join(rng.choice(words) for _ in range(rng.randrange(60))) for _ in range(60)]


@pytest.fixture
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    return library


def test_integers_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 5, 1000):
        values = (2.0 ** rng.uniform(0, 32, n)).astype(np.uint32)
        control, data = pack_integers(values)
        assert len(control) == -(-n // 4)
        assert (unpack_integers(control, data, n) == values).all()


def test_token_files_hold_what_the_library_encodes(spark, tmp_path, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_BYTES", 2000)
    monkeypatch.setattr(token_files, "FRAMES_PER_FILE", 2)
    texts = odd_texts(1)
    order = random.Random(2).sample(range(len(texts)), len(texts))
    rows = [(3 * i, texts[i], "x", "y") for i in order] + [(None, "without id", "x", "y")]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, name string, ids string"), vocabulary("byte_bpe_50k.json"), str(tmp_path))
    start, expected = 0, []
    for doc_id, text in [(None, "without id"), *((3 * i, t or "") for i, t in enumerate(texts))]:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    got = [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in read_token_files(spark, str(tmp_path)).collect()]
    assert sorted(got, key=lambda r: r[1]) == expected
    for file in (tmp_path / "ids").glob("part-*"):
        for frame in read_frames(np.fromfile(file, np.uint8)):
            counts = np.bincount(frame.ids())
            listed = unpack_integers(*frame.packed[:2], frame.n_listed)
            assert sorted(counts[counts > 0], reverse=True) == counts[listed].tolist()
    assert len(list((tmp_path / "ids").glob("part-*"))) > 8


def test_no_texts_no_tokens(spark, tmp_path, tokenizer):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), vocabulary("byte_bpe_50k.json"), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0


def hard_negatives_by_all_pairs(rows, anchors):
    """Every anchor against every row, as the definition says."""
    out = []
    for a, label, v in rows:
        if a not in anchors:
            continue
        scored = sorted((-int(np.dot(v, w)), i, other) for i, other, w in rows if i != a)
        for below, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -50 * below <= -100 * s[0] <= -95 * below]
            out += [(a, positive, k, i, -below, -score) for k, (score, i, _) in enumerate(fits[:3], 1)]
    return out


@pytest.mark.parametrize("scale", [20, 3_000_000_000 // 2])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, scale):
    for name, value in {"SHARD": 100, "ANCHORS": 20, "CODES": 5, "SCORED": 30}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    vectors = np.floor((centres[rng.integers(0, 6, 400)] + rng.normal(scale=0.5, size=(400, 8))) * scale / 8).astype(np.int64)
    vectors[100:160] = vectors[100]
    rows = [(i * 3, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    given = [*rows, (1, None, [1] * 8), (2, 1, None), (4, 1, [1, None]), (None, 1, [1] * 8), rows[7]]
    df = spark.createDataFrame([(*r, "x") for r in given], "vec_id long, label int, vector array<long>, anchor string")
    expected = hard_negatives_by_all_pairs(rows, {i for i, _, _ in rows if i % 5 == 0})
    got = mine_hard_negatives(df, F.col("vec_id") % 5 == 0)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.select(columns).collect())) == sorted(expected)
    assert expected
    assert mine_hard_negatives(df.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def fim_by_definition(doc_id, text):
    numbers = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(numbers[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame", [7, 1 << 16])
def test_middles_move_to_the_end_and_back(spark, frame):
    texts = odd_texts(4)
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(5, texts[5], "x", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string, n_lines int")
    filled = fill_in_middle(store_texts(df, frame))
    digests = {r.doc_id: r for r in with_digests(filled).collect()}
    forms = set()
    for r in filled.collect():
        text = texts[r.doc_id] or ""
        joined = b"".join(bytes(f) for f in r.output)
        output = zstandard.ZstdDecompressor().stream_reader(joined, read_across_frames=True).read().decode()
        assert (r.n_lines, r.form, r.prefix_chars, r.middle_chars, output) == fim_by_definition(r.doc_id, text)
        assert digests[r.doc_id].output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert digests[r.doc_id].restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        forms.add(r.form)
    assert forms == {"plain", "spm", "psm"}
    assert {r.form for r in fill_in_middle(store_texts(df), rate=0).collect()} == {"plain"}


def test_stored_ids_have_the_checksum_of_the_library(spark, data_root, tokenizer):
    folder = str(data_root / "odd")
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    start, expected = 0, []
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in store_token_ids(spark, folder).orderBy("start").collect()] == expected
