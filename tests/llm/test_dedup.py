import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfline.llm import embedding_dedup, passages
from shelfline.llm.components import connected_components
from shelfline.llm.embedding_dedup import link_embeddings
from shelfline.llm.substring_dedup import SuffixAutomaton, remove_repeated_words
from shelfline.llm.suffix_dedup import remove_repeated_bytes, window_buckets


def smallest_reachable(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def made_up_texts(seed):
    """Random words with exact copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)

    def some(n):
        return [rng.choice("aàbcdefgh") + str(rng.randrange(300)) for _ in range(n)]

    texts = [some(rng.randrange(0, 150)) for _ in range(40)]
    passage = some(60)
    texts += [some(rng.randrange(40)) + passage[rng.randrange(9) :] + some(rng.randrange(40)) for _ in range(25)]
    for base in texts[:12]:
        for _ in range(3):
            copy = list(base)
            if copy:
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(copy)
    texts += [["same"] * 400, ["same"] * 90, texts[41], texts[41]]
    rng.shuffle(texts)
    return [None, "", " \n", "One", "oNE", *(rng.choice(" \n").join(t) for t in texts)]


@pytest.fixture
def no_broadcast(spark):
    """Every table counts as small enough for a broadcast join, and any broadcast fails."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "1g", "spark.sql.maxBroadcastTableSize": "1b"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def frame(spark, texts):
    rows = [(i, t, "kept", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, owner string, anchor int")


def expected_removal(sequences, window):
    first, out = {}, []
    for i, s in enumerate(sequences):
        gone = [False] * len(s)
        for k in range(len(s) - window + 1):
            if first.setdefault(tuple(s[k : k + window]), i) < i:
                gone[k : k + window] = [True] * window
        out.append(gone)
    return out


@pytest.mark.parametrize(("seed", "frequent"), [(1, 8), (2, 1)])
def test_repeated_words_equal_brute_force(spark, monkeypatch, seed, frequent):
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    texts = made_up_texts(seed)
    words = [(t or "").split() for t in texts]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_words(frame(spark, texts)).collect()}
    for i, gone in enumerate(expected_removal(words, 50)):
        kept = " ".join(w for w, g in zip(words[i], gone, strict=True) if not g)
        assert got[i] == (len(words[i]), sum(gone), kept)


@pytest.mark.parametrize("frequent", [8, 1])
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    texts = made_up_texts(3)
    data = [(t or "").encode() for t in texts]
    got = {r.doc_id: r for r in remove_repeated_bytes(frame(spark, texts)).collect()}
    for i, gone in enumerate(expected_removal(data, 50)):
        runs = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        kept = bytes(b for b, g in zip(data[i], gone, strict=True) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept_bytes)) == (len(data[i]), sum(gone), runs, kept)


def test_windows_around_a_frequent_anchor(monkeypatch):
    """Whatever slices and batches the texts arrive in, each window of a later text is found."""
    monkeypatch.setattr(passages, "FREQUENT", 2)
    rng = np.random.default_rng(8)
    anchor, doc, start = rng.integers(0, 6, 400), rng.integers(0, 60, 400), np.arange(400)
    slices = [s for part in np.split(np.arange(400), 10) for s in passages.owned_here(anchor[part], doc[part], start[part])]
    rows = pa.Table.from_batches(slices).sort_by([(c, "ascending") for c in ("anchor", "doc_id", "start")])
    expected = None
    for size in (1, 7, 1000):
        found = pa.Table.from_batches(passages._owners(rows.to_batches(size))).to_pylist()
        got = sorted(tuple(r.values()) for r in found)
        expected = expected or got
        assert got == expected
    # Each text either meets an owner or is one whose windows are sent as hashes.
    assert {r[1] for r in got} == set(range(400))
    first = {a: doc[anchor == a].min() for a in range(6)}
    assert {(r[0], anchor[r[1]]) for r in got if r[3] < 0} == {(first[a], a) for a in first}


def test_frequent_anchors_do_not_meet_in_one_task(spark):
    line = " ".join(f"shared{k}" for k in range(60))
    texts = spark.createDataFrame([(i, f"{line} own{i}") for i in range(2000)], "doc_id long, text string").repartition(4)
    finder = passages.Passages(passages.words, None, 50, 256, "uint64")
    anchors = texts.mapInArrow(finder.anchors, passages.ANCHOR_ROWS)
    assert max(r["count"] for r in anchors.groupBy("anchor").count().collect()) <= 4


def test_automaton_gives_matching_statistics():
    rng = random.Random(5)
    references = [[rng.randrange(3) for _ in range(40)] for _ in range(4)]
    automaton = SuffixAutomaton(references)
    known = {tuple(r[a:b]) for r in references for a, b in combinations(range(41), 2)}
    text = [rng.randrange(4) for _ in range(200)]
    for end, size in enumerate(automaton.matches(text), 1):
        assert size == max((n for n in range(41) if n <= end and (n == 0 or tuple(text[end - n : end]) in known)))


def test_buckets_tell_windows_apart():
    data = np.random.default_rng(1).integers(0, 2, 500).astype(np.uint8)
    data[300:380] = data[100:180]
    for window in (3, 7, 20, 50):
        buckets = window_buckets(data, window)
        windows = [data[i : i + window].tobytes() for i in range(len(data) - window + 1)]
        assert len(set(windows)) == len(set(buckets)) == len(set(zip(windows, buckets.tolist(), strict=True)))


@pytest.mark.parametrize("block", [4096, 12])
def test_embeddings_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 24))
    vectors = [(centres[i % 20] + rng.normal(scale=0.4, size=24)).astype(np.float32).tolist() for i in range(200)]
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0], *[vectors[3]] * 20]
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, block int")
    usable = [*range(200), *range(206, 228)]
    unit = {i: np.array((vectors + odd)[i], np.float32).astype(float) for i in usable}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    links = [(i, j) for i, j in combinations(usable, 2) if len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9]
    expected = smallest_reachable(range(228), links)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_embeddings(df).collect()}
    assert links
    assert got == {i: (sum(i in x for x in links), expected[i], expected[i] == i) for i in range(228)}
    assert link_embeddings(df.limit(0)).count() == 0


def test_cells_without_a_partner_are_left_out():
    """Every partner lies in a cell that is looked at, and clustered vectors look at few of them."""
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(20, 64)), 30, axis=0) + rng.normal(scale=0.2, size=(600, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cell, near = embedding_dedup.nearest_cells(vectors, vectors[::30], 0.9)
    i, j = np.nonzero(vectors @ vectors.T >= 0.9)
    assert near[i, cell[j]].all()
    assert near.mean() < 0.2


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(70, 71), (71, 72), (72, 70), (9, 9)]
    df = spark.createDataFrame(links, "a long, b long")
    expected = smallest_reachable({x for link in links for x in link}, links)
    assert dict(connected_components(df).collect()) == expected
    assert connected_components(df.limit(0)).count() == 0
