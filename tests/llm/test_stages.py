import random

import pytest

from corpus_pipeline import drop_repeated_passages, drop_toxic, keep_known_languages, keep_one_of_near_copies

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """Documents from (doc_id, text, lang)."""
    return spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t, lang in rows], COLUMNS)


@pytest.mark.parametrize("labels", [[], [(1, None), (2, None)], [(70, 1), (71, 0)], [(1, 1), (2, 1)]])
def test_without_usable_toxicity_labels_all_documents_stay(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, [(1, "some words", None), (2, "other words", None), (3, None, None)])
    assert sorted(r.doc_id for r in drop_toxic(spark, docs, str(tmp_path)).collect()) == [1, 2, 3]


@pytest.mark.parametrize("row", [(1, "long enough to learn from " * 9, None), (1, "short", "en")])
def test_without_known_languages_texts_with_letters_stay(spark, row):
    docs = documents(spark, [row, (2, "é", None), (3, "12 !?", None), (4, None, None)])
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [1, 2]


def test_texts_in_which_no_language_stands_out_go(spark):
    # Four made-up languages, each with letters of its own.
    letters = ["abcd", "efgh", "ijkl", "mnop"]
    rng = random.Random(1)

    def words(lang, n):
        return " ".join("".join(rng.choices(letters[lang], k=6)) for _ in range(n))

    rows = [(i, words(i % 4, 60), "wxyz"[i % 4]) for i in range(200)]
    rows += [(900, " ".join(words(k, 30) for k in range(4)), None), (901, words(0, 40) + " " + words(1, 40), None)]
    rows += [(902, " ".join(words(k, 1) for k in range(4)), None)]
    kept = {r.doc_id for r in keep_known_languages(spark, documents(spark, rows), "").collect()}
    assert kept == {*range(200), 901, 902}


def test_rows_without_an_id_and_repeated_rows(spark):
    passage = " ".join(f"word{k}" for k in range(60))
    longer = passage + "".join(f" own{k}" for k in range(90))
    docs = documents(spark, [(1, passage, None), (2, longer, None), (2, longer, None), (None, "a b", None), (None, "a b", None)])
    kept = keep_one_of_near_copies(spark, docs, "")
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "None", "None"]
    shorter = drop_repeated_passages(spark, docs, "")
    assert sorted(str(r.doc_id) for r in shorter.collect()) == ["1", "2", "2", "None", "None"]


def test_an_id_with_two_texts_keeps_both(spark):
    passage = " ".join(f"word{k}" for k in range(60))
    other = " ".join(f"other{k}" for k in range(30))
    docs = documents(spark, [(1, passage, "a"), (2, f"{passage} own", "b"), (2, other, "c"), (2, None, "d"), (3, f"{other} end", "e")])
    kept = {(r.doc_id, r.text, r.lang) for r in keep_one_of_near_copies(spark, docs, "").collect()}
    every = {tuple(r) for r in docs.select("doc_id", "text", "lang").collect()}
    assert kept <= every and {lang for _, _, lang in kept} >= {"a", "c", "d"}
    for r in drop_repeated_passages(spark, docs, "").collect():
        (given,) = [text for i, text, lang in every if (i, lang) == (r.doc_id, r.lang)]
        assert r.text in (given, "own")
        assert r.n_chars == len(r.text or "")
