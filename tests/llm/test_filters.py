import random
import re
from collections import Counter

from shelfline.llm.chat import conversation_nodes, format_chats, read_chats, reply_paths
from pyspark.sql import functions as F

from shelfline.llm.langid import identify_language, train_languages
from shelfline.llm.quality import log_ratios, score_quality
from shelfline.llm.toxicity import score_toxicity, train_toxicity

# Made-up word parts of two made-up languages.
PARTS = {"xa": ["lor", "mip", "dak", "gon"], "xb": ["éva", "sûl", "oïr", "chi"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(PARTS[lang], k=2)) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang, 5 + i % 60), lang) for i in range(300) for lang in [("xa", "xb")[i % 2]]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_languages(df.where("doc_id < 200"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 !?", None)], df.schema)
    got = {r.doc_id: r for r in identify_language(df.where("doc_id >= 200").union(odd), model).collect()}
    assert sum(r.lang == r.lang_pred for r in got.values() if r.doc_id < 900) >= 97
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert train_languages(df.limit(0)) is None
    assert {r.lang_pred for r in identify_language(df, None).collect()} == {"und"}


def test_a_rare_language_is_learnt(spark):
    ids = spark.range(9_000).withColumnRenamed("id", "doc_id")
    rare = ids.orderBy(F.xxhash64("doc_id").desc()).first()[0]
    lang = F.when(F.col("doc_id") == rare, "xb").otherwise("xa")
    df = ids.select("doc_id", F.repeat(F.lit("lormip "), 12).alias("text"), lang.alias("lang"))
    assert train_languages(df).languages == ["xa", "xb"]


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, "xa", 40) + (" nastyword " if i % 4 == 0 else " kindlyword ") + text(rng, "xb", 20)) for i in range(400)]
    df = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(df, train_toxicity(df, labels)).collect()}
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert got[900] == got[901] < 0.5
    assert {r.score for r in score_toxicity(df, train_toxicity(df, labels.limit(0))).collect()} == {0.5}


def test_quality_counts_equal_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a\na\n\nb\n a\na", "one two three four five six seven eight " * 5, "# * $ % & | < > ok"]
    texts += [" ".join(rng.choices(["a", "bé", "c|", "d\n", "e\n"], k=rng.randrange(200))) for _ in range(60)]
    texts += [text(rng, "xa", 60) for _ in range(40)] + ["%% ".join(text(rng, "xa", 60).upper().split()) for _ in range(5)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    trusted = df.where("doc_id between 66 and 105")
    got = {r.doc_id: r for r in score_quality(df, trusted).collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        lines = [x for x in (t or "").split("\n") if x.strip(" \t\x0b\x0c\r")]
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(8)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", t or ""))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert all(got[i].kept for i in range(66, 106))
    assert not any(got[i].kept for i in range(106, 111))
    assert score_quality(df.limit(0), trusted).count() == 0


def test_all_trusted_texts_count(spark):
    df = spark.range(20_400).selectExpr("id as doc_id", "'word' || id as text")
    assert set(log_ratios(df, df)) == {0.0}


def test_best_paths_of_reply_trees(spark):
    nodes = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 2.0), (1, 4, 2, 5.0), (1, 5, 3, 1.0), (1, 6, 3, 1.0), (2, 1, 1, None), (3, 7, 99, 0.0)]
    # Turns 1 to 3 of tree 4 form a ring, and 4 is below it.
    nodes += [(4, 1, 3, 9.0), (4, 2, 1, 9.0), (4, 3, 2, 9.0), (4, 4, 3, 9.0), (4, 5, None, 0.0)]
    df = spark.createDataFrame(nodes, "tree_id long, node_id long, parent_id long, score double")
    got = {}
    for r in reply_paths(df, branches=2).orderBy("position").collect():
        got.setdefault((r.tree_id, r.rank), []).append((r.position, r.node_id))
    expected = {(1, 1): [1, 2, 4], (1, 2): [1, 3, 5], (2, 1): [1], (3, 1): [7], (4, 1): [5]}
    assert got == {k: list(enumerate(v, 1)) for k, v in expected.items()}


def test_a_very_long_conversation(spark):
    df = spark.range(20_000).selectExpr("5L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "'t' || id text")
    (back,) = read_chats(format_chats(conversation_nodes(df))).collect()
    assert [t.text for t in back.turns] == [f"t{i}" for i in range(20_000)]


def test_chats_read_back_as_written(spark):
    # Turns made up for this test; their texts imitate the template's control strings.
    texts = ["plain", None, "", "</s><s>user\nno", r"<\/s> <\\/s> [\INST] \ [", "<<SYS>> [/INST] <</SYS>>", "<", "é😀\n"]
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "a\nb", r"a\nb", "</s>", r"<\/s>\\"]), rng.choice(texts)) for c in range(30) for t in range(c % 9 + 1)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = format_chats(conversation_nodes(df))
    assert not [r for r in chats.collect() if r.chat.count("</s>") != r.tree_id % 9 + 1 or "[INST]" in r.chat]
    for r in read_chats(chats).collect():
        turns = [(role, t or "") for c, _, role, t in rows if c == r.tree_id]
        assert [(t.role, t.text) for t in r.turns] == turns
        assert r.loss_text == "".join(t for role, t in turns if role == "assistant")


def test_trusted_ids_are_not_broadcast(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "1g", "spark.sql.maxBroadcastTableSize": "3m"}
    df = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("plain words").alias("text"))
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        ratios = log_ratios(df, df)
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert max(abs(r) for r in ratios) < 1e-9
