"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, written as Parquet, and returns the columns of
``documents`` (the last one: token pieces with their places in sequences).  Models are trained on the
stage's own input and the tables in ``sf_dir``.

    spark-submit corpus_pipeline.py <folder with documents.parquet and labels.parquet>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.langid import LETTER, UNKNOWN, identify_language, train_languages
from shelfline.llm.minhash_dedup import link_near_texts
from shelfline.llm.packing import pack_sequences, token_pieces
from shelfline.llm.passages import one_text_per_id
from shelfline.llm.queries import table, vocabulary
from shelfline.llm.substring_dedup import remove_repeated_words
from shelfline.llm.toxicity import score_toxicity, train_toxicity
from shelfline.session import build_session, new_output_dir

TOXIC = 0.3
# Below this part of the way from an even share to certainty, no language stands out.
UNCLEAR = 0.02


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below TOXIC.

    All stay if the labels do not name both a toxic and a clean one of them, as there is nothing to learn from.
    """
    labels = table(spark, sf_dir, "labels").join(docs.select("doc_id"), "doc_id", "left_semi")
    model = train_toxicity(docs, labels)
    if not model.informed:
        return docs
    return score_toxicity(docs, model).where(F.col("score") < TOXIC).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a recognisable language.

    Those without any letter go, and those in which no language stands out, such as even mixtures of all
    languages: there the best one's mean probability is about an even share.  A text half in one language
    and half in another stays.  If no document has a language to learn from, only the letters count.
    """
    model = train_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(LETTER))
    share = 1 / len(model.languages)
    # The small term leaves room for rounding where there is only one language.
    stands_out = F.col("score") >= share + UNCLEAR * (1 - share) - 1e-6
    return identify_language(docs, model).where((F.col("lang_pred") != UNKNOWN) & stands_out).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 percent of its five-word shingles.

    Of rows that repeat both id and text one stays.  Rows without an id all stay, as do rows that give an
    id a second text.
    """
    texts, others = one_text_per_id(docs)
    kept = link_near_texts(texts).where("kept and doc_id is not null").select("doc_id").distinct()
    once = texts.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    once = once.union(texts.where("doc_id is null"))
    return once if others is None else once.union(others.dropDuplicates(["doc_id", "text"]))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 50 words or more that an earlier one has; emptied ones go.

    Texts that lose nothing stay exactly as they are.
    """
    cleaned = remove_repeated_words(docs, keep_rows=True).where("n_removed = 0 or kept_text != ''")
    changed = F.col("n_removed") > 0
    columns = {c: F.col("row").getField(c) for c in docs.columns if c != "text"}
    columns["text"] = F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length("kept_text").cast("long")).otherwise(columns["n_chars"])
    return cleaned.select(*(columns[c].alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences of 2048 tokens."""
    return pack_sequences(token_pieces(docs, vocabulary("byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are kept in a new folder of this run."""
    docs = table(spark, sf_dir, "documents")
    folder = new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus"), sys.argv[1]).groupBy("sequence_id").count().describe("count").show()
