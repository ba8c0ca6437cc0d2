"""Whole jobs over a folder of tables: each reads ``<table>.parquet`` and returns one row per item.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.bpe import ByteBpe, decode_ids, encode_text, read_ranks
from shelfline.llm.chat import conversation_nodes, format_chats, read_chats
from shelfline.llm.embedding_dedup import link_embeddings
from shelfline.llm.fill_in_middle import fill_in_middle, store_texts, with_digests
from shelfline.llm.hard_negatives import mine_hard_negatives
from shelfline.llm.langid import identify_language, train_languages
from shelfline.llm.packing import pack_sequences, token_pieces
from shelfline.llm.passages import saved
from shelfline.llm.quality import score_quality
from shelfline.llm.substring_dedup import remove_repeated_words
from shelfline.llm.suffix_dedup import remove_repeated_bytes
from shelfline.llm.token_files import read_token_files, write_token_files
from shelfline.llm.toxicity import score_toxicity, train_toxicity
from shelfline.session import new_output_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str) -> ByteBpe:
    return ByteBpe(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name)))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as counts and checksums."""
    bpe = vocabulary("byte_bpe_50k.tiktoken")
    encoded = encode_text(table(spark, data_dir, "documents").select("doc_id", "text"), "text", bpe)
    encoded = encoded.select(
        "doc_id",
        (F.octet_length("text") / 4).cast("long").alias("n_tokens"),
        F.sha2("text", 256).alias("ids_sha256"),
        F.col("text").alias("decoded"),
    )
    return decode_ids(encoded, "decoded", bpe).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces with their places in sequences of at most 2048 tokens."""
    bpe = vocabulary("byte_bpe_50k.json")
    return pack_sequences(token_pieces(table(spark, data_dir, "documents"), bpe))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document; texts labelled as good are the trusted ones."""
    trusted = table(spark, data_dir, "labels").where("quality = 1")
    judged = score_quality(table(spark, data_dir, "documents"), trusted)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def predict_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the ids is held out from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(documents, table(spark, data_dir, "labels").where(fold != 2))
    return score_toxicity(documents, model).select(
        "doc_id", (fold == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def predict_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of the ids is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = table(spark, data_dir, "documents")
    model = train_languages(documents.where(~held_out))
    predicted = identify_language(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def link_near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors that are linked by a cosine of 0.9 or more."""
    return link_embeddings(table(spark, data_dir, "embeddings"))


def drop_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of 50 words that an earlier document has too."""
    cleaned = remove_repeated_words(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def drop_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of 50 bytes that an earlier document has too."""
    cleaned = remove_repeated_bytes(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation's turns and learnable text, read back from its formatted string, as checksums."""
    back = read_chats(format_chats(conversation_nodes(conversations)))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("chat_chars").alias("formatted_chars"),
    )


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents written to binary files, and each document's place and checksum read back."""
    path = new_output_dir(spark, "token_files")
    write_token_files(table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def find_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; components count in whole steps of 1/256.

    A seventh of the rows gets the next label, as wrong labels are what makes some negatives hard.
    """
    rows = table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = rows.where(finite).select("vec_id", label.alias("label"), steps.alias("vector"))
    return mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def fill_document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as fill-in-the-middle texts, with checksums of the texts and of what is rebuilt from them."""
    stored = saved(store_texts(table(spark, data_dir, "documents")), "stored_texts")
    return with_digests(fill_in_middle(stored)).withColumnRenamed("n_lines", "n")
