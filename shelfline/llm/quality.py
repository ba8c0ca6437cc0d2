"""Quality rules: does a text's wording look more like trusted texts or like the raw corpus?

Words and pairs of neighbouring words (the last word pairs with the end) are hashed into buckets.  Two multinomials over the buckets,
one from trusted texts and one from the whole corpus, give every bucket a log-likelihood ratio.  A
text's score is the mean over its n-grams, so it does not depend on length.  Simple counts on
symbols, repeated lines and repeated phrases reject texts before that.

Everything here is column expressions.  Intermediate values that several expressions or a lambda
need are bound by ``let``, since Spark would otherwise compute them again for every use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SPACES = r"[\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), lambda v: body(v))[0]


def words_of(text: Column) -> Column:
    """The text's words; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES + "+"), lambda w: w != "")


def word_hashes(text: Column) -> Column:
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def joined(hashes: Column, apart: int) -> Column:
    """Hashes of each run with the one ``apart`` places later; near the end, of the shorter run that is left."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + apart)))


def repeated_words(pairs: Column) -> Column:
    """How many words stand in a run of WINDOW words that occurs twice or more, from the hashes of word pairs.

    The last runs are shorter, each of a length of its own, and so equal no other.
    """
    runs = let(joined(pairs, 2), lambda fours: joined(fours, 4))

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(
            placed,
            lambda s: let(
                F.array_sort(
                    F.transform(
                        F.filter(
                            s,
                            lambda x, k: ((k > 0) & (x["h"] == F.get(s, k - 1)["h"]))
                            | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False)),
                        ),
                        lambda x: x["i"],
                    )
                ),
                # Each run covers its words up to where the next one starts.
                lambda at: F.aggregate(
                    F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)))),
                    F.lit(0),
                    lambda total, x: total + x,
                ),
            ),
        )

    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))


def _measures(text: Column, ratios: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def total(hashes: Column) -> Column:
        return F.aggregate(hashes, F.lit(0.0), lambda acc, h: acc + F.get(ratios, bucket(h)))

    def counts(words: Column, hashes: Column, pairs: Column) -> Column:
        ngrams = F.greatest(2 * F.size(words), F.lit(1))
        repeated_lines = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
            F.coalesce(repeated_lines, F.lit(0)).cast("long").alias("n_dup_lines"),
            repeated_words(pairs).cast("long").alias("n_repeat_words"),
            ((total(hashes) + total(pairs)) / ngrams).alias("score"),
        )

    return let(
        words_of(text),
        lambda words: let(
            F.transform(words, lambda w: F.xxhash64(w)),
            lambda hashes: let(joined(hashes, 1), lambda pairs: counts(words, hashes, pairs)),
        ),
    )


def bucket(ngram: Column) -> Column:
    return F.pmod(ngram, F.lit(BUCKETS)).cast("int")


def log_ratios(documents: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket, log of its share in trusted texts over its share in all texts (add-one smoothed).

    ``trusted`` holds the ``doc_id`` of trusted texts, and all of them count.
    They are too many for a broadcast on a large corpus, so texts are shuffled to them once.
    """
    chosen = trusted.select("doc_id").distinct().withColumn("chosen", F.lit(1))
    counts = (
        documents.select("doc_id", "text")
        .join(chosen.hint("merge"), "doc_id", "left")
        .select(
            F.coalesce("chosen", F.lit(0)).alias("chosen"),
            F.explode(let(word_hashes(F.col("text")), lambda h: F.array(h, joined(h, 1)))).alias("ngrams"),
        )
        .select("chosen", F.explode("ngrams").alias("ngram"))
        .groupBy(bucket(F.col("ngram")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("raw"), F.sum("chosen").alias("target"))
    )
    every = documents.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counts = every.join(counts, "bucket", "left").fillna(0, ["raw", "target"])
    shares = counts.agg(
        F.sum("raw").alias("all_raw"),
        F.sum("target").alias("all_target"),
        F.array_sort(F.collect_list(F.struct("bucket", "raw", "target"))).alias("buckets"),
    ).select(
        F.transform(
            "buckets",
            lambda b: F.log((b["target"] + 1) / (F.col("all_target") + BUCKETS))
            - F.log((b["raw"] + 1) / (F.col("all_raw") + BUCKETS)),
        )
    )
    return shares.first()[0]  # BUCKETS numbers


def score_quality(documents: DataFrame, trusted: DataFrame, threshold: float = -0.1) -> DataFrame:
    """Judge every document: its counts, its ``score``, and whether it is ``kept``.

    ``base_failed``: fewer than MIN_WORDS words, or over MAX_REPEAT_PERCENT percent of them in
    phrases of WINDOW words that occur twice or more.  Others are kept if their score is at least
    ``threshold``.  A null text has no words, and a text without words has score 0.  Without trusted
    texts every bucket's ratio only reflects smoothing.  Repeated rows are judged alike; columns
    other than ``doc_id`` and ``text`` are not read.
    """
    ratios = log_ratios(documents, trusted)
    table = F.split(F.lit(",".join(f"{r:.9g}" for r in ratios)), ",").cast("array<double>")
    measured = documents.select("doc_id", _measures(F.col("text"), table).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
    )
