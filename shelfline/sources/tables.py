"""Reading the input tables and the hand-kept exclusion list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.text import trim_blanks


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def exclusion_scan(lines: DataFrame) -> DataFrame:
    """The exclusion list as a set of ids.

    A line starting with '#' is a comment; other lines are cut at their first
    '#' and trimmed of spaces and tabs; empty results are skipped and repeats
    collapse.  Ids are compared as exact text.
    """
    line = F.col("line")
    ids = lines.filter(~line.startswith("#")).select(trim_blanks(F.substring_index(line, "#", 1)).alias("idn"))
    return ids.filter(F.col("idn") != F.lit("")).distinct()


def read_exclusions(spark: SparkSession, path: str) -> DataFrame:
    """The exclusion list from a plain text file, one id per line."""
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return exclusion_scan(lines)
