"""Composed Unicode (NFC) of text columns and of nested record values.

Spark has no function for it, but brings the ICU library along, whose composition is called here inside
the JVM.  ASCII text is composed as it is and skips the call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nfc(c: Column | str) -> Column:
    """NFC of a string column or of a string inside a lambda; null stays null."""
    text = F.col(c) if isinstance(c, str) else c
    # In a sort or a grouping Spark works the call out for every row, so it must take null.
    given = F.coalesce(text, F.lit(""))
    composed = F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), given, F.lit(False))
    return F.when(text.rlike(r"[^\x00-\x7F]"), composed).otherwise(text)


def normalize_fields(df: DataFrame, column: str = "fields") -> DataFrame:
    """NFC of every subfield value in ``column``; tags, codes, order and other columns stay."""

    def values(f: Column) -> Column:
        return F.transform(f["subs"], lambda s: s.withField("value", nfc(s["value"])))

    return df.withColumn(column, F.transform(column, lambda f: f.withField("subs", values(f))))
