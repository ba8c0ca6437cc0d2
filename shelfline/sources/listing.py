"""Printed copy listings: one line per field, a blank line between records.

A listing line looks like ``209A/01 $f DBSM/M $a IV 10, 2 $d i $x 00``.  The
text before the first space is the tag with an optional ``/occ``; the rest,
from its first ``$``, is cut at every ``$`` into subfields whose first
character is the code and whose trimmed remainder is the value, so
``$avalue`` and ``$a value`` read the same.

Lines are assigned to their record block by carrying the latest ``003@``
line forward in line order, in buckets (see :mod:`shelfline.operators.carry`),
so neither a collection nor a huge record lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators.carry import DEFAULT_BUCKET, carry_last_many

FIELDS_DDL = "array<struct<pos:int,tag:string,occ:string,subs:array<struct<code:string,value:string>>>>"
_WS_TRIM = r"^\s+|\s+\z"


def _after_first(text: Column, sep: str) -> Column:
    """The text after the first ``sep``; null when there is none."""
    at = F.instr(text, sep)
    return F.when(at > 0, F.substring(text, at + len(sep), 1 << 30))


# One subfield of a listing line: '$', the code (the next character, if it is
# not '$'), then the value up to the next '$', trimmed of white space.
SUBFIELD = r"\$([^$]?)\s*([^$]*?)\s*(?=\$|\z)"
SUBS_DDL = "array<struct<code:string,value:string>>"


def parse_listing_line(line: Column) -> Column:
    """struct(tag, occ, subs) of one listing line, with regular expressions only (no lambdas)."""
    head = F.substring_index(line, " ", 1)
    rest = F.coalesce(_after_first(line, " "), F.lit(""))
    codes = F.regexp_extract_all(rest, F.lit(SUBFIELD), 1)
    values = F.regexp_extract_all(rest, F.lit(SUBFIELD), 2)
    subs = F.arrays_zip(codes, values).cast(SUBS_DDL)
    return F.struct(
        F.substring_index(head, "/", 1).alias("tag"),
        _after_first(head, "/").alias("occ"),
        subs.alias("subs"),
    )


def first_subfield_value(line: Column, code: str) -> Column:
    """The trimmed value of a listing line's first subfield ``code``; null if it has none."""
    pattern = r"\$" + code + r"\s*([^$]*?)\s*(?=\$|\z)"
    return F.when(line.rlike(r"\$" + code), F.regexp_extract(line, pattern, 1))


def listing_fields(lines: DataFrame, bucket: int = DEFAULT_BUCKET, institution: bool = False) -> DataFrame:
    """One row per non-blank line inside a record block.

    Columns: collection, line_no, start_line (line_no of the block's 003@
    line), idn, tag, occ, subs.  Lines before a file's first 003@ are dropped.
    With ``institution``, also ``last_inst``: struct(line_no, v) of the latest
    101@ line at or before the line in the collection (v its first a value),
    carried in the same window pass.
    """
    base = lines.select("collection", "line_no", "line").filter(~F.col("line").rlike(r"^\s*\z"))
    line = F.col("line")
    idn = F.when(line.startswith("003@ $0"), F.regexp_replace(F.substring(line, 8, 1 << 30), _WS_TRIM, ""))
    parsed = base.withColumn("__f", parse_listing_line(line))
    carried_values = {
        "__block": F.when(line.startswith("003@"), F.struct(F.col("line_no").alias("start_line"), idn.alias("idn")))
    }
    if institution:
        after_tag = F.coalesce(_after_first(line, " "), F.lit(""))
        carried_values["last_inst"] = F.when(
            F.col("__f.tag") == F.lit("101@"),
            F.struct(F.col("line_no").alias("line_no"), first_subfield_value(after_tag, "a").alias("v")),
        )
    carried = carry_last_many(parsed, ["collection"], "line_no", carried_values, bucket=bucket)
    carried = carried.filter(F.col("__block").isNotNull())
    return carried.select(
        "collection",
        "line_no",
        F.col("__block.start_line").alias("start_line"),
        F.col("__block.idn").alias("idn"),
        F.col("__f.tag").alias("tag"),
        F.col("__f.occ").alias("occ"),
        F.col("__f.subs").alias("subs"),
        *(["last_inst"] if institution else []),
    )


def listing_scan(lines: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Nested records, one per listing block: collection, start_line, idn, fields.

    The fields keep line order with pos 1, 2, ...; the 003@ line is pos 1.
    """
    rows = listing_fields(lines, bucket=bucket)
    grouped = rows.groupBy("collection", "start_line", "idn").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "tag", "occ", "subs"))).alias("__lines")
    )
    fields = F.transform(
        F.col("__lines"),
        lambda x, i: F.struct(
            (i + 1).cast("int").alias("pos"), x["tag"].alias("tag"), x["occ"].alias("occ"), x["subs"].alias("subs")
        ),
    )
    return grouped.select("collection", "start_line", "idn", fields.cast(FIELDS_DDL).alias("fields"))
