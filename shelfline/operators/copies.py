"""The copy table: one row per physical copy, pivoted from holdings fields.

A copy is identified by its record (idn), its holding institution
(einrichtung, from the nearest earlier ``101@`` field) and the occurrence of
its level-2 fields (exemplar).  Each attribute is one subfield of one tag.
A field gives its values of that code joined by '; ' ('' if it lacks the
code); a copy joins the results of all its fields of that tag, later field
first, and strips leading and trailing ';' and spaces.  A copy without any
field of the tag gets null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.records import is_old_shelfmark, subfield_text
from shelfline.functions.text import strip_ends
from shelfline.operators.carry import DEFAULT_BUCKET
from shelfline.sources.listing import listing_fields

# Copy attributes in output order: (column, tag, subfield code).
COPY_ATTRIBUTES = [
    ("standort", "209A", "f"),
    ("signatur_g", "209A", "g"),
    ("ausleihcode", "209A", "d"),
    ("signatur_a", "209A", "a"),
    ("sig_komm", "209A", "c"),
    ("akz", "209C", "a"),
    ("f4801_a", "237A", "a"),
    ("f4801_k", "237A", "k"),
    ("bibliothek", "247C", "9"),
    ("wert", "220C", "w"),
]
# Tags whose fields make or fill copies; 101@ opens an institution's holdings.
COPY_TAGS = ["209A", "209C", "220C", "237A", "247C"]
HOLDINGS_TAGS = ["003@", "101@", *COPY_TAGS]
INSTITUTION_TAG = "101@"
COPY_COLUMNS = ["einrichtung", "exemplar", *[a for a, _, _ in COPY_ATTRIBUTES]]


def institution_value(tag: Column, subs: Column) -> Column:
    """For a 101@ field: struct(its first a value); null for other fields."""
    first_a = F.get(F.filter(subs, lambda s: s["code"] == F.lit("a")), 0)["value"]
    return F.when(tag == F.lit(INSTITUTION_TAG), F.struct(F.trim(first_a).alias("v")))


def pivot_copies(rows: DataFrame, keys: Sequence[str], order_col: str, trim_values: bool = False) -> DataFrame:
    """Pivot holdings fields to copies.

    ``rows`` holds one row per field with ``keys``, ``einrichtung``,
    ``order_col``, ``tag``, ``occ`` and ``subs``.  The result has one row per
    (keys, einrichtung, exemplar) with any copy field.
    """
    field = F.struct(F.col("tag").alias("tag"), F.col("subs").alias("subs"))
    picked = rows.filter(F.col("tag").isin(*COPY_TAGS) & ~F.coalesce(is_old_shelfmark(field), F.lit(False)))
    per_field = picked.select(
        *keys,
        "einrichtung",
        F.col("occ").alias("exemplar"),
        order_col,
        *[
            F.when(F.col("tag") == F.lit(tag), subfield_text(F.col("subs"), code, trim=trim_values)).alias(f"__v_{name}")
            for name, tag, code in COPY_ATTRIBUTES
        ],
    )
    aggs = [
        strip_ends(F.expr(f"listagg(__v_{name}, '; ') WITHIN GROUP (ORDER BY `{order_col}` DESC)")).alias(name)
        for name, _, _ in COPY_ATTRIBUTES
    ]
    return per_field.groupBy(*keys, "einrichtung", "exemplar").agg(*aggs)


def inherited_institutions(lines: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """(collection, start_line, inherited): blocks whose record had an institution in an earlier block.

    Reads only the lines that open a block or an institution.  Few records are printed in several
    blocks, so the result is small.
    """
    marks = lines.filter(F.col("line").startswith("003@") | F.col("line").startswith(INSTITUTION_TAG))
    rows = listing_fields(marks, bucket=bucket, institution=True)
    last = F.max_by("last_inst.v", F.when(F.col("tag") == F.lit(INSTITUTION_TAG), F.col("line_no")))
    opened = F.max(F.col("tag") == F.lit(INSTITUTION_TAG))
    blocks = rows.groupBy("collection", "start_line", "idn").agg(F.when(opened, F.struct(last.alias("v"))).alias("inst"))
    earlier = Window.partitionBy("collection", "idn").orderBy("start_line").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("collection", "start_line", F.last("inst", ignorenulls=True).over(earlier)["v"].alias("inherited"))
    return blocks.filter(F.col("inherited").isNotNull())


def copy_table(lines: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Copies from printed listings, per collection.

    Blocks with equal collection and idn form one record.  One bucketed window
    pass carries both the block's 003@ line and the latest 101@ line; when
    that 101@ lies inside the line's own block it is the institution.  A line
    without a 101@ before it in its block has the one that its block inherits.
    """
    rows = listing_fields(lines, bucket=bucket, institution=True).filter(F.col("tag").isin(*COPY_TAGS))
    own = F.coalesce(F.col("last_inst.line_no") > F.col("start_line"), F.lit(False))
    # Lines that inherit nothing get numbers that no block has, which spreads them should the join shuffle.
    rows = rows.withColumn("__own", own).withColumn("__block", F.when(own, -1 - F.col("line_no")).otherwise(F.col("start_line")))
    inherited = inherited_institutions(lines, bucket).withColumnRenamed("start_line", "__block")
    every = rows.join(inherited, ["collection", "__block"], "left").withColumn(
        "einrichtung", F.when(F.col("__own"), F.col("last_inst.v")).otherwise(F.col("inherited"))
    )
    copies = pivot_copies(every, ["collection", "idn"], "line_no")
    return copies.select("collection", "idn", *COPY_COLUMNS)


def dominant_records(copies: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Records that hold at least ``min_share`` of their collection's copies, each collection judged by itself."""
    counts = copies.groupBy("collection", "idn").agg(F.count(F.lit(1)).alias("copies"))
    totals = counts.groupBy("collection").agg(F.sum("copies").alias("collection_copies"))
    share = F.col("copies") / F.col("collection_copies")
    return counts.join(totals, "collection").withColumn("share", share).filter(F.col("share") >= F.lit(min_share)).select(
        "collection", "idn", "copies", "collection_copies", "share"
    )


def record_fields_with_context(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per field with idn, pos, tag, occ, subs and einrichtung.

    ``records`` must hold one row per idn.  The institution is the trimmed
    first ``a`` of the nearest 101@ field at or before the field, in the same
    record.  The fields are cut before every 101@ field, and each part takes
    its institution from its first field, so rows neither move nor are sorted.
    """
    fields = F.col("__fields")
    opens = F.array_compact(F.transform(fields, lambda f, i: F.when(f["tag"] == F.lit(INSTITUTION_TAG), i)))
    starts, ends = F.concat(F.array(F.lit(0)), F.col("__opens")), F.concat("__opens", F.array(F.size(fields)))

    def part(start: Column, end: Column) -> Column:
        head = F.get(fields, start)
        return F.struct(
            institution_value(head["tag"], head["subs"])["v"].alias("einrichtung"), F.slice(fields, start + 1, end - start).alias("fields")
        )

    parts = records.select("idn", *carry, F.array_sort("fields").alias("__fields")).withColumn("__opens", opens)
    parts = parts.select("idn", *carry, F.explode(F.zip_with(starts, ends, part)).alias("p"))
    rows = parts.select("idn", *carry, "p.einrichtung", F.explode("p.fields").alias("f"))
    return rows.select("idn", *carry, "f.pos", "f.tag", "f.occ", "f.subs", "einrichtung")


def copy_table_from_records(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Copies straight from nested records (one row per idn), values trimmed.

    ``carry`` names per-record columns kept on every copy.
    """
    rows = record_fields_with_context(records, carry)
    copies = pivot_copies(rows, ["idn", *carry], "pos", trim_values=True)
    return copies.select("idn", *carry, *COPY_COLUMNS)


# DuckDB SQL over the input tables stating what copy_table returns; tests compare the job with it.
COPY_TABLE_SQL = r"""
WITH l AS (
  SELECT collection, line_no, line FROM listing_lines WHERE NOT regexp_matches(line, '^\s*$')
), b AS (
  SELECT *, max(CASE WHEN starts_with(line, '003@') THEN line_no END)
         OVER (PARTITION BY collection ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS start_line
  FROM l
), s AS (
  SELECT collection, line_no AS start_line,
         CASE WHEN starts_with(line, '003@ $0') THEN trim(substr(line, 8)) END AS idn
  FROM l WHERE starts_with(line, '003@')
), p AS (
  SELECT b.collection, b.line_no, s.idn, split_part(b.line, ' ', 1) AS head,
         CASE WHEN strpos(b.line, ' ') > 0 THEN substr(b.line, strpos(b.line, ' ') + 1) ELSE '' END AS rest
  FROM b JOIN s ON b.collection = s.collection AND b.start_line = s.start_line
), f AS (
  SELECT collection, line_no, idn,
         split_part(head, '/', 1) AS tag,
         CASE WHEN strpos(head, '/') > 0 THEN substr(head, strpos(head, '/') + 1) END AS occ,
         CASE WHEN strpos(rest, '$') > 0
              THEN list_transform(string_split(rest, '$')[2:], lambda x: {'code': x[1:1], 'value': trim(x[2:])})
              ELSE [] END AS subs
  FROM p
), c AS (
  SELECT *, last_value(CASE WHEN tag = '101@' THEN {'v': trim(list_filter(subs, lambda s: s.code = 'a')[1].value)} END IGNORE NULLS)
            OVER (PARTITION BY collection, idn ORDER BY line_no ROWS UNBOUNDED PRECEDING).v AS einrichtung
  FROM f
), k AS (
  SELECT * FROM c
  WHERE tag IN ('209A', '209C', '220C', '237A', '247C')
    AND NOT (tag = '209A' AND len(list_filter(subs, lambda s: s.code = 'x' AND trim(s.value) IN ('01','02','03','04','05','06','07','08'))) > 0)
), v AS (
  SELECT collection, idn, einrichtung, occ AS exemplar, line_no, tag,
    array_to_string(list_transform(list_filter(subs, lambda s: s.code = 'f'), lambda s: s.value), '; ') AS f,
    array_to_string(list_transform(list_filter(subs, lambda s: s.code = 'g'), lambda s: s.value), '; ') AS g,
    array_to_string(list_transform(list_filter(subs, lambda s: s.code = 'd'), lambda s: s.value), '; ') AS d,
    array_to_string(list_transform(list_filter(subs, lambda s: s.code = 'a'), lambda s: s.value), '; ') AS a,
    array_to_string(list_transform(list_filter(subs, lambda s: s.code = 'c'), lambda s: s.value), '; ') AS c,
    array_to_string(list_transform(list_filter(subs, lambda s: s.code = 'k'), lambda s: s.value), '; ') AS kk,
    array_to_string(list_transform(list_filter(subs, lambda s: s.code = '9'), lambda s: s.value), '; ') AS n9,
    array_to_string(list_transform(list_filter(subs, lambda s: s.code = 'w'), lambda s: s.value), '; ') AS w
  FROM k
)
SELECT collection, idn, einrichtung, exemplar,
  regexp_replace(string_agg(CASE WHEN tag='209A' THEN f END, '; ' ORDER BY line_no DESC), '^[; ]+|[; ]+$', '', 'g') AS standort,
  regexp_replace(string_agg(CASE WHEN tag='209A' THEN g END, '; ' ORDER BY line_no DESC), '^[; ]+|[; ]+$', '', 'g') AS signatur_g,
  regexp_replace(string_agg(CASE WHEN tag='209A' THEN d END, '; ' ORDER BY line_no DESC), '^[; ]+|[; ]+$', '', 'g') AS ausleihcode,
  regexp_replace(string_agg(CASE WHEN tag='209A' THEN a END, '; ' ORDER BY line_no DESC), '^[; ]+|[; ]+$', '', 'g') AS signatur_a,
  regexp_replace(string_agg(CASE WHEN tag='209A' THEN c END, '; ' ORDER BY line_no DESC), '^[; ]+|[; ]+$', '', 'g') AS sig_komm,
  regexp_replace(string_agg(CASE WHEN tag='209C' THEN a END, '; ' ORDER BY line_no DESC), '^[; ]+|[; ]+$', '', 'g') AS akz,
  regexp_replace(string_agg(CASE WHEN tag='237A' THEN a END, '; ' ORDER BY line_no DESC), '^[; ]+|[; ]+$', '', 'g') AS f4801_a,
  regexp_replace(string_agg(CASE WHEN tag='237A' THEN kk END, '; ' ORDER BY line_no DESC), '^[; ]+|[; ]+$', '', 'g') AS f4801_k,
  regexp_replace(string_agg(CASE WHEN tag='247C' THEN n9 END, '; ' ORDER BY line_no DESC), '^[; ]+|[; ]+$', '', 'g') AS bibliothek,
  regexp_replace(string_agg(CASE WHEN tag='220C' THEN w END, '; ' ORDER BY line_no DESC), '^[; ]+|[; ]+$', '', 'g') AS wert
FROM v GROUP BY collection, idn, einrichtung, exemplar
"""
