"""Reports over records and extracts: links, bound-with works, page counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import records as R
from shelfline.functions.extent import components, page_count, roman_runs, roman_value
from shelfline.functions.unicode import normalize_fields
from shelfline.operators.ranking import rank_rows
from shelfline.operators.records import distinct_records, link_report_rules, linked_filter, select_expanded
from shelfline.operators.rules import OWN_LIBRARIES


def linked_records_report(records: DataFrame) -> DataFrame:
    """Per collection, the link combinations of records that link to a parallel edition or reproduction.

    A record is routed to every collection whose rule it meets, then expanded
    like ``select_expanded``; all collections run in one pass.
    """
    rules = link_report_rules()
    routes = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    routed = records.filter(linked_filter()).select(
        "fields", F.explode(F.filter(routes, lambda c: c.isNotNull())).alias("collection")
    )
    return select_expanded(routed, carry=["collection"])


# Record marks of works bound with others: code 'ya', or a bound-with note starting 'Angeb'/'angeb'.
BOUND_WITH_CODE = "ya"


def bound_with_filter() -> Column:
    return R.any_subfield("017A", "a", R.equals(BOUND_WITH_CODE)) | R.any_subfield(
        "070A", "c", R.starts_with("Angeb", "angeb")
    )


def bound_with_report(records: DataFrame) -> DataFrame:
    """Works bound with others: id, title, year, shelfmark and collection-record link, ranked by year text."""
    null_str = F.lit(None).cast("string")

    def or_null(arr):
        return F.when(F.size(arr) > 0, arr).otherwise(F.array(null_str))

    qd_fields = F.filter(F.col("fields"), lambda f: f["tag"] == F.lit("036H"))
    qd = F.transform(
        qd_fields,
        lambda f: F.struct(
            F.get(F.filter(f["subs"], lambda s: s["code"] == F.lit("8")), 0)["value"].alias("qd_titel"),
            F.get(F.filter(f["subs"], lambda s: s["code"] == F.lit("9")), 0)["value"].alias("qd_idn"),
        ),
    )
    null_qd = F.struct(null_str.alias("qd_titel"), null_str.alias("qd_idn"))
    staged = records.filter(bound_with_filter()).select(
        or_null(R.values_at("003@", "0")).alias("__idn"),
        or_null(R.values_at("021A", "a")).alias("__titel"),
        or_null(R.values_at("011@", "a")).alias("__jahr"),
        or_null(R.values_at("209A", "a")).alias("__sig"),
        F.when(F.size(qd) > 0, qd).otherwise(F.array(null_qd)).alias("__qd"),
    )
    rows = (
        staged.withColumn("idn", F.explode("__idn"))
        .withColumn("titel", F.explode("__titel"))
        .withColumn("jahr", F.explode("__jahr"))
        .withColumn("signatur", F.explode("__sig"))
        .withColumn("__q", F.explode("__qd"))
        .select("idn", "titel", "jahr", "signatur", F.col("__q.qd_titel").alias("qd_titel"), F.col("__q.qd_idn").alias("qd_idn"))
    )
    order = [
        F.col("jahr").asc_nulls_last(),
        F.col("idn").asc_nulls_last(),
        F.col("signatur").asc_nulls_last(),
        F.col("qd_idn").asc_nulls_last(),
        F.col("titel").asc_nulls_last(),
        F.col("qd_titel").asc_nulls_last(),
    ]
    ranked = rank_rows(rows.withColumn("__all", F.lit(0)), ["__all"], order, "year_rank")
    return ranked.drop("__all")


def roman_numerals(rows: DataFrame, key: str = "row_no", col: str = "umfang") -> DataFrame:
    """One row per Roman letter run followed by a space: key, run_pos, numeral, value."""
    found = rows.filter(F.col(col).isNotNull()).select(key, F.posexplode(roman_runs(F.col(col))).alias("p", "numeral"))
    return found.select(
        key, (F.col("p") + 1).cast("int").alias("run_pos"), "numeral", roman_value(F.col("numeral")).try_cast("int").alias("value")
    )


def extent_components(rows: DataFrame, key: str = "row_no", col: str = "umfang") -> DataFrame:
    """One row per extent component: key, comp_pos, text, unit, skipped, amount (null beyond an int's range)."""
    found = rows.filter(F.col(col).isNotNull()).select(key, F.posexplode(components(F.col(col))).alias("p", "c"))
    return found.select(
        key,
        (F.col("p") + 1).cast("int").alias("comp_pos"),
        F.col("c.text").alias("text"),
        F.col("c.unit").alias("unit"),
        F.col("c.skipped").alias("skipped"),
        F.col("c.amount").try_cast("int").alias("amount"),
    )


def page_counts(rows: DataFrame, key: str = "row_no", col: str = "umfang") -> DataFrame:
    return rows.select(key, col, page_count(F.col(col)).alias("normpages"))


def counted_pages() -> Column:
    """An extract copy's page count; null for fragments, collection records and uncounted extents."""
    keep = ~F.coalesce(F.col("signatur_a").contains("Frag"), F.lit(False)) & ~F.coalesce(
        F.col("bbg").contains("Qd"), F.lit(False)
    )
    pages = page_count(F.col("umfang"))
    return F.when(keep & (pages > 0), pages)


def extent_report(extracts: DataFrame) -> DataFrame:
    """All extract copies ranked by page count, without fragments, collection records and uncounted extents."""
    counted = extracts.select(
        "collection", "idn", "einrichtung", "exemplar", "signatur_a", "bbg", "umfang", counted_pages().alias("normpages")
    )
    kept = counted.filter(F.col("normpages").isNotNull()).withColumn("__all", F.lit(0))
    order = [F.col("normpages").asc()] + [
        F.col(c).asc_nulls_first() for c in ("collection", "idn", "einrichtung", "exemplar")
    ]
    return rank_rows(kept, ["__all"], order, "pages_rank").drop("__all")


def _links(records: DataFrame) -> DataFrame:
    """(idn, other) for every link to a parallel edition or a reproduction."""
    ids = F.concat(R.values_at("039D", "9"), R.values_at("039I", "9"))
    return records.select("idn", F.explode(F.array_distinct(ids)).alias("other"))


def digital_copies(extract: DataFrame, records: DataFrame, editions: DataFrame) -> DataFrame:
    """Titles of an extract of which the museum's libraries already hold a digital copy.

    One row per title and digital copy: ``idn``, ``digital_idn``, ``linked_from`` ('title', 'edition' or
    'both': whose record holds the link), the copy's first web address ``url``, and ``copies``, the number
    of extract rows of the title.  A digital copy is an online resource in ``editions``.
    """
    online = R.any_subfield("002@", "0", R.starts_with("O"))
    ours = R.any_subfield("247C", "9", lambda v: v.isin(*OWN_LIBRARIES))
    digital = distinct_records(editions.filter(online & ours))
    from_title = _links(distinct_records(records)).select("idn", F.col("other").alias("digital_idn"), F.lit("title").alias("side"))
    from_edition = _links(digital).select(F.col("other").alias("idn"), F.col("idn").alias("digital_idn"), F.lit("edition").alias("side"))
    pairs = from_title.union(from_edition).groupBy("idn", "digital_idn").agg(F.min("side").alias("low"), F.max("side").alias("high"))
    linked_from = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise("both")
    addresses = digital.select(F.col("idn").alias("digital_idn"), R.first_value("009Q", "u").alias("url"))
    counts = extract.groupBy("idn").agg(F.count(F.lit(1)).alias("copies"))
    return pairs.join(addresses, "digital_idn").join(counts, "idn").select(
        "idn", "digital_idn", linked_from.alias("linked_from"), "url", "copies"
    )


def field_profile(staged: DataFrame, dump: DataFrame) -> DataFrame:
    """How two sets of records (idn, fields) use every subfield: records that hold it, and distinct values.

    Values are compared in NFC; identical records count once.  Hot tags are counted value by value before
    they meet, so no task gets all of one.
    """

    def used(records: DataFrame, name: str) -> DataFrame:
        once = normalize_fields(records.select("idn", "fields").dropDuplicates())
        values = F.flatten(F.transform("fields", lambda f: F.transform(f["subs"], lambda s: F.struct(f["tag"].alias("tag"), s["code"].alias("code"), s["value"].alias("value"), F.lit(False).alias("record")))))
        no_value = F.lit(None).cast("string").alias("value")
        held = F.transform("__values", lambda v: F.struct(v["tag"].alias("tag"), v["code"].alias("code"), no_value, F.lit(True).alias("record")))
        entries = once.select(values.alias("__values")).select(
            F.inline(F.concat(F.array_distinct("__values"), F.array_distinct(held)))
        )
        return entries.select("*", *[F.lit(int(name == side)).alias(side) for side in ("staged", "dump")])

    both = used(staged, "staged").union(used(dump, "dump")).filter(F.col("tag").isNotNull() & F.col("code").isNotNull())
    counted = both.groupBy("tag", "code", "value", "record").agg(*[F.sum(side).alias(side) for side in ("staged", "dump")])
    is_value = ~F.col("record") & F.col("value").isNotNull()
    return counted.groupBy("tag", "code").agg(
        *[F.sum(F.when(F.col("record"), F.col(side)).otherwise(0)).alias(f"{side}_records") for side in ("staged", "dump")],
        *[F.count_if(is_value & (F.col(side) > 0)).alias(f"{side}_values") for side in ("staged", "dump")],
    )
