"""Operators on nested PICA+ records (one row per record, ``idn`` and ``fields``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions import records as R
from shelfline.functions.unicode import normalize_fields
from shelfline.operators.copies import COPY_ATTRIBUTES, COPY_TAGS, HOLDINGS_TAGS, record_fields_with_context

# Subject id of the writing masters' books.
WRITING_MASTERS_SUBJECT = "041799844"
# Holdings of the museum in the national catalogue: a code, a location prefix, a library id.
HOLDINGS_CODE_PREFIX = "yy"
HOLDINGS_LOCATION_PREFIX = "DBSM"
HOLDINGS_LIBRARY = "009033645"


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per idn: repeated staged rows of a record are identical copies."""
    return records.dropDuplicates(["idn"])


def normalize_unicode(records: DataFrame) -> DataFrame:
    """Every subfield value in NFC; all else unchanged."""
    return normalize_fields(records, "fields")


def keep_fields(records: DataFrame, tags: list[str] | None = None) -> DataFrame:
    """Each record reduced to the listed tags (the copy pass's holdings fields by default)."""
    return records.withColumn("fields", R.keep_tags(tags or HOLDINGS_TAGS))


def drop_old_shelfmarks(records: DataFrame) -> DataFrame:
    """Each record without its old shelfmark fields (209A with x 01 to 08)."""
    return records.withColumn("fields", R.drop_old_shelfmarks())


def holdings_filter() -> Column:
    """Records of the museum: 017A$a starts with yy, 209A$f with DBSM, or 247C$9 is its library."""
    return (
        R.any_subfield("017A", "a", R.starts_with(HOLDINGS_CODE_PREFIX))
        | R.any_subfield("209A", "f", R.starts_with(HOLDINGS_LOCATION_PREFIX))
        | R.any_subfield("247C", "9", R.equals(HOLDINGS_LIBRARY))
    )


def holdings_subset(records: DataFrame) -> DataFrame:
    return distinct_records(records.filter(holdings_filter())).select("idn", "fields")


def linked_filter() -> Column:
    """The record links to a parallel edition or a reproduction (039D$9 or 039I$9)."""
    return R.any_subfield("039D", "9") | R.any_subfield("039I", "9")


# Shelfmark collection II: 'II' followed by white space or a digit.
II_PATTERN = r"^II[\s0-9]"


def record_filter(records: DataFrame) -> DataFrame:
    """Linked records of collection II."""
    return records.filter(R.any_subfield("209A", "a", R.matches(II_PATTERN)) & linked_filter()).select("idn")


def current_iii_filter() -> Column:
    return R.any_field("209A", {"a": R.starts_with("III"), "x": R.equals("00")})


def same_field_filter(records: DataFrame) -> DataFrame:
    """Records with one 209A field holding both a shelfmark starting 'III' and x '00'."""
    return records.filter(current_iii_filter()).select("idn")


# Paths of the merged title row: (column, tag, code).
MERGED_PATHS = [
    ("idn", "003@", "0"),
    ("bbg", "002@", "0"),
    ("jahr", "011@", "a"),
    ("tit_a", "021A", "a"),
    ("tit_d", "021A", "d"),
    ("tit_Y", "021A", "Y"),
    ("umfang", "034D", "a"),
    ("stuecktitel_l", "021B", "l"),
    ("stuecktitel_a", "021B", "a"),
    ("f4256", "039I", "9"),
    ("f4243", "039D", "9"),
    ("f4241", "039B", "9"),
    ("f4105_9", "036H", "9"),
    ("f4105_g", "036H", "g"),
]


def select_merged(records: DataFrame, sep: str = "|", carry: list[str] | None = None) -> DataFrame:
    """One row per record; the values at each path joined by ``sep`` (null if none)."""
    carry = carry or []
    return records.select(*carry, *[R.joined_values(tag, code, sep).alias(name) for name, tag, code in MERGED_PATHS])


def _or_null(arr: Column, null_element: Column) -> Column:
    return F.when(F.size(arr) > 0, arr).otherwise(F.array(null_element))


def _paired(tag: str, first: str, second: str, names: tuple[str, str]) -> Column:
    """Occurrences of a paired group: per field, each value of one code with each of the other."""
    null_pair = F.struct(F.lit(None).cast("string").alias(names[0]), F.lit(None).cast("string").alias(names[1]))
    null_str = F.lit(None).cast("string")

    def per_field(f: Column) -> Column:
        a = _or_null(F.transform(F.filter(f["subs"], lambda s: s["code"] == F.lit(first)), lambda s: s["value"]), null_str)
        d = _or_null(F.transform(F.filter(f["subs"], lambda s: s["code"] == F.lit(second)), lambda s: s["value"]), null_str)
        return F.flatten(F.transform(a, lambda x: F.transform(d, lambda y: F.struct(x.alias(names[0]), y.alias(names[1])))))

    occurrences = F.flatten(F.transform(F.filter(F.col("fields"), lambda f: f["tag"] == F.lit(tag)), per_field))
    return _or_null(occurrences, null_pair)


EXPANDED_COLUMNS = ["idn", "bbg", "tit_a", "tit_d", "tit_Y", "stuecktitel_l", "stuecktitel_a", "f4243", "f4256"]


def select_expanded(records: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per combination of title (a, d), override Y, part (l, a) and link values.

    ``carry`` names columns passed through in front of the result columns.
    """
    carry = carry or []
    null_str = F.lit(None).cast("string")
    staged = records.select(
        *carry,
        R.first_value("003@", "0").alias("idn"),
        R.first_value("002@", "0").alias("bbg"),
        _paired("021A", "a", "d", ("tit_a", "tit_d")).alias("__title"),
        _or_null(R.values_at("021A", "Y"), null_str).alias("__y"),
        _paired("021B", "l", "a", ("stuecktitel_l", "stuecktitel_a")).alias("__part"),
        _or_null(R.values_at("039D", "9"), null_str).alias("__f4243"),
        _or_null(R.values_at("039I", "9"), null_str).alias("__f4256"),
    )
    out = (
        staged.withColumn("__t", F.explode("__title"))
        .withColumn("tit_Y", F.explode("__y"))
        .withColumn("__p", F.explode("__part"))
        .withColumn("f4243", F.explode("__f4243"))
        .withColumn("f4256", F.explode("__f4256"))
    )
    return out.select(
        *carry,
        "idn",
        "bbg",
        F.col("__t.tit_a").alias("tit_a"),
        F.col("__t.tit_d").alias("tit_d"),
        "tit_Y",
        F.col("__p.stuecktitel_l").alias("stuecktitel_l"),
        F.col("__p.stuecktitel_a").alias("stuecktitel_a"),
        "f4243",
        "f4256",
    )


def carry_context(records: DataFrame) -> DataFrame:
    """One row per field: idn, pos, tag, occ and the holding institution in force."""
    return record_fields_with_context(records).select("idn", "pos", "tag", "occ", "einrichtung")


def extract_subfields(records: DataFrame) -> DataFrame:
    """One row per holdings field and attribute of its tag: idn, pos, attribute, value."""
    fields = records.select("idn", F.explode("fields").alias("f")).filter(F.col("f.tag").isin(*COPY_TAGS))
    attrs = F.array(
        *[
            F.when(
                F.col("f.tag") == F.lit(tag),
                F.struct(F.lit(name).alias("attribute"), R.subfield_text(F.col("f.subs"), code, trim=True).alias("value")),
            )
            for name, tag, code in COPY_ATTRIBUTES
        ]
    )
    per_attr = fields.select("idn", F.col("f.pos").alias("pos"), F.explode(F.filter(attrs, lambda a: a.isNotNull())).alias("a"))
    return per_attr.select("idn", "pos", F.col("a.attribute").alias("attribute"), F.col("a.value").alias("value"))


def _a_or_g(*prefixes: str) -> Column:
    return R.any_subfield("209A", "a", R.starts_with(*prefixes)) | R.any_subfield("209A", "g", R.starts_with(*prefixes))


def title_rules() -> dict[str, Column]:
    """Title-pass rule of every collection, over every 209A field."""
    return {
        "böm": _a_or_g("Bö M", "Boe M"),
        "böink": _a_or_g("Bö Ink"),
        "ii": R.any_subfield("209A", "a", R.matches(II_PATTERN)),
        "iii": _a_or_g("III"),
        "iv": _a_or_g("IV"),
        "schreibmeister": R.any_subfield("044P", "9", R.equals(WRITING_MASTERS_SUBJECT)),
    }


def copy_rules() -> dict[str, Column]:
    """Copy-pass rule of every collection: as the title rule, but stricter for iii and iv."""
    rules = title_rules()
    rules["iii"] = R.any_field("209A", {"a": R.starts_with("III"), "x": R.equals("00")})
    rules["iv"] = R.any_subfield("209A", "a", R.starts_with("IV"))
    return rules


def collection_routing(records: DataFrame) -> DataFrame:
    """One row per record and collection whose title or copy rule holds."""
    t, c = title_rules(), copy_rules()
    routes = F.array(
        *[
            F.struct(F.lit(name).alias("collection"), t[name].alias("title_pass"), c[name].alias("copy_pass"))
            for name in t
        ]
    )
    out = records.select("idn", F.explode(F.filter(routes, lambda r: r["title_pass"] | r["copy_pass"])).alias("r"))
    return out.select("idn", "r.collection", "r.title_pass", "r.copy_pass")


# Link rules of the link report: ii, iii and iv test shelfmark a only; ii needs 'II '.
def link_report_rules() -> dict[str, Column]:
    return {
        "böm": _a_or_g("Bö M", "Boe M"),
        "böink": _a_or_g("Bö Ink"),
        "ii": R.any_subfield("209A", "a", R.starts_with("II ")),
        "iii": R.any_subfield("209A", "a", R.starts_with("III")),
        "iv": R.any_subfield("209A", "a", R.starts_with("IV")),
        "schreibmeister": R.any_subfield("044P", "9", R.equals(WRITING_MASTERS_SUBJECT)),
    }
