"""Monthly extracts: the eligible copies of each collection, with titles, in shelf order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import blank_to_null, natural_key
from shelfline.operators.copies import COPY_TABLE_SQL
from shelfline.operators.ranking import rank_rows
from shelfline.operators.rules import RuleSet, by_collection, failed_tests, per_collection
from shelfline.operators.titles import TITLE_TABLE_SQL

# The 22 project columns of a written extract, in order.
EXTRACT_COLUMNS = [
    "idn",
    "akz",
    "bbg",
    "standort",
    "signatur_g",
    "signatur_a",
    "titel",
    "stuecktitel",
    "umfang",
    "f4243",
    "f4256",
    "f4241",
    "f4105_9",
    "f4105_g",
    "ausleihcode",
    "sig_komm",
    "f4801_a",
    "bibliothek",
    "einrichtung",
    "exemplar",
    "wert",
    "jahr",
]
COPY_KEY = ["collection", "idn", "einrichtung", "exemplar"]
TITLE_JOIN_COLUMNS = ["bbg", "jahr", "titel", "stuecktitel", "umfang", "f4243", "f4256", "f4241", "f4105_9", "f4105_g"]


def rank_by_shelf(copies: DataFrame) -> DataFrame:
    """Add ``shelf_rank``, the natural order of ``signatur_a`` in each collection: null first, then '', ties by copy key."""
    order = [F.col(c).asc_nulls_first() for c in ("__shelf", "idn", "einrichtung", "exemplar")]
    return rank_rows(copies, ["collection"], order, "shelf_rank", keys={"__shelf": natural_key("signatur_a")})


def attach_titles(copies: DataFrame, titles: DataFrame) -> DataFrame:
    """Every copy with its title's columns of the same collection and idn (null when missing).

    Titles hold one row per (collection, idn); a title with very many copies
    is a skewed key on the copy side, which adaptive skew-join handling splits.
    """
    t = titles.select("collection", "idn", *TITLE_JOIN_COLUMNS).withColumn("__has_title", F.lit(True))
    return copies.join(t, ["collection", "idn"], "left").withColumn(
        "__has_title", F.coalesce(F.col("__has_title"), F.lit(False))
    )


def exclude_ids(df: DataFrame, exclusions: DataFrame, applies=None) -> DataFrame:
    """Drop rows whose idn is listed; ``applies`` limits the test to some rows."""
    ids = exclusions.select("idn").distinct()
    if applies is None:
        return df.join(ids, "idn", "left_anti")
    marked = df.join(ids.withColumn("__listed", F.lit(True)), "idn", "left")
    return marked.filter(~(F.coalesce(F.col("__listed"), F.lit(False)) & applies)).drop("__listed")


def build_extracts(
    titles: DataFrame,
    copies: DataFrame,
    exclusions: DataFrame | None,
    rules: list[RuleSet],
    rank: bool = True,
) -> DataFrame:
    """Apply per-collection rule sets to copies joined with titles, all collections in one plan.

    Returns the extract columns with ``collection`` first and, if ``rank``,
    ``shelf_rank``: the 1-based natural order of signatur_a in the collection.
    """
    collections = [r.collection for r in rules]
    picked = copies.filter(F.col("collection").isin(*collections))
    picked = picked.filter(by_collection(rules, lambda r: r.copy_test()))
    joined = blank_to_null(attach_titles(picked, titles))
    joined = joined.withColumn("jahr_int", per_collection(rules, lambda r: r.year_value()).cast("int"))
    users = [r.collection for r in rules if r.use_exclusions]
    if exclusions is not None and users:
        applies = None if len(users) == len(rules) else F.col("collection").isin(*users)
        joined = exclude_ids(joined, exclusions, applies)
    kept = joined.filter(by_collection(rules, lambda r: r.title_test()))
    out = kept.select(
        "collection", *[F.col("jahr_int").alias("jahr") if c == "jahr" else F.col(c) for c in EXTRACT_COLUMNS]
    )
    if not rank:
        return out
    return rank_by_shelf(out)


def rejections(titles: DataFrame, copies: DataFrame, exclusions: DataFrame, rules: list[RuleSet]) -> DataFrame:
    """Every test that keeps a copy out of its collection's extract: one row per copy and test.

    All tests of a rule set are tried, also after one has failed, so a copy is in the extract exactly
    when it has no row here.
    """
    picked = copies.filter(F.col("collection").isin(*[r.collection for r in rules]))
    picked = picked.withColumn("__copy", per_collection(rules, lambda r: failed_tests(r.copy_tests())))
    joined = blank_to_null(attach_titles(picked, titles), exclude=(*COPY_KEY, "signatur_a"))
    joined = joined.withColumn("jahr_int", per_collection(rules, lambda r: r.year_value()).cast("int"))
    joined = joined.join(exclusions.select("idn").distinct().withColumn("__listed", F.lit(True)), "idn", "left")
    listed = F.coalesce(F.col("__listed"), F.lit(False)) & by_collection(rules, lambda r: F.lit(r.use_exclusions))
    reasons = F.concat(
        F.col("__copy"), failed_tests({"excluded": ~listed}), per_collection(rules, lambda r: failed_tests(r.title_tests()))
    )
    return joined.select(*COPY_KEY, F.explode(reasons).alias("reason"), "signatur_a")


def extract_changes(previous: DataFrame | None, current: DataFrame) -> DataFrame:
    """Copies that only one of two extracts holds: 'added' if the current one does, else 'dropped'.

    Without a previous extract every copy is added.
    """
    values = ["akz", "bbg", "signatur_a", "titel"]
    sides = current.select(*COPY_KEY, *values, F.lit("added").alias("change"))
    if previous is not None:
        sides = sides.unionByName(previous.select(*COPY_KEY, *values, F.lit("dropped").alias("change")))
    one = sides.groupBy(*COPY_KEY).agg(
        F.min("change").alias("change"), F.max("change").alias("__last"), F.min(F.struct(*values)).alias("v")
    )
    return one.filter(F.col("change") == F.col("__last")).select(*COPY_KEY, "change", *[f"v.{c}" for c in values])


def compare_extracts(first: DataFrame, second: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Copies that differ between two extracts: only in one, or with different values.

    Both sides hold at most one row per copy key, so the null-safe full join
    on the key cannot multiply rows or gather a hot key.  ``changed`` lists
    the columns whose values differ (null-safe), in column order.
    """
    value_cols = [c for c in EXTRACT_COLUMNS if c not in COPY_KEY]
    a = first.select(*COPY_KEY, *value_cols, "shelf_rank").withColumn("__a", F.lit(True)).alias("a")
    b = second.select(*COPY_KEY, *value_cols, "shelf_rank").withColumn("__b", F.lit(True)).alias("b")
    cond = None
    for k in COPY_KEY:
        c = F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
        cond = c if cond is None else cond & c
    joined = a.join(b, cond, "full")
    in_a, in_b = F.col("a.__a").isNotNull(), F.col("b.__b").isNotNull()
    side = F.when(in_a & in_b, F.lit("both")).when(in_a, F.lit(f"{names[0]}_only")).otherwise(F.lit(f"{names[1]}_only"))
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in [*value_cols, "shelf_rank"]])
    )
    out = joined.select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in COPY_KEY],
        side.alias("side"),
        F.when(in_a & in_b, F.array_join(changed, ",")).alias("changed"),
        F.col("a.signatur_a").alias(f"signatur_a_{names[0]}"),
        F.col("b.signatur_a").alias(f"signatur_a_{names[1]}"),
    )
    return out.filter((F.col("side") != F.lit("both")) | (F.col("changed") != F.lit("")))

# DuckDB expression of the natural-order key of column {c}.
NATURAL_KEY_SQL = r"""array_to_string(list_transform(regexp_extract_all({c}, '[0-9]+|[^0-9]+'), lambda r: CASE WHEN regexp_matches(r, '^[0-9]') THEN chr(2) || lpad(length(ltrim(r, '0'))::VARCHAR, 10, '0') || ltrim(r, '0') ELSE chr(3) || r || chr(1) END), '')"""

# DuckDB SQL stating what the six production extracts return, with shelf_rank; tests compare the jobs with it.
EXTRACTS_SQL = r"""
WITH copies AS ({copies}), titles AS ({titles}),
excl AS (
  SELECT DISTINCT regexp_replace(split_part(line, '#', 1), '^[ \t]+|[ \t]+$', '', 'g') AS idn
  FROM exclusion_lines WHERE NOT starts_with(line, '#')
),
picked AS (
  SELECT * FROM copies WHERE
    (collection IN ('böm','böink','ii','iii','iv')
      AND (bibliothek IS NULL OR bibliothek IN ('009030115', '009033645'))
      AND coalesce(starts_with(signatur_a, CASE collection WHEN 'böm' THEN 'Bö' WHEN 'böink' THEN 'Bö' WHEN 'ii' THEN 'II ' WHEN 'iii' THEN 'III' ELSE 'IV' END), false)
      AND NOT coalesce(contains(lower(signatur_a), 'angeb'), false)
      AND NOT coalesce(contains(lower(signatur_g), 'angeb'), false)
      AND coalesce(standort <> 'DBSM/DA', true)
      AND NOT coalesce(contains(ausleihcode, 'e'), false))
    OR collection = 'schreibmeister'
),
j AS (
  SELECT p.collection, p.idn, nullif(p.akz, '') AS akz, nullif(t.bbg, '') AS bbg, nullif(p.standort, '') AS standort,
    nullif(p.signatur_g, '') AS signatur_g, nullif(p.signatur_a, '') AS signatur_a, nullif(t.titel, '') AS titel,
    nullif(t.stuecktitel, '') AS stuecktitel, nullif(t.umfang, '') AS umfang, nullif(t.f4243, '') AS f4243,
    nullif(t.f4256, '') AS f4256, nullif(t.f4241, '') AS f4241, nullif(t.f4105_9, '') AS f4105_9, nullif(t.f4105_g, '') AS f4105_g,
    nullif(p.ausleihcode, '') AS ausleihcode, nullif(p.sig_komm, '') AS sig_komm, nullif(p.f4801_a, '') AS f4801_a,
    nullif(p.bibliothek, '') AS bibliothek, nullif(p.einrichtung, '') AS einrichtung, nullif(p.exemplar, '') AS exemplar,
    nullif(p.wert, '') AS wert, nullif(t.jahr, '') AS jahr_text, t.idn IS NOT NULL AS has_title
  FROM picked p LEFT JOIN titles t ON p.collection = t.collection AND p.idn = t.idn
),
y AS (
  SELECT *, CASE
     WHEN collection = 'iv' OR (collection = 'schreibmeister' AND has_title) THEN
       CASE WHEN regexp_matches(translate(coalesce(jahr_text, '0'), 'xX[]', '00'), '^[0-9]+$') THEN TRY_CAST(translate(coalesce(jahr_text, '0'), 'xX[]', '00') AS INTEGER) END
     WHEN collection = 'schreibmeister' THEN NULL
     ELSE 0 END AS jahr
  FROM j
),
k AS (
  SELECT * FROM y WHERE (idn IS NULL OR idn NOT IN (SELECT idn FROM excl WHERE idn <> ''))
   AND CASE WHEN collection = 'schreibmeister' THEN f4105_9 IS NULL AND coalesce(jahr <= 1830, false)
       ELSE f4241 IS NULL AND f4105_9 IS NULL AND f4243 IS NULL AND bbg IS NOT NULL
        AND bbg NOT IN ('Hal', 'Hfl', 'Pa') AND NOT contains(bbg, 'Aaq')
        AND (collection <> 'iv' OR coalesce(jahr <= 1785, false)) END
)
SELECT collection, idn, akz, bbg, standort, signatur_g, signatur_a, titel, stuecktitel, umfang, f4243, f4256, f4241,
  f4105_9, f4105_g, ausleihcode, sig_komm, f4801_a, bibliothek, einrichtung, exemplar, wert, jahr,
  CAST(row_number() OVER (PARTITION BY collection ORDER BY {key} ASC NULLS FIRST, idn ASC NULLS FIRST,
     einrichtung ASC NULLS FIRST, exemplar ASC NULLS FIRST) AS INTEGER) AS shelf_rank
FROM k
""".format(copies=COPY_TABLE_SQL, titles=TITLE_TABLE_SQL, key=NATURAL_KEY_SQL.format(c="signatur_a"))

COLLECTION_EXTRACT_SQL = f"SELECT * FROM ({EXTRACTS_SQL}) WHERE collection <> 'schreibmeister'"
SUBJECT_EXTRACT_SQL = f"SELECT * FROM ({EXTRACTS_SQL}) WHERE collection = 'schreibmeister'"
