"""Reconciling hand-kept project lists with the monthly extract.

List and extract are matched per collection on (akz, idn) with null equal
to null; repeated keys multiply, as a spreadsheet merge would.  Whether a
row matched is read from marker columns, never from the key values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import natural_key, null_to_blank, trim_separator
from shelfline.operators.ranking import rank_rows
from shelfline.operators.reports import counted_pages

# Label written into the group column of each collection's list.
GROUP_LABELS = {
    "böm": "Bö M",
    "böink": "Bö Ink",
    "ii": "II",
    "iii": "III",
    "iv": "IV",
    "schreibmeister": "Schreibmeister",
}
# Default base of the portal link written into each list row; the idn is appended.
DEFAULT_LINK_BASE = "https://catalogue.example.org/search?idn="

LIST_COLUMNS = [
    "collection",
    "list_row",
    "akz",
    "idn",
    "signatur",
    "bbg",
    "signatur_g",
    "signatur_a",
    "titel",
    "stuecktitel",
    "wert",
    "whitelist",
    "opening_angle",
    "restoration_hours",
    "restoration",
    "digi",
    "group_label",
    "portal_link",
    "remark",
]


def group_label(collection: Column) -> Column:
    expr = None
    for key, label in GROUP_LABELS.items():
        cond = collection == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def angle_vetoes(opening_angle: Column) -> Column:
    """True when the opening angle, trimmed, reads as a number equal to 0."""
    return F.coalesce(F.trim(opening_angle).try_cast("double") == F.lit(0.0), F.lit(False))


def digitise(in_extract: Column, whitelist: Column, opening_angle: Column) -> Column:
    """An angle of 0 vetoes; otherwise being in the extract or whitelisted (any mark) decides."""
    return F.when(angle_vetoes(opening_angle), F.lit(False)).otherwise(
        F.coalesce(in_extract, F.lit(False)) | whitelist.isNotNull()
    )


def restoration(hours: Column, old: Column) -> Column:
    """'x' when restoration hours are above 0; otherwise the old mark stays."""
    return F.when(F.coalesce(hours > F.lit(0), F.lit(False)), F.lit("x")).otherwise(old)


def key_match(left: str, right: str, keys: list[str]) -> Column:
    return [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys]


def align(curated: DataFrame, extract: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join of list and extract on null-safe keys, as two struct columns ``l`` and ``e``.

    Written as an inner join plus the unmatched rows of each side (anti joins
    against the other side's distinct keys).  Adaptive execution can split a
    hot key in the inner and anti joins, which it cannot do in a full outer
    join; repeated keys still multiply as in the full join.  A side that did
    not match is a null struct.
    """
    lst = curated.withColumn("__in_list", F.lit(True))
    ext = extract.withColumn("__in_extract", F.lit(True))
    l_struct = F.struct(*[F.col(f"l.`{c}`") for c in lst.columns])
    e_struct = F.struct(*[F.col(f"e.`{c}`") for c in ext.columns])
    cond = None
    for c in key_match("l", "e", keys):
        cond = c if cond is None else cond & c
    left, right = lst.alias("l"), ext.alias("e")
    matched = left.join(right, cond, "inner").select(l_struct.alias("l"), e_struct.alias("e"))
    list_only = left.join(ext.select(*keys).distinct().alias("e"), cond, "left_anti").select(
        l_struct.alias("l"), F.lit(None).cast(ext.schema).alias("e")
    )
    extract_only = right.join(lst.select(*keys).distinct().alias("l"), cond, "left_anti").select(
        F.lit(None).cast(lst.schema).alias("l"), e_struct.alias("e")
    )
    return matched.unionByName(list_only).unionByName(extract_only)


# Hidden columns that carry the matched extract copy's key, to break the last ties.
_E_KEY = ["__e_einrichtung", "__e_exemplar"]


def list_order() -> list:
    """Natural order of signatur (its key is ``__shelf``); ties by list_row (nulls last), akz, idn, signatur_a, then the copy key."""
    return [
        F.col("__shelf").asc_nulls_first(),
        F.col("list_row").asc_nulls_last(),
        F.col("akz").asc_nulls_first(),
        F.col("idn").asc_nulls_first(),
        F.col("signatur_a").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in _E_KEY],
    ]


def _ranked(joined: DataFrame, out: dict, rank: bool) -> DataFrame:
    hidden = [F.col("e.einrichtung").alias(_E_KEY[0]), F.col("e.exemplar").alias(_E_KEY[1])]
    result = null_to_blank(joined.select(*[value.alias(c) for c, value in out.items()], *hidden))
    if not rank:
        return result.drop(*_E_KEY)
    return rank_rows(result, ["collection"], list_order(), "list_rank", keys={"__shelf": natural_key("signatur")}).drop(*_E_KEY)


def _filled_keys() -> dict[str, Column]:
    return {
        "collection": F.coalesce(F.col("l.collection"), F.col("e.collection")),
        "akz": F.coalesce(F.col("l.akz"), F.col("e.akz")),
        "idn": F.coalesce(F.col("l.idn"), F.col("e.idn")),
        "signatur": F.coalesce(F.col("l.signatur"), F.col("e.signatur_a")),
    }


def reconcile(
    curated: DataFrame, extract: DataFrame, link_base: str = DEFAULT_LINK_BASE, rank: bool = True, carry: Sequence[str] = ()
) -> DataFrame:
    """Monthly update of the lists: refreshed extract columns, new flags, no list row lost.

    ``carry`` names further list columns to keep; they are null on rows that only the extract has.
    """
    joined = align(curated, extract, ["collection", "akz", "idn"])
    matched = F.col("e.__in_extract").isNotNull()
    keys = _filled_keys()
    out = {
        **keys,
        "list_row": F.col("l.list_row"),
        "bbg": F.col("e.bbg"),
        "signatur_g": F.col("e.signatur_g"),
        "signatur_a": F.col("e.signatur_a"),
        "titel": trim_separator(F.col("e.titel")),
        "stuecktitel": trim_separator(F.col("e.stuecktitel")),
        "wert": F.col("e.wert"),
        "whitelist": F.col("l.whitelist"),
        "opening_angle": F.col("l.opening_angle"),
        "restoration_hours": F.col("l.restoration_hours"),
        "restoration": restoration(F.col("l.restoration_hours"), F.col("l.restoration")),
        "digi": digitise(matched, F.col("l.whitelist"), F.col("l.opening_angle")),
        "group_label": group_label(keys["collection"]),
        "portal_link": F.concat(F.lit('=HYPERLINK("' + link_base), keys["idn"], F.lit('", "Portal")')),
        "remark": F.col("l.remark"),
    }
    out = {c: out[c] for c in LIST_COLUMNS} | {c: F.col(f"l.{c}") for c in carry}
    return _ranked(joined, out, rank)


def decision_conflicts(lists: DataFrame) -> DataFrame:
    """Rows of updated lists whose book is to be digitised on one row and not on another, in any list.

    A book is an (akz, idn); rows that lack either name none and are left out.
    """
    named = lists.filter((F.col("akz") != "") & (F.col("idn") != ""))
    decisions = named.groupBy("akz", "idn").agg(F.min("digi").alias("all"), F.max("digi").alias("any"))
    return named.join(decisions.filter("any and not all"), ["akz", "idn"], "left_semi").select(
        "collection", "list_row", "akz", "idn", "signatur", "digi", "whitelist", "opening_angle"
    )


def initial_reconcile(curated: DataFrame, extract: DataFrame, rank: bool = True) -> DataFrame:
    """First load of a list: mark rows the extract holds, add its keys, keep stale list values."""
    joined = align(curated, extract, ["collection", "akz", "idn"])
    keys = _filled_keys()
    out = {c: F.col(f"l.{c}") for c in LIST_COLUMNS}
    out.update(keys)
    out.update(
        {
            "bbg": F.col("e.bbg"),
            "signatur_g": F.col("e.signatur_g"),
            "digi": F.col("e.__in_extract").isNotNull(),
            "group_label": group_label(keys["collection"]),
        }
    )
    return _ranked(joined, out, rank)


def compare_list(curated: DataFrame, extract: DataFrame, collection: str = "ii") -> DataFrame:
    """A list beside its extract with both versions of the shared columns."""
    lst = curated.filter(F.col("collection") == F.lit(collection))
    ext = extract.filter(F.col("collection") == F.lit(collection))
    joined = align(lst, ext, ["akz", "idn"])
    in_e = F.col("e.__in_extract").isNotNull()
    cols = [
        F.coalesce(F.col("l.akz"), F.col("e.akz")).alias("akz"),
        F.coalesce(F.col("l.idn"), F.col("e.idn")).alias("idn"),
        F.col("l.list_row").alias("list_row"),
        F.col("l.signatur").alias("signatur"),
        F.col("l.titel").alias("titel"),
        *[F.col(f"l.{c}").alias(f"{c}_excel") for c in ("bbg", "signatur_g", "signatur_a", "wert")],
        F.col("e.standort").alias("standort"),
        F.col("e.umfang").alias("umfang"),
        F.col("e.bibliothek").alias("bibliothek"),
        F.col("e.jahr").alias("jahr"),
        *[F.col(f"e.{c}").alias(f"{c}_df") for c in ("bbg", "signatur_g", "signatur_a", "wert")],
        F.when(in_e, F.lit("Ja")).alias("digitalisieren"),
        F.col("e.einrichtung").alias("__einrichtung"),
        F.col("e.exemplar").alias("__exemplar"),
    ]
    flat = joined.select(*cols).withColumn("__all", F.lit(0))
    order = [
        F.col("__shelf").asc_nulls_first(),
        F.col("__shelf_df").asc_nulls_first(),
        F.col("list_row").asc_nulls_last(),
        F.col("akz").asc_nulls_first(),
        F.col("idn").asc_nulls_first(),
        F.col("__einrichtung").asc_nulls_first(),
        F.col("__exemplar").asc_nulls_first(),
    ]
    keys = {"__shelf": natural_key("signatur"), "__shelf_df": natural_key("signatur_a_df")}
    ranked = rank_rows(flat, ["__all"], order, "cmp_rank", keys=keys)
    return ranked.drop("__all", "__einrichtung", "__exemplar")


def flagged_lists(curated: DataFrame, extract: DataFrame) -> DataFrame:
    """The list rows, each once, with ``in_extract`` and the digitise decision ``digi``."""
    keys = extract.select("collection", "akz", "idn").distinct().withColumn("__hit", F.lit(True)).alias("e")
    lst = curated.alias("l")
    cond = None
    for c in key_match("l", "e", ["collection", "akz", "idn"]):
        cond = c if cond is None else cond & c
    joined = lst.join(keys, cond, "left")
    in_extract = F.coalesce(F.col("__hit"), F.lit(False))
    return joined.select(
        *[F.col(f"l.{c}") for c in curated.columns if c != "digi"],
        in_extract.alias("in_extract"),
        digitise(in_extract, F.col("l.whitelist"), F.col("l.opening_angle")).alias("digi"),
    )


def digitise_flags(curated: DataFrame, extract: DataFrame) -> DataFrame:
    """Per list row: whether the extract holds its copy, and the digitise decision."""
    return flagged_lists(curated, extract).select("list_row", "in_extract", "digi")


def digitisation_volume(curated: DataFrame, extract: DataFrame) -> DataFrame:
    """Per collection: copies to digitise, their pages, and the restoration hours that the lists name.

    Each extract copy and each list row counts once, however many partners it has.  A copy is to be
    digitised unless every list row with its key has an opening angle of 0.  ``uncounted`` copies have
    no page count; ``list_only`` rows are to be digitised but not in the extract.
    """
    keys = ["collection", "akz", "idn"]
    partners = curated.groupBy(*keys).agg(F.bool_or(~angle_vetoes(F.col("opening_angle"))).alias("__open")).alias("l")
    cond = None
    for c in key_match("e", "l", keys):
        cond = c if cond is None else cond & c
    copies = extract.withColumn("pages", counted_pages()).alias("e").join(partners, cond, "left")
    copies = copies.filter(F.coalesce(F.col("__open"), F.lit(True))).select(
        F.col("e.collection").alias("collection"),
        F.lit(1).alias("copies"),
        F.coalesce(F.col("pages"), F.lit(0)).alias("pages"),
        F.col("pages").isNull().cast("int").alias("uncounted"),
    )
    hours = F.col("restoration_hours")
    listed = flagged_lists(curated, extract).filter("digi").select(
        "collection",
        (~F.col("in_extract")).cast("int").alias("list_only"),
        F.when(~F.isnan(hours) & (hours > 0), hours).otherwise(0.0).alias("restoration_hours"),
    )
    every = extract.sparkSession.createDataFrame([(c,) for c in GROUP_LABELS], "collection string")
    parts = every.unionByName(copies, allowMissingColumns=True).unionByName(listed, allowMissingColumns=True)
    return parts.filter(F.col("collection").isin(*GROUP_LABELS)).groupBy("collection").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("copies", "pages", "uncounted", "list_only")],
        F.coalesce(F.sum("restoration_hours"), F.lit(0.0)).alias("restoration_hours"),
    )


def restoration_flags(curated: DataFrame) -> DataFrame:
    return curated.select("list_row", restoration(F.col("restoration_hours"), F.col("restoration")).alias("restoration"))


# List columns whose cell comments become note columns.
NOTE_TARGETS = ["signatur", "titel", "opening_angle"]


def promote_annotations(curated: DataFrame, notes: DataFrame, targets: list[str] | None = None) -> DataFrame:
    """Per list row, the text after the first ':' of the note on each chosen column."""
    targets = targets or NOTE_TARGETS
    text = F.when(F.instr("comment", ":") > 0, F.substring(F.col("comment"), F.instr("comment", ":") + 1, 1 << 30))
    picked = notes.filter(F.col("cell_column").isin(*targets)).select("list_row", "cell_column", text.alias("text"))
    per_row = picked.groupBy("list_row").agg(
        *[F.max(F.when(F.col("cell_column") == F.lit(t), F.col("text"))).alias(f"{t}_note") for t in targets]
    )
    return curated.select("list_row").join(per_row, "list_row", "left").select(
        "list_row", *[f"{t}_note" for t in targets]
    )


def valuation(worklist: DataFrame, extract: DataFrame, priority: DataFrame) -> DataFrame:
    """Worklist rows with title and value from the extracts, priority volumes marked 'ja'.

    The left join on (akz, idn) is written as an inner join plus the worklist
    rows without a match (anti join against the extract's distinct keys), so
    a hot key on the extract side can be split as well.
    """
    keys = ["akz", "idn"]
    extract_cols = ("collection", "signatur_a", "titel", "stuecktitel", "wert", "bbg", "einrichtung", "exemplar")
    w = worklist.select("work_row", "akz", "idn", "signatur").alias("w")
    e = extract.select(*keys, *extract_cols).alias("e")
    cond = None
    for c in key_match("w", "e", keys):
        cond = c if cond is None else cond & c
    own = [F.col(f"w.{c}").alias(c) for c in ("work_row", "akz", "idn", "signatur")]
    matched = w.join(e, cond, "inner").select(*own, *[F.col(f"e.{c}").alias(c) for c in extract_cols])
    unmatched = w.join(extract.select(*keys).distinct().alias("e"), cond, "left_anti").select(
        *own, *[F.lit(None).cast("string").alias(c) for c in extract_cols]
    )
    joined = matched.unionByName(unmatched)
    prio = priority.select(F.col("signatur").alias("__prio")).filter(F.col("__prio").isNotNull()).distinct()
    marked = joined.join(prio.withColumn("__is_prio", F.lit(True)), joined["signatur_a"] == prio["__prio"], "left")
    return marked.select(*joined.columns, F.when(F.col("__is_prio"), F.lit("ja")).alias("restaurierung"))
