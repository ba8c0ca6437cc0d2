"""Collection rules: which copies of a collection belong in its extract.

A :class:`RuleSet` describes the tests of one collection as data.  The
tests of all collections are compiled into one filter keyed by the
``collection`` column, so every collection runs in the same plan and the
inputs are scanned once.

Copy tests (owner, prefix, 'angeb', location, loan code) read the copy
values as they are; the title tests (links, record type, year, shelfmark
texts) run after '' has become null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import normalize_year

# Holding libraries whose copies belong to the museum (null also passes).
OWN_LIBRARIES = ("009030115", "009033645")
# The location that marks a copy as unavailable for digitisation.
EXCLUDED_LOCATION = "DBSM/DA"
# Record types left out of the production extracts, and a type text that excludes when contained.
EXCLUDED_TYPES = ("Hal", "Hfl", "Pa")
EXCLUDED_TYPE_TEXT = "Aaq"
# Shelfmark texts that remove single volumes from collection IV in the draft and analysis rules.
IV_EXCLUDED_SHELFMARKS = ("IV 205, 76", "IV 205,76", "IV 114, 15", "IV 114, 13a")
# A shelfmark text removed from collection III in the draft and analysis rules.
III_EXCLUDED_SHELFMARK = "II 30,13"
# Links to a larger unit, collection record, parallel edition, reproduction.
ALL_LINKS = ("f4241", "f4105_9", "f4243", "f4256")

# Shelfmark prefix of each collection's copies.
COLLECTION_PREFIX = {"böm": "Bö", "böink": "Bö", "ii": "II ", "iii": "III", "iv": "IV"}
SHELFMARK_COLLECTIONS = ("böm", "böink", "ii", "iii", "iv")
SUBJECT_COLLECTION = "schreibmeister"
ALL_COLLECTIONS = (*SHELFMARK_COLLECTIONS, SUBJECT_COLLECTION)


@dataclass(frozen=True)
class RuleSet:
    """The tests of one collection's extract.

    year: 'zero' sets jahr to 0; 'title' is normalize_year of the title's
    jahr (a missing one gives 0); 'title_or_null' is the same when a title
    exists and null otherwise.  max_year drops a null year or one above it.
    location: None, 'da' (drop 'DBSM/DA'), 'da_strict' (also drop null and '').
    loan: None, 'no_lower_e' (drop any lower-case e), 'not_e' (drop exactly 'e').
    """

    collection: str
    owner: bool = False
    prefix: str | None = None
    angeb_columns: tuple[str, ...] = ()
    angeb_any_case: bool = True
    location: str | None = None
    loan: str | None = None
    links_null: tuple[str, ...] = ()
    types_equal: tuple[str, ...] = ()
    types_containing: tuple[str, ...] = ()
    drop_null_type: bool = False
    year: str = "zero"
    max_year: int | None = None
    signatur_a_excluded: tuple[str, ...] = ()
    signatur_g_excluded: tuple[str, ...] = ()
    use_exclusions: bool = True

    def copy_tests(self) -> dict[str, Column]:
        """Tests on the raw copy values, by name."""
        tests: dict[str, Column] = {}
        if self.owner:
            b = F.col("bibliothek")
            tests["owner"] = b.isNull() | b.isin(*OWN_LIBRARIES)
        if self.prefix is not None:
            tests["prefix"] = F.coalesce(F.col("signatur_a").startswith(self.prefix), F.lit(False))
        if self.angeb_columns:
            texts = [F.lower(F.col(c)) if self.angeb_any_case else F.col(c) for c in self.angeb_columns]
            tests["bound_with"] = _all([~F.coalesce(t.contains("angeb"), F.lit(False)) for t in texts])
        if self.location == "da":
            tests["location"] = F.coalesce(F.col("standort") != F.lit(EXCLUDED_LOCATION), F.lit(True))
        elif self.location == "da_strict":
            s = F.col("standort")
            tests["location"] = F.coalesce((s != F.lit(EXCLUDED_LOCATION)) & (s != F.lit("")), F.lit(False))
        if self.loan == "no_lower_e":
            tests["loan"] = ~F.coalesce(F.col("ausleihcode").contains("e"), F.lit(False))
        elif self.loan == "not_e":
            tests["loan"] = F.coalesce(F.col("ausleihcode") != F.lit("e"), F.lit(True))
        return tests

    def copy_test(self) -> Column:
        return _all(list(self.copy_tests().values()))

    def year_value(self) -> Column:
        if self.year == "zero":
            return F.lit(0)
        if self.year == "title":
            return normalize_year(F.col("jahr"))
        if self.year == "title_or_null":
            return F.when(F.col("__has_title"), normalize_year(F.col("jahr")))
        raise ValueError(f"unknown year rule {self.year!r}")

    def title_tests(self) -> dict[str, Column]:
        """Tests after '' became null and jahr became an integer (column jahr_int), by name."""
        tests = {c: F.col(c).isNull() for c in self.links_null}
        bbg = F.col("bbg")
        types: list[Column] = []
        if self.types_equal or self.types_containing:
            hit = F.lit(False)
            if self.types_equal:
                hit = hit | bbg.isin(*self.types_equal)
            for t in self.types_containing:
                hit = hit | bbg.contains(t)
            types.append(~F.coalesce(hit, F.lit(False)))
        if self.drop_null_type:
            types.append(bbg.isNotNull())
        if types:
            tests["type"] = _all(types)
        if self.max_year is not None:
            tests["year"] = F.coalesce(F.col("jahr_int") <= F.lit(self.max_year), F.lit(False))
        marks = [("signatur_a", text) for text in self.signatur_a_excluded]
        marks += [("signatur_g", text) for text in self.signatur_g_excluded]
        if marks:
            tests["shelfmark"] = _all([~F.coalesce(F.col(c).contains(text), F.lit(False)) for c, text in marks])
        return tests

    def title_test(self) -> Column:
        return _all(list(self.title_tests().values()))


def _all(tests: list[Column]) -> Column:
    out = F.lit(True)
    for t in tests:
        out = out & t
    return out


def per_collection(rules: list[RuleSet], pick, default: Column | None = None) -> Column:
    """One CASE expression: ``pick(rule)`` for the row's collection, else ``default``."""
    expr = None
    for r in rules:
        cond = F.col("collection") == F.lit(r.collection)
        expr = F.when(cond, pick(r)) if expr is None else expr.when(cond, pick(r))
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


def by_collection(rules: list[RuleSet], pick) -> Column:
    """The chosen test of the row's collection; false for collections without a rule."""
    return per_collection(rules, pick, F.lit(False))


def _production(collection: str) -> RuleSet:
    return RuleSet(
        collection=collection,
        owner=True,
        prefix=COLLECTION_PREFIX[collection],
        angeb_columns=("signatur_a", "signatur_g"),
        location="da",
        loan="no_lower_e",
        links_null=("f4241", "f4105_9", "f4243"),
        types_equal=EXCLUDED_TYPES,
        types_containing=(EXCLUDED_TYPE_TEXT,),
        drop_null_type=True,
        year="title" if collection == "iv" else "zero",
        max_year=1785 if collection == "iv" else None,
    )


# Production rules of the five shelfmark collections.
PRODUCTION_RULES = [_production(c) for c in SHELFMARK_COLLECTIONS]

# Production rule of the writing masters' books: no copy or type test.
SUBJECT_RULE = RuleSet(
    collection=SUBJECT_COLLECTION,
    links_null=("f4105_9",),
    year="title_or_null",
    max_year=1830,
)

_ALL_F1 = dict(
    owner=True,
    angeb_columns=("signatur_a", "signatur_g"),
    location="da_strict",
    loan="no_lower_e",
)

# Draft rules tried per collection before production.
DRAFT_RULES = [
    RuleSet(
        collection="böm",
        owner=True,
        prefix="Bö",
        angeb_columns=("signatur_a",),
        location="da_strict",
        links_null=("f4241", "f4105_9"),
        types_equal=EXCLUDED_TYPES,
    ),
    RuleSet(
        collection="böink",
        prefix="Bö",
        angeb_columns=("signatur_a", "signatur_g"),
        location="da_strict",
        links_null=("f4105_9", "f4243"),
        types_containing=(EXCLUDED_TYPE_TEXT,),
    ),
    RuleSet(collection="ii", prefix="II ", links_null=("f4105_9", "f4241"), **_ALL_F1),
    RuleSet(
        collection="iii",
        prefix="III",
        links_null=("f4241", "f4105_9"),
        types_equal=("Hal",),
        types_containing=(EXCLUDED_TYPE_TEXT,),
        signatur_a_excluded=(III_EXCLUDED_SHELFMARK,),
        **_ALL_F1,
    ),
    RuleSet(
        collection="iv",
        prefix="IV",
        links_null=("f4241", "f4105_9"),
        year="title",
        max_year=1785,
        signatur_a_excluded=IV_EXCLUDED_SHELFMARKS,
        **_ALL_F1,
    ),
    RuleSet(collection=SUBJECT_COLLECTION, year="title_or_null"),
]

_ANALYSIS_COMMON = dict(
    angeb_columns=("signatur_a", "signatur_g"),
    location="da",
    links_null=ALL_LINKS,
    use_exclusions=False,
)

# Stricter rules used to review the lists; no prefix, owner or exclusion test.
ANALYSIS_RULES = [
    RuleSet(collection="böink", types_containing=(EXCLUDED_TYPE_TEXT,), **_ANALYSIS_COMMON),
    RuleSet(collection="ii", loan="not_e", **_ANALYSIS_COMMON),
    RuleSet(
        collection="iii",
        types_equal=("Hal",),
        types_containing=(EXCLUDED_TYPE_TEXT,),
        signatur_g_excluded=(III_EXCLUDED_SHELFMARK,),
        **_ANALYSIS_COMMON,
    ),
    RuleSet(
        collection="iv",
        year="title",
        max_year=1785,
        signatur_a_excluded=IV_EXCLUDED_SHELFMARKS,
        **_ANALYSIS_COMMON,
    ),
    RuleSet(collection="böm", types_equal=EXCLUDED_TYPES, angeb_any_case=False, **_ANALYSIS_COMMON),
]


def failed_tests(tests: dict[str, Column]) -> Column:
    """The names of the tests that a row fails, as an array."""
    return F.array_compact(F.array(*[F.when(~test, F.lit(name)) for name, test in tests.items()]))


def eligible_copies(copies: DataFrame, rules: list[RuleSet] | None = None) -> DataFrame:
    """Copies that pass their collection's copy tests (production rules by default)."""
    rules = rules if rules is not None else PRODUCTION_RULES
    return copies.filter(by_collection(rules, lambda r: r.copy_test()))
