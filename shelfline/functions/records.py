"""Column expressions over nested PICA+ records.

A record is ``fields ARRAY<STRUCT<pos INT, tag STRING, occ STRING,
subs ARRAY<STRUCT<code STRING, value STRING>>>>``.  The helpers build
predicates and projections with higher-order functions, so a record is
never exploded just to be tested.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

SUBFIELD = StructType([StructField("code", StringType()), StructField("value", StringType())])
FIELD = StructType(
    [
        StructField("pos", IntegerType()),
        StructField("tag", StringType()),
        StructField("occ", StringType()),
        StructField("subs", ArrayType(SUBFIELD)),
    ]
)
FIELDS = ArrayType(FIELD)

ValuePredicate = Callable[[Column], Column]


def equals(text: str) -> ValuePredicate:
    return lambda v: v == F.lit(text)


def starts_with(*prefixes: str) -> ValuePredicate:
    def pred(v: Column) -> Column:
        out = None
        for p in prefixes:
            term = v.startswith(p)
            out = term if out is None else (out | term)
        return out

    return pred


def matches(pattern: str) -> ValuePredicate:
    return lambda v: v.rlike(pattern)


def exists_value() -> ValuePredicate:
    return lambda v: v.isNotNull()


def has_subfield(subs: Column, code: str, pred: ValuePredicate | None = None) -> Column:
    """True when some subfield with ``code`` satisfies ``pred`` (or exists)."""
    test = pred or exists_value()
    return F.exists(subs, lambda s: (s["code"] == F.lit(code)) & F.coalesce(test(s["value"]), F.lit(False)))


def any_subfield(tag: str, code: str, pred: ValuePredicate | None = None, fields: str = "fields") -> Column:
    """True when any field ``tag`` has a subfield ``code`` meeting ``pred`` (any occurrence)."""
    return F.coalesce(
        F.exists(F.col(fields), lambda f: (f["tag"] == F.lit(tag)) & has_subfield(f["subs"], code, pred)),
        F.lit(False),
    )


def any_field(tag: str, conditions: dict[str, ValuePredicate | None], fields: str = "fields") -> Column:
    """True when one single field ``tag`` meets every subfield condition at once."""

    def in_field(f: Column) -> Column:
        out = f["tag"] == F.lit(tag)
        for code, pred in conditions.items():
            out = out & has_subfield(f["subs"], code, pred)
        return out

    return F.coalesce(F.exists(F.col(fields), in_field), F.lit(False))


def values_at(tag: str, code: str, fields: str = "fields") -> Column:
    """All values at ``tag$code`` in field order, then subfield order."""
    picked = F.filter(F.col(fields), lambda f: f["tag"] == F.lit(tag))
    per_field = F.transform(
        picked, lambda f: F.transform(F.filter(f["subs"], lambda s: s["code"] == F.lit(code)), lambda s: s["value"])
    )
    return F.flatten(per_field)


def joined_values(tag: str, code: str, sep: str = "|", fields: str = "fields") -> Column:
    """Values at ``tag$code`` joined by ``sep``; null when there is none."""
    vals = values_at(tag, code, fields)
    return F.when(F.size(vals) > 0, F.array_join(vals, sep))


def first_value(tag: str, code: str, fields: str = "fields") -> Column:
    return F.get(values_at(tag, code, fields), 0)


def subfield_text(subs: Column, code: str, sep: str = "; ", trim: bool = False) -> Column:
    """A field's values for ``code`` joined by ``sep``; '' when the field lacks the code."""
    vals = F.transform(F.filter(subs, lambda s: s["code"] == F.lit(code)), lambda s: s["value"])
    if trim:
        vals = F.transform(vals, lambda v: F.trim(v))
    return F.array_join(vals, sep)


def keep_tags(tags: list[str], fields: str = "fields") -> Column:
    """The record's fields whose tag is listed, in order."""
    return F.filter(F.col(fields), lambda f: f["tag"].isin(*tags))


def is_old_shelfmark(f: Column) -> Column:
    """A 209A field whose ``x`` (trimmed) is 01 to 08: an old shelfmark of the copy."""
    old = [f"0{i}" for i in range(1, 9)]
    return (f["tag"] == F.lit("209A")) & F.exists(
        f["subs"], lambda s: (s["code"] == F.lit("x")) & F.trim(s["value"]).isin(*old)
    )


def drop_old_shelfmarks(fields: str = "fields") -> Column:
    return F.filter(F.col(fields), lambda f: ~F.coalesce(is_old_shelfmark(f), F.lit(False)))
