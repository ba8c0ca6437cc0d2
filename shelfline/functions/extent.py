"""Page counts from free-text extent statements, as Spark expressions.

An extent statement such as ``[8] Bl., 120 S.`` is scanned for components:
a run of characters other than 'B' and 'S', a space, then a unit.  Leaves
('Bl') count double, pages ('S') and sheets ('Bo') once, columns ('Sp')
half.  A component containing '-' is skipped.  Inside a component a number
followed by 'i.e.' or 'das heißt' is dropped so that only the correction
counts; then its digit runs and its Roman numerals (a run of Roman letters
directly followed by a space, in the lower-cased text) are summed,
multiplied by the unit's factor and truncated.  Page ranges ``S. n-m`` add
the difference of their ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Component: a run without 'B'/'S', one space, a unit ('S' at the end, or 'S' plus one character other than 'p').
COMPONENT = r"([^BS]+) (Bl|S\z|S[^p]|Bo|Sp)"
# A numeral that a correction replaces: digits or Roman letters, optional ',', a space, optional '[', then 'i.e.' or 'das heißt'.
CORRECTED = r"[0-9ivxdclmIVXDCLM]+,? \[?(das heißt|i. ?e.)"
# A run of Roman letters directly followed by a space (no word-boundary test).
ROMAN_RUN = r"([ivxlcdm]+) "
# A page range: 'S', optional '.', a space, digits, optional space, '-', optional space, digits.
PAGE_RANGE = r"S\.? ([0-9]+) ?- ?([0-9]+)"
DIGITS = r"[0-9]+"

# Value of each Roman letter.
ROMAN_VALUES = {"i": 1, "v": 5, "x": 10, "l": 50, "c": 100, "d": 500, "m": 1000}
# Page factor of each unit.
UNIT_FACTORS = {"Bl": 2.0, "S": 1.0, "Bo": 1.0, "Sp": 0.5}


def _letter_value(ch: Column) -> Column:
    expr = None
    for letter, value in ROMAN_VALUES.items():
        cond = ch == F.lit(letter)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(0))


def roman_value(numeral: Column) -> Column:
    """Read right to left: add a letter not smaller than its right neighbour, else subtract it."""
    chars = F.transform(F.sequence(F.length(numeral), F.lit(1), F.lit(-1)), lambda i: F.substring(numeral, i, 1))
    init = F.struct(F.lit(0).alias("total"), F.lit(0).alias("right"))

    def step(acc: Column, ch: Column) -> Column:
        v = _letter_value(ch)
        total = F.when(v >= acc["right"], acc["total"] + v).otherwise(acc["total"] - v)
        return F.struct(total.alias("total"), v.alias("right"))

    return F.when(F.length(numeral) > 0, F.aggregate(chars, init, step)["total"])


def roman_runs(text: Column) -> Column:
    """The Roman letter runs followed by a space in the lower-cased text, left to right."""
    return F.regexp_extract_all(F.lower(text), F.lit(ROMAN_RUN), 1)


def _digit_sum(text: Column) -> Column:
    runs = F.regexp_extract_all(text, F.lit(DIGITS), 0)
    return F.aggregate(runs, F.lit(0).cast("long"), lambda acc, r: F.try_add(acc, r.try_cast("long")))


def _roman_sum(text: Column) -> Column:
    return F.aggregate(
        roman_runs(text), F.lit(0).cast("long"), lambda acc, r: acc + roman_value(r).cast("long")
    )


def unit_of(matched_unit: Column) -> Column:
    return (
        F.when(matched_unit.startswith("Bl"), F.lit("Bl"))
        .when(matched_unit.startswith("Bo"), F.lit("Bo"))
        .when(matched_unit.startswith("Sp"), F.lit("Sp"))
        .otherwise(F.lit("S"))
    )


def factor_of(unit: Column) -> Column:
    expr = None
    for name, factor in UNIT_FACTORS.items():
        cond = unit == F.lit(name)
        expr = F.when(cond, F.lit(factor)) if expr is None else expr.when(cond, F.lit(factor))
    return expr


def component_amount(text: Column, unit: Column) -> Column:
    """Pages of one component's text under its unit, truncated."""
    clean = F.regexp_replace(text, CORRECTED, "")
    raw = F.try_add(_digit_sum(clean), _roman_sum(clean))
    return (raw.cast("double") * factor_of(unit)).cast("long")


def components(umfang: Column) -> Column:
    """Array of struct(text, unit, skipped, amount), one per component, left to right."""
    whole = F.regexp_extract_all(umfang, F.lit(COMPONENT), 0)
    runs = F.regexp_extract_all(umfang, F.lit(COMPONENT), 1)
    units = F.regexp_extract_all(umfang, F.lit(COMPONENT), 2)
    zipped = F.arrays_zip(whole.alias("w"), runs.alias("t"), units.alias("u"))

    def one(z: Column) -> Column:
        unit = unit_of(z["u"])
        skipped = z["w"].contains("-")
        amount = F.when(~skipped, component_amount(z["t"], unit))
        return F.struct(z["t"].alias("text"), unit.alias("unit"), skipped.alias("skipped"), amount.alias("amount"))

    return F.transform(zipped, one)


def range_pages(umfang: Column) -> Column:
    """Sum of |m - n| over the page ranges 'S. n-m' of the statement."""
    starts = F.regexp_extract_all(umfang, F.lit(PAGE_RANGE), 1)
    ends = F.regexp_extract_all(umfang, F.lit(PAGE_RANGE), 2)
    pairs = F.arrays_zip(starts.alias("a"), ends.alias("b"))
    return F.aggregate(
        pairs,
        F.lit(0).cast("long"),
        lambda acc, p: F.try_add(acc, F.abs(F.try_subtract(p["b"].try_cast("long"), p["a"].try_cast("long")))),
    )


def page_count(umfang: Column) -> Column:
    """Normalised page count of an extent statement; null stays null, no match gives 0."""
    comps = components(umfang)
    counted = F.aggregate(
        F.filter(comps, lambda c: ~c["skipped"]),
        F.lit(0).cast("long"),
        lambda acc, c: F.try_add(acc, F.coalesce(c["amount"], F.lit(0).cast("long"))),
    )
    return F.when(umfang.isNotNull(), F.try_add(counted, range_pages(umfang)))
