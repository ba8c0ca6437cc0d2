"""Column expressions on catalogue text: titles, years, blanks and natural order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfline.functions.unicode import nfc

# Titles are cut to this many characters, as in the project lists.
TITLE_MAX_CHARS = 150
# Separator between title and subtitle, and between part numbers and part titles.
TITLE_SEPARATOR = " : "


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compose_title(tit_a: Column | str, tit_d: Column | str, tit_y: Column | str) -> Column:
    """``tit_Y`` if present, else ``tit_a : tit_d`` with nulls as '', cut to 150 characters."""
    a, d, y = col_of(tit_a), col_of(tit_d), col_of(tit_y)
    joined = F.concat(F.coalesce(a, F.lit("")), F.lit(TITLE_SEPARATOR), F.coalesce(d, F.lit("")))
    return F.substring(F.coalesce(y, joined), 1, TITLE_MAX_CHARS)


def trim_separator(c: Column | str) -> Column:
    """Remove one trailing ' : ' from a title."""
    return F.regexp_replace(col_of(c), r" : \z", "")


def normalize_year(c: Column | str, strict: bool = False) -> Column:
    """Free-text year to INT: x/X become 0, brackets vanish, null is 0, anything else non-numeric is null.

    With ``strict`` a text that is not a year stops the job with an error instead.
    """
    cleaned = F.translate(F.coalesce(col_of(c), F.lit("0")), "xX[]", "00")
    year = F.when(cleaned.rlike(r"^[0-9]+\z"), cleaned.try_cast("int"))
    if not strict:
        return year
    message = F.concat(F.lit("not a year: "), col_of(c))
    return F.when(year.isNull(), F.raise_error(message).cast("int")).otherwise(year)


def normalize_year_upper_x(c: Column | str) -> Column:
    """Year repair that only replaces upper-case X (the early-prints variant); null stays null."""
    cleaned = F.translate(col_of(c), "X", "0")
    return F.when(cleaned.rlike(r"^[0-9]+\z"), cleaned.try_cast("int"))


def strip_ends(c: Column | str, chars: str = "; ") -> Column:
    """Remove leading and trailing characters from the given set."""
    cls = "[" + "".join("\\" + ch if ch in "\\]^-[" else ch for ch in chars) + "]+"
    return F.regexp_replace(col_of(c), f"^{cls}|{cls}\\z", "")


def trim_blanks(c: Column | str) -> Column:
    """Trim spaces and tabs at both ends."""
    return F.regexp_replace(col_of(c), r"^[ \t]+|[ \t]+\z", "")


def blank_to_null(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Turn '' into null in every string column."""
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name)
            if isinstance(f.dataType, StringType) and f.name not in exclude
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def null_to_blank(df: DataFrame) -> DataFrame:
    """Turn null into '' in every string column."""
    return df.select(
        *[
            F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


# Markers of the natural-order key.  Digit runs sort before other runs, and a
# text run ends in a byte lower than any printable character, so that a
# shorter text run sorts before a longer one that starts with it.
_DIGIT_RUN = "\u0002"
_TEXT_RUN = "\u0003"
_TEXT_END = "\u0001"


def natural_key(c: Column | str) -> Column:
    """A binary-comparable key that orders text naturally.

    The composed text is split into maximal runs of ASCII digits and of other
    characters.  A digit run becomes its numeric value (leading zeros
    dropped, any length) prefixed by its length, so runs compare by value.
    Null stays null; '' gives '' which sorts before any other key.
    """
    s = col_of(c)
    runs = F.regexp_extract_all(nfc(s), F.lit(r"[0-9]+|[^0-9]+"), 0)

    def encode(run: Column) -> Column:
        digits = F.regexp_replace(run, r"^0+", "")
        as_number = F.concat(F.lit(_DIGIT_RUN), F.lpad(F.length(digits).cast("string"), 10, "0"), digits)
        as_text = F.concat(F.lit(_TEXT_RUN), run, F.lit(_TEXT_END))
        return F.when(run.rlike("^[0-9]"), as_number).otherwise(as_text)

    return F.when(s.isNotNull(), F.array_join(F.transform(runs, encode), ""))
