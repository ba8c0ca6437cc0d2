"""The title table: one row per title (and collection), from title rows or records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import TITLE_SEPARATOR, compose_title

# Columns taken from a title's first row.
FIRST_ROW_COLUMNS = ["bbg", "jahr", "umfang", "f4256", "f4241", "f4105_9", "f4105_g"]
TITLE_COLUMNS = [
    "bbg",
    "jahr",
    "titel",
    "stuecktitel",
    "umfang",
    "f4243",
    "f4256",
    "f4241",
    "f4105_9",
    "f4105_g",
]
# Repeated values of a title's rows are joined with this separator.
ROW_JOIN = ", "


def _ordered_join(col: str, order_col: str) -> F.Column:
    return F.expr(f"listagg(coalesce(`{col}`, ''), '{ROW_JOIN}') WITHIN GROUP (ORDER BY `{order_col}`)")


def ordered_concat(rows: DataFrame, keys: Sequence[str] = ("collection", "idn"), order_col: str = "row_no") -> DataFrame:
    """Per key: f4243, stuecktitel_l and stuecktitel_a joined by ', ' in row order, nulls as ''."""
    return rows.groupBy(*keys).agg(
        *[_ordered_join(c, order_col).alias(c) for c in ("f4243", "stuecktitel_l", "stuecktitel_a")]
    )


def title_table(rows: DataFrame, keys: Sequence[str] = ("collection", "idn"), order_col: str = "row_no") -> DataFrame:
    """One row per key: first-row columns and title, plus the joined part and link values.

    A single aggregation does it all: ``min_by`` picks the first row and the
    ordered joins run as partial aggregates, so no join back is needed.
    """
    first = F.min_by(
        F.struct(*[F.col(c) for c in FIRST_ROW_COLUMNS], compose_title("tit_a", "tit_d", "tit_Y").alias("titel")),
        F.col(order_col),
    )
    agg = rows.groupBy(*keys).agg(
        first.alias("__first"),
        _ordered_join("f4243", order_col).alias("f4243"),
        _ordered_join("stuecktitel_l", order_col).alias("__l"),
        _ordered_join("stuecktitel_a", order_col).alias("__a"),
    )
    stuecktitel = F.concat(F.col("__l"), F.lit(TITLE_SEPARATOR), F.col("__a"))
    out = {
        **{c: F.col(f"__first.{c}") for c in FIRST_ROW_COLUMNS},
        "titel": F.col("__first.titel"),
        "stuecktitel": stuecktitel,
        "f4243": F.col("f4243"),
    }
    return agg.select(*keys, *[out[c].alias(c) for c in TITLE_COLUMNS])


def title_table_from_merged(merged: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Title table from one merged row per record (select_merged output), keyed by idn.

    Repeated values there are already '|'-joined; the part title is
    stuecktitel_l ' : ' stuecktitel_a with nulls as '' and f4243 is '' when absent.
    """
    stuecktitel = F.concat(
        F.coalesce("stuecktitel_l", F.lit("")), F.lit(TITLE_SEPARATOR), F.coalesce("stuecktitel_a", F.lit(""))
    )
    out = {
        **{c: F.col(c) for c in FIRST_ROW_COLUMNS},
        "titel": compose_title("tit_a", "tit_d", "tit_Y"),
        "stuecktitel": stuecktitel,
        "f4243": F.coalesce("f4243", F.lit("")),
    }
    return merged.select(*carry, "idn", *[out[c].alias(c) for c in TITLE_COLUMNS])


# DuckDB SQL over the input tables stating what title_table returns; tests compare the job with it.
TITLE_TABLE_SQL = r"""
SELECT collection, idn,
  arg_min({'t': bbg}, row_no).t AS bbg, arg_min({'t': jahr}, row_no).t AS jahr,
  substr(coalesce(arg_min({'t': tit_Y}, row_no).t, arg_min(coalesce(tit_a, '') || ' : ' || coalesce(tit_d, ''), row_no)), 1, 150) AS titel,
  string_agg(coalesce(stuecktitel_l, ''), ', ' ORDER BY row_no) || ' : ' || string_agg(coalesce(stuecktitel_a, ''), ', ' ORDER BY row_no) AS stuecktitel,
  arg_min({'t': umfang}, row_no).t AS umfang,
  string_agg(coalesce(f4243, ''), ', ' ORDER BY row_no) AS f4243,
  arg_min({'t': f4256}, row_no).t AS f4256, arg_min({'t': f4241}, row_no).t AS f4241,
  arg_min({'t': f4105_9}, row_no).t AS f4105_9, arg_min({'t': f4105_g}, row_no).t AS f4105_g
FROM title_rows GROUP BY collection, idn
"""
