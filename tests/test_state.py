"""State kept between runs: merged records, replayed stream batches, dated snapshots."""

import datetime as dt

from pyspark.sql import functions as F
from shelfline.operators.reports import extent_components
from shelfline.plans.extracts import rank_by_shelf


def _dump(spark, line_no, title):
    field = "array(struct(1 as pos, '021A' as tag, cast(null as string) as occ, array(struct('a' as code, '{}' as value)) as subs))"
    return spark.range(1).select(F.lit("123456789").alias("idn"), F.expr(field.format(title)).alias("fields"), F.lit(line_no).cast("long").alias("line_no"))


def test_a_number_too_large_for_an_int_does_not_stop_the_report(spark):
    df = spark.createDataFrame([(1, "99999999999 S."), (2, "12 S.")], "row_no long, umfang string")
    assert {(r.row_no, r.amount) for r in extent_components(df).collect()} == {(1, None), (2, 12)}


def test_composed_and_decomposed_shelfmarks_rank_together(spark):
    marks = ["Bo\u0308 M 10", "B\u00f6 M 9", "Bo\u0308 M 8", "Bz 1", None]
    df = spark.createDataFrame([("ii", str(i), "1", "01", m) for i, m in enumerate(marks)], "collection string, idn string, einrichtung string, exemplar string, signatur_a string")
    assert {r.idn: r.shelf_rank for r in rank_by_shelf(df).collect()} == {"4": 1, "3": 2, "2": 3, "1": 4, "0": 5}
