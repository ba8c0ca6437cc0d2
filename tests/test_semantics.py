"""Hand-traced cases on small rows built here (all values are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import rows
from shelfline.functions.extent import page_count, roman_value
from shelfline.functions.text import compose_title, natural_key, normalize_year, trim_separator
from shelfline.operators.copies import copy_table
from shelfline.operators.reconcile import digitise, restoration
from shelfline.operators.rules import PRODUCTION_RULES, eligible_copies
from shelfline.operators.titles import title_table
from shelfline.sources.listing import listing_scan
from shelfline.sources.tables import exclusion_scan


def _lines(spark, collection, text, start=0):
    data = [(start + i, collection, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(data, "line_no long, collection string, line string")


LISTING = """003@ $0 00000001X
101@ $a 1
209A/01 $f DBSM/M $a IV 10, 2 $d i $x 00
209A/01 $a Alt 7 $x 01
209C/01 $a L-1700-1
237A/01 $a first
237A/01 $k note
237A/01 $a third
101@ $a 2
209A/01 $a IV 3, 1 $x 00
247C/01 $9 999999999"""


def test_copy_table_from_listing(spark):
    copies = copy_table(_lines(spark, "iv", LISTING))
    got = {r["einrichtung"]: r.asDict() for r in copies.collect()}
    one, two = got["1"], got["2"]
    assert (one["exemplar"], one["standort"], one["signatur_a"], one["signatur_g"]) == ("01", "DBSM/M", "IV 10, 2", "")
    assert (one["akz"], one["f4801_a"], one["f4801_k"], one["bibliothek"]) == ("L-1700-1", "third; ; first", "note", None)
    assert (two["standort"], two["signatur_a"], two["akz"], two["bibliothek"]) == ("", "IV 3, 1", None, "999999999")
    kept = eligible_copies(copies, PRODUCTION_RULES).select("einrichtung").collect()
    assert [r[0] for r in kept] == ["1"]


def test_listing_blocks_spaces_and_last_record(spark):
    text = "junk before\n003@ $0 0001\n101@ $a1\n209A/01 $aIV 1 $x00 \n\n\n003@ $0 0002\n101@ $a 1\n209A/01 $a IV 2 $x 00"
    blocks = listing_scan(_lines(spark, "iv", text)).orderBy("start_line").collect()
    assert [b["idn"] for b in blocks] == ["0001", "0002"]
    first = blocks[0]["fields"]
    assert [f["pos"] for f in first] == [1, 2, 3]
    assert first[2]["tag"] == "209A" and first[2]["occ"] == "01"
    assert [(s["code"], s["value"]) for s in first[2]["subs"]] == [("a", "IV 1"), ("x", "00")]
    copies = copy_table(_lines(spark, "iv", text)).collect()
    assert sorted((c["idn"], c["einrichtung"], c["signatur_a"]) for c in copies) == [("0001", "1", "IV 1"), ("0002", "1", "IV 2")]


def test_institution_carries_across_blocks_of_one_record(spark):
    text = "003@ $0 0009\n101@ $a 7\n209A/01 $a IV 1 $x 00\n\n003@ $0 0001\n101@ $a 1\n\n003@ $0 0009\n209A/02 $a IV 5 $x 00"
    copies = copy_table(_lines(spark, "iv", text)).collect()
    got = sorted((c["idn"], c["exemplar"], c["einrichtung"]) for c in copies)
    assert got == [("0009", "01", "7"), ("0009", "02", "7")]


def test_eligibility_cases(spark):
    base = dict(collection="iv", idn="1", einrichtung="1", exemplar="01", standort="DBSM/M", signatur_g="",
                ausleihcode="i", signatur_a="IV 1", bibliothek=None)
    cases = {
        "ok": {},
        "blank_location": {"standort": ""},
        "blank_owner": {"bibliothek": ""},
        "null_shelfmark": {"signatur_a": None},
        "loan_ie": {"ausleihcode": "ie"},
        "loan_E": {"ausleihcode": "E"},
        "bound_with": {"signatur_a": "IV 1 (Angeb. 2)"},
        "da": {"standort": "DBSM/DA"},
        "other_prefix": {"signatur_a": "III 1"},
    }
    data = [{**base, **change, "exemplar": name} for name, change in cases.items()]
    df = spark.createDataFrame(data)
    kept = {r["exemplar"] for r in eligible_copies(df, PRODUCTION_RULES).collect()}
    assert kept == {"ok", "blank_location", "loan_E"}


def test_titles_and_parts(spark):
    data = [
        (1, "iv", "1", "Atlas", "neu", None, None, None, None),
        (2, "iv", "2", "Atlas", None, None, None, None, None),
        (3, "iv", "3", "x", "y", "Werke", None, None, None),
        (4, "iv", "4", None, None, None, None, None, None),
        (5, "iv", "4", None, None, None, None, None, None),
    ]
    schema = "row_no long, collection string, idn string, tit_a string, tit_d string, tit_Y string, stuecktitel_l string, stuecktitel_a string, f4243 string"
    df = spark.createDataFrame(data, schema)
    for c in ("bbg", "jahr", "umfang", "f4256", "f4241", "f4105_9", "f4105_g"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = {r["idn"]: r for r in title_table(df).collect()}
    assert got["1"]["titel"] == "Atlas : neu"
    assert got["2"]["titel"] == "Atlas : "
    assert got["3"]["titel"] == "Werke"
    assert got["1"]["stuecktitel"] == " : " and got["1"]["f4243"] == ""
    assert got["4"]["stuecktitel"] == ",  : , " and got["4"]["f4243"] == ", "
    trimmed = spark.createDataFrame([("Atlas : ",), ("Atlas : neu",)], "t string").select(trim_separator("t")).collect()
    assert [r[0] for r in trimmed] == ["Atlas", "Atlas : neu"]


def test_title_cut_at_150(spark):
    df = spark.createDataFrame([("a" * 200, None, None)], "a string, d string, y string")
    assert len(df.select(compose_title("a", "d", "y")).first()[0]) == 150


def test_years(spark):
    vals = ["17XX", "[178x]", None, "um 1700", "176x", "[1750]", "1789-1791", ""]
    df = spark.createDataFrame([(v,) for v in vals], "j string")
    got = [r[0] for r in df.select(normalize_year("j")).collect()]
    assert got == [1700, 1780, 0, None, 1760, 1750, None, None]


def test_natural_order(spark):
    expected = [None, "", "12", "K", "K 008, 1", "K 8, 77", "K 13 A, 2", "K 13, 9", "K 16, 5", "K 16, 25",
                "K 205, 22", "K 205, 22 o", "K 205, 22g", "K 442, 7", "K 442, [6]"]
    shuffled = expected[::-1][1:] + expected[-1:]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(shuffled)], "i int, s string")
    got = [r[0] for r in df.orderBy(natural_key(F.col("s")).asc_nulls_first(), "s").select("s").collect()]
    assert got[:2] == [None, ""]
    assert got[2:4] == ["12", "K"]
    assert set(got[4:6]) == {"K 008, 1", "K 8, 77"}
    assert got[6:] == expected[6:]


def test_page_counts_and_roman(spark):
    cases = {
        "96 S": 96,
        "[8] Bl., 120 S.": 136,
        "301 Sp.": 150,
        "3 Bogen": 3,
        "210 [i.e. 220] S.": 220,
        "S. 17 - 48": 31,
        "1-40 Bl.": 0,
        "XII 340 S.": 352,
        "XII, 340 S.": 340,
        "120 Bl. und 4 S.": 744,
        "2 Bde.": 0,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "u string")
    got = {r[0]: r[1] for r in df.select("u", page_count(F.col("u"))).collect()}
    assert got == cases
    romans = spark.createDataFrame([("xiv",), ("mcmxciv",), ("iix",)], "r string")
    assert [r[0] for r in romans.select(roman_value(F.col("r"))).collect()] == [14, 1994, 10]


def test_digitise_truth_table(spark):
    data = [
        (True, None, None, True),
        (True, "x", "90", True),
        (False, "x", None, True),
        (False, " ", "45°", True),
        (False, None, "90", False),
        (True, "x", "0", False),
        (True, None, "0.0", False),
        (False, "x", " 0", False),
    ]
    df = spark.createDataFrame(data, "e boolean, w string, a string, want boolean")
    got = df.select(digitise(F.col("e"), F.col("w"), F.col("a")).alias("d"), "want").collect()
    assert all(r["d"] == r["want"] for r in got)
    r = spark.createDataFrame([(2.0, None), (0.0, "erledigt"), (None, "x")], "h double, o string")
    assert [x[0] for x in r.select(restoration(F.col("h"), F.col("o"))).collect()] == ["x", "erledigt", "x"]


def test_exclusion_list(spark):
    text = ["# comment", "", "  0001 \t", "0002 # note", "0001", "\t#x", "000X"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(text)], "line_no long, line string")
    assert rows(exclusion_scan(df)) == [("0001",), ("0002",), ("000X",)]


def test_small_buckets_give_the_same_copies_and_blocks(spark, sf001):
    from shelfline.sources.tables import read_table

    lines = read_table(spark, sf001, "listing_lines")
    assert rows(copy_table(lines, bucket=7)) == rows(copy_table(lines))
    small = listing_scan(lines, bucket=5).select("collection", "start_line", "idn", F.to_json("fields"))
    assert rows(small) == rows(listing_scan(lines).select("collection", "start_line", "idn", F.to_json("fields")))


def test_compare_extracts(spark):
    from shelfline.plans.extracts import EXTRACT_COLUMNS, compare_extracts

    cols = ["collection", *EXTRACT_COLUMNS, "shelf_rank"]

    def row(idn, exemplar, signatur, rank):
        values = {c: None for c in cols}
        values.update(collection="iv", idn=idn, einrichtung="1", exemplar=exemplar, signatur_a=signatur, jahr=0, shelf_rank=rank)
        return tuple(values[c] for c in cols)

    schema = ", ".join(f"{c} {'int' if c in ('jahr', 'shelf_rank') else 'string'}" for c in cols)
    a = spark.createDataFrame([row("1", "01", "IV 1", 1), row("2", "01", "IV 2", 2), row("3", "01", "IV 3", 3)], schema)
    b = spark.createDataFrame([row("1", "01", "IV 1", 1), row("2", "01", "IV 2a", 2), row("4", None, "IV 4", 3)], schema)
    got = rows(compare_extracts(a, b, ("files", "records")), "idn", "exemplar", "side", "changed")
    assert got == [("2", "01", "both", "signatur_a"), ("3", "01", "files_only", None), ("4", None, "records_only", None)]


def test_strict_years_raise(spark):
    import pytest

    ok = spark.createDataFrame([("17XX",), (None,)], "j string").select(normalize_year("j", strict=True)).collect()
    assert [r[0] for r in ok] == [1700, 0]
    bad = spark.createDataFrame([("um 1700",)], "j string").select(normalize_year("j", strict=True))
    with pytest.raises(Exception, match="not a year"):
        bad.collect()
