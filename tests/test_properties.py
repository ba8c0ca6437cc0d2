"""Property tests: the natural-order key against a direct comparison, and plan shapes."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfline.functions.text import natural_key

_RUN = re.compile(r"[0-9]+|[^0-9]+")


def _natural_cmp(a: str, b: str) -> int:
    """Run-by-run comparison: digit runs by value and before text runs, text by code point."""
    ra, rb = _RUN.findall(a), _RUN.findall(b)
    for x, y in zip(ra, rb):
        dx, dy = x[0].isdigit(), y[0].isdigit()
        if dx and dy:
            if int(x) != int(y):
                return -1 if int(x) < int(y) else 1
        elif dx != dy:
            return -1 if dx else 1
        elif x != y:
            return -1 if x < y else 1
    return (len(ra) > len(rb)) - (len(ra) < len(rb))


# Shelfmark-like text: letters, blanks, punctuation, ASCII digits with leading zeros, a few non-ASCII letters.
_shelfmarks = st.text(alphabet=st.sampled_from(list("KIVab ,.[]()-/0123456789öé")), max_size=14)


@settings(max_examples=40, deadline=None)
@given(st.lists(_shelfmarks, min_size=1, max_size=25))
def test_natural_key_orders_like_run_comparison(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    keys = {r["s"]: r["k"] for r in df.select("s", natural_key(F.col("s")).alias("k")).collect()}
    for a in values:
        for b in values:
            want = _natural_cmp(a, b)
            got = (keys[a] > keys[b]) - (keys[a] < keys[b])
            assert got == want, (a, b)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_cartesian_or_global_window(spark, sf001):
    from shelfline.operators.copies import copy_table
    from shelfline.operators.reconcile import reconcile
    from shelfline.operators.records import collection_routing, distinct_records, select_expanded
    from shelfline.sources.tables import read_table

    lines = read_table(spark, sf001, "listing_lines")
    records = distinct_records(read_table(spark, sf001, "pica_records"))
    plans = [
        _plan(copy_table(lines)),
        _plan(select_expanded(records)),
        _plan(collection_routing(records)),
    ]
    extract = copy_table(lines).withColumn("bbg", F.lit(None).cast("string"))
    for c in ("titel", "stuecktitel", "wert"):
        extract = extract.withColumn(c, F.lit(None).cast("string"))
    plans.append(_plan(reconcile(read_table(spark, sf001, "curated_list"), extract, rank=False)))
    assert "Window [" in plans[0]
    for text in plans:
        assert "CartesianProduct" not in text
        assert "BroadcastNestedLoopJoin" not in text
        windows = [line for line in text.splitlines() if "Window [" in line]
        for line in windows:
            assert "], [], [" not in line, line


def test_nothing_runs_in_python(spark, sf001):
    from shelfline.operators.copies import copy_table
    from shelfline.operators.records import distinct_records, normalize_unicode, select_merged
    from shelfline.sources.tables import read_table

    lines = read_table(spark, sf001, "listing_lines")
    assert "Python" not in _plan(copy_table(lines)) and "ArrowEval" not in _plan(copy_table(lines))
    nfc_plan = _plan(select_merged(normalize_unicode(distinct_records(read_table(spark, sf001, "pica_records")))))
    assert "Python" not in nfc_plan and "Arrow" not in nfc_plan


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(-5, 5), st.integers(0, 10**6)), min_size=1, max_size=60, unique_by=lambda t: t[2]),
    st.integers(1, 9),
)
def test_distributed_rank_equals_window_row_number(spark, data, parts):
    from pyspark.sql import Window

    from shelfline.operators.ranking import rank_rows

    df = spark.createDataFrame(data, "g string, v int, k long")
    order = [F.col("v").asc_nulls_first(), F.col("k").asc()]
    got = rank_rows(df, ["g"], order, "r", num_partitions=parts)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("g", "v", "k", "r").collect()), key=repr) == sorted(
        map(tuple, want.select("g", "v", "k", "r").collect()), key=repr
    )


# Listing lines of random tags, occurrences and subfields; '$' only where it starts a subfield.
_values = st.text(alphabet=st.sampled_from(list("ab IV,.09öé ")), max_size=8)
_subfield = st.tuples(st.sampled_from(list("afgdxc0 9")), _values).map(lambda t: "$" + t[0] + t[1])


@settings(max_examples=40, deadline=None)
@given(
    st.sampled_from(["209A", "101@", "003@", "237A", "x"]),
    st.one_of(st.none(), st.sampled_from(["01", "02", "1"])),
    st.lists(_subfield, max_size=5),
    st.sampled_from(["", " ", "  "]),
)
def test_listing_parser_matches_split_and_strip(spark, tag, occ, subs, sep):
    from shelfline.sources.listing import parse_listing_line

    head = tag + ("/" + occ if occ else "")
    line = head + (" " + sep.join(subs) if subs else "")
    rest = line.partition(" ")[2]
    parts = rest.split("$")[1:] if "$" in rest else []
    want = (tag, occ, [(p[:1], p[1:].strip()) for p in parts])
    f = spark.createDataFrame([(line,)], "line string").select(parse_listing_line(F.col("line")).alias("f")).first()["f"]
    assert (f["tag"], f["occ"], [(s["code"], s["value"]) for s in f["subs"]]) == want
