"""Small cases worked out by hand from what each job promises; all records, lists and values are made up."""

import datetime as dt

import pytest

from conftest import rows
from shelfline.functions.records import FIELDS
from shelfline.operators import reconcile as M
from shelfline.operators import records as R
from shelfline.operators import reports as P
from shelfline.operators.copies import COPY_COLUMNS, copy_table
from shelfline.operators.reconcile import LIST_COLUMNS
from shelfline.operators.rules import ANALYSIS_RULES, DRAFT_RULES
from shelfline.plans import jobs
from shelfline.plans.extracts import EXTRACT_COLUMNS, TITLE_JOIN_COLUMNS, build_extracts
from shelfline.plans.history import copy_periods, dated_versions
from shelfline.sources.tables import exclusion_scan


def records(spark, **given):
    """Records by idn; a field is written 'TAG/occ code=value|code=value'."""
    data = []
    for idn, text in given.items():
        fields = []
        for pos, field in enumerate([f"003@ 0={idn}", *text], 1):
            head, _, body = field.partition(" ")
            tag, _, occ = head.partition("/")
            fields.append((pos, tag, occ or None, [tuple(s.split("=", 1)) for s in body.split("|") if s]))
        data.append((idn, fields))
    return spark.createDataFrame(data, "idn string, fields " + FIELDS.simpleString())


def table(spark, columns, *data, **types):
    """Rows given as dicts; columns that a row leaves out are null, and text unless ``types`` says otherwise."""
    ddl = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in columns)
    return spark.createDataFrame([tuple(d.get(c) for c in columns) for d in data], ddl)


def extract(spark, *data):
    return table(spark, ["collection", *EXTRACT_COLUMNS, "shelf_rank"], *data, jahr="int", shelf_rank="int")


def curated(spark, *data):
    return table(spark, LIST_COLUMNS, *data, list_row="long", restoration_hours="double", digi="boolean")


@pytest.fixture(scope="module")
def routed(spark):
    return records(
        spark,
        a=["209A/01 a=Bö M 1|x=00", "039D 9=7"],
        b=["209A/01 a=II7|x=00", "209A/02 a=III 4|x=01", "209A/02 a=Alt|x=00", "039I a=no id"],
        c=["209A/01 g=IV 2|a=III 5|x=00", "044P 9=041799844", "039I 9="],
        d=["209A/01 a=II\u00a03", "209A/01 a=bö Ink 1", "039D 9=8"],
        e=["209A/01 a=II\t3|g=Boe M", "039I 9=8"],
    )


def test_routing_of_records(routed):
    assert rows(R.collection_routing(routed)) == rows_sorted(
        ("a", "böm", True, True),
        ("b", "ii", True, True), ("b", "iii", True, False),
        ("c", "iii", True, True), ("c", "iv", True, False), ("c", "schreibmeister", True, True),
        ("e", "böm", True, True), ("e", "ii", True, True),
    )


def rows_sorted(*data):
    return sorted(data, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_linked_records_of_collection_ii(routed):
    """b has no link with an id; d has a no-break space, which is not white space here."""
    assert rows(R.record_filter(routed)) == [("e",)]


def test_both_conditions_in_one_field(routed):
    assert rows(R.same_field_filter(routed)) == [("c",)]


def test_combinations_of_repeated_values(spark):
    df = records(
        spark,
        a=["002@ 0=Aa", "021A a=T1|a=T2|d=D1|d=D2", "021A d=D3", "021B l=1", "021B l=2|a=P", "039D 9=x", "039D 9=x"],
        b=["021A Y=over"],
    )
    titles = [("T1", "D1"), ("T1", "D2"), ("T2", "D1"), ("T2", "D2"), (None, "D3")]
    parts = [("1", None), ("2", "P")]
    expected = [("a", "Aa", *t, None, *p, "x", None) for t in titles for p in parts for _ in range(2)]
    # A title field without a and d still counts once, with nothing in it.
    expected.append(("b", None, None, None, "over", None, None, None, None))
    assert rows(R.select_expanded(df)) == rows_sorted(*expected)


def test_merged_values(spark):
    df = records(spark, a=["021A a= T |a=", "021A a=U", "011@ a=1700", "036H 9=1|g=2"])
    got = R.select_merged(df).first().asDict()
    assert {k: v for k, v in got.items() if v is not None} == {
        "idn": "a", "tit_a": " T ||U", "jahr": "1700", "f4105_9": "1", "f4105_g": "2"
    }


def test_subfields_as_attributes(spark):
    df = records(spark, a=["209C/01 a= L-1 |a=L-2", "237A/01 k=", "021A a=no", "247C/01 8=other"])
    assert rows(R.extract_subfields(df)) == rows_sorted(
        ("a", 2, "akz", "L-1; L-2"), ("a", 3, "f4801_a", ""), ("a", 3, "f4801_k", ""), ("a", 5, "bibliothek", "")
    )


def test_institution_of_each_field(spark):
    df = records(spark, a=["021A a=T", "101@ a= 1 |a=9", "209A/01 a=x", "101@ b=no a", "209A/01 a=y", "101@ a=2"], b=["209A/01 a=z"])
    got = {(r.idn, r.pos): r.einrichtung for r in R.carry_context(df).collect()}
    assert got == {("a", 1): None, ("a", 2): None, ("a", 3): "1", ("a", 4): "1", ("a", 5): None, ("a", 6): None, ("a", 7): "2",
                   ("b", 1): None, ("b", 2): None}


def test_institutions_over_several_blocks(spark):
    text = """003@ $0 1
209A/01 $a before any
101@ $a A
209A/02 $a one

003@ $0 2
209A/01 $a other record

003@ $0 1
209A/03 $a inherits
101@ $b none
209A/04 $a opened without a name

003@ $0 1
209A/05 $a still without a name"""
    lines = spark.createDataFrame([(i, "iv", x) for i, x in enumerate(text.split("\n"))], "line_no long, collection string, line string")
    for bucket in (3, 1 << 20):
        got = {(r.idn, r.exemplar): r.einrichtung for r in copy_table(lines, bucket).collect()}
        assert got == {("1", "01"): None, ("1", "02"): "A", ("2", "01"): None, ("1", "03"): "A", ("1", "04"): None, ("1", "05"): None}


def test_linked_records_by_collection(routed):
    report = P.linked_records_report(routed)
    assert rows(report, "collection", "idn", "f4243", "f4256") == rows_sorted(
        ("böm", "a", "7", None), ("iii", "c", None, ""), ("schreibmeister", "c", None, ""), ("böm", "e", None, "8")
    )


def test_works_bound_with_others(spark):
    df = records(
        spark,
        a=["017A a=ya", "011@ a=1700", "011@ a=17XX", "209A/01 a=IV 2", "209A/01 g=none", "036H 9=1", "036H 8=Q|9=2"],
        b=["070A c=angebunden"],
        c=["070A c=Nicht angebunden", "017A a=yab"],
        d=["070A c=Angeb. an", "011@ a=1700", "021A a=T"],
    )
    got = P.bound_with_report(df).orderBy("year_rank").collect()
    assert [tuple(r) for r in got] == [
        ("a", None, "1700", "IV 2", None, "1", 1), ("a", None, "1700", "IV 2", "Q", "2", 2), ("d", "T", "1700", None, None, None, 3),
        ("a", None, "17XX", "IV 2", None, "1", 4), ("a", None, "17XX", "IV 2", "Q", "2", 5), ("b", None, None, None, None, None, 6),
    ]


def test_worklist_with_titles_and_values(spark):
    work = table(
        spark, ["work_row", "akz", "idn", "signatur"],
        {"work_row": 1, "idn": "1"}, {"work_row": 2, "akz": "L", "idn": "1", "signatur": " x"}, {"work_row": 2, "akz": "L", "idn": "1"},
        {"work_row": 3}, work_row="long",
    )
    found = extract(
        spark,
        {"collection": "ii", "idn": "1", "exemplar": "01", "signatur_a": "II 1", "wert": "5"},
        {"collection": "ii", "idn": "1", "exemplar": "02", "signatur_a": "II 1 "},
        {"collection": "iv", "akz": "L", "idn": "2"},
    )
    priority = table(spark, ["prio_row", "signatur"], {"signatur": "II 1"}, {"signatur": "II 1"}, {})
    got = rows(M.valuation(work, found, priority), "work_row", "signatur", "exemplar", "wert", "restaurierung")
    assert got == rows_sorted(
        (1, None, "01", "5", "ja"), (1, None, "02", None, None), (2, " x", None, None, None), (2, None, None, None, None),
        (3, None, None, None, None),
    )


def test_notes_beside_their_cells(spark):
    lists = curated(spark, {"list_row": 1}, {"list_row": 2})
    notes = table(
        spark, ["list_row", "cell_column", "comment"],
        {"list_row": 1, "cell_column": "titel", "comment": "A:\n b: c "}, {"list_row": 1, "cell_column": "signatur", "comment": "no colon"},
        {"list_row": 1, "cell_column": "wert", "comment": "A: other"}, {"list_row": 9, "cell_column": "titel", "comment": "A: lost"},
        list_row="long",
    )
    assert rows(M.promote_annotations(lists, notes)) == [(1, None, "\n b: c ", None), (2, None, None, None)]


def test_first_load_of_a_list(spark):
    lists = curated(
        spark,
        {"collection": "ii", "list_row": 1, "idn": "1", "signatur": "II 2", "titel": "old : ", "digi": True, "opening_angle": "0"},
        {"collection": "ii", "list_row": 2, "idn": "9", "bbg": "stale", "digi": True},
    )
    found = extract(
        spark,
        {"collection": "ii", "idn": "1", "exemplar": "01", "bbg": "Aa", "titel": "new"},
        {"collection": "ii", "idn": "1", "exemplar": "02", "bbg": "Ab"},
        {"collection": "iii", "idn": "9", "akz": "L", "signatur_a": "III 1"},
    )
    columns = ["collection", "list_row", "akz", "idn", "signatur", "bbg", "titel", "digi", "group_label", "list_rank"]
    assert rows(M.initial_reconcile(lists, found), *columns) == rows_sorted(
        ("ii", 2, "", "9", "", "", "", False, "II", 1), ("ii", 1, "", "1", "II 2", "Aa", "old : ", True, "II", 2),
        ("ii", 1, "", "1", "II 2", "Ab", "old : ", True, "II", 3), ("iii", None, "L", "9", "III 1", "", "", True, "III", 1),
    )


def test_list_beside_its_extract(spark):
    lists = curated(
        spark,
        {"collection": "ii", "list_row": 1, "idn": "1", "signatur": "II 10"}, {"collection": "ii", "list_row": 2, "idn": "2", "signatur": "II 9"},
        {"collection": "iv", "list_row": 3, "idn": "3"},
    )
    found = extract(spark, *[{"collection": "ii", "idn": i, "signatur_a": s} for i, s in (("1", "II 10"), ("4", "II 30"), ("5", "II 4"))])
    got = M.compare_list(lists, found).orderBy("cmp_rank").collect()
    assert [(r.idn, r.list_row, r.signatur_a_df, r.digitalisieren) for r in got] == [
        ("5", None, "II 4", "Ja"), ("4", None, "II 30", "Ja"), ("2", 2, None, None), ("1", 1, "II 10", "Ja")
    ]


def test_extract_copies_by_pages(spark):
    key = {"collection": "ii", "einrichtung": "1"}
    found = extract(
        spark,
        key | {"idn": "1", "umfang": "20 S."}, key | {"idn": "2", "umfang": "10 Bl."}, key | {"idn": "3", "umfang": "5 S.", "bbg": "Qd"},
        key | {"idn": "4", "umfang": "5 S.", "signatur_a": "II Frag"}, key | {"idn": "5"}, key | {"idn": "6", "umfang": "3 S.", "signatur_a": "frag"},
    )
    assert rows(P.extent_report(found), "idn", "normpages", "pages_rank") == [("1", 20, 2), ("2", 20, 3), ("6", 3, 1)]


COPY = {"einrichtung": "1", "standort": "DBSM/M", "idn": "1"}
TITLE = {"idn": "1", "bbg": "Aa", "jahr": "1700"}


def kept(spark, rules, exclusions, *cases):
    """Which cases, each a collection with changes to a good copy and title, are in the extract."""
    copies = [COPY | {"collection": c, "idn": str(i)} | copy for i, (c, copy, _) in enumerate(cases)]
    titles = [TITLE | {"collection": c, "idn": str(i)} | title for i, (c, _, title) in enumerate(cases)]
    ids = spark.createDataFrame([(str(len(cases) - 1),)], "idn string") if exclusions else None
    out = build_extracts(
        table(spark, ["collection", "idn", *TITLE_JOIN_COLUMNS], *titles), table(spark, ["collection", "idn", *COPY_COLUMNS], *copies), ids, rules
    )
    return {int(r.idn) for r in out.collect()}


def test_draft_rules(spark):
    iii, iv = {"signatur_a": "III 1"}, {"signatur_a": "IV 1"}
    cases = [
        ("böm", {"signatur_a": "Bö 1", "signatur_g": "angeb", "ausleihcode": "e"}, {"bbg": None, "f4243": "x"}),
        ("böm", {"signatur_a": "Bö 1 Angeb", "standort": "DBSM/M"}, {}),
        ("böink", {"signatur_a": "Bö 1", "bibliothek": "7"}, {"bbg": "Hal", "f4241": "x"}),
        ("böink", {"signatur_a": "Bö 1", "standort": None}, {}),
        ("iii", iii, {"bbg": "Hfl"}), ("iii", iii, {"bbg": "xAaq"}), ("iii", {"signatur_a": "III II 30,13"}, {}),
        ("iv", iv, {"jahr": "1785"}), ("iv", iv, {"jahr": "1786"}), ("iv", {"signatur_a": "IV 114, 13a"}, {}),
        ("schreibmeister", {"standort": "DBSM/DA"}, {"jahr": "1900", "f4105_9": "x"}),
        ("iv", iv, {}),
    ]
    assert kept(spark, DRAFT_RULES, True, *cases) == {0, 2, 4, 7, 10}


def test_analysis_rules(spark):
    cases = [
        ("böm", {"signatur_a": "x Angeb", "bibliothek": "7", "standort": None}, {"bbg": None}), ("böm", {"signatur_g": "angeb"}, {}),
        ("böink", {"signatur_g": "ANGEB"}, {}), ("ii", {"ausleihcode": "ie"}, {}), ("ii", {"ausleihcode": "e"}, {}), ("ii", {}, {"f4256": "x"}),
        ("iii", {"signatur_g": "II 30,13"}, {}), ("iii", {"signatur_a": "II 30,13"}, {}), ("iv", {}, {"jahr": "um 1700"}),
        ("schreibmeister", {}, {}), ("ii", {"standort": "DBSM/DA"}, {}), ("iv", {}, {"jahr": None}),
    ]
    assert kept(spark, ANALYSIS_RULES, False, *cases) == {0, 3, 7, 11}


def test_title_rows_up_to_1785(spark, tmp_path):
    years = ["17XX", "1786", "[1750]", "17xx", None, "1785", ""]
    columns = ["row_no", "collection", "idn", "jahr", "tit_a", "tit_d", "tit_Y"]
    data = [{"row_no": i, "jahr": y, "tit_a": "A"} for i, y in enumerate(years)]
    table(spark, columns, *data, row_no="long").write.parquet(f"{tmp_path}/title_rows.parquet")
    assert rows(jobs.early_prints(spark, str(tmp_path)), "row_no", "jahr", "titel") == [(0, 1700, "A : "), (5, 1785, "A : ")]


def test_conflicting_decisions(spark):
    data = [("ii", 1, "L", "1", True), ("iv", 2, "L", "1", False), ("iv", 2, "L", "1", False), ("ii", 3, "L", "2", True), ("ii", 4, "", "3", True),
            ("ii", 5, "", "3", False), ("ii", 6, "l", "1", False)]
    lists = table(spark, LIST_COLUMNS, *[dict(zip(("collection", "list_row", "akz", "idn", "digi"), d, strict=True)) for d in data], list_row="long", digi="boolean")
    assert rows(M.decision_conflicts(lists), "list_row", "digi") == [(1, True), (2, False), (2, False)]


def test_digital_copies_of_extract_titles(spark):
    titles = records(spark, t1=["039D 9=d1", "039I 9=d1|9=d2", "039I 9=gone"], t2=["021A a=no link"], t3=["039D 9=d1"])
    own, online = "247C/01 9=009030115", "002@ 0=Oa"
    editions = records(
        spark, d1=[online, own, "039D 9=t1", "009Q x=1", "009Q u=second|u=third"], d2=[online, own, "039I 9=t2"],
        d3=["002@ 0=Aa", own, "039D 9=t2"], d4=[online, "247C/01 9=7", "039D 9=t2"],
    )
    found = extract(spark, {"collection": "ii", "idn": "t1"}, {"collection": "iv", "idn": "t1"}, {"collection": "ii", "idn": "t2"})
    got = P.digital_copies(found, titles.union(titles), editions.union(editions))
    assert rows(got) == [("t1", "d1", "both", "second", 2), ("t1", "d2", "title", None, 2), ("t2", "d2", "edition", None, 1)]


def test_use_of_subfields(spark):
    staged = records(spark, a=["021A a=B\u00f6|a=x|y=1", "021A a=x"], b=["021A a=Bo\u0308|Y="])
    dump = records(spark, a=["021A a=X"]).union(records(spark, a=["021A a=x", "011@ a=1700"]))
    assert rows(P.field_profile(staged.union(staged), dump)) == [
        ("003@", "0", 2, 2, 2, 1), ("011@", "a", 0, 1, 0, 1), ("021A", "Y", 1, 0, 1, 0), ("021A", "a", 2, 2, 2, 2), ("021A", "y", 1, 0, 1, 0)
    ]


def test_periods_of_a_copy(spark):
    """The made-up extract holds copy 01 of every version whose title is 'in'."""
    days = [None, *(dt.datetime(2025, m, 1) for m in range(1, 7))]
    titles = ["in", "in", "out", "in", "in", "out", "in"]
    parts = [
        records(spark, a=[f"021A a={title}"]).selectExpr("idn", "fields", "'dump' source", f"{i}L line_no", f"timestamp'{day}' changed_at" if day else "cast(null as timestamp) changed_at")
        for i, (day, title) in enumerate(zip(days, titles, strict=True))
    ]
    # A second version with the time of the third; the later line counts.
    late = parts[2].selectExpr("idn", "fields", "source", "99L line_no", f"timestamp'{days[1]}' changed_at")
    versions = parts[0]
    for part in parts[1:]:
        versions = versions.union(part)

    def in_extract(df):
        held = R.select_merged(df).filter("tit_a = 'in'")
        return held.selectExpr("'ii' collection", "idn", "cast(null as string) einrichtung", "'01' exemplar")

    got = rows(copy_periods(dated_versions(versions), in_extract), "idn", "exemplar", "valid_from", "valid_to")
    assert got == rows_sorted(("a", "01", None, days[2]), ("a", "01", days[3], days[5]), ("a", "01", days[6], None))
    got = rows(copy_periods(dated_versions(versions.union(late)), in_extract), "valid_from", "valid_to")
    assert got == rows_sorted((None, days[1]), (days[3], days[5]), (days[6], None))
