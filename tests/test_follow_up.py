"""What a team asks after a run: why copies are missing, what changed, how much work there is, and its own sheets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import rows
from shelfline.operators.copies import COPY_COLUMNS, dominant_records
from shelfline.operators.reconcile import LIST_COLUMNS, digitisation_volume
from shelfline.operators.rules import PRODUCTION_RULES, SUBJECT_RULE
from shelfline.plans import jobs
from shelfline.plans.extracts import COPY_KEY, EXTRACT_COLUMNS, TITLE_JOIN_COLUMNS, extract_changes, rejections
from shelfline.plans.monthly import consecutive_months


def table(spark, columns, *data, **types):
    """Rows given as dicts; columns that a row leaves out are null, and text unless ``types`` says otherwise."""
    ddl = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in columns)
    return spark.createDataFrame([tuple(d.get(c) for c in columns) for d in data], ddl)


GOOD = {"collection": "iv", "einrichtung": "1", "exemplar": "01", "signatur_a": "IV 1"}


def test_each_rule_that_keeps_a_copy_out_is_named(spark):
    copies = table(
        spark,
        ["collection", "idn", *COPY_COLUMNS],
        GOOD | {"idn": "good"},
        GOOD | {"idn": "listed"},
        GOOD | {"idn": "late"},
        GOOD | {"idn": "untitled"},
        GOOD | {"idn": "many", "signatur_a": "III 1 Angeb.", "bibliothek": "", "standort": "DBSM/DA", "ausleihcode": "e"},
        GOOD | {"idn": "untitled", "collection": "schreibmeister", "bibliothek": "7"},
    )
    title = {"collection": "iv", "bbg": "Aa", "jahr": "1700"}
    titles = table(
        spark,
        ["collection", "idn", *TITLE_JOIN_COLUMNS],
        *[title | {"idn": i} for i in ("good", "listed")],
        title | {"idn": "late", "jahr": "1786"},
        title | {"idn": "many", "bbg": "xAaq", "f4241": "a", "f4105_9": "", "f4243": "c"},
    )
    excluded = spark.createDataFrame([("listed",)], "idn string")
    found = rows(rejections(titles, copies, excluded, [*PRODUCTION_RULES, SUBJECT_RULE]), "collection", "idn", "reason")
    many = ("owner", "prefix", "bound_with", "location", "loan", "f4241", "f4243", "type")
    assert found == sorted(
        [("iv", "listed", "excluded"), ("iv", "late", "year"), ("iv", "untitled", "type")]
        + [("iv", "many", reason) for reason in many]
        + [("schreibmeister", "untitled", "year")]
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_copy_is_in_the_extract_or_has_a_reason(spark, data_root, folder):
    d = str(data_root / folder)

    def keys(df):  # an extract has no empty texts
        return set(rows(df.select([F.nullif(c, F.lit("")).alias(c) for c in COPY_KEY])))

    every, kept, out = (keys(job(spark, d)) for job in (jobs.copy_table, jobs.extracts, jobs.rejection_report))
    assert kept and out
    assert every - out == kept


def test_changes_between_extracts(spark):
    columns = ["collection", *EXTRACT_COLUMNS]
    key = {"collection": "ii", "idn": "1", "einrichtung": "1"}
    before = table(spark, columns, key, key | {"exemplar": "02", "akz": "old"})
    after = table(spark, columns, key | {"titel": "changed"}, key | {"exemplar": "03"})
    assert rows(extract_changes(before, after), "exemplar", "change", "akz") == [("02", "dropped", "old"), ("03", "added", None)]
    assert rows(extract_changes(None, after), "exemplar", "change") == [("03", "added"), (None, "added")]


def test_same_day_rerun_gives_the_same_changes(spark, sf001, tmp_path):
    day = dt.date(2026, 3, 1)
    first = rows(jobs.extract_changes(spark, sf001, str(tmp_path), day))
    assert first
    assert rows(jobs.extract_changes(spark, sf001, str(tmp_path), day)) == first


def test_dominant_records(spark):
    data = [("ii", "a")] * 3 + [("ii", str(i)) for i in range(27)] + [("iii", "a")] + [("iii", None)]
    found = rows(dominant_records(spark.createDataFrame(data, "collection string, idn string")))
    assert found == [("ii", "a", 3, 30, 0.1), ("iii", "a", 1, 2, 0.5), ("iii", None, 1, 2, 0.5)]


def test_volume_counts_each_copy_and_list_row_once(spark):
    key = {"collection": "ii", "akz": None, "idn": "1"}
    shut = {"collection": "ii", "idn": "2", "opening_angle": " 0 "}
    lists = table(
        spark,
        LIST_COLUMNS,
        key | {"list_row": 1, "restoration_hours": 2.0},
        key | {"list_row": 2, "opening_angle": "0", "restoration_hours": 50.0},
        shut | {"list_row": 3},
        {"collection": "ii", "idn": "3", "list_row": 4, "whitelist": "x", "restoration_hours": float("nan")},
        {"collection": "ii", "idn": "4", "list_row": 5, "restoration_hours": 9.0},
        list_row="long", restoration_hours="double", digi="boolean",
    )
    extract = table(
        spark,
        ["collection", *EXTRACT_COLUMNS],
        key | {"exemplar": "01", "umfang": "100 S."},
        key | {"exemplar": "02", "umfang": "100 S.", "signatur_a": "II Frag 1"},
        {"collection": "ii", "idn": "2", "umfang": "7 S."},
    )
    found = {r[0]: tuple(r[1:]) for r in digitisation_volume(lists, extract).collect()}
    assert len(found) == 6
    assert found["ii"] == (2, 100, 1, 1, 2.0)
    assert found["iv"] == (0, 0, 0, 0, 0.0)


def test_sheets_keep_a_teams_own_columns(spark, sf001, tmp_path):
    (tmp_path / "in").mkdir()
    # Made-up sheets: columns in another order, two further ones with the same header, line breaks and quotes.
    sheet = 'Notiz,IDN,"a ""b""\nc",Zeile,AKZ,Notiz,Signatur\n" x\ny ",nowhere,,7,,"1,5",II 1\n'
    for r in jobs.ALL_RULES:
        text = sheet if r.collection == "ii" else "Zeile,IDN\n"
        (tmp_path / "in" / f"{r.collection}.csv").write_text(text, encoding="utf-8")
    out = jobs.update_sheets(spark, sf001, str(tmp_path / "in"), str(tmp_path / "out"), dt.date(2026, 1, 31)).collect()
    own = [("Notiz", " x\ny "), ('a "b"\nc', ""), ("Notiz", "1,5")]
    assert [[tuple(x) for x in r.further] for r in out if r.list_row == 7] == [own]
    added = [r for r in out if r.collection == "ii" and r.list_row is None]
    assert added and all([tuple(x) for x in r.further] == [(h, "") for h, _ in own] for r in added)
    assert all(r.further == [] for r in out if r.collection != "ii")
    for folder in ("current", "history/run_date=2026-01-31"):
        (file,) = (tmp_path / "out" / folder / "collection=ii").glob("part-*")
        text = file.read_text(encoding="utf-8")
        assert text.startswith(sheet.partition("Zeile")[0] + "Zeile,AKZ,Notiz,Signatur\n")
        assert '" x\ny ",nowhere,,7,,"1,5",II 1\n' in text
