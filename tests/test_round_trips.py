"""Round trips of the codecs and agreement of the streaming and batch upserts."""

import datetime as dt
from shelfline.operators.records import distinct_records, keep_fields
from shelfline.sources.listing import listing_scan


def _fields_key(fields):
    return tuple((f["pos"], f["tag"], f["occ"], tuple((s["code"], s["value"]) for s in f["subs"])) for f in fields)


def test_written_extract_files_hold_the_returned_lines(spark, sf001, tmp_path):
    import glob

    from shelfline.plans.extracts import EXTRACT_COLUMNS
    from shelfline.plans.jobs import extract_csv_write

    out = str(tmp_path / "csv")
    lines = extract_csv_write(spark, sf001, out_dir=out)
    returned = {}
    for r in lines.collect():
        returned.setdefault(r["collection"], {})[r["line_no"]] = r["line"]
    files = glob.glob(f"{out}/files/collection=*/part-*")
    assert {f.split("collection=")[1].split("/")[0] for f in files} == {"böm", "böink", "ii", "iii", "iv", "schreibmeister"}
    for f in files:
        collection = f.split("collection=")[1].split("/")[0]
        text = open(f, encoding="utf-8").read().split("\n")
        assert text[0] == ",".join(EXTRACT_COLUMNS)
        body = text[1:-1] if text[-1] == "" else text[1:]
        want = returned.get(collection, {})
        assert body == [want[k] for k in sorted(want)]
        assert sorted(want) == list(range(1, len(want) + 1))
