"""The monthly run: a second run on the same folder and date reuses finished steps."""

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import rows
from shelfline.plans.monthly import monthly_run


def _mtimes(folder):
    out = {}
    for base, _, files in os.walk(folder):
        for name in files:
            path = os.path.join(base, name)
            out[path] = os.stat(path).st_mtime_ns
    return out


def test_rerun_reuses_finished_steps(spark, sf001, tmp_path):
    out = str(tmp_path / "month")
    day = dt.date(2026, 1, 31)
    first = rows(monthly_run(spark, sf001, out_dir=out, run_date=day).select("collection", "list_row", "idn", "digi", "list_rank"))
    staged = f"{out}/runs/{day.isoformat()}/staged_records"
    before = _mtimes(staged)
    second = rows(monthly_run(spark, sf001, out_dir=out, run_date=day).select("collection", "list_row", "idn", "digi", "list_rank"))
    assert first == second
    assert _mtimes(staged) == before
    history = spark.read.parquet(f"{out}/lists/history")
    assert history.select("run_date").distinct().count() == 1
    curated = spark.read.parquet(f"{sf001}/curated_list.parquet")
    kept = {r[0] for r in spark.read.parquet(f"{out}/lists/current").filter(F.col("list_row").isNotNull()).select("list_row").collect()}
    assert kept == {r[0] for r in curated.select("list_row").collect()}


def test_second_month_goes_on_from_the_first(spark, sf001, tmp_path):
    out = str(tmp_path / "months")
    first, second = dt.date(2026, 1, 31), dt.date(2026, 2, 28)
    monthly_run(spark, sf001, out_dir=out, run_date=first)
    lists = monthly_run(spark, sf001, out_dir=out, run_date=second).persist()
    for history in (f"{out}/extracts/snapshot/history", f"{out}/lists/history"):
        assert {r[0] for r in spark.read.parquet(history).select("run_date").distinct().collect()} == {first, second}
    # The same dump again changes no list row and adds none.
    before = spark.read.parquet(f"{out}/runs/{first}/lists")
    assert rows(lists, "collection", "list_row", "akz", "idn", "digi") == rows(before, "collection", "list_row", "akz", "idn", "digi")
    staged = spark.read.parquet(f"{out}/runs/{second}/staged_records")
    assert staged.count() == spark.read.parquet(f"{out}/runs/{first}/staged_records").count()
