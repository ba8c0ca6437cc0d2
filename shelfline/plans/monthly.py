"""The monthly run: dump to staged records, six extracts, six reconciled lists, dated snapshots.

Each step writes its result below the run folder and is skipped when a
finished result (``_SUCCESS``) is already there, so a run that stopped part
way is restarted by calling it again with the same folder and date.  A month
starts from the staged records and lists of the last finished earlier month in
the folder, and from the input tables if there is none.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.text import blank_to_null
from shelfline.operators import reconcile as M
from shelfline.operators import records as R
from shelfline.plans.staging import is_written, stage_month, staged_records
from shelfline.session import new_output_dir
from shelfline.sources import dump as D
from shelfline.sources import files as FS
from shelfline.sources.dump import read_dump_text
from shelfline.sources.tables import exclusion_scan, read_exclusions, read_table


def _step(spark: SparkSession, path: str, build) -> DataFrame:
    """Write ``build()`` to ``path`` as Parquet unless a finished copy is there; read it back."""
    if not is_written(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _last_finished(spark: SparkSession, root: str, before: dt.date) -> str | None:
    """The latest date before ``before`` with a finished run."""
    jvm = spark.sparkContext._jvm
    runs = jvm.org.apache.hadoop.fs.Path(f"{root}/runs")
    fs = runs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    days = [status.getPath().getName() for status in fs.listStatus(runs)] if fs.exists(runs) else []
    done = [d for d in days if d < before.isoformat() and is_written(spark, f"{root}/runs/{d}/finished")]
    return max(done, default=None)


def _kept_lists(lists: DataFrame) -> DataFrame:
    """Last month's lists as this month's input.

    Cells that were written blank are missing again.  A row that was written once for each of several
    copies counts once, so it meets each copy once more; rows that only the extract gave then take
    each copy's own shelfmark.
    """
    key = ["collection", "list_row", "akz", "idn"]
    rows = blank_to_null(lists.select(M.LIST_COLUMNS))
    several = F.col("list_row").isNull() & (F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1)
    return rows.withColumn("signatur", F.when(~several, F.col("signatur"))).dropDuplicates(key)


def run_month(
    spark: SparkSession,
    root: str,
    run_date: dt.date,
    exclusions: DataFrame,
    dump: DataFrame | None,
    records: DataFrame | None = None,
    curated: DataFrame | None = None,
    link_base: str = M.DEFAULT_LINK_BASE,
    kept_lists: Callable[[DataFrame], DataFrame] = _kept_lists,
) -> DataFrame:
    """One month in the folder ``root``: stage, extract, reconcile and write; returns the reconciled lists.

    ``dump`` holds numbered dump lines; without it the staged records stay as they are.  ``records``
    and ``curated`` start the first month in a folder; later ones go on from the month before, whose
    written lists ``kept_lists`` turns into input.
    """
    from shelfline.plans.jobs import ALL_RULES, extracts_from_records, write_extract_files

    root = root.rstrip("/")
    month = run_date.isoformat()
    runs, day = f"{root}/runs", f"{root}/runs/{month}"
    last = _last_finished(spark, root, run_date)
    if last:
        curated = kept_lists(spark.read.parquet(f"{runs}/{last}/lists"))

    incoming = None
    if dump is not None:
        if not is_written(spark, f"{day}/parsed"):
            D.write_parsed(dump, f"{day}/parsed")
        incoming = D.read_parsed(spark, f"{day}/parsed")
    if not is_written(spark, f"{day}/buckets"):
        stage_month(spark, runs, month, last, records, incoming)

    def cut_holdings() -> DataFrame:
        """The table has one row per idn, so nothing needs to be moved."""
        staged = staged_records(spark, runs, month)
        return R.normalize_unicode(staged.select("idn", "fields").filter(R.holdings_filter()))

    holdings = _step(spark, f"{day}/holdings", cut_holdings)
    extract = _step(spark, f"{day}/extract", lambda: extracts_from_records(holdings, exclusions))
    lists = _step(spark, f"{day}/lists", lambda: M.reconcile(curated, extract, link_base))
    if not is_written(spark, f"{day}/finished"):
        write_extract_files(extract, f"{root}/extracts", run_date, [r.collection for r in ALL_RULES])
        FS.write_snapshot(lists, f"{root}/lists", run_date)
        spark.range(1).write.mode("overwrite").parquet(f"{day}/finished")
    return lists


def monthly_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: dt.date | None = None,
    link_base: str = M.DEFAULT_LINK_BASE,
) -> DataFrame:
    """Run the whole month from the tables in ``data_dir``; returns the reconciled lists of all collections."""
    return run_month(
        spark,
        out_dir or new_output_dir(spark, "monthly_run"),
        run_date or dt.date.today(),
        exclusion_scan(read_table(spark, data_dir, "exclusion_lines")),
        read_table(spark, data_dir, "dump_lines"),
        read_table(spark, data_dir, "pica_records"),
        read_table(spark, data_dir, "curated_list"),
        link_base,
    )


def consecutive_months(
    spark: SparkSession,
    records: DataFrame,
    curated: DataFrame,
    dump_path: str,
    exclusions_path: str,
    out_dir: str | None = None,
    run_dates: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Two months in turn from delivered files; returns the lists after the second.

    The first month starts from ``records`` and ``curated``, the second merges the dump file into the
    first one's records and updates the lists as the first one wrote them, repeated rows included.
    """
    root = out_dir or new_output_dir(spark, "consecutive_months")
    today = dt.date.today()
    first, second = run_dates or (today.replace(day=1) - dt.timedelta(days=1), today)
    exclusions = read_exclusions(spark, exclusions_path)
    run_month(spark, root, first, exclusions, None, records, curated)
    lists = run_month(spark, root, second, exclusions, read_dump_text(spark, dump_path), kept_lists=blank_to_null)
    return lists.select(M.LIST_COLUMNS)
