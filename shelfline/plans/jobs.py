"""Runnable jobs: each reads the input tables of a folder and returns its result.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the
tables as ``<name>.parquet``.  Jobs that also write files take an optional
``out_dir``; without it they write below the session's shared folder
(``spark.checkpoint.dir``), in a fresh folder per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions import text as T
from shelfline.operators import copies as C
from shelfline.operators import reconcile as M
from shelfline.operators import records as R
from shelfline.operators import reports as P
from shelfline.operators.rules import (
    ANALYSIS_RULES,
    DRAFT_RULES,
    PRODUCTION_RULES,
    SUBJECT_COLLECTION,
    SUBJECT_RULE,
    eligible_copies,
)
from shelfline.operators.titles import ordered_concat as concat_rows
from shelfline.operators.titles import title_table as build_title_table
from shelfline.operators.titles import title_table_from_merged
from shelfline.plans import extracts as X
from shelfline.plans.extracts import EXTRACT_COLUMNS, TITLE_JOIN_COLUMNS, attach_titles, build_extracts
from shelfline.plans.history import copy_periods, dated_versions
from shelfline.plans.staging import upsert, versions
from shelfline.session import ensure_checkpoint_dir, new_output_dir
from shelfline.sources import dump as D
from shelfline.sources import files as FS
from shelfline.sources.listing import listing_scan as scan_listing
from shelfline.sources.tables import exclusion_scan as scan_exclusions
from shelfline.sources.tables import read_table

ALL_RULES = [*PRODUCTION_RULES, SUBJECT_RULE]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_output_dir(spark, name)


def _copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.copy_table(read_table(spark, data_dir, "listing_lines"))


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_title_table(read_table(spark, data_dir, "title_rows"))


def _exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_exclusions(read_table(spark, data_dir, "exclusion_lines"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_records(read_table(spark, data_dir, "pica_records"))


def _nfc_records(spark: SparkSession, data_dir: str, first: Column | None = None) -> DataFrame:
    """Distinct records with NFC values.

    ``first`` is a test that every record the job wants passes before normalisation too; it keeps the
    others out of the shuffle and of Python.
    """
    records = read_table(spark, data_dir, "pica_records")
    return R.normalize_unicode(R.distinct_records(records if first is None else records.filter(first)))


def extracts(spark: SparkSession, data_dir: str, rules=None) -> DataFrame:
    """All six production extracts in one plan (the exclusion list is read once)."""
    return build_extracts(_titles(spark, data_dir), _copies(spark, data_dir), _exclusions(spark, data_dir), rules or ALL_RULES)


def write_extract_files(
    extract: DataFrame, out_dir: str, run_date: dt.date | None = None, collections: list[str] | None = None
) -> None:
    """Write each collection's extract as headed CSV in shelf order, plus the dated snapshot.

    Every collection in ``collections`` gets a file, a header-only one when no copy qualifies.
    """
    lines = FS.csv_lines(extract, "collection", "shelf_rank", EXTRACT_COLUMNS)
    FS.write_grouped_csv(lines, "collection", EXTRACT_COLUMNS, f"{out_dir}/files", groups=collections)
    FS.write_snapshot(extract, f"{out_dir}/snapshot", run_date or dt.date.today())


# ---------------------------------------------------------------- extracts


def collection_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_date: dt.date | None = None) -> DataFrame:
    """The monthly extract of the five shelfmark collections, ranked in shelf order, with its files."""
    out = build_extracts(_titles(spark, data_dir), _copies(spark, data_dir), _exclusions(spark, data_dir), PRODUCTION_RULES)
    write_extract_files(out, _out(spark, out_dir, "collection_extract"), run_date, [r.collection for r in PRODUCTION_RULES])
    return out


def subject_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_date: dt.date | None = None) -> DataFrame:
    """The monthly extract of the writing masters' books, ranked in shelf order, with its files."""
    out = build_extracts(_titles(spark, data_dir), _copies(spark, data_dir), _exclusions(spark, data_dir), [SUBJECT_RULE])
    write_extract_files(out, _out(spark, out_dir, "subject_extract"), run_date, [SUBJECT_RULE.collection])
    return out


def draft_rule_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts under the per-collection draft rule sets."""
    return extracts(spark, data_dir, DRAFT_RULES)


def analysis_rule_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracts under the stricter per-collection analysis rule sets (no prefix, owner or list test)."""
    return build_extracts(_titles(spark, data_dir), _copies(spark, data_dir), None, ANALYSIS_RULES)


def early_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title rows up to 1785 after repairing years (upper-case X becomes 0)."""
    rows = read_table(spark, data_dir, "title_rows").filter(F.col("jahr").isNotNull())
    out = rows.select(
        "row_no",
        "collection",
        "idn",
        T.normalize_year_upper_x("jahr").alias("jahr"),
        T.compose_title("tit_a", "tit_d", "tit_Y").alias("titel"),
    )
    return out.filter(F.col("jahr") <= 1785)


def extract_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_date: dt.date | None = None) -> DataFrame:
    """Store the six extracts as current and dated copy; return the whole stored history."""
    root = _out(spark, out_dir, "extract_snapshot")
    current = extracts(spark, data_dir)
    FS.write_snapshot(current, root, run_date or dt.date.today())
    return FS.read_history(spark, root, current.schema)


def extract_csv_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each collection's extract as a headed CSV file (``<out_dir>/files``); return the written data lines."""
    root = _out(spark, out_dir, "extract_csv_write")
    lines = FS.csv_lines(extracts(spark, data_dir), "collection", "shelf_rank", EXTRACT_COLUMNS)
    lines = lines.checkpoint()
    FS.write_grouped_csv(lines, "collection", EXTRACT_COLUMNS, f"{root}/files", groups=[r.collection for r in ALL_RULES])
    return lines


def rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every copy missing from its collection's extract, each rule that keeps it out."""
    return X.rejections(_titles(spark, data_dir), _copies(spark, data_dir), _exclusions(spark, data_dir), ALL_RULES)


def extract_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_date: dt.date | None = None) -> DataFrame:
    """Copies that this month's dump adds to the extracts or drops from them.

    The extract before the dump is kept as last month's dated copy, unless the folder has an earlier
    one; the extract after it is compared with the latest copy from before ``run_date``.
    """
    root = _out(spark, out_dir, "extract_changes")
    run_date = run_date or dt.date.today()
    staged = read_table(spark, data_dir, "pica_records")
    exclusions = _exclusions(spark, data_dir)

    def keep(records: DataFrame, day: dt.date) -> None:
        folder = new_output_dir(spark, "holdings")
        R.normalize_unicode(R.holdings_subset(records)).write.parquet(folder)
        FS.write_snapshot(extracts_from_records(spark.read.parquet(folder), exclusions), root, day)

    if FS.earlier_snapshot(spark, root, run_date) is None:
        keep(staged, run_date.replace(day=1) - dt.timedelta(days=1))
    merged = upsert(staged, D.dump_scan(read_table(spark, data_dir, "dump_lines")))
    keep(merged.select("idn", "fields"), run_date)
    current = FS.earlier_snapshot(spark, root, run_date + dt.timedelta(days=1))
    return X.extract_changes(FS.earlier_snapshot(spark, root, run_date), current)


# ---------------------------------------------------------------- tables


def copy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per physical copy of each collection, from the printed listings."""
    return _copies(spark, data_dir)


def copy_skew_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, run_date: dt.date | None = None, min_share: float = 0.1
) -> DataFrame:
    """Records that hold a large share of their collection's copies; each run's report is kept by date."""
    root = _out(spark, out_dir, "copy_skew_report")
    report = C.dominant_records(_copies(spark, data_dir), min_share).checkpoint()
    FS.write_snapshot(report, root, run_date or dt.date.today())
    return report


def copy_table_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per physical copy, straight from the staged records."""
    return C.copy_table_from_records(_nfc_records(spark, data_dir))


def title_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per title and collection, with composed titles and part titles."""
    return _titles(spark, data_dir)


def title_table_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per title, straight from the staged records."""
    return title_table_from_merged(R.select_merged(_nfc_records(spark, data_dir)))


def ordered_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated part and link values of each title joined in row order."""
    return concat_rows(read_table(spark, data_dir, "title_rows"))


def compose_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """The display title of each title row, with and without its trailing separator."""
    rows = read_table(spark, data_dir, "title_rows")
    titel = T.compose_title("tit_a", "tit_d", "tit_Y")
    return rows.select("row_no", titel.alias("titel"), T.trim_separator(titel).alias("titel_trimmed"))


def normalize_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer year of each title row."""
    return read_table(spark, data_dir, "title_rows").select("row_no", T.normalize_year("jahr").alias("jahr"))


def copy_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the copies of the five shelfmark collections that may be digitised."""
    kept = eligible_copies(_copies(spark, data_dir), PRODUCTION_RULES)
    return kept.select("collection", "idn", "einrichtung", "exemplar")


def shelf_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy ranked per collection in natural order of its shelfmark."""
    copies = _copies(spark, data_dir).select("collection", "idn", "einrichtung", "exemplar", "signatur_a")
    return X.rank_by_shelf(copies)


def title_copy_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy with its title's columns (null when the title is missing)."""
    joined = attach_titles(_copies(spark, data_dir), _titles(spark, data_dir))
    return joined.select("collection", "idn", *C.COPY_COLUMNS, *TITLE_JOIN_COLUMNS)


# ---------------------------------------------------------------- dump and staging


def dump_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the dump; quarantine invalid lines and stage the parsed records."""
    root = _out(spark, out_dir, "dump_scan")
    lines = read_table(spark, data_dir, "dump_lines")
    D.write_parsed(lines, f"{root}/parsed")
    return D.read_parsed(spark, f"{root}/parsed")


def dump_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump lines that fail validation."""
    return D.dump_invalid_lines(read_table(spark, data_dir, "dump_lines"))


def dump_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the dump into the staged records, newest version per idn; write the new staged table."""
    root = _out(spark, out_dir, "dump_upsert")
    staged = read_table(spark, data_dir, "pica_records")
    incoming = D.dump_scan(read_table(spark, data_dir, "dump_lines"))
    merged = upsert(staged, incoming)
    merged.write.mode("overwrite").parquet(f"{root}/staged_records")
    return spark.read.parquet(f"{root}/staged_records").select("idn", "changed_at", "source", "fields")


def dump_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the dump lines into the staged records; restartable from its checkpoint."""
    from shelfline.streaming.ingest import ingest_dump_stream

    root = _out(spark, out_dir, "dump_stream_ingest")
    staged = read_table(spark, data_dir, "pica_records")
    return ingest_dump_stream(spark, data_dir, staged, root, file_glob="dump_lines.parquet")


def holdings_subset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The museum's holdings cut out of the staged records, also written as gzip dump text."""
    root = _out(spark, out_dir, "holdings_subset")
    subset = R.holdings_subset(read_table(spark, data_dir, "pica_records"))
    D.write_dump_text(D.dump_write(subset), f"{root}/holdings")
    return subset


def listing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed copy listings read into nested records, one per block."""
    return scan_listing(read_table(spark, data_dir, "listing_lines"))


def exclusion_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of excluded ids."""
    return _exclusions(spark, data_dir)


def dump_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records written back as dump text lines (also as a gzip file)."""
    root = _out(spark, out_dir, "dump_write")
    lines = D.dump_write(_records(spark, data_dir))
    D.write_dump_text(lines, f"{root}/dump")
    return lines


def listing_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records printed as a readable listing (also written as text)."""
    root = _out(spark, out_dir, "listing_write")
    records = _records(spark, data_dir)
    D.write_listing_text(records, f"{root}/listing")
    return D.listing_lines_of(records)


# ---------------------------------------------------------------- record operators


def record_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked records of collection II."""
    return R.record_filter(_nfc_records(spark, data_dir, R.linked_filter()))


def same_field_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose single 209A field holds shelfmark 'III...' and x '00'."""
    return R.same_field_filter(_nfc_records(spark, data_dir, R.current_iii_filter()))


def keep_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records reduced to their holdings fields."""
    return R.keep_fields(_records(spark, data_dir)).select("idn", "fields")


def drop_old_shelfmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without their old shelfmark fields."""
    return R.drop_old_shelfmarks(_records(spark, data_dir)).select("idn", "fields")


def select_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """One title row per record with repeated values joined by '|'."""
    return R.select_merged(_nfc_records(spark, data_dir))


def select_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per combination of repeated title, part and link values."""
    return R.select_expanded(_nfc_records(spark, data_dir))


def collection_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's collections with their title-pass and copy-pass results."""
    return R.collection_routing(_nfc_records(spark, data_dir))


def normalize_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with every subfield value in NFC."""
    return _nfc_records(spark, data_dir).select("idn", "fields")


def carry_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field with its record id and holding institution."""
    return R.carry_context(_records(spark, data_dir))


def extract_subfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings subfields as named copy attributes, per field."""
    return R.extract_subfields(_nfc_records(spark, data_dir))


def dump_to_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_date: dt.date | None = None) -> DataFrame:
    """All six extracts straight from the staged records: subset, NFC, route, flatten, rules."""
    root = _out(spark, out_dir, "dump_to_extract")
    subset = R.normalize_unicode(R.holdings_subset(read_table(spark, data_dir, "pica_records")))
    subset.write.mode("overwrite").parquet(f"{root}/holdings")
    staged = spark.read.parquet(f"{root}/holdings")
    out = extracts_from_records(staged, _exclusions(spark, data_dir))
    write_extract_files(out, root, run_date, [r.collection for r in ALL_RULES])
    return out


def extract_source_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies on which the extracts from the filter-stage files and from the staged records disagree.

    The monthly extract can be built from the printed title and copy files or
    straight from the staged records; before switching sources a team wants
    to see every copy that only one of them keeps, and which values differ
    for copies both keep (titles, shelfmarks, ranks).
    """
    from_files = extracts(spark, data_dir)
    holdings = R.normalize_unicode(R.holdings_subset(read_table(spark, data_dir, "pica_records")))
    from_records = extracts_from_records(holdings, _exclusions(spark, data_dir))
    return X.compare_extracts(from_files, from_records, ("files", "records"))


def extracts_from_records(staged: DataFrame, exclusions: DataFrame | None, rank: bool = True) -> DataFrame:
    """The six extracts from distinct NFC records, routed in one pass.

    Each record carries the arrays of collections whose title and copy rules
    it meets; titles and copies are flattened once and exploded by those
    arrays, so no routing join is needed.
    """
    t_rules, c_rules = R.title_rules(), R.copy_rules()
    title_cols = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in t_rules.items()]))
    copy_cols = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in c_rules.items()]))
    routed = staged.select("idn", "fields", title_cols.alias("__tcols"), copy_cols.alias("__ccols"))
    merged = R.select_merged(routed.filter(F.size("__tcols") > 0), carry=["__tcols"])
    titles = title_table_from_merged(merged, carry=["__tcols"])
    kept_year = F.col("collection").isin("iv", SUBJECT_COLLECTION)
    titles = titles.select(F.explode("__tcols").alias("collection"), "*").drop("__tcols")
    titles = titles.withColumn("jahr", F.when(kept_year, F.col("jahr")))
    copies = C.copy_table_from_records(routed.filter(F.size("__ccols") > 0).select("idn", "fields", "__ccols"), carry=["__ccols"])
    copies = copies.select(F.explode("__ccols").alias("collection"), "idn", *C.COPY_COLUMNS)
    return build_extracts(titles, copies, exclusions, ALL_RULES, rank)


def extract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each copy entered and left its extract, from all record versions and today's exclusion list."""
    ensure_checkpoint_dir(spark)
    incoming = D.dump_scan(read_table(spark, data_dir, "dump_lines"))
    known = versions(read_table(spark, data_dir, "pica_records"), incoming)
    # Excluded records are in no extract at any time.
    dated = X.exclude_ids(dated_versions(known), _exclusions(spark, data_dir)).checkpoint()

    def extract(records: DataFrame) -> DataFrame:
        return extracts_from_records(R.normalize_unicode(records.filter(R.holdings_filter())), None, rank=False)

    return copy_periods(dated, extract)


def exclusion_proposals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extract titles with a digital copy, to be put on the exclusion list; their ids are written one per line."""
    ensure_checkpoint_dir(spark)
    root = _out(spark, out_dir, "exclusion_proposals")
    records = read_table(spark, data_dir, "pica_records")
    holdings = R.normalize_unicode(R.holdings_subset(records))
    extract = extracts_from_records(holdings, _exclusions(spark, data_dir), rank=False)
    found = P.digital_copies(extract, records, read_table(spark, data_dir, "edition_records")).checkpoint()
    found.select("idn").distinct().write.mode("overwrite").text(f"{root}/proposed")
    return found


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How this month's dump and the staged records use every subfield, to see changes before the merge."""
    return P.field_profile(read_table(spark, data_dir, "pica_records"), D.dump_scan(read_table(spark, data_dir, "dump_lines")))


# ---------------------------------------------------------------- reconciliation


def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "curated_list")


def reconcile_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, run_date: dt.date | None = None,
    link_base: str = M.DEFAULT_LINK_BASE,
) -> DataFrame:
    """Monthly update of every curated list from the new extract; writes current and dated lists."""
    root = _out(spark, out_dir, "reconcile_list")
    out = M.reconcile(_curated(spark, data_dir), extracts(spark, data_dir), link_base)
    FS.write_snapshot(out, f"{root}/lists", run_date or dt.date.today())
    return out


def update_sheets(
    spark: SparkSession, data_dir: str, sheets: str, out_dir: str | None = None, run_date: dt.date | None = None,
    link_base: str = M.DEFAULT_LINK_BASE,
) -> DataFrame:
    """Monthly update of the list sheets in the folder ``sheets`` (``<collection>.csv``).

    Each sheet is written back in shelf order with all its columns, those that a team has added
    included, under ``current`` and as a dated copy.  Returns the written rows.
    """
    root = _out(spark, out_dir, "sheet_update")
    headers = FS.sheet_headers(spark, sheets, [r.collection for r in ALL_RULES])
    lists = FS.read_sheets(spark, sheets, headers)
    out = M.reconcile(lists, extracts(spark, data_dir), link_base, carry=["further"])
    out = out.withColumn("further", F.coalesce("further", FS.empty_further(headers)))
    FS.write_sheets(out, "list_rank", headers, root, run_date or dt.date.today())
    return out.drop("list_rank")


def digitisation_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collection: copies to digitise, their pages and the hours of restoration."""
    ext = build_extracts(_titles(spark, data_dir), _copies(spark, data_dir), _exclusions(spark, data_dir), ALL_RULES, rank=False)
    return M.digitisation_volume(_curated(spark, data_dir), ext)


def decision_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books that the updated lists both mark for digitisation and rule out."""
    ensure_checkpoint_dir(spark)
    ext = build_extracts(_titles(spark, data_dir), _copies(spark, data_dir), _exclusions(spark, data_dir), ALL_RULES, rank=False)
    return M.decision_conflicts(M.reconcile(_curated(spark, data_dir), ext.checkpoint(), rank=False).checkpoint())


def initial_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the curated lists against the extract."""
    return M.initial_reconcile(_curated(spark, data_dir), extracts(spark, data_dir))


def list_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The list of collection II beside its extract.

    The ranked extract is already materialised by its ranking checkpoint, so
    the three sides of the list-to-extract join read it without recomputing.
    """
    rules = [r for r in PRODUCTION_RULES if r.collection == "ii"]
    ext = build_extracts(_titles(spark, data_dir), _copies(spark, data_dir), _exclusions(spark, data_dir), rules)
    return M.compare_list(_curated(spark, data_dir), ext, "ii")


def promote_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell comments on chosen list columns moved into note columns."""
    return M.promote_annotations(_curated(spark, data_dir), read_table(spark, data_dir, "list_notes"))


def digitise_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every curated list row: in the extract, and to be digitised."""
    ext = build_extracts(_titles(spark, data_dir), _copies(spark, data_dir), _exclusions(spark, data_dir), ALL_RULES, rank=False)
    return M.digitise_flags(_curated(spark, data_dir), ext)


def valuation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restoration worklist with title and value from all extracts, priority volumes marked.

    The ranked extract is materialised by its ranking checkpoint; both sides
    of the split join read it without recomputing the extract.
    """
    ext = extracts(spark, data_dir)
    return M.valuation(read_table(spark, data_dir, "worklist"), ext, read_table(spark, data_dir, "priority_volumes"))


def restoration_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows marked for restoration from their estimated hours."""
    return M.restoration_flags(_curated(spark, data_dir))


# ---------------------------------------------------------------- reports


def linked_records_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per collection, titles linking to a parallel edition or reproduction; one CSV per collection."""
    root = _out(spark, out_dir, "linked_records_report")
    report = P.linked_records_report(_nfc_records(spark, data_dir, R.linked_filter())).checkpoint()
    columns = [c for c in report.columns if c != "collection"]
    lines = report.select("collection", F.lit(1).alias("line_no"), FS.csv_line(columns).alias("line"))
    FS.write_grouped_csv(lines, "collection", columns, f"{root}/files", groups=list(R.link_report_rules()))
    return report


def bound_with_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works bound with others, ranked by year as text."""
    return P.bound_with_report(_nfc_records(spark, data_dir, P.bound_with_filter()))


def roman_numerals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roman-numbered page sequences of the extent statements with their values."""
    return P.roman_numerals(read_table(spark, data_dir, "title_rows"))


def extent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extent statements broken into counted components."""
    return P.extent_components(read_table(spark, data_dir, "title_rows"))


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A normalised page count for every extent statement."""
    return P.page_counts(read_table(spark, data_dir, "title_rows"))


def extent_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All extract copies ranked by page count."""
    ext = build_extracts(_titles(spark, data_dir), _copies(spark, data_dir), _exclusions(spark, data_dir), ALL_RULES, rank=False)
    return P.extent_report(ext)

