"""The core jobs against their DuckDB reference SQL, on the sf0.01 and odd tables."""

import duckdb
import pytest
from pyspark.sql import Row

from shelfline.operators.copies import COPY_TABLE_SQL, copy_table
from shelfline.operators.titles import TITLE_TABLE_SQL, title_table
from shelfline.plans.extracts import COLLECTION_EXTRACT_SQL, SUBJECT_EXTRACT_SQL, build_extracts
from shelfline.operators.rules import PRODUCTION_RULES, SUBJECT_RULE
from shelfline.sources.tables import exclusion_scan, read_table

TABLES = ["listing_lines", "title_rows", "exclusion_lines"]


def _canon(x):
    if isinstance(x, Row):
        return _canon(x.asDict(recursive=False))
    if isinstance(x, dict):
        return tuple(sorted((k, _canon(v)) for k, v in x.items()))
    if isinstance(x, (list, tuple)):
        return tuple(_canon(v) for v in x)
    return x


def _norm(data):
    return sorted((_canon(tuple(r)) for r in data), key=repr)


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_copy_and_title_tables(spark, folder):
    con = _duck(folder)
    copies = copy_table(read_table(spark, folder, "listing_lines"))
    titles = title_table(read_table(spark, folder, "title_rows"))
    for df, sql in ((copies, COPY_TABLE_SQL), (titles, TITLE_TABLE_SQL)):
        expected = _norm(con.execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall())
        assert _norm(df.collect()) == expected


def test_extracts(spark, folder):
    con = _duck(folder)
    copies = copy_table(read_table(spark, folder, "listing_lines"))
    titles = title_table(read_table(spark, folder, "title_rows"))
    excl = exclusion_scan(read_table(spark, folder, "exclusion_lines"))
    for rules, sql in (([*PRODUCTION_RULES], COLLECTION_EXTRACT_SQL), ([SUBJECT_RULE], SUBJECT_EXTRACT_SQL)):
        df = build_extracts(titles, copies, excl, rules)
        assert _norm(df.collect()) == _norm(con.execute(sql).fetchall())


ALL_TABLES = [
    "listing_lines",
    "title_rows",
    "exclusion_lines",
    "curated_list",
    "worklist",
    "priority_volumes",
    "list_notes",
    "pica_records",
    "dump_lines",
]


def _job_sql_pairs():
    from shelfline.plans import reference_sql as S

    return [
        ("reconcile_list", S.RECONCILE_LIST_SQL),
        ("digitise_flag", S.DIGITISE_FLAG_SQL),
        ("valuation_report", S.VALUATION_REPORT_SQL),
        ("restoration_flag", S.RESTORATION_FLAG_SQL),
        ("promote_annotations", S.PROMOTE_ANNOTATIONS_SQL),
        ("roman_numerals", S.ROMAN_NUMERALS_SQL),
        ("extent_components", S.EXTENT_COMPONENTS_SQL),
        ("page_counts", S.PAGE_COUNTS_SQL),
        ("select_merged", S.SELECT_MERGED_SQL),
        ("title_table_from_records", S.TITLE_TABLE_FROM_RECORDS_SQL),
        ("collection_routing", S.COLLECTION_ROUTING_SQL),
        ("record_filter", S.RECORD_FILTER_SQL),
        ("same_field_filter", S.SAME_FIELD_FILTER_SQL),
        ("holdings_subset", S.HOLDINGS_SUBSET_SQL),
        ("keep_fields", S.KEEP_FIELDS_SQL),
        ("drop_old_shelfmarks", S.DROP_OLD_SHELFMARKS_SQL),
        ("normalize_unicode", S.NORMALIZE_UNICODE_SQL),
        ("carry_context", S.CARRY_CONTEXT_SQL),
        ("extract_subfields", S.EXTRACT_SUBFIELDS_SQL),
        ("copy_table_from_records", S.COPY_TABLE_FROM_RECORDS_SQL),
        ("bound_with_report", S.BOUND_WITH_REPORT_SQL),
        ("draft_rule_extract", S.DRAFT_RULE_EXTRACT_SQL),
        ("analysis_rule_extract", S.ANALYSIS_RULE_EXTRACT_SQL),
        ("early_prints", S.EARLY_PRINTS_SQL),
        ("normalize_year", S.NORMALIZE_YEAR_SQL),
        ("compose_title", S.COMPOSE_TITLE_SQL),
        ("ordered_concat", S.ORDERED_CONCAT_SQL),
        ("exclusion_scan", S.EXCLUSION_SCAN_SQL),
        ("copy_eligibility", S.COPY_ELIGIBILITY_SQL),
        ("shelf_order", S.SHELF_ORDER_SQL),
        ("title_copy_join", S.TITLE_COPY_JOIN_SQL),
        ("dump_scan", S.DUMP_SCAN_SQL),
        ("dump_invalid_lines", S.DUMP_INVALID_LINES_SQL),
        ("dump_upsert", S.DUMP_UPSERT_SQL),
        ("dump_stream_ingest", S.DUMP_UPSERT_SQL),
        ("select_expanded", S.SELECT_EXPANDED_SQL),
        ("linked_records_report", S.LINKED_RECORDS_REPORT_SQL),
        ("initial_reconcile", S.INITIAL_RECONCILE_SQL),
        ("list_comparison", S.LIST_COMPARISON_SQL),
        ("extent_report", S.EXTENT_REPORT_SQL),
        ("dump_to_extract", S.DUMP_TO_EXTRACT_SQL),
        ("extract_csv_write", S.EXTRACT_CSV_WRITE_SQL),
        ("extract_snapshot", S.EXTRACT_SNAPSHOT_SQL),
        ("listing_scan", S.LISTING_SCAN_SQL),
        ("dump_write", S.DUMP_WRITE_SQL),
        ("listing_write", S.LISTING_WRITE_SQL),
        ("extract_source_diff", S.EXTRACT_SOURCE_DIFF_SQL),
    ]


@pytest.mark.parametrize("name", [n for n, _ in _job_sql_pairs()])
def test_jobs_match_reference_sql(spark, folder, name):
    from shelfline.plans import jobs

    sql = dict(_job_sql_pairs())[name]
    con = duckdb.connect()
    for t in ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    df = getattr(jobs, name)(spark, folder)
    expected = _norm(con.execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall())
    assert _norm(df.collect()) == expected
