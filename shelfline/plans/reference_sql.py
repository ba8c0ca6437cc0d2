"""DuckDB SQL stating what the reconciliation and page-count jobs return.

Each constant is a query over the input tables registered as views under
their names; tests run it and compare its rows with the Spark job.
"""

from shelfline.operators.copies import COPY_TABLE_SQL
from shelfline.operators.titles import TITLE_TABLE_SQL
from shelfline.plans.extracts import EXTRACTS_SQL, NATURAL_KEY_SQL
from shelfline.operators.reconcile import DEFAULT_LINK_BASE

# Group label of a collection, and the veto of an opening angle that reads as 0.
GROUP_LABEL_SQL = "CASE {c} WHEN 'böm' THEN 'Bö M' WHEN 'böink' THEN 'Bö Ink' WHEN 'ii' THEN 'II' WHEN 'iii' THEN 'III' WHEN 'iv' THEN 'IV' WHEN 'schreibmeister' THEN 'Schreibmeister' END"
ANGLE_VETO_SQL = "coalesce(TRY_CAST(trim({a}) AS DOUBLE) = 0, false)"

# reconcile_list
RECONCILE_LIST_SQL = f"""
WITH e AS ({EXTRACTS_SQL}),
j AS (
  SELECT coalesce(l.collection, e.collection) AS collection, l.list_row,
    coalesce(l.akz, e.akz) AS akz, coalesce(l.idn, e.idn) AS idn, coalesce(l.signatur, e.signatur_a) AS signatur,
    e.bbg, e.signatur_g, e.signatur_a,
    regexp_replace(e.titel, ' : $', '') AS titel, regexp_replace(e.stuecktitel, ' : $', '') AS stuecktitel, e.wert,
    l.whitelist, l.opening_angle, l.restoration_hours,
    CASE WHEN l.restoration_hours > 0 THEN 'x' ELSE l.restoration END AS restoration,
    CASE WHEN {ANGLE_VETO_SQL.format(a='l.opening_angle')} THEN false ELSE (e.collection IS NOT NULL OR l.whitelist IS NOT NULL) END AS digi,
    {GROUP_LABEL_SQL.format(c='coalesce(l.collection, e.collection)')} AS group_label,
    '=HYPERLINK("{DEFAULT_LINK_BASE}' || coalesce(l.idn, e.idn) || '", "Portal")' AS portal_link,
    l.remark, e.einrichtung AS ei, e.exemplar AS ex
  FROM curated_list l FULL JOIN e ON l.collection = e.collection AND l.akz IS NOT DISTINCT FROM e.akz AND l.idn IS NOT DISTINCT FROM e.idn
), b AS (
  SELECT collection, list_row, coalesce(akz, '') AS akz, coalesce(idn, '') AS idn, coalesce(signatur, '') AS signatur,
    coalesce(bbg, '') AS bbg, coalesce(signatur_g, '') AS signatur_g, coalesce(signatur_a, '') AS signatur_a,
    coalesce(titel, '') AS titel, coalesce(stuecktitel, '') AS stuecktitel, coalesce(wert, '') AS wert,
    coalesce(whitelist, '') AS whitelist, coalesce(opening_angle, '') AS opening_angle, restoration_hours,
    coalesce(restoration, '') AS restoration, digi, coalesce(group_label, '') AS group_label,
    coalesce(portal_link, '') AS portal_link, coalesce(remark, '') AS remark,
    coalesce(ei, '') AS ei, coalesce(ex, '') AS ex
  FROM j
)
SELECT * EXCLUDE (ei, ex), CAST(row_number() OVER (PARTITION BY collection ORDER BY {NATURAL_KEY_SQL.format(c='signatur')} ASC NULLS FIRST,
   list_row ASC NULLS LAST, akz, idn, signatur_a, ei ASC NULLS FIRST, ex ASC NULLS FIRST) AS INTEGER) AS list_rank FROM b
"""

# digitise_flag
DIGITISE_FLAG_SQL = f"""
WITH e AS (SELECT DISTINCT collection, akz, idn FROM ({EXTRACTS_SQL}))
SELECT l.list_row, e.collection IS NOT NULL AS in_extract,
  CASE WHEN {ANGLE_VETO_SQL.format(a='l.opening_angle')} THEN false ELSE (e.collection IS NOT NULL OR l.whitelist IS NOT NULL) END AS digi
FROM curated_list l LEFT JOIN e ON l.collection = e.collection AND l.akz IS NOT DISTINCT FROM e.akz AND l.idn IS NOT DISTINCT FROM e.idn
"""

# valuation_report
VALUATION_REPORT_SQL = f"""
WITH e AS ({EXTRACTS_SQL}), p AS (SELECT DISTINCT signatur FROM priority_volumes WHERE signatur IS NOT NULL)
SELECT w.work_row, w.akz, w.idn, w.signatur, e.collection, e.signatur_a, e.titel, e.stuecktitel, e.wert, e.bbg, e.einrichtung, e.exemplar,
  CASE WHEN e.signatur_a IN (SELECT signatur FROM p) THEN 'ja' END AS restaurierung
FROM worklist w LEFT JOIN e ON w.akz IS NOT DISTINCT FROM e.akz AND w.idn IS NOT DISTINCT FROM e.idn
"""

# restoration_flag
RESTORATION_FLAG_SQL = "SELECT list_row, CASE WHEN restoration_hours > 0 THEN 'x' ELSE restoration END AS restoration FROM curated_list"

# promote_annotations
PROMOTE_ANNOTATIONS_SQL = """
WITH n AS (SELECT list_row, cell_column, CASE WHEN strpos(comment, ':') > 0 THEN substr(comment, strpos(comment, ':') + 1) END AS t FROM list_notes)
SELECT l.list_row,
  (SELECT max(t) FROM n WHERE n.list_row = l.list_row AND cell_column = 'signatur') AS signatur_note,
  (SELECT max(t) FROM n WHERE n.list_row = l.list_row AND cell_column = 'titel') AS titel_note,
  (SELECT max(t) FROM n WHERE n.list_row = l.list_row AND cell_column = 'opening_angle') AS opening_angle_note
FROM curated_list l
"""

# Value of a Roman numeral {r}, read right to left.
ROMAN_VALUE_SQL = """list_reduce(list_reverse(string_split({r}, '')), lambda acc, ch: {{'total': CASE WHEN (CASE ch WHEN 'i' THEN 1 WHEN 'v' THEN 5 WHEN 'x' THEN 10 WHEN 'l' THEN 50 WHEN 'c' THEN 100 WHEN 'd' THEN 500 ELSE 1000 END) >= acc.right THEN acc.total + (CASE ch WHEN 'i' THEN 1 WHEN 'v' THEN 5 WHEN 'x' THEN 10 WHEN 'l' THEN 50 WHEN 'c' THEN 100 WHEN 'd' THEN 500 ELSE 1000 END) ELSE acc.total - (CASE ch WHEN 'i' THEN 1 WHEN 'v' THEN 5 WHEN 'x' THEN 10 WHEN 'l' THEN 50 WHEN 'c' THEN 100 WHEN 'd' THEN 500 ELSE 1000 END) END, 'right': (CASE ch WHEN 'i' THEN 1 WHEN 'v' THEN 5 WHEN 'x' THEN 10 WHEN 'l' THEN 50 WHEN 'c' THEN 100 WHEN 'd' THEN 500 ELSE 1000 END)}}, {{'total': 0, 'right': 0}}).total"""

# roman_numerals
ROMAN_NUMERALS_SQL = f"""
SELECT row_no, CAST(i AS INTEGER) AS run_pos, numeral, CAST({ROMAN_VALUE_SQL.format(r='numeral')} AS INTEGER) AS value
FROM (SELECT row_no, unnest(regexp_extract_all(lower(umfang), '([ivxlcdm]+) ', 1)) AS numeral,
             unnest(range(1, len(regexp_extract_all(lower(umfang), '([ivxlcdm]+) ', 1)) + 1)) AS i
      FROM title_rows WHERE umfang IS NOT NULL)
"""

# An extent component: run, space, unit.
COMPONENT_PATTERN = r"([^BS]+) (Bl|S$|S[^p]|Bo|Sp)"
# Pages of one component from its cleaned text and unit.
COMPONENT_AMOUNT_SQL = f"""CAST(trunc(
  (coalesce(list_sum(list_transform(regexp_extract_all(clean, '[0-9]+'), lambda x: CAST(x AS BIGINT))), 0)
   + coalesce(list_sum(list_transform(regexp_extract_all(lower(clean), '([ivxlcdm]+) ', 1), lambda r: {ROMAN_VALUE_SQL.format(r='r')})), 0))
  * CASE unit WHEN 'Bl' THEN 2.0 WHEN 'Sp' THEN 0.5 ELSE 1.0 END) AS BIGINT)"""

# extent_components
EXTENT_COMPONENTS_SQL = f"""
WITH m AS (
  SELECT row_no, umfang,
    regexp_extract_all(umfang, '{COMPONENT_PATTERN}', 0) AS w, regexp_extract_all(umfang, '{COMPONENT_PATTERN}', 1) AS t, regexp_extract_all(umfang, '{COMPONENT_PATTERN}', 2) AS u
  FROM title_rows WHERE umfang IS NOT NULL
), c AS (
  SELECT row_no, unnest(range(1, len(w) + 1)) AS comp_pos, unnest(w) AS w, unnest(t) AS text, unnest(u) AS u FROM m
), d AS (
  SELECT row_no, comp_pos, text,
    CASE WHEN starts_with(u, 'Bl') THEN 'Bl' WHEN starts_with(u, 'Bo') THEN 'Bo' WHEN starts_with(u, 'Sp') THEN 'Sp' ELSE 'S' END AS unit,
    contains(w, '-') AS skipped,
    regexp_replace(text, '[0-9ivxdclmIVXDCLM]+,? \\[?(das heißt|i. ?e.)', '', 'g') AS clean
  FROM c
)
SELECT row_no, CAST(comp_pos AS INTEGER) AS comp_pos, text, unit, skipped, CASE WHEN NOT skipped THEN CAST({COMPONENT_AMOUNT_SQL} AS INTEGER) END AS amount FROM d
"""

# page_counts
PAGE_COUNTS_SQL = f"""
WITH comps AS ({EXTENT_COMPONENTS_SQL}),
s AS (SELECT row_no, sum(amount) AS a FROM comps WHERE NOT skipped GROUP BY row_no),
r AS (
  SELECT row_no, sum(abs(CAST(b AS BIGINT) - CAST(a AS BIGINT))) AS rng FROM (
    SELECT row_no, unnest(regexp_extract_all(umfang, 'S\\.? ([0-9]+) ?- ?([0-9]+)', 1)) AS a,
                   unnest(regexp_extract_all(umfang, 'S\\.? ([0-9]+) ?- ?([0-9]+)', 2)) AS b
    FROM title_rows WHERE umfang IS NOT NULL) GROUP BY row_no
)
SELECT t.row_no, t.umfang, CASE WHEN t.umfang IS NOT NULL THEN CAST(coalesce(s.a, 0) + coalesce(r.rng, 0) AS BIGINT) END AS normpages
FROM title_rows t LEFT JOIN s USING (row_no) LEFT JOIN r USING (row_no)
"""


# ---- nested records: distinct rows, values in NFC where the job reads NFC text
_RECORDS = """(SELECT idn, list_transform(fields, lambda f: {'pos': f.pos, 'tag': f.tag, 'occ': f.occ,
   'subs': list_transform(f.subs, lambda s: {'code': s.code, 'value': nfc_normalize(s.value)})}) AS fields
 FROM (SELECT DISTINCT idn, fields FROM pica_records))"""
_RAW_RECORDS = "(SELECT DISTINCT idn, fields FROM pica_records)"

def _vals(tag, code, fields="fields"):
    return (f"flatten(list_transform(list_filter({fields}, lambda f: f.tag = '{tag}'), "
            f"lambda f: list_transform(list_filter(f.subs, lambda s: s.code = '{code}'), lambda s: s.value)))")

def _any_sub(tag, code, pred, fields="fields"):
    return (f"coalesce(len(list_filter({fields}, lambda f: f.tag = '{tag}' AND "
            f"len(list_filter(f.subs, lambda s: s.code = '{code}' AND coalesce({pred}, false))) > 0)) > 0, false)")

_MERGED_PATHS = [("idn", "003@", "0"), ("bbg", "002@", "0"), ("jahr", "011@", "a"), ("tit_a", "021A", "a"), ("tit_d", "021A", "d"),
          ("tit_Y", "021A", "Y"), ("umfang", "034D", "a"), ("stuecktitel_l", "021B", "l"), ("stuecktitel_a", "021B", "a"),
          ("f4256", "039I", "9"), ("f4243", "039D", "9"), ("f4241", "039B", "9"), ("f4105_9", "036H", "9"), ("f4105_g", "036H", "g")]

SELECT_MERGED_SQL = "SELECT " + ", ".join(
    f"CASE WHEN len({_vals(t, c)}) > 0 THEN array_to_string({_vals(t, c)}, '|') END AS {n}" for n, t, c in _MERGED_PATHS
) + f" FROM {_RECORDS}"

TITLE_TABLE_FROM_RECORDS_SQL = f"""
SELECT idn, bbg, jahr, substr(coalesce(tit_Y, coalesce(tit_a, '') || ' : ' || coalesce(tit_d, '')), 1, 150) AS titel,
  coalesce(stuecktitel_l, '') || ' : ' || coalesce(stuecktitel_a, '') AS stuecktitel, umfang, coalesce(f4243, '') AS f4243,
  f4256, f4241, f4105_9, f4105_g FROM ({SELECT_MERGED_SQL})
"""

def _starts(*p):
    return lambda v: "(" + " OR ".join(f"starts_with({v}, '{x}')" for x in p) + ")"

def _a_or_g(*p):
    return f"({_any_sub('209A', 'a', _starts(*p)('s.value'))} OR {_any_sub('209A', 'g', _starts(*p)('s.value'))})"

_II = _any_sub("209A", "a", "regexp_matches(s.value, '^II[\\s0-9]')")
_TITLE_RULES = {
    "böm": _a_or_g("Bö M", "Boe M"), "böink": _a_or_g("Bö Ink"), "ii": _II, "iii": _a_or_g("III"), "iv": _a_or_g("IV"),
    "schreibmeister": _any_sub("044P", "9", "s.value = '041799844'"),
}
_COPY_RULES = dict(_TITLE_RULES)
_COPY_RULES["iii"] = ("coalesce(len(list_filter(fields, lambda f: f.tag = '209A' AND len(list_filter(f.subs, lambda s: s.code = 'a' AND starts_with(s.value, 'III'))) > 0"
                     " AND len(list_filter(f.subs, lambda s: s.code = 'x' AND s.value = '00')) > 0)) > 0, false)")
_COPY_RULES["iv"] = _any_sub("209A", "a", "starts_with(s.value, 'IV')")

COLLECTION_ROUTING_SQL = " UNION ALL ".join(
    f"SELECT idn, '{c}' AS collection, {_TITLE_RULES[c]} AS title_pass, {_COPY_RULES[c]} AS copy_pass FROM {_RECORDS} WHERE {_TITLE_RULES[c]} OR {_COPY_RULES[c]}"
    for c in _TITLE_RULES
)
_LINKED = f"({_any_sub('039D', '9', 'true')} OR {_any_sub('039I', '9', 'true')})"
RECORD_FILTER_SQL = f"SELECT idn FROM {_RECORDS} WHERE {_II} AND {_LINKED}"
SAME_FIELD_FILTER_SQL = f"SELECT idn FROM {_RECORDS} WHERE {_COPY_RULES['iii']}"
HOLDINGS_SUBSET_SQL = (f"SELECT idn, fields FROM {_RAW_RECORDS} WHERE {_any_sub('017A', 'a', _starts('yy')('s.value'))} OR "
                f"{_any_sub('209A', 'f', _starts('DBSM')('s.value'))} OR {_any_sub('247C', '9', 's.value = ' + repr('009033645'))}")
KEEP_FIELDS_SQL = f"SELECT idn, list_filter(fields, lambda f: f.tag IN ('003@','101@','209A','209C','220C','237A','247C')) AS fields FROM {_RAW_RECORDS}"
DROP_OLD_SHELFMARKS_SQL = (f"SELECT idn, list_filter(fields, lambda f: NOT (f.tag = '209A' AND len(list_filter(f.subs, lambda s: s.code = 'x' AND "
                f"trim(s.value) IN ('01','02','03','04','05','06','07','08'))) > 0)) AS fields FROM {_RAW_RECORDS}")
NORMALIZE_UNICODE_SQL = f"SELECT idn, fields FROM {_RECORDS}"

CARRY_CONTEXT_SQL = f"""
SELECT idn, f.pos AS pos, f.tag AS tag, f.occ AS occ,
  last_value(CASE WHEN f.tag = '101@' THEN {{'v': trim(list_filter(f.subs, lambda s: s.code = 'a')[1].value)}} END IGNORE NULLS)
    OVER (PARTITION BY idn ORDER BY f.pos ROWS UNBOUNDED PRECEDING).v AS einrichtung
FROM (SELECT idn, unnest(fields) AS f FROM {_RAW_RECORDS})
"""

_ATTRS = [("standort", "209A", "f"), ("signatur_g", "209A", "g"), ("ausleihcode", "209A", "d"), ("signatur_a", "209A", "a"),
         ("sig_komm", "209A", "c"), ("akz", "209C", "a"), ("f4801_a", "237A", "a"), ("f4801_k", "237A", "k"),
         ("bibliothek", "247C", "9"), ("wert", "220C", "w")]
EXTRACT_SUBFIELDS_SQL = " UNION ALL ".join(
    f"SELECT idn, f.pos AS pos, '{n}' AS attribute, array_to_string(list_transform(list_filter(f.subs, lambda s: s.code = '{c}'), lambda s: trim(s.value)), '; ') AS value "
    f"FROM (SELECT idn, unnest(fields) AS f FROM {_RECORDS}) WHERE f.tag = '{t}'" for n, t, c in _ATTRS
)

COPY_TABLE_FROM_RECORDS_SQL = f"""
WITH x AS (
  SELECT idn, f.pos AS pos, f.tag AS tag, f.occ AS occ, f.subs AS subs,
    last_value(CASE WHEN f.tag = '101@' THEN {{'v': trim(list_filter(f.subs, lambda s: s.code = 'a')[1].value)}} END IGNORE NULLS)
      OVER (PARTITION BY idn ORDER BY f.pos ROWS UNBOUNDED PRECEDING).v AS einrichtung
  FROM (SELECT idn, unnest(fields) AS f FROM {_RECORDS})
), k AS (
  SELECT * FROM x WHERE tag IN ('209A','209C','220C','237A','247C')
   AND NOT (tag = '209A' AND len(list_filter(subs, lambda s: s.code = 'x' AND trim(s.value) IN ('01','02','03','04','05','06','07','08'))) > 0)
)
SELECT idn, einrichtung, occ AS exemplar, """ + ", ".join(
    f"regexp_replace(string_agg(CASE WHEN tag = '{t}' THEN array_to_string(list_transform(list_filter(subs, lambda s: s.code = '{c}'), lambda s: trim(s.value)), '; ') END, '; ' ORDER BY pos DESC), '^[; ]+|[; ]+$', '', 'g') AS {n}"
    for n, t, c in _ATTRS) + " FROM k GROUP BY idn, einrichtung, occ"

def _or_null(x):
    return f"CASE WHEN len({x}) > 0 THEN {x} ELSE [NULL] END"

BOUND_WITH_REPORT_SQL = f"""
WITH r AS (SELECT * FROM {_RECORDS} WHERE {_any_sub('017A', 'a', "s.value = 'ya'")} OR {_any_sub('070A', 'c', "(starts_with(s.value, 'Angeb') OR starts_with(s.value, 'angeb'))")}),
g AS (
  SELECT {_or_null(_vals('003@', '0'))} AS i, {_or_null(_vals('021A', 'a'))} AS t, {_or_null(_vals('011@', 'a'))} AS j, {_or_null(_vals('209A', 'a'))} AS s,
    CASE WHEN len(list_filter(fields, lambda f: f.tag = '036H')) > 0 THEN list_transform(list_filter(fields, lambda f: f.tag = '036H'),
      lambda f: {{'qd_titel': list_filter(f.subs, lambda s: s.code = '8')[1].value, 'qd_idn': list_filter(f.subs, lambda s: s.code = '9')[1].value}})
      ELSE [{{'qd_titel': NULL, 'qd_idn': NULL}}] END AS q FROM r
), x AS (
  SELECT idn, titel, jahr, signatur, qd.qd_titel AS qd_titel, qd.qd_idn AS qd_idn FROM (
    SELECT unnest(i) AS idn, t, j, s, q FROM g) a, unnest(a.t) AS u1(titel), unnest(a.j) AS u2(jahr), unnest(a.s) AS u3(signatur), unnest(a.q) AS u4(qd)
)
SELECT *, CAST(row_number() OVER (ORDER BY jahr ASC NULLS LAST, idn ASC NULLS LAST, signatur ASC NULLS LAST, qd_idn ASC NULLS LAST,
  titel ASC NULLS LAST, qd_titel ASC NULLS LAST) AS INTEGER) AS year_rank FROM x
"""


# ---- rule variants and title-row jobs over the copy and title tables
_YEAR = "CASE WHEN regexp_matches(translate(coalesce({j}, '0'), 'xX[]', '00'), '^[0-9]+$') THEN TRY_CAST(translate(coalesce({j}, '0'), 'xX[]', '00') AS INTEGER) END"
_EXCL = """(SELECT DISTINCT regexp_replace(split_part(line, '#', 1), '^[ \\t]+|[ \\t]+$', '', 'g') AS idn FROM exclusion_lines WHERE NOT starts_with(line, '#'))"""

def _rule_extract(copy_test, title_test, year_expr, exclusions, collections):
    cols = ", ".join(f"'{c}'" for c in collections)
    excl = f"AND (idn IS NULL OR idn NOT IN (SELECT idn FROM {_EXCL} WHERE idn <> ''))" if exclusions else ""
    return f"""
WITH copies AS ({COPY_TABLE_SQL}), titles AS ({TITLE_TABLE_SQL}),
picked AS (SELECT * FROM copies WHERE collection IN ({cols}) AND ({copy_test})),
j AS (
  SELECT p.collection, p.idn, nullif(p.akz, '') AS akz, nullif(t.bbg, '') AS bbg, nullif(p.standort, '') AS standort,
    nullif(p.signatur_g, '') AS signatur_g, nullif(p.signatur_a, '') AS signatur_a, nullif(t.titel, '') AS titel,
    nullif(t.stuecktitel, '') AS stuecktitel, nullif(t.umfang, '') AS umfang, nullif(t.f4243, '') AS f4243,
    nullif(t.f4256, '') AS f4256, nullif(t.f4241, '') AS f4241, nullif(t.f4105_9, '') AS f4105_9, nullif(t.f4105_g, '') AS f4105_g,
    nullif(p.ausleihcode, '') AS ausleihcode, nullif(p.sig_komm, '') AS sig_komm, nullif(p.f4801_a, '') AS f4801_a,
    nullif(p.bibliothek, '') AS bibliothek, nullif(p.einrichtung, '') AS einrichtung, nullif(p.exemplar, '') AS exemplar,
    nullif(p.wert, '') AS wert, nullif(t.jahr, '') AS jahr_text, t.idn IS NOT NULL AS has_title
  FROM picked p LEFT JOIN titles t ON p.collection = t.collection AND p.idn = t.idn
),
y AS (SELECT *, {year_expr} AS jahr FROM j),
k AS (SELECT * FROM y WHERE ({title_test}) {excl})
SELECT collection, idn, akz, bbg, standort, signatur_g, signatur_a, titel, stuecktitel, umfang, f4243, f4256, f4241,
  f4105_9, f4105_g, ausleihcode, sig_komm, f4801_a, bibliothek, einrichtung, exemplar, wert, jahr,
  CAST(row_number() OVER (PARTITION BY collection ORDER BY {NATURAL_KEY_SQL.format(c='signatur_a')} ASC NULLS FIRST, idn ASC NULLS FIRST,
     einrichtung ASC NULLS FIRST, exemplar ASC NULLS FIRST) AS INTEGER) AS shelf_rank
FROM k
"""

_OWNER = "(bibliothek IS NULL OR bibliothek IN ('009030115', '009033645'))"
def _prefix(p): return f"coalesce(starts_with(signatur_a, '{p}'), false)"
def _angeb(c, any_case=True): return f"NOT coalesce(contains({'lower(' + c + ')' if any_case else c}, 'angeb'), false)"
_STRICT_LOC = "coalesce(standort <> 'DBSM/DA' AND standort <> '', false)"
_LOC = "coalesce(standort <> 'DBSM/DA', true)"
_NO_E = "NOT coalesce(contains(ausleihcode, 'e'), false)"
def _nulls(*cs): return " AND ".join(f"{c} IS NULL" for c in cs) or "true"
def _not_contains(c, *ts): return " AND ".join(f"NOT coalesce(contains({c}, '{t}'), false)" for t in ts)
_IV4 = ("IV 205, 76", "IV 205,76", "IV 114, 15", "IV 114, 13a")
_YEAR_RULE = ("CASE WHEN collection = 'iv' THEN " + _YEAR.format(j="jahr_text") +
             " WHEN collection = 'schreibmeister' THEN CASE WHEN has_title THEN " + _YEAR.format(j="jahr_text") + " END ELSE 0 END")

_DRAFT_COPY = f"""CASE collection
  WHEN 'böm' THEN {_OWNER} AND {_prefix('Bö')} AND {_angeb('signatur_a')} AND {_STRICT_LOC}
  WHEN 'böink' THEN {_prefix('Bö')} AND {_angeb('signatur_a')} AND {_angeb('signatur_g')} AND {_STRICT_LOC}
  WHEN 'ii' THEN {_OWNER} AND {_prefix('II ')} AND {_angeb('signatur_a')} AND {_angeb('signatur_g')} AND {_STRICT_LOC} AND {_NO_E}
  WHEN 'iii' THEN {_OWNER} AND {_prefix('III')} AND {_angeb('signatur_a')} AND {_angeb('signatur_g')} AND {_STRICT_LOC} AND {_NO_E}
  WHEN 'iv' THEN {_OWNER} AND {_prefix('IV')} AND {_angeb('signatur_a')} AND {_angeb('signatur_g')} AND {_STRICT_LOC} AND {_NO_E}
  ELSE true END"""
_DRAFT_TITLE = f"""CASE collection
  WHEN 'böm' THEN {_nulls('f4241', 'f4105_9')} AND NOT coalesce(bbg IN ('Hal', 'Hfl', 'Pa'), false)
  WHEN 'böink' THEN {_nulls('f4105_9', 'f4243')} AND {_not_contains('bbg', 'Aaq')}
  WHEN 'ii' THEN {_nulls('f4105_9', 'f4241')}
  WHEN 'iii' THEN {_nulls('f4241', 'f4105_9')} AND NOT coalesce(bbg = 'Hal', false) AND {_not_contains('bbg', 'Aaq')} AND {_not_contains('signatur_a', 'II 30,13')}
  WHEN 'iv' THEN {_nulls('f4241', 'f4105_9')} AND coalesce(jahr <= 1785, false) AND {_not_contains('signatur_a', *_IV4)}
  ELSE true END"""
DRAFT_RULE_EXTRACT_SQL = _rule_extract(_DRAFT_COPY, _DRAFT_TITLE, _YEAR_RULE, True, ["böm", "böink", "ii", "iii", "iv", "schreibmeister"])

_ANALYSIS_COPY = f"""CASE collection
  WHEN 'böm' THEN {_angeb('signatur_a', False)} AND {_angeb('signatur_g', False)} AND {_LOC}
  WHEN 'ii' THEN {_angeb('signatur_a')} AND {_angeb('signatur_g')} AND {_LOC} AND coalesce(ausleihcode <> 'e', true)
  ELSE {_angeb('signatur_a')} AND {_angeb('signatur_g')} AND {_LOC} END"""
_ANALYSIS_TITLE = f"""{_nulls('f4241', 'f4105_9', 'f4243', 'f4256')} AND CASE collection
  WHEN 'böink' THEN {_not_contains('bbg', 'Aaq')}
  WHEN 'iii' THEN NOT coalesce(bbg = 'Hal', false) AND {_not_contains('bbg', 'Aaq')} AND {_not_contains('signatur_g', 'II 30,13')}
  WHEN 'böm' THEN NOT coalesce(bbg IN ('Hal', 'Hfl', 'Pa'), false)
  WHEN 'iv' THEN coalesce(jahr <= 1785, false) AND {_not_contains('signatur_a', *_IV4)}
  ELSE true END"""
ANALYSIS_RULE_EXTRACT_SQL = _rule_extract(_ANALYSIS_COPY, _ANALYSIS_TITLE, _YEAR_RULE, False, ["böink", "ii", "iii", "iv", "böm"])

EARLY_PRINTS_SQL = """
SELECT * FROM (
  SELECT row_no, collection, idn,
    CASE WHEN regexp_matches(replace(jahr, 'X', '0'), '^[0-9]+$') THEN TRY_CAST(replace(jahr, 'X', '0') AS INTEGER) END AS jahr,
    substr(coalesce(tit_Y, coalesce(tit_a, '') || ' : ' || coalesce(tit_d, '')), 1, 150) AS titel
  FROM title_rows WHERE jahr IS NOT NULL) WHERE jahr <= 1785
"""
NORMALIZE_YEAR_SQL = "SELECT row_no, " + _YEAR.format(j="jahr") + " AS jahr FROM title_rows"
COMPOSE_TITLE_SQL = """
SELECT row_no, titel, regexp_replace(titel, ' : $', '') AS titel_trimmed FROM (
  SELECT row_no, substr(coalesce(tit_Y, coalesce(tit_a, '') || ' : ' || coalesce(tit_d, '')), 1, 150) AS titel FROM title_rows)
"""
ORDERED_CONCAT_SQL = """
SELECT collection, idn, string_agg(coalesce(f4243, ''), ', ' ORDER BY row_no) AS f4243,
  string_agg(coalesce(stuecktitel_l, ''), ', ' ORDER BY row_no) AS stuecktitel_l,
  string_agg(coalesce(stuecktitel_a, ''), ', ' ORDER BY row_no) AS stuecktitel_a
FROM title_rows GROUP BY collection, idn
"""
EXCLUSION_SCAN_SQL = f"SELECT idn FROM {_EXCL} WHERE idn <> ''"
COPY_ELIGIBILITY_SQL = f"""
SELECT collection, idn, einrichtung, exemplar FROM ({COPY_TABLE_SQL}) WHERE collection IN ('böm','böink','ii','iii','iv')
  AND {_OWNER} AND coalesce(starts_with(signatur_a, CASE collection WHEN 'böm' THEN 'Bö' WHEN 'böink' THEN 'Bö' WHEN 'ii' THEN 'II ' WHEN 'iii' THEN 'III' ELSE 'IV' END), false)
  AND {_angeb('signatur_a')} AND {_angeb('signatur_g')} AND {_LOC} AND {_NO_E}
"""
SHELF_ORDER_SQL = f"""
SELECT collection, idn, einrichtung, exemplar, signatur_a,
  CAST(row_number() OVER (PARTITION BY collection ORDER BY {NATURAL_KEY_SQL.format(c='signatur_a')} ASC NULLS FIRST, idn ASC NULLS FIRST,
     einrichtung ASC NULLS FIRST, exemplar ASC NULLS FIRST) AS INTEGER) AS shelf_rank
FROM ({COPY_TABLE_SQL})
"""
TITLE_COPY_JOIN_SQL = f"""
SELECT c.*, t.bbg, t.jahr, t.titel, t.stuecktitel, t.umfang, t.f4243, t.f4256, t.f4241, t.f4105_9, t.f4105_g
FROM ({COPY_TABLE_SQL}) c LEFT JOIN ({TITLE_TABLE_SQL}) t ON c.collection = t.collection AND c.idn = t.idn
"""


# ---- dump text, staging, expanded selections, list variants and the page-count report
_VALID = "regexp_full_match(line, '(?:[0-9]{3}[0-9A-Z@](?:/[0-9]{2})? (?:\\x1f[A-Za-z0-9][^\\x1f\\x1e]*)+\\x1e)+')"
_PARSED = """(SELECT line_no, line, list_transform(string_split(line, chr(30))[1:-2], lambda f, i: {
   'pos': CAST(i AS INTEGER),
   'tag': split_part(split_part(f, ' ', 1), '/', 1),
   'occ': CASE WHEN strpos(split_part(f, ' ', 1), '/') > 0 THEN substr(split_part(f, ' ', 1), strpos(split_part(f, ' ', 1), '/') + 1) END,
   'subs': list_transform(string_split(substr(f, strpos(f, ' ') + 1), chr(31))[2:], lambda s: {'code': s[1:1], 'value': s[2:]})}) AS fields
 FROM dump_lines)"""
_CHECKED = f"""(SELECT *, coalesce({_VALID.replace('line', 'p.line')}, false) AND coalesce(len(list_filter(fields, lambda f: f.tag = '003@' AND len(list_filter(f.subs, lambda s: s.code = '0')) > 0)) > 0, false) AS valid FROM {_PARSED} p)"""
DUMP_SCAN_SQL = f"""SELECT line_no, flatten(list_transform(list_filter(fields, lambda f: f.tag = '003@'), lambda f: list_transform(list_filter(f.subs, lambda s: s.code = '0'), lambda s: s.value)))[1] AS idn, fields FROM {_CHECKED} WHERE valid"""
DUMP_INVALID_LINES_SQL = f"SELECT line_no, line FROM {_CHECKED} WHERE NOT valid"

_CT = """(SELECT idn, fields, source, line_no,
  CASE WHEN strpos(d0, ':') > 0 AND regexp_full_match(substr(d0, strpos(d0, ':') + 1), '[0-9]{2}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(t, '[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}')
   THEN TRY_CAST(('20' || substr(d0, strpos(d0, ':') + 7, 2) || '-' || substr(d0, strpos(d0, ':') + 4, 2) || '-' || substr(d0, strpos(d0, ':') + 1, 2) || ' ' || t) AS TIMESTAMP) END AS changed_at
 FROM (SELECT *, list_filter(list_filter(fields, lambda f: f.tag = '001B')[1].subs, lambda s: s.code = '0')[1].value AS d0,
                 list_filter(list_filter(fields, lambda f: f.tag = '001B')[1].subs, lambda s: s.code = 't')[1].value AS t FROM v))"""
DUMP_UPSERT_SQL = f"""
WITH v AS (
  SELECT idn, fields, 'staged' AS source, CAST(NULL AS BIGINT) AS line_no FROM (SELECT DISTINCT idn, fields FROM pica_records)
  UNION ALL SELECT idn, fields, 'dump', line_no FROM ({DUMP_SCAN_SQL})
), c AS {_CT}
SELECT idn, changed_at, source, fields FROM (
  SELECT *, row_number() OVER (PARTITION BY idn ORDER BY changed_at IS NOT NULL DESC, changed_at DESC NULLS LAST, source = 'dump' DESC, coalesce(line_no, -1) DESC) AS rn FROM c
) WHERE rn = 1
"""

def _onull(x): return f"CASE WHEN len({x}) > 0 THEN {x} ELSE [NULL] END"
def _paired(tag, a, b, na, nb):
    inner = (f"flatten(list_transform(list_filter(fields, lambda f: f.tag = '{tag}'), lambda f: flatten(list_transform("
             f"{_onull(f'list_transform(list_filter(f.subs, lambda s: s.code = {chr(39)}{a}{chr(39)}), lambda s: s.value)')}, lambda x: list_transform("
             f"{_onull(f'list_transform(list_filter(f.subs, lambda s: s.code = {chr(39)}{b}{chr(39)}), lambda s: s.value)')}, lambda y: {{'{na}': x, '{nb}': y}})))))")
    return f"CASE WHEN len({inner}) > 0 THEN {inner} ELSE [{{'{na}': NULL, '{nb}': NULL}}] END"
def _expanded(src, carry=""):
    return f"""
SELECT {carry} idn, bbg, t.tit_a AS tit_a, t.tit_d AS tit_d, y AS tit_Y, p.stuecktitel_l AS stuecktitel_l, p.stuecktitel_a AS stuecktitel_a, f4243, f4256
FROM (SELECT {carry} {_vals('003@', '0')}[1] AS idn, {_vals('002@', '0')}[1] AS bbg, {_paired('021A', 'a', 'd', 'tit_a', 'tit_d')} AS ts,
        {_onull(_vals('021A', 'Y'))} AS ys, {_paired('021B', 'l', 'a', 'stuecktitel_l', 'stuecktitel_a')} AS ps,
        {_onull(_vals('039D', '9'))} AS l3, {_onull(_vals('039I', '9'))} AS l6 FROM {src}) g,
  unnest(g.ts) AS u1(t), unnest(g.ys) AS u2(y), unnest(g.ps) AS u3(p), unnest(g.l3) AS u4(f4243), unnest(g.l6) AS u5(f4256)
"""
SELECT_EXPANDED_SQL = _expanded(_RECORDS)
_LINK_RULES = {
    "böm": _a_or_g("Bö M", "Boe M"), "böink": _a_or_g("Bö Ink"), "ii": _any_sub("209A", "a", "starts_with(s.value, 'II ')"),
    "iii": _any_sub("209A", "a", "starts_with(s.value, 'III')"), "iv": _any_sub("209A", "a", "starts_with(s.value, 'IV')"),
    "schreibmeister": _any_sub("044P", "9", "s.value = '041799844'"),
}
_ROUTED = "(" + " UNION ALL ".join(f"SELECT '{c}' AS collection, fields FROM {_RECORDS} WHERE {_LINKED} AND {rule}" for c, rule in _LINK_RULES.items()) + ")"
LINKED_RECORDS_REPORT_SQL = _expanded(_ROUTED, "collection,")

INITIAL_RECONCILE_SQL = f"""
WITH e AS ({EXTRACTS_SQL}),
j AS (
  SELECT coalesce(l.collection, e.collection) AS collection, l.list_row,
    coalesce(l.akz, e.akz) AS akz, coalesce(l.idn, e.idn) AS idn, coalesce(l.signatur, e.signatur_a) AS signatur,
    e.bbg, e.signatur_g, l.signatur_a, l.titel, l.stuecktitel, l.wert, l.whitelist, l.opening_angle, l.restoration_hours,
    l.restoration, e.collection IS NOT NULL AS digi, {GROUP_LABEL_SQL.format(c='coalesce(l.collection, e.collection)')} AS group_label,
    l.portal_link, l.remark, e.einrichtung AS ei, e.exemplar AS ex
  FROM curated_list l FULL JOIN e ON l.collection = e.collection AND l.akz IS NOT DISTINCT FROM e.akz AND l.idn IS NOT DISTINCT FROM e.idn
), b AS (
  SELECT collection, list_row, coalesce(akz, '') AS akz, coalesce(idn, '') AS idn, coalesce(signatur, '') AS signatur,
    coalesce(bbg, '') AS bbg, coalesce(signatur_g, '') AS signatur_g, coalesce(signatur_a, '') AS signatur_a,
    coalesce(titel, '') AS titel, coalesce(stuecktitel, '') AS stuecktitel, coalesce(wert, '') AS wert,
    coalesce(whitelist, '') AS whitelist, coalesce(opening_angle, '') AS opening_angle, restoration_hours,
    coalesce(restoration, '') AS restoration, digi, coalesce(group_label, '') AS group_label,
    coalesce(portal_link, '') AS portal_link, coalesce(remark, '') AS remark,
    coalesce(ei, '') AS ei, coalesce(ex, '') AS ex
  FROM j
)
SELECT * EXCLUDE (ei, ex), CAST(row_number() OVER (PARTITION BY collection ORDER BY {NATURAL_KEY_SQL.format(c='signatur')} ASC NULLS FIRST,
   list_row ASC NULLS LAST, akz, idn, signatur_a, ei ASC NULLS FIRST, ex ASC NULLS FIRST) AS INTEGER) AS list_rank FROM b
"""
LIST_COMPARISON_SQL = f"""
WITH e AS (SELECT * FROM ({EXTRACTS_SQL}) WHERE collection = 'ii'), l AS (SELECT * FROM curated_list WHERE collection = 'ii'),
j AS (
  SELECT coalesce(l.akz, e.akz) AS akz, coalesce(l.idn, e.idn) AS idn, l.list_row, l.signatur, l.titel,
    l.bbg AS bbg_excel, l.signatur_g AS signatur_g_excel, l.signatur_a AS signatur_a_excel, l.wert AS wert_excel,
    e.standort, e.umfang, e.bibliothek, e.jahr, e.bbg AS bbg_df, e.signatur_g AS signatur_g_df, e.signatur_a AS signatur_a_df,
    e.wert AS wert_df, CASE WHEN e.collection IS NOT NULL THEN 'Ja' END AS digitalisieren, e.einrichtung AS ei, e.exemplar AS ex
  FROM l FULL JOIN e ON l.akz IS NOT DISTINCT FROM e.akz AND l.idn IS NOT DISTINCT FROM e.idn
)
SELECT * EXCLUDE (ei, ex), CAST(row_number() OVER (ORDER BY {NATURAL_KEY_SQL.format(c='signatur')} ASC NULLS FIRST,
   {NATURAL_KEY_SQL.format(c='signatur_a_df')} ASC NULLS FIRST, list_row ASC NULLS LAST, akz ASC NULLS FIRST, idn ASC NULLS FIRST,
   ei ASC NULLS FIRST, ex ASC NULLS FIRST) AS INTEGER) AS cmp_rank FROM j
"""
_KEPT = f"""(SELECT *, row_number() OVER (ORDER BY collection, idn, einrichtung, exemplar) AS row_no FROM ({EXTRACTS_SQL})
  WHERE NOT coalesce(contains(signatur_a, 'Frag'), false) AND NOT coalesce(contains(bbg, 'Qd'), false))"""
EXTENT_REPORT_SQL = f"""
WITH pc AS ({PAGE_COUNTS_SQL.replace("title_rows", _KEPT)})
SELECT collection, idn, einrichtung, exemplar, signatur_a, bbg, k.umfang, CAST(coalesce(pc.normpages, 0) AS BIGINT) AS normpages,
  CAST(row_number() OVER (ORDER BY coalesce(pc.normpages, 0), collection ASC NULLS FIRST, idn ASC NULLS FIRST,
     einrichtung ASC NULLS FIRST, exemplar ASC NULLS FIRST) AS INTEGER) AS pages_rank
FROM {_KEPT} k JOIN pc USING (row_no) WHERE coalesce(pc.normpages, 0) > 0
"""


# ---- records-based extracts, written files and text writers
_EXTRACT_COLS = ("idn, akz, bbg, standort, signatur_g, signatur_a, titel, stuecktitel, umfang, f4243, f4256, f4241, f4105_9, "
                 "f4105_g, ausleihcode, sig_komm, f4801_a, bibliothek, einrichtung, exemplar, wert, jahr")
_HOLD = (f"(SELECT * FROM {_RECORDS} WHERE {_any_sub('017A', 'a', _starts('yy')('s.value'))} OR "
         f"{_any_sub('209A', 'f', _starts('DBSM')('s.value'))} OR {_any_sub('247C', '9', "s.value = '009033645'")})")
_ROUTES_T = " UNION ALL ".join(f"SELECT idn, '{c}' AS collection FROM {_HOLD} WHERE {r}" for c, r in _TITLE_RULES.items())
_ROUTES_C = " UNION ALL ".join(f"SELECT idn, '{c}' AS collection FROM {_HOLD} WHERE {r}" for c, r in _COPY_RULES.items())
_TITLES_FROM_HOLD = TITLE_TABLE_FROM_RECORDS_SQL.replace(_RECORDS, _HOLD)
_COPIES_FROM_HOLD = COPY_TABLE_FROM_RECORDS_SQL.replace(_RECORDS, _HOLD)
_RT = f"""SELECT r.collection, t.idn, t.bbg, CASE WHEN r.collection IN ('iv', 'schreibmeister') THEN t.jahr END AS jahr, t.titel, t.stuecktitel,
  t.umfang, t.f4243, t.f4256, t.f4241, t.f4105_9, t.f4105_g
FROM ({_ROUTES_T}) r JOIN ({_TITLES_FROM_HOLD}) t ON r.idn = t.idn"""
_RC = f"""SELECT r.collection, c.* FROM ({_ROUTES_C}) r JOIN ({_COPIES_FROM_HOLD}) c ON r.idn = c.idn"""
DUMP_TO_EXTRACT_SQL = EXTRACTS_SQL.replace(COPY_TABLE_SQL, _RC).replace(TITLE_TABLE_SQL, _RT)

# One CSV cell of column c: quoted when it holds a comma, quote or line break; null as empty.
def _cell(c): return f"""CASE WHEN {c} IS NULL THEN '' WHEN regexp_matches(CAST({c} AS VARCHAR), '[,"\\r\\n]') THEN '"' || replace(CAST({c} AS VARCHAR), '"', '""') || '"' ELSE CAST({c} AS VARCHAR) END"""
EXTRACT_CSV_WRITE_SQL = (f"SELECT collection, shelf_rank AS line_no, " + " || ',' || ".join(_cell(c.strip()) for c in _EXTRACT_COLS.split(","))
                         + f" AS line FROM ({EXTRACTS_SQL})")
EXTRACT_SNAPSHOT_SQL = f"SELECT current_date AS run_date, * FROM ({EXTRACTS_SQL})"

LISTING_SCAN_SQL = r"""
WITH l AS (SELECT collection, line_no, line FROM listing_lines WHERE NOT regexp_matches(line, '^\s*$')),
b AS (SELECT *, max(CASE WHEN starts_with(line, '003@') THEN line_no END) OVER (PARTITION BY collection ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS start_line FROM l),
s AS (SELECT collection, line_no AS start_line, CASE WHEN starts_with(line, '003@ $0') THEN trim(substr(line, 8)) END AS idn FROM l WHERE starts_with(line, '003@')),
p AS (SELECT b.collection, b.line_no, b.start_line, s.idn, split_part(b.line, ' ', 1) AS head,
        CASE WHEN strpos(b.line, ' ') > 0 THEN substr(b.line, strpos(b.line, ' ') + 1) ELSE '' END AS rest
      FROM b JOIN s ON b.collection = s.collection AND b.start_line = s.start_line),
f AS (SELECT collection, start_line, idn, line_no, {'pos': CAST(row_number() OVER (PARTITION BY collection, start_line ORDER BY line_no) AS INTEGER),
        'tag': split_part(head, '/', 1), 'occ': CASE WHEN strpos(head, '/') > 0 THEN substr(head, strpos(head, '/') + 1) END,
        'subs': CASE WHEN strpos(rest, '$') > 0 THEN list_transform(string_split(rest, '$')[2:], lambda x: {'code': x[1:1], 'value': trim(x[2:])}) ELSE [] END} AS field
      FROM p)
SELECT collection, start_line, idn, list(field ORDER BY line_no) AS fields FROM f GROUP BY collection, start_line, idn
"""
DUMP_WRITE_SQL = f"""SELECT idn, array_to_string(list_transform(list_sort(fields), lambda f: f.tag || CASE WHEN f.occ IS NOT NULL THEN '/' || f.occ ELSE '' END || ' '
  || array_to_string(list_transform(f.subs, lambda s: chr(31) || s.code || coalesce(s.value, '')), '') || chr(30)), '') AS line FROM {_RAW_RECORDS}"""
LISTING_WRITE_SQL = f"""SELECT idn, CAST(i AS INTEGER) AS line_pos, line FROM (
  SELECT idn, unnest(list_append(list_transform(list_sort(fields), lambda f: f.tag || CASE WHEN f.occ IS NOT NULL THEN '/' || f.occ ELSE '' END
    || array_to_string(list_transform(f.subs, lambda s: ' $' || s.code || ' ' || coalesce(s.value, '')), '')), '')) AS line,
    unnest(range(1, len(fields) + 2)) AS i FROM {_RAW_RECORDS})"""


# extract_source_diff: copies kept by only one source, or kept by both with different values.
_DIFF_VALUES = ["akz", "bbg", "standort", "signatur_g", "signatur_a", "titel", "stuecktitel", "umfang", "f4243", "f4256",
                "f4241", "f4105_9", "f4105_g", "ausleihcode", "sig_komm", "f4801_a", "bibliothek", "wert", "jahr", "shelf_rank"]
EXTRACT_SOURCE_DIFF_SQL = f"""
WITH a AS ({EXTRACTS_SQL}), b AS ({DUMP_TO_EXTRACT_SQL}),
j AS (
  SELECT coalesce(a.collection, b.collection) AS collection, coalesce(a.idn, b.idn) AS idn,
    coalesce(a.einrichtung, b.einrichtung) AS einrichtung, coalesce(a.exemplar, b.exemplar) AS exemplar,
    CASE WHEN a.collection IS NOT NULL AND b.collection IS NOT NULL THEN 'both' WHEN a.collection IS NOT NULL THEN 'files_only' ELSE 'records_only' END AS side,
    CASE WHEN a.collection IS NOT NULL AND b.collection IS NOT NULL THEN
      array_to_string(list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _DIFF_VALUES)}], lambda x: x IS NOT NULL), ',') END AS changed,
    a.signatur_a AS signatur_a_files, b.signatur_a AS signatur_a_records
  FROM a FULL JOIN b ON a.collection = b.collection AND a.idn IS NOT DISTINCT FROM b.idn
    AND a.einrichtung IS NOT DISTINCT FROM b.einrichtung AND a.exemplar IS NOT DISTINCT FROM b.exemplar
)
SELECT * FROM j WHERE side <> 'both' OR changed <> ''
"""
