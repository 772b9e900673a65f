"""Plain SQL statements of what the jobs return, over the input tables
registered as views under their names (DuckDB dialect).

They are written straight from each job's stated result, sharing no code
with the Spark plans, so tests can compare the two.  Shared steps are
common table expressions composed below; each entry of ``REFERENCE_SQL`` is
one complete statement.
"""

from __future__ import annotations

# Leading or trailing Unicode white space (no-break space, tabs included).
_WS = r"[\s\p{Z}\x{0B}\x{85}]"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _decimal(expr: str) -> str:
    t = _trim(expr)
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({t} AS DOUBLE) END)"


def _date(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)"
    )


def _r4(expr: str) -> str:
    return f"(round_even(({expr}) * 10000.0, 0) / 10000.0)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


START = "DATE '2001-01-01'"

# Landed series ------------------------------------------------------------------

TYPED = f"""
typed AS (
  SELECT file, landed_at, row_no, series_id, extra_text,
         {_date('date_text')} AS d, {_decimal('value_text')} AS v
  FROM series_obs)"""

LANDING = """
landing AS (
  SELECT file, landed_at, max(series_id) AS series_id, count(*) AS n_rows,
         count(extra_text) AS wide, count(d) AS dated
  FROM typed GROUP BY file, landed_at)"""

USABLE = """
usable AS (SELECT * FROM landing WHERE wide = 0 AND dated > 0)"""

SPLIT = """
split AS (
  SELECT s.series_id, arg_max(m.measure, length(m.measure)) AS measure
  FROM (SELECT DISTINCT series_id FROM series_obs
        UNION SELECT DISTINCT series_id FROM series_docs) s
  JOIN measures m ON suffix(s.series_id, m.measure)
  GROUP BY s.series_id)"""

CURRENT = """
cur AS (
  SELECT * FROM (
    SELECT u.*, row_number() OVER (PARTITION BY series_id ORDER BY landed_at DESC, file DESC) AS rn
    FROM usable u) WHERE rn = 1)"""

INGEST = f"""
ingest AS (
  SELECT series_id, left(series_id, length(series_id) - length(measure)) AS code, measure,
         date, value, landed_at
  FROM (
    SELECT c.series_id, t.d AS date, t.v AS value, t.landed_at,
           row_number() OVER (PARTITION BY c.series_id, t.d ORDER BY t.row_no DESC) AS rn
    FROM typed t JOIN cur c ON t.file = c.file AND t.landed_at = c.landed_at
    WHERE t.d IS NOT NULL AND t.d >= {START}) x
  JOIN split USING (series_id)
  WHERE rn = 1)"""

DOCS = f"""
docs_raw AS (
  SELECT doc_id, series_id,
         from_json(json_extract(body, '$.observations'),
                   '[{{"date": "VARCHAR", "value": "VARCHAR"}}]') AS obs
  FROM series_docs),
docs_el AS (
  SELECT doc_id, series_id, unnest(obs) AS o,
         unnest(generate_series(0, len(obs) - 1)) AS position
  FROM docs_raw WHERE len(obs) > 0),
docs AS (
  SELECT doc_id, series_id, CAST(position AS INTEGER) AS position,
         {_date('o.date')} AS date, {_decimal('o.value')} AS value
  FROM docs_el
  WHERE {_date('o.date')} IS NOT NULL AND {_date('o.date')} >= {START})"""

FALLBACK = """
json_pick AS (
  SELECT * FROM (
    SELECT d.series_id, d.doc_id,
           row_number() OVER (PARTITION BY d.series_id ORDER BY sd.landed_at DESC, d.doc_id DESC) AS rn
    FROM (SELECT DISTINCT series_id, doc_id FROM docs) d
    JOIN series_docs sd ON sd.doc_id = d.doc_id
    WHERE d.series_id NOT IN (SELECT series_id FROM ingest)) WHERE rn = 1),
json_rows AS (
  SELECT series_id, date, value FROM (
    SELECT d.series_id, d.date, d.value,
           row_number() OVER (PARTITION BY d.series_id, d.date ORDER BY d.position DESC) AS rn
    FROM docs d JOIN json_pick p ON d.doc_id = p.doc_id) WHERE rn = 1),
fallback AS (
  SELECT series_id, code, measure, date, value, 'csv' AS source FROM ingest
  UNION ALL
  SELECT j.series_id, left(j.series_id, length(j.series_id) - length(s.measure)), s.measure,
         j.date, j.value, 'json'
  FROM json_rows j JOIN split s USING (series_id))"""

TARGETS = """
targets AS (SELECT area_id, code, name FROM areas WHERE kind = 'area')"""


def _load(measure: str, name: str | None = None) -> str:
    name = name or f"load_{measure.lower()}"
    return f"""
{name} AS (
  SELECT f.code AS state_abbr, t.name AS state, f.date, f.value
  FROM fallback f JOIN targets t ON f.code = t.code
  WHERE f.measure = '{measure}')"""


SERIES = (TYPED, LANDING, USABLE, SPLIT, CURRENT, INGEST, DOCS, FALLBACK, TARGETS)

ANNUAL_LAST = """
annual_last AS (
  SELECT state_abbr, CAST(year(date) AS INTEGER) AS year,
         arg_max(value, date) FILTER (WHERE value IS NOT NULL) AS value
  FROM load_pop GROUP BY 1, 2)"""

FORWARD_FILL = """
forward_fill AS (
  SELECT state_abbr, year,
         last_value(value IGNORE NULLS) OVER (
           PARTITION BY state_abbr ORDER BY year
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
  FROM annual_last)"""

POPULATION = """
population AS (
  SELECT state_abbr, year, value * 1000.0 AS population FROM forward_fill)"""

POP_CHAIN = (_load("POP"), ANNUAL_LAST, FORWARD_FILL, POPULATION)

JOIN_ANNUAL = """
join_annual AS (
  SELECT o.state_abbr, CAST(year(o.date) AS INTEGER) AS year,
         CAST(quarter(o.date) AS INTEGER) AS quarter, o.value, p.population
  FROM load_otot o LEFT JOIN population p
    ON p.state_abbr = o.state_abbr AND p.year = year(o.date))"""

PER_CAPITA = """
per_capita AS (
  SELECT state_abbr, year, quarter,
         CASE WHEN population <> 0 THEN value * 1e6 / population END AS per_person
  FROM join_annual)"""

OPCI_Q = """
published AS (
  SELECT state_abbr, CAST(year(date) AS INTEGER) AS year,
         CAST(quarter(date) AS INTEGER) AS quarter, value
  FROM load_opci)"""

ROUTE = """
route AS (
  SELECT t.code AS state_abbr, count(o.state_abbr) AS n_preferred,
         CASE WHEN count(o.state_abbr) >= 4 AND {s} < 2010 THEN 'hybrid'
              WHEN count(o.state_abbr) >= 4 THEN 'direct' ELSE 'computed' END AS method
  FROM targets t LEFT JOIN load_opci o ON o.state_abbr = t.code
  GROUP BY t.code)"""


def _income(s: int = 2001, e: int = 2025) -> str:
    return f"""
income AS (
  SELECT t.name AS state, x.state_abbr, x.year, x.quarter,
         last_day(make_date(x.year, x.quarter * 3, 1)) AS date,
         x.personal_income_per_capita
  FROM (
    SELECT c.state_abbr, c.year, c.quarter,
           CASE WHEN r.method = 'hybrid' THEN coalesce(p.value, c.per_person)
                ELSE c.per_person END AS personal_income_per_capita
    FROM per_capita c JOIN route r USING (state_abbr)
    LEFT JOIN published p USING (state_abbr, year, quarter)
    WHERE r.method IN ('computed', 'hybrid')
    UNION ALL
    SELECT p.state_abbr, p.year, p.quarter, p.value
    FROM published p JOIN route r USING (state_abbr)
    WHERE r.method = 'direct') x
  JOIN targets t ON t.code = x.state_abbr
  WHERE x.year BETWEEN {s} AND {e})"""


def _gdp(s: int = 2001, e: int = 2025, c: int = 2005, backfill: bool = True) -> str:
    q_from = f"AND year(date) >= {c}" if backfill else ""
    annual = (
        f"""
    UNION ALL
    SELECT a.state_abbr, CAST(year(a.date) AS INTEGER), q.quarter, a.value, 1
    FROM load_rgsp a, (SELECT unnest([1, 2, 3, 4]) AS quarter) q
    WHERE year(a.date) BETWEEN {s} AND {c - 1}"""
        if backfill
        else ""
    )
    return f"""
gdp_src AS (
  SELECT state_abbr, year, quarter, value FROM (
    SELECT *, row_number() OVER (PARTITION BY state_abbr, year, quarter ORDER BY pri) AS rn
    FROM (
      SELECT state_abbr, CAST(year(date) AS INTEGER) AS year,
             CAST(quarter(date) AS INTEGER) AS quarter, value, 0 AS pri
      FROM load_rqgsp WHERE TRUE {q_from}{annual})) WHERE rn = 1),
gdp AS (
  SELECT t.name AS state, g.state_abbr, g.year, g.quarter,
         last_day(make_date(g.year, g.quarter * 3, 1)) AS date,
         CASE WHEN p.population <> 0 THEN g.value * 1e6 / p.population END AS real_gdp_per_capita,
         g.value AS real_gdp_millions_chained_2017_dollars, p.population
  FROM gdp_src g JOIN targets t ON t.code = g.state_abbr
  LEFT JOIN population p ON p.state_abbr = g.state_abbr AND p.year = g.year
  WHERE g.year BETWEEN {s} AND {e})"""


# Monthly rates and margins ---------------------------------------------------------

RATE_ERRORS = """
err_rows AS (
  SELECT book, row_no, cells[1].s AS label, cells[2].n AS rate, cells[3].s AS interval_text
  FROM sheet_rows WHERE starts_with(book, 'rate_errors') AND row_no >= 2)"""

_IV = r"^([0-9]+(\.[0-9]+)?)[\s\p{Z}]*[-–][\s\p{Z}]*([0-9]+(\.[0-9]+)?)"


def _half_width(expr: str) -> str:
    t = _trim(expr)
    return (
        f"(CASE WHEN regexp_matches({t}, '{_IV}') THEN "
        f"(CAST(regexp_extract({t}, '{_IV}', 3) AS DOUBLE) - "
        f"CAST(regexp_extract({t}, '{_IV}', 1) AS DOUBLE)) / 2.0 END)"
    )


NAME_ID = """
name_id AS (SELECT name, min(area_id) AS area_id FROM areas GROUP BY name)"""

ERROR_REF = f"""
error_ref AS (
  SELECT state_abbr, ref_rate, ref_moe FROM (
    SELECT a.code AS state_abbr, e.rate AS ref_rate, {_half_width('e.interval_text')} AS ref_moe,
           row_number() OVER (PARTITION BY a.code ORDER BY e.row_no DESC) AS rn
    FROM err_rows e JOIN name_id n ON n.name = e.label
    JOIN areas a ON a.area_id = n.area_id
    WHERE e.rate IS NOT NULL AND e.rate <> 0 AND {_half_width('e.interval_text')} IS NOT NULL)
  WHERE rn = 1)"""

GRID = """
grid AS (
  SELECT t.code AS state_abbr, CAST(m.p // 12 AS INTEGER) AS year,
         CAST(m.p % 12 + 1 AS INTEGER) AS month, u.value AS unemployment_rate
  FROM targets t CROSS JOIN (SELECT unnest(generate_series(2001 * 12, 2025 * 12 + 11)) AS p) m
  LEFT JOIN (SELECT state_abbr, year(date) * 12 + month(date) - 1 AS p,
                    arg_max(value, date) AS value
             FROM load_ur WHERE year(date) BETWEEN 2001 AND 2025 GROUP BY 1, 2) u
    ON u.state_abbr = t.code AND u.p = m.p)"""

INTERP = """
interp AS (
  SELECT state_abbr, year, month, p,
         CASE WHEN unemployment_rate IS NOT NULL THEN unemployment_rate
              WHEN p0 IS NOT NULL AND p1 IS NOT NULL THEN (v1 - v0) / (p1 - p0) * (p - p0) + v0
         END AS unemployment_rate,
         unemployment_rate AS before_rate
  FROM (
    SELECT *,
      last_value(CASE WHEN unemployment_rate IS NOT NULL THEN p END IGNORE NULLS) OVER w0 AS p0,
      last_value(unemployment_rate IGNORE NULLS) OVER w0 AS v0,
      first_value(CASE WHEN unemployment_rate IS NOT NULL THEN p END IGNORE NULLS) OVER w1 AS p1,
      first_value(unemployment_rate IGNORE NULLS) OVER w1 AS v1
    FROM (SELECT *, year * 12 + month - 1 AS p FROM grid)
    WINDOW w0 AS (PARTITION BY state_abbr ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           w1 AS (PARTITION BY state_abbr ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)))"""

MONTHLY = f"""
monthly AS (
  SELECT t.name AS state, i.state_abbr, i.year, i.month,
         last_day(make_date(i.year, i.month, 1)) AS date,
         i.unemployment_rate,
         {_r4('i.unemployment_rate * (e.ref_moe / e.ref_rate)')} AS margin_of_error
  FROM interp i JOIN targets t ON t.code = i.state_abbr
  LEFT JOIN error_ref e ON e.state_abbr = i.state_abbr)"""

QUARTERLY = f"""
quarterly AS (
  SELECT max(state) AS state, state_abbr, year, (month - 1) // 3 + 1 AS quarter,
         last_day(make_date(year, ((month - 1) // 3 + 1) * 3, 1)) AS date,
         {_r4('avg(unemployment_rate)')} AS unemployment_rate,
         {_r4('avg(margin_of_error)')} AS margin_of_error
  FROM monthly GROUP BY state_abbr, year, (month - 1) // 3 + 1
  HAVING count(*) = 3)"""

UR_CHAIN = (_load("UR"), RATE_ERRORS, NAME_ID, ERROR_REF, GRID, INTERP, MONTHLY)


# Reports ------------------------------------------------------------------------------

REPORT_LINES = """
rl AS (
  SELECT file, CAST(regexp_extract(file, 'hvs([0-9]{4})', 1) AS INTEGER) AS release_year, line_no,
         regexp_replace(line, '\\r$', '') AS text
  FROM report_lines)"""

HEADER_TOKENS = """
hdr_tok AS (
  SELECT file, release_year, line_no, tok, pos
  FROM (
    SELECT file, release_year, line_no, unnest(toks) AS tok,
           unnest(generate_series(0, len(toks) - 1)) AS pos
    FROM (SELECT *, regexp_extract_all(text, '\\S+') AS toks FROM rl
          WHERE NOT starts_with(text, 'Table')
            AND len(list_filter(regexp_extract_all(text, '\\S+'),
                                lambda x: regexp_matches(x, '^[0-9]{4}'))) >= 2
            AND len(regexp_extract_all(text, '\\S+')) > 0)))"""

LOCATE = """
locate AS (
  SELECT file, release_year AS year, arg_max(line_no, line_no * 10000 + pos) AS header_line,
         CAST(arg_max(pos, line_no * 10000 + pos) AS INTEGER) AS column
  FROM hdr_tok WHERE left(tok, 4) = CAST(release_year AS VARCHAR)
  GROUP BY file, release_year)"""

EXTRACT = """
rl_trim AS (SELECT file, release_year, line_no, trim(text) AS t FROM rl),
extracted AS (
  SELECT file, release_year, line_no, label, numbers FROM (
    SELECT file, release_year, line_no,
           trim(CASE WHEN regexp_matches(t, '[0-9]+\\.[0-9]+')
                THEN left(t, strpos(t, regexp_extract(t, '[0-9]+\\.[0-9]+')) - 1) END) AS label,
           list_transform(regexp_extract_all(t, '[0-9]+\\.[0-9]+'), lambda x: CAST(x AS DOUBLE)) AS numbers
    FROM rl_trim
    WHERE t <> '' AND NOT starts_with(t, 'Table') AND NOT starts_with(t, '/r')
      AND NOT starts_with(t, 'United States') AND NOT contains(t, 'Continued'))
  WHERE label <> '' AND len(numbers) > 0)"""


def _norm_report(expr: str) -> str:
    return f"lower(trim(regexp_replace(regexp_replace({expr}, '\\.+', ' ', 'g'), '{_WS}+', ' ', 'g')))"


def _norm_name(expr: str) -> str:
    return f"lower(trim(regexp_replace({expr}, '{_WS}+', ' ', 'g')))"


NORMALIZE = f"""
norm_labels AS (
  SELECT DISTINCT label, {_norm_report('label')} AS norm FROM extracted)"""

RESOLVE_PREFIX = f"""
area_norm AS (SELECT area_id, code, {_norm_report('name')} AS nname FROM areas),
resolved AS (
  SELECT norm, state_abbr, tier FROM (
    SELECT l.norm, a.code AS state_abbr,
           CASE WHEN a.nname = 'district of columbia' AND starts_with(l.norm, 'district of colu') THEN 1
                WHEN l.norm = a.nname THEN 2
                WHEN starts_with(l.norm, left(a.nname, 12)) THEN 3 END AS tier,
           a.area_id
    FROM (SELECT DISTINCT norm FROM norm_labels) l CROSS JOIN area_norm a)
  WHERE tier IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY norm ORDER BY tier, area_id) = 1)"""

REPORT_VALUES = f"""
pages AS (
  SELECT rl.file, rl.release_year, rl.line_no,
         sum(CASE WHEN starts_with(trim(rl.text), 'Table') OR contains(rl.text, 'Continued')
                  THEN 1 ELSE 0 END) OVER (PARTITION BY rl.file ORDER BY rl.line_no) AS page
  FROM rl),
report_vals AS (
  SELECT r.state_abbr, x.release_year AS year,
         arg_max(x.numbers[lc.column + 1], x.line_no) AS rate
  FROM extracted x
  JOIN locate lc ON lc.file = x.file AND lc.year = x.release_year
  JOIN pages ph ON ph.file = lc.file AND ph.line_no = lc.header_line
  JOIN pages px ON px.file = x.file AND px.line_no = x.line_no
  JOIN norm_labels nl ON nl.label = x.label
  JOIN resolved r ON r.norm = nl.norm
  JOIN targets t ON t.code = r.state_abbr
  WHERE x.line_no > lc.header_line AND px.page = ph.page AND len(x.numbers) > lc.column
  GROUP BY r.state_abbr, x.release_year)"""

REPORT_CHAIN = (REPORT_LINES, HEADER_TOKENS, LOCATE, EXTRACT, NORMALIZE, RESOLVE_PREFIX, REPORT_VALUES)


# Workbooks ----------------------------------------------------------------------------

OWN_ROWS = """
own_rows AS (
  SELECT book, row_no, cells,
         sum(CASE WHEN starts_with(cells[1].s, 'Table 3') THEN 1 ELSE 0 END)
           OVER (PARTITION BY book ORDER BY row_no) AS seg_inline,
         sum(CASE WHEN starts_with(cells[1].s, 'Table 3') OR cells[1].s = 'State' THEN 1 ELSE 0 END)
           OVER (PARTITION BY book ORDER BY row_no) AS seg_sub
  FROM sheet_rows WHERE starts_with(book, 'ownership'))"""

INLINE = """
inline_hdr AS (
  SELECT book, seg_inline, arg_min(row_no, row_no) AS hdr_row,
         arg_min(CAST(regexp_extract(cells[2].s, '20[0-9]{2}') AS INTEGER), row_no) AS year
  FROM own_rows
  WHERE cells[1].s = 'State' AND contains(cells[2].s, 'Quarter')
    AND regexp_matches(cells[2].s, '20[0-9]{2}')
  GROUP BY book, seg_inline),
inline_rows AS (
  SELECT r.book, r.row_no, h.year
  FROM own_rows r JOIN inline_hdr h ON h.book = r.book AND h.seg_inline = r.seg_inline
  WHERE r.row_no > h.hdr_row AND contains(r.cells[1].s, '....'))"""

SUBHDR = """
sub_hdr AS (
  SELECT book, seg_sub, min(row_no) AS hdr_row, arg_min(CAST(cells[2].n AS INTEGER), row_no) AS year
  FROM own_rows
  WHERE len(cells) >= 8 AND cells[1].s IS NULL AND cells[1].n IS NULL
    AND cells[2].n = floor(cells[2].n) AND cells[2].n BETWEEN 2000 AND 2030
    AND cells[4].n = cells[2].n AND cells[6].n = cells[2].n AND cells[8].n = cells[2].n
  GROUP BY book, seg_sub),
sub_rows AS (
  SELECT r.book, r.row_no, h.year
  FROM own_rows r JOIN sub_hdr h ON h.book = r.book AND h.seg_sub = r.seg_sub
  WHERE r.row_no > h.hdr_row AND contains(r.cells[1].s, '....'))"""

UNPIVOT = """
pairs AS (
  SELECT t.book, t.row_no, t.layout, r.cells[1].s AS label, t.year, q.quarter,
         r.cells[2 * q.quarter].n AS rate, r.cells[2 * q.quarter + 1].n AS margin
  FROM (SELECT book, row_no, year, 'inline' AS layout FROM inline_rows
        UNION ALL SELECT book, row_no, year, 'sub' FROM sub_rows) t
  JOIN own_rows r ON r.book = t.book AND r.row_no = t.row_no
  CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS quarter) q
  WHERE len(r.cells) >= 2 * q.quarter AND r.cells[2 * q.quarter].n IS NOT NULL)"""

ALLOW = f"""
allow AS (
  SELECT DISTINCT a.code AS state_abbr, a.name AS state
  FROM sheet_rows s JOIN areas a ON a.code = upper({_trim('s.cells[1].s')})
  WHERE starts_with(s.book, 'target_areas'))"""

SHEET_NAMES = f"""
sheet_names AS (
  SELECT a.code, a.name, {_norm_name('a.name')} AS nname
  FROM areas a JOIN (SELECT {_norm_name('name')} AS nname, min(area_id) AS area_id
                     FROM areas GROUP BY 1) m ON m.area_id = a.area_id)"""

RESOLVE_EXACT = f"""
resolved_exact AS (
  SELECT l.label, n.code AS state_abbr, n.name AS state
  FROM (SELECT DISTINCT cells[1].s AS label FROM sheet_rows
        WHERE starts_with(book, 'ownership') AND contains(cells[1].s, '....')) l
  JOIN sheet_names n ON n.nname = {_norm_name("split_part(l.label, '.', 1)")})"""

TIDY = """
tidy AS (
  SELECT state_abbr, state_name, year, 'Q' || quarter AS quarter,
         rate AS homeownership_rate_pct, margin AS margin_of_error
  FROM (
    SELECT r.state_abbr, r.state AS state_name, p.year, p.quarter, p.rate, p.margin,
           row_number() OVER (PARTITION BY r.state_abbr, p.year, p.quarter
                              ORDER BY CASE p.layout WHEN 'sub' THEN 1 ELSE 0 END DESC, p.row_no DESC) AS rn
    FROM pairs p JOIN resolved_exact r ON r.label = p.label
    WHERE r.state_abbr IN (SELECT state_abbr FROM allow)) WHERE rn = 1)"""

WORKBOOK = (OWN_ROWS, INLINE, SUBHDR, UNPIVOT, ALLOW, SHEET_NAMES, RESOLVE_EXACT, TIDY)


def _ownership(s: int = 2001, e: int = 2025, c: int = 2005, backfill: bool = True) -> str:
    annual = (
        f"""
    UNION ALL
    SELECT v.state_abbr, v.year, q.quarter, v.rate, CAST(NULL AS DOUBLE), 1
    FROM report_vals v CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS quarter) q
    WHERE v.year BETWEEN {s} AND {c - 1}
       OR v.year IN (SELECT y FROM bridge)"""
        if backfill
        else ""
    )
    w_from = f"WHERE year >= {c}" if backfill else ""
    return f"""
bridge AS (
  SELECT y FROM (SELECT unnest(generate_series({c}, coalesce((SELECT min(year) FROM tidy), {c}) - 1)) AS y)),
own_src AS (
  SELECT state_abbr, year, quarter, rate, margin FROM (
    SELECT *, row_number() OVER (PARTITION BY state_abbr, year, quarter ORDER BY pri) AS rn FROM (
      SELECT state_abbr, year, CAST(substr(quarter, 2) AS INTEGER) AS quarter,
             homeownership_rate_pct AS rate, margin_of_error AS margin, 0 AS pri
      FROM tidy {w_from}{annual})) WHERE rn = 1),
ownership AS (
  SELECT a.state, o.state_abbr, o.year, o.quarter,
         last_day(make_date(o.year, o.quarter * 3, 1)) AS date,
         o.rate AS homeownership_rate, o.margin AS margin_of_error
  FROM own_src o JOIN allow a ON a.state_abbr = o.state_abbr
  JOIN targets t ON t.code = o.state_abbr
  WHERE o.year BETWEEN {s} AND {e})"""


# Assembled panel files -------------------------------------------------------------

_NULL_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)

# The column contract of each assembled table: file name, frequency, and its
# columns in order with their kind.
CONTRACT = """
contract(tbl, base, freq, name, cpos, kind) AS (VALUES
  ('gdp_per_capita', 'real_gdp_per_capita_by_state.csv', 'Q', 'state', 0, 'key'),
  ('gdp_per_capita', 'real_gdp_per_capita_by_state.csv', 'Q', 'state_abbr', 1, 'key'),
  ('gdp_per_capita', 'real_gdp_per_capita_by_state.csv', 'Q', 'year', 2, 'period'),
  ('gdp_per_capita', 'real_gdp_per_capita_by_state.csv', 'Q', 'quarter', 3, 'period'),
  ('gdp_per_capita', 'real_gdp_per_capita_by_state.csv', 'Q', 'date', 4, 'date'),
  ('gdp_per_capita', 'real_gdp_per_capita_by_state.csv', 'Q', 'real_gdp_per_capita', 5, 'measure'),
  ('gdp_per_capita', 'real_gdp_per_capita_by_state.csv', 'Q', 'real_gdp_millions_chained_2017_dollars', 6, 'optional'),
  ('gdp_per_capita', 'real_gdp_per_capita_by_state.csv', 'Q', 'population', 7, 'optional'),
  ('income_per_capita', 'personal_income_per_capita_by_state.csv', 'Q', 'state', 0, 'key'),
  ('income_per_capita', 'personal_income_per_capita_by_state.csv', 'Q', 'state_abbr', 1, 'key'),
  ('income_per_capita', 'personal_income_per_capita_by_state.csv', 'Q', 'year', 2, 'period'),
  ('income_per_capita', 'personal_income_per_capita_by_state.csv', 'Q', 'quarter', 3, 'period'),
  ('income_per_capita', 'personal_income_per_capita_by_state.csv', 'Q', 'date', 4, 'date'),
  ('income_per_capita', 'personal_income_per_capita_by_state.csv', 'Q', 'personal_income_per_capita', 5, 'measure'),
  ('monthly_rate', 'monthly_unemployment_rate_by_state.csv', 'M', 'state', 0, 'key'),
  ('monthly_rate', 'monthly_unemployment_rate_by_state.csv', 'M', 'state_abbr', 1, 'key'),
  ('monthly_rate', 'monthly_unemployment_rate_by_state.csv', 'M', 'year', 2, 'period'),
  ('monthly_rate', 'monthly_unemployment_rate_by_state.csv', 'M', 'month', 3, 'period'),
  ('monthly_rate', 'monthly_unemployment_rate_by_state.csv', 'M', 'date', 4, 'date'),
  ('monthly_rate', 'monthly_unemployment_rate_by_state.csv', 'M', 'unemployment_rate', 5, 'measure'),
  ('monthly_rate', 'monthly_unemployment_rate_by_state.csv', 'M', 'margin_of_error', 6, 'measure'),
  ('quarterly_rate', 'unemployment_rate_by_state.csv', 'Q', 'state', 0, 'key'),
  ('quarterly_rate', 'unemployment_rate_by_state.csv', 'Q', 'state_abbr', 1, 'key'),
  ('quarterly_rate', 'unemployment_rate_by_state.csv', 'Q', 'year', 2, 'period'),
  ('quarterly_rate', 'unemployment_rate_by_state.csv', 'Q', 'quarter', 3, 'period'),
  ('quarterly_rate', 'unemployment_rate_by_state.csv', 'Q', 'date', 4, 'date'),
  ('quarterly_rate', 'unemployment_rate_by_state.csv', 'Q', 'unemployment_rate', 5, 'measure'),
  ('quarterly_rate', 'unemployment_rate_by_state.csv', 'Q', 'margin_of_error', 6, 'measure'),
  ('ownership', 'homeownership_rate_by_state.csv', 'Q', 'state', 0, 'key'),
  ('ownership', 'homeownership_rate_by_state.csv', 'Q', 'state_abbr', 1, 'key'),
  ('ownership', 'homeownership_rate_by_state.csv', 'Q', 'year', 2, 'period'),
  ('ownership', 'homeownership_rate_by_state.csv', 'Q', 'quarter', 3, 'period'),
  ('ownership', 'homeownership_rate_by_state.csv', 'Q', 'date', 4, 'date'),
  ('ownership', 'homeownership_rate_by_state.csv', 'Q', 'homeownership_rate', 5, 'measure'),
  ('ownership', 'homeownership_rate_by_state.csv', 'Q', 'margin_of_error', 6, 'measure'))"""

STD = f"""
std AS (
  SELECT file, CAST(pos AS INTEGER) AS position, header,
         regexp_replace(lower({_trim('header')}), '{_WS}+', '_', 'g') AS name
  FROM (SELECT file, unnest(fields) AS header, unnest(generate_series(0, len(fields) - 1)) AS pos
        FROM panel_lines WHERE line_no = 1)),
stdk AS (SELECT *, name <> '' AND NOT starts_with(name, 'unnamed') AS kept FROM std)"""

SCAN = f"""
scan AS (
  SELECT c.file, c.line_no, CAST(c.pos AS INTEGER) AS position, s.header, s.name,
         CASE WHEN s.name = 'state_abbr' OR c.txt NOT IN ({_NULL_TOKENS}) THEN c.txt END AS raw,
         c.txt
  FROM (SELECT file, line_no, unnest(fields) AS txt, unnest(generate_series(0, len(fields) - 1)) AS pos
        FROM panel_lines WHERE line_no > 1) c
  JOIN std s ON s.file = c.file AND s.position = c.pos)"""

CLEAN = f"""
clean AS (
  SELECT s.file, s.line_no, s.name,
         CASE WHEN {_trim('s.raw')} NOT IN ('nan', 'None', '') THEN {_trim('s.raw')} END AS clean
  FROM scan s JOIN stdk k ON k.file = s.file AND k.position = s.position WHERE k.kept)"""

COERCE = f"""
ftab AS (
  SELECT f.file, c.tbl, c.freq
  FROM (SELECT DISTINCT file FROM panel_lines) f
  JOIN (SELECT DISTINCT tbl, base, freq FROM contract) c ON regexp_extract(f.file, '([^/]+)$', 1) = c.base),
numcells AS (
  SELECT cl.file, cl.line_no, cl.name, c.kind = 'period' AS is_period, {_decimal('cl.clean')} AS d
  FROM clean cl JOIN ftab f ON f.file = cl.file
  JOIN contract c ON c.tbl = f.tbl AND c.name = cl.name
  WHERE c.kind IN ('period', 'measure', 'optional')),
numvals AS (
  SELECT file, line_no, name, is_period,
         CASE WHEN NOT is_period THEN d
              WHEN d = floor(d) AND NOT (name = 'quarter' AND d NOT BETWEEN 1 AND 4)
                   AND NOT (name = 'month' AND d NOT BETWEEN 1 AND 12) THEN d END AS number
  FROM numcells),
good AS (
  SELECT n.file, n.line_no FROM numvals n JOIN ftab f ON f.file = n.file
  WHERE n.is_period AND n.number IS NOT NULL
  GROUP BY n.file, n.line_no HAVING count(*) = 2),
coerced AS (
  SELECT v.file, v.line_no, v.name, v.number FROM numvals v
  JOIN good g ON g.file = v.file AND g.line_no = v.line_no)"""

ISO = f"""
periods AS (
  SELECT file, line_no,
         CAST(max(number) FILTER (WHERE name = 'year') AS INTEGER) AS year,
         CAST(max(number) FILTER (WHERE name = 'quarter') AS INTEGER) AS quarter,
         CAST(max(number) FILTER (WHERE name = 'month') AS INTEGER) AS month
  FROM coerced GROUP BY file, line_no),
iso AS (
  SELECT p.file, p.line_no, p.year, p.quarter, p.month,
         CASE WHEN p.file IN (SELECT file FROM stdk WHERE kept AND name = 'date')
              THEN {_date('cl.clean')}
              WHEN p.month IS NOT NULL THEN last_day(make_date(p.year, p.month, 1))
              ELSE last_day(make_date(p.year, p.quarter * 3, 1)) END AS date
  FROM periods p LEFT JOIN clean cl ON cl.file = p.file AND cl.line_no = p.line_no AND cl.name = 'date')"""

CANON = f"""
canon AS (
  SELECT s.file, s.line_no, upper({_trim('s.txt')}) AS state_abbr, a.name AS state, a.kind
  FROM scan s LEFT JOIN areas a ON a.code = upper({_trim('s.txt')})
  WHERE s.name = 'state_abbr')"""

PANEL_CLEAN = (CONTRACT, STD, SCAN, CLEAN, COERCE, ISO, CANON)

CLEAN_QUARTERLY = """
cq_lines AS (
  SELECT i.file, i.line_no, c.state, c.state_abbr, i.year, i.quarter, i.date
  FROM iso i JOIN canon c ON c.file = i.file AND c.line_no = i.line_no
  WHERE c.kind = 'area' AND i.year BETWEEN 2001 AND 2025
    AND regexp_extract(i.file, '([^/]+)$', 1) = 'unemployment_rate_by_state.csv'),
cq_last AS (
  SELECT * FROM cq_lines
  QUALIFY row_number() OVER (PARTITION BY file, state_abbr, date ORDER BY line_no DESC) = 1),
clean_quarterly AS (
  SELECT l.state, l.state_abbr, l.year, l.quarter, l.date,
         max(n.number) FILTER (WHERE n.name = 'unemployment_rate') AS unemployment_rate,
         max(n.number) FILTER (WHERE n.name = 'margin_of_error') AS margin_of_error
  FROM cq_last l LEFT JOIN coerced n ON n.file = l.file AND n.line_no = l.line_no
  GROUP BY l.file, l.line_no, l.state, l.state_abbr, l.year, l.quarter, l.date)"""


# Quality reports ---------------------------------------------------------------------

FACTS = """
facts AS (
  SELECT 'gdp_per_capita' AS file, state_abbr, year, quarter AS period, date, real_gdp_per_capita AS v FROM gdp
  UNION ALL SELECT 'income_per_capita', state_abbr, year, quarter, date, personal_income_per_capita FROM income
  UNION ALL SELECT 'monthly_rate', state_abbr, year, month, date, unemployment_rate FROM monthly
  UNION ALL SELECT 'quarterly_rate', state_abbr, year, quarter, date, unemployment_rate FROM quarterly
  UNION ALL SELECT 'ownership', state_abbr, year, quarter, date, homeownership_rate FROM ownership),
tnames(file, ord, periods, first_end) AS (VALUES
  ('gdp_per_capita', 1, 100, DATE '2001-03-31'), ('income_per_capita', 2, 100, DATE '2001-03-31'),
  ('monthly_rate', 3, 300, DATE '2001-01-31'), ('quarterly_rate', 4, 100, DATE '2001-03-31'),
  ('ownership', 5, 100, DATE '2001-03-31')),
cover AS (
  SELECT n.file,
    coalesce((SELECT string_agg(t.code, ',' ORDER BY t.code) FROM targets t
              WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.file = n.file AND f.state_abbr = t.code)), '') AS missing,
    coalesce((SELECT string_agg(DISTINCT f.state_abbr, ',' ORDER BY f.state_abbr) FROM facts f
              WHERE f.file = n.file AND f.state_abbr NOT IN (SELECT code FROM targets)), '') AS extra
  FROM tnames n),
profile AS (
  SELECT n.file, count(f.file) AS rows, count(DISTINCT f.state_abbr) AS unique_states,
         min(f.date) AS min_date, max(f.date) AS max_date,
         count(f.file) - count(f.v) AS missing_values,
         count(f.file) - (SELECT count(*) FROM (SELECT DISTINCT state_abbr, date FROM facts g WHERE g.file = n.file))
           AS duplicate_state_date_rows,
         c.missing = '' AND c.extra = '' AS all_states_present,
         c.missing AS missing_states, c.extra AS extra_states
  FROM tnames n LEFT JOIN facts f ON f.file = n.file JOIN cover c ON c.file = n.file
  GROUP BY n.file, c.missing, c.extra)"""

GRADE = """
grade AS (
  SELECT p.file, p.rows, n.periods * (SELECT count(*) FROM targets) AS expected_rows,
         p.rows = n.periods * (SELECT count(*) FROM targets) AS row_count_matches_expected,
         CASE WHEN NOT p.all_states_present OR p.duplicate_state_date_rows > 0 THEN 'error'
              WHEN coalesce(p.min_date > n.first_end, FALSE) THEN 'partial_date_range'
              WHEN p.missing_values > 0 OR p.rows <> n.periods * (SELECT count(*) FROM targets) THEN 'warning'
              ELSE 'ok' END AS status,
         concat_ws('; ',
           CASE WHEN p.min_date > n.first_end THEN 'starts=' || p.min_date END,
           CASE WHEN p.rows <> n.periods * (SELECT count(*) FROM targets) THEN
             'rows=' || p.rows || '/' || n.periods * (SELECT count(*) FROM targets) END,
           CASE WHEN p.missing_values > 0 THEN 'nulls=' || p.missing_values END,
           CASE WHEN p.missing_states <> '' THEN 'absent=' || p.missing_states END,
           CASE WHEN p.extra_states <> '' THEN 'unexpected=' || p.extra_states END,
           CASE WHEN p.duplicate_state_date_rows > 0 THEN 'repeated=' || p.duplicate_state_date_rows END) AS notes
  FROM profile p JOIN tnames n USING (file))"""

BOUNDS = """
bounds AS (
  SELECT n.file, min((f.year, f.period)) AS lo, max((f.year, f.period)) AS hi, count(f.file) AS n_rows
  FROM tnames n LEFT JOIN facts f ON f.file = n.file GROUP BY n.file)"""

ALL_PANELS = (
    *SERIES, *POP_CHAIN, _load("OTOT"), JOIN_ANNUAL, PER_CAPITA, _load("OPCI"), OPCI_Q,
    ROUTE.format(s=2001), _income(), _load("RGSP"), _load("RQGSP"), _gdp(), *UR_CHAIN, QUARTERLY,
    *WORKBOOK, *REPORT_CHAIN, _ownership(), FACTS,
)


def _sel(*ctes: str, body: str) -> str:
    return _with(*ctes) + body


REFERENCE_SQL: dict[str, str] = {
    "scan_series_csv": _sel(TYPED, LANDING, USABLE, body=f"""
SELECT t.file, t.landed_at, t.row_no, t.series_id, t.d AS date, t.v AS value
FROM typed t JOIN usable u ON t.file = u.file AND t.landed_at = u.landed_at
WHERE t.d IS NOT NULL AND t.d >= {START}"""),
    "landing_quarantine": _sel(TYPED, LANDING, body="""
SELECT file, landed_at, series_id,
       CASE WHEN wide > 0 THEN 'wrong_width' ELSE 'no_rows' END AS reason, n_rows AS rows
FROM landing WHERE wide > 0 OR dated = 0"""),
    "ingest_series_files": _sel(TYPED, LANDING, USABLE, SPLIT, CURRENT, INGEST, body="""
SELECT series_id, code, measure, date, value, landed_at FROM ingest"""),
    "ingest_series_stream": _sel(TYPED, LANDING, USABLE, SPLIT, CURRENT, INGEST, body="""
SELECT series_id, code, measure, date, value, landed_at FROM ingest"""),
    "scan_series_json": _sel(DOCS, body="SELECT doc_id, series_id, position, date, value FROM docs"),
    "fallback_source": _sel(*SERIES, body="SELECT * FROM fallback"),
    "load_entity_series": _sel(*SERIES, _load("UR"), body="SELECT * FROM load_ur"),
    "missing_series": _sel(*SERIES, body="""
SELECT t.code || m.measure AS series_id, t.code, m.measure, m.measure = 'OPCI' AS optional
FROM targets t CROSS JOIN measures m
WHERE t.code || m.measure NOT IN (SELECT series_id FROM fallback)"""),
    "series_summary": _sel(*SERIES, body="""
SELECT series_id, max(source) AS source, count(*) AS rows, count(*) - count(value) AS null_values,
       strftime(min(date), '%Y-%m') AS first_month, strftime(max(date), '%Y-%m') AS latest_month
FROM fallback GROUP BY series_id"""),
    "annual_last": _sel(*SERIES, _load("POP"), ANNUAL_LAST, body="SELECT * FROM annual_last"),
    "forward_fill": _sel(*SERIES, _load("POP"), ANNUAL_LAST, FORWARD_FILL, body="SELECT * FROM forward_fill"),
    "population_panel": _sel(*SERIES, *POP_CHAIN, body="SELECT * FROM population"),
    "join_annual": _sel(*SERIES, *POP_CHAIN, _load("OTOT"), JOIN_ANNUAL, body="SELECT * FROM join_annual"),
    "per_capita": _sel(*SERIES, *POP_CHAIN, _load("OTOT"), JOIN_ANNUAL, PER_CAPITA,
                       body="SELECT * FROM per_capita"),
    "overlay_preferred": _sel(*SERIES, *POP_CHAIN, _load("OTOT"), JOIN_ANNUAL, PER_CAPITA, _load("OPCI"),
                              OPCI_Q, body="""
SELECT c.state_abbr, c.year, c.quarter, coalesce(p.value, c.per_person) AS value
FROM per_capita c LEFT JOIN published p USING (state_abbr, year, quarter)
WHERE c.state_abbr IN (SELECT state_abbr FROM published)"""),
    "splice_sources": _sel(*SERIES, _load("RGSP"), _load("RQGSP"), body="""
SELECT state_abbr, year, quarter, value, source FROM (
  SELECT *, row_number() OVER (PARTITION BY state_abbr, year, quarter ORDER BY pri) AS rn FROM (
    SELECT state_abbr, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
           value, 'quarterly' AS source, 0 AS pri
    FROM load_rqgsp WHERE year(date) >= 2005
    UNION ALL
    SELECT a.state_abbr, CAST(year(a.date) AS INTEGER), q.quarter, a.value, 'annual', 1
    FROM load_rgsp a, (SELECT unnest([1, 2, 3, 4]) AS quarter) q
    WHERE year(a.date) BETWEEN 2001 AND 2004)) WHERE rn = 1"""),
    "route_source": _sel(*SERIES, _load("OPCI"), ROUTE.format(s=2001), body="SELECT * FROM route"),
    "income_per_capita_panel": _sel(*SERIES, *POP_CHAIN, _load("OTOT"), JOIN_ANNUAL, PER_CAPITA,
                                    _load("OPCI"), OPCI_Q, ROUTE.format(s=2001), _income(),
                                    body="SELECT * FROM income"),
    "gdp_per_capita_panel": _sel(*SERIES, *POP_CHAIN, _load("RGSP"), _load("RQGSP"), _gdp(),
                                 body="SELECT * FROM gdp"),
    "interval_half_width": _sel(RATE_ERRORS, body=f"""
SELECT row_no, book, interval_text, {_half_width('interval_text')} AS half_width
FROM err_rows WHERE interval_text IS NOT NULL"""),
    "error_reference": _sel(RATE_ERRORS, NAME_ID, ERROR_REF, body="SELECT * FROM error_ref"),
    "attach_scaled_error": _sel(*SERIES, _load("UR"), RATE_ERRORS, NAME_ID, ERROR_REF, body="""
SELECT u.state_abbr, u.date, u.value AS unemployment_rate,
       u.value * (e.ref_moe / e.ref_rate) AS margin_of_error
FROM load_ur u LEFT JOIN error_ref e USING (state_abbr)"""),
    "complete_grid": _sel(*SERIES, _load("UR"), GRID, body="SELECT * FROM grid"),
    "interpolate_inside": _sel(*SERIES, _load("UR"), GRID, INTERP,
                               body="SELECT state_abbr, year, month, unemployment_rate FROM interp"),
    "imputation_audit": _sel(*SERIES, _load("UR"), GRID, INTERP, body="""
SELECT state_abbr,
       count(*) FILTER (WHERE before_rate IS NULL AND unemployment_rate IS NOT NULL) AS filled,
       count(*) FILTER (WHERE before_rate IS NULL AND unemployment_rate IS NULL) AS still_missing,
       strftime(min(make_date(year, month, 1))
                FILTER (WHERE before_rate IS NULL AND unemployment_rate IS NOT NULL), '%Y-%m') AS first_filled
FROM interp GROUP BY state_abbr"""),
    "unfilled_gaps": _sel(*SERIES, _load("UR"), GRID, INTERP, body="""
SELECT state_abbr, year, month FROM interp WHERE unemployment_rate IS NULL
ORDER BY state_abbr, year, month LIMIT 10"""),
    "monthly_rate_panel": _sel(*SERIES, *UR_CHAIN, body="SELECT * FROM monthly"),
    "write_panel_csv": _sel(*SERIES, *UR_CHAIN, body="SELECT * FROM monthly"),
    "quarterly_rate_panel": _sel(*SERIES, *UR_CHAIN, QUARTERLY, body="SELECT * FROM quarterly"),
    "quarterly_mean": _sel(*SERIES, _load("UR"), body=f"""
SELECT state_abbr, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       count(*) AS months, {_r4('avg(value)')} AS mean_rate, count(*) = 3 AS complete
FROM load_ur WHERE year(date) BETWEEN 2001 AND 2025 GROUP BY 1, 2, 3"""),
    "finalize_panel": _sel(*SERIES, _load("UR"), body="""
SELECT state, state_abbr, year, month, last_day(make_date(year, month, 1)) AS date, value FROM (
  SELECT state, state_abbr, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         value, row_number() OVER (PARTITION BY state_abbr, year(date), month(date) ORDER BY date DESC) AS rn
  FROM load_ur WHERE year(date) BETWEEN 2001 AND 2025) WHERE rn = 1"""),
    "scan_report_lines": _sel(REPORT_LINES, body="SELECT file, release_year, line_no, text FROM rl"),
    "locate_year_column": _sel(REPORT_LINES, HEADER_TOKENS, LOCATE, body="SELECT * FROM locate"),
    "extract_report_rows": _sel(REPORT_LINES, EXTRACT, body="SELECT file, line_no, label, numbers FROM extracted"),
    "normalize_labels": _sel(REPORT_LINES, EXTRACT, NORMALIZE, body="SELECT * FROM norm_labels"),
    "resolve_names_prefix": _sel(REPORT_LINES, EXTRACT, NORMALIZE, RESOLVE_PREFIX, body="SELECT * FROM resolved"),
    "report_year_values": _sel(TARGETS, *REPORT_CHAIN, body="SELECT * FROM report_vals"),
    "entity_allow_list": _sel(ALLOW, body="SELECT * FROM allow"),
    "blocks_inline_header": _sel(OWN_ROWS, INLINE, body="SELECT * FROM inline_rows"),
    "blocks_subheader": _sel(OWN_ROWS, SUBHDR, body="SELECT * FROM sub_rows"),
    "unpivot_value_pairs": _sel(OWN_ROWS, INLINE, SUBHDR, UNPIVOT, body="SELECT * FROM pairs"),
    "resolve_names_exact": _sel(SHEET_NAMES, RESOLVE_EXACT, body="SELECT * FROM resolved_exact"),
    "tidy_workbook": _sel(*WORKBOOK, body="SELECT * FROM tidy"),
    "bridge_years": _sel(*WORKBOOK, body="""
SELECT CAST(y AS INTEGER) AS year
FROM (SELECT unnest(generate_series(2005, coalesce((SELECT min(year) FROM tidy), 2005) - 1)) AS y)"""),
    "annual_to_quarters": _sel(TARGETS, *REPORT_CHAIN, body="""
SELECT v.state_abbr, v.year, q.quarter, v.rate AS homeownership_rate, CAST(NULL AS DOUBLE) AS margin_of_error
FROM report_vals v CROSS JOIN (SELECT CAST(unnest([1, 2, 3, 4]) AS INTEGER) AS quarter) q
WHERE v.year BETWEEN 2001 AND 2006"""),
    "ownership_panel": _sel(TARGETS, *WORKBOOK, *REPORT_CHAIN, _ownership(), body="SELECT * FROM ownership"),
    "build_panel_set": _sel(*ALL_PANELS, GRADE, body="SELECT file, rows, status FROM grade"),
}
