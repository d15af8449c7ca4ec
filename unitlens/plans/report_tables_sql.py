"""Independent SQL of the printed report tables, laid out over the scorecards' and trends' own statements."""

from unitlens.plans.cohort_reports_sql import (
    COHORT_SCORECARD_SQL, COLLEGE_COHORT_TREND_SQL, COMPLETION_SCORECARD_SQL, DEPARTMENT_COHORT_TREND_SQL,
)
from unitlens.plans.research_reports_sql import PROGRAM_RESEARCH_LOAD_SQL, PROGRAM_SCORECARD_SQL
from unitlens.plans.shared_sql import UNIT_NAMES
from unitlens.plans.unit_reports_sql import COLLEGE_TREND_SQL, DEPARTMENT_TREND_SQL, REPORT_ROW_ORDER_SQL, UNIT_SCORECARD_SQL


def number_text_sql(value: str, decimals: int, prefix: str = "", suffix: str = "") -> str:
    """Digits grouped by comma, halves away from zero, a minus only before digits that aren't all 0."""
    rounded = f"round({value} + sign({value}) * 1e-10, {decimals})"
    return (f"coalesce(CASE WHEN {rounded} < 0 THEN '-' ELSE '' END || '{prefix}' || "
            f"format('{{:,.{decimals}f}}', abs(CAST({rounded} AS DOUBLE))) || '{suffix}', '')")


def label_sql(row: str, suffix: str) -> str:
    """Code and name of a unit; ``row`` is a table with level and codes, joined to both name lists."""
    return (f"CASE WHEN {row}.level = 'dept' THEN coalesce({row}.dept_code, '') || '-' || coalesce(dn.dept_name, '') "
            f"ELSE coalesce({row}.college_code, '') || '-' || coalesce(cn.college_name, '') || {suffix} END")


NAME_JOINS = """LEFT JOIN dept_names dn ON dn.dept_code = t.dept_code LEFT JOIN college_names cn ON cn.college_code = t.college_code"""

COHORT_REPORT_TABLE_SQL = f"""
WITH {UNIT_NAMES},
e AS ({COHORT_SCORECARD_SQL}), c AS ({COMPLETION_SCORECARD_SQL}),
t AS (
  SELECT DISTINCT 'entering_cohort' AS section, CAST(cohort AS VARCHAR) AS edition, level, college_code, dept_code,
         'N' AS metric, 1 AS column_order, CAST(n AS DOUBLE) AS value, NULL AS band FROM e
  UNION ALL
  SELECT 'entering_cohort', CAST(cohort AS VARCHAR), level, college_code, dept_code, metric,
         1 + list_position(['PERSIST1', 'PERSIST2', 'PERSIST3', 'GRAD4', 'GRAD5', 'GRAD6'], metric), value, band FROM e
  UNION ALL SELECT 'completion', graduating_cohort, level, college_code, dept_code, 'N', 1, n, NULL FROM c
  UNION ALL SELECT 'completion', graduating_cohort, level, college_code, dept_code, 'TTD', 2, ttd, band FROM c
)
SELECT t.section, t.edition, t.level, t.college_code, t.dept_code,
       CAST(dense_rank() OVER (PARTITION BY section, t.college_code
                               ORDER BY t.level = 'college', t.dept_code NULLS FIRST) AS INTEGER) AS row_order,
       {label_sql("t", "'-All'")} AS row_label, CAST(column_order AS INTEGER) AS column_order, metric, value,
       CASE metric WHEN 'N' THEN {number_text_sql("value", 0)} WHEN 'TTD' THEN {number_text_sql("value", 2)}
            ELSE {number_text_sql("value", 1)} END AS formatted, band
FROM t {NAME_JOINS}"""

TABLE_COLUMNS = ("faculty_in_prog", "national_academy_members", "mult_flag", "aau_prog_in_discipline", "pct_schlr_rsch_index",
                 "rank_schlr_rsch_index", "pct_journal_pubs_per_faculty", "pct_citations_per_faculty",
                 "pct_citations_per_publication", "pct_grants_per_faculty", "pct_grant_dollars_per_faculty",
                 "pct_dollars_per_grant", "pct_awards_per_faculty")


def research_table_sql(release: str) -> str:
    """The printed research table of one release."""
    cells = " UNION ALL ".join(
        f"SELECT college_code, phd_program, taxonomy, {i} AS column_order, '{c}' AS metric, "
        + ("CAST(NULL AS DOUBLE) AS value, mult_flag AS flag" if c == "mult_flag" else f"{c} AS value, NULL AS flag") + " FROM p"
        for i, c in enumerate(TABLE_COLUMNS, start=1))
    return f"""
WITH p AS (SELECT * FROM ({PROGRAM_RESEARCH_LOAD_SQL}) l WHERE version = '{release}'),
b AS ({PROGRAM_SCORECARD_SQL.replace("2021.1", release)}), t AS ({cells})
SELECT t.college_code, t.phd_program, t.taxonomy,
       CAST(dense_rank() OVER (PARTITION BY t.college_code ORDER BY t.phd_program, t.taxonomy) AS INTEGER) AS row_order,
       t.phd_program || ' / ' || t.taxonomy AS row_label, CAST(column_order AS INTEGER) AS column_order, metric, t.value,
       CASE WHEN metric = 'mult_flag' THEN flag WHEN metric LIKE 'pct%' THEN {number_text_sql("t.value", 2)}
            ELSE {number_text_sql("t.value", 0)} END AS formatted, b.band
FROM t LEFT JOIN b ON b.phd_program = t.phd_program AND b.taxonomy = t.taxonomy AND b.measure = t.metric"""


RESEARCH_REPORT_TABLE_SQL = research_table_sql("2021.1")



def reported_sql(sql: str) -> str:
    """A cohort statement for the graduating cohort in the parameter table: the year before the default one."""
    return sql.replace("2019-2020", "2018-2019").replace("BETWEEN 2014 AND 2019", "BETWEEN 2013 AND 2018")


# The parameter table of the extracts names release 2020.1 and the graduating cohort 2018-2019.
SNAPSHOT_REPORT_SQL = f"""
WITH u AS ({UNIT_SCORECARD_SQL}), o AS ({REPORT_ROW_ORDER_SQL}), r AS ({research_table_sql("2020.1")}), c AS ({reported_sql(COHORT_REPORT_TABLE_SQL)})
SELECT 1 AS section_order, 'unit_metrics' AS section,
       (SELECT DISTINCT trim(parameter_value_text) FROM report_parameters WHERE parameter_name = 'DATA_VERSION_DATE') AS edition,
       u.college_code, o.row_order, o.unit_label AS row_label,
       CAST(list_position(['Undergraduates', 'Masters', 'Doctoral', 'Grad_Prof', 'V1', 'V2', 'V3', 'V4', 'V5'], metric) AS INTEGER) AS column_order,
       metric, value, CASE WHEN metric IN ('V1', 'V4', 'V5') THEN {number_text_sql("value", 0, "$")}
                           WHEN metric = 'V3' THEN {number_text_sql("100 * value", 0, "", "%")}
                           ELSE {number_text_sql("value", 0)} END AS formatted, band
FROM u JOIN o ON o.level = u.level AND o.college_code = u.college_code AND o.dept_code IS NOT DISTINCT FROM u.dept_code WHERE visible
UNION ALL SELECT 2, 'research', '2020.1', college_code, row_order, row_label, column_order, metric, value, formatted, band FROM r
UNION ALL SELECT CASE section WHEN 'completion' THEN 4 ELSE 3 END, section, edition, college_code, row_order, row_label, column_order,
                 metric, value, formatted, band FROM c
UNION ALL SELECT 5, 'glossary', NULL, NULL, CAST(row_number() OVER (ORDER BY section, term) AS INTEGER), term, 1, section, NULL,
                 coalesce(definition, ''), NULL FROM glossary"""

TREND_METRICS = ("Total_Student", "Undergraduates", "Masters", "Doctoral", "V1", "V2", "V3", "V4", "V5", "V6", "V7", "V8", "V9",
                 "PERSIST1", "PERSIST2", "PERSIST3", "GRAD4", "GRAD5", "GRAD6", "TTD")
_TREND_CELL = (f"CASE WHEN metric = 'V1' THEN {number_text_sql('$v', 0, '$')} WHEN metric = 'V3' THEN {number_text_sql('100 * $v', 0, '', '%')} "
               f"WHEN metric = 'TTD' THEN {number_text_sql('$v', 2)} "
               f"WHEN starts_with(metric, 'PERSIST') OR starts_with(metric, 'GRAD') THEN {number_text_sql('100 * $v', 1, '', '%')} "
               f"ELSE {number_text_sql('$v', 0)} END")


def _trend_cell(k: int) -> str:
    value = f'max(value) FILTER (WHERE "offset" = {k})'
    return _TREND_CELL.replace("$v", value) + f" AS y{k}"


TREND_REPORT_SQL = f"""
WITH {UNIT_NAMES},
rows AS (
  SELECT 'college' AS report, level, college_code, NULL AS dept_code, metric, "offset", value, change_1, change_5, status_1, status_5
  FROM ({COLLEGE_TREND_SQL}) a
  UNION ALL SELECT 'college', level, college_code, NULL, metric, "offset", value, change_1, change_5, status_1, status_5
  FROM ({reported_sql(COLLEGE_COHORT_TREND_SQL)}) b
  UNION ALL SELECT 'department', level, college_code, dept_code, metric, "offset", value, change_1, change_5, status_1, status_5
  FROM ({DEPARTMENT_TREND_SQL}) c
  UNION ALL SELECT 'department', level, college_code, dept_code, metric, "offset", value, change_1, change_5, status_1, status_5
  FROM ({reported_sql(DEPARTMENT_COHORT_TREND_SQL)}) d
),
t AS (
  SELECT report, level, college_code, dept_code, metric, {', '.join(map(_trend_cell, (5, 4, 3, 2, 1, 0)))},
         {', '.join(f"{number_text_sql(f'100 * max(change_{k})', 1, '', '%')} AS change_{k}" for k in (5, 1))},
         max(status_5) AS status_5, max(status_1) AS status_1
  FROM rows GROUP BY report, level, college_code, dept_code, metric
)
SELECT report, CAST(list_position({list(TREND_METRICS)}, metric) AS INTEGER) AS table_order, metric, level, t.college_code, t.dept_code,
       CAST(row_number() OVER (PARTITION BY report, metric, CASE WHEN report = 'department' THEN t.college_code END
                               ORDER BY level = CASE report WHEN 'college' THEN 'total' ELSE 'college' END,
                                        t.college_code NULLS FIRST, t.dept_code NULLS FIRST) AS INTEGER) AS row_order,
       CASE WHEN level = 'total' THEN 'University Total'
            ELSE {label_sql("t", "CASE report WHEN 'college' THEN '' ELSE '-All' END")} END AS unit_label,
       y5, y4, y3, y2, y1, y0, change_5, change_1, status_5, status_1
FROM t {NAME_JOINS}"""
