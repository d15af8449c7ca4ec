"""Common table expressions shared by the reports' independent SQL (DuckDB dialect).

Written against the warehouse tables registered as views under their own names,
independently of the Spark plans: rollups are separate GROUP BY queries
stacked together, ranks come from ``row_number`` and current facts from
``QUALIFY``.  Each report module's ``*_sql`` neighbour composes these into one
statement per report, which the tests compare with the report.
"""

from __future__ import annotations

INSTRUCTIONAL = "('02','04','06','08','10','14','16','22','24','28','30','32','33','34','38','46')"

CURRENT_FACTS = """
cur AS (
  SELECT year_id, row_id, auc_id, value, loaded_at FROM unit_facts
  QUALIFY row_number() OVER (PARTITION BY year_id, row_id, auc_id ORDER BY loaded_at DESC) = 1
)"""

ORG = """
org AS (
  SELECT l.atoms AS auc_id, d.level_4_code AS dept_code, trim(d.level_4_display_name) AS dept_name,
         c.level_3_code AS college_code, trim(c.level_3_rc_administering_name) AS college_name
  FROM leaf_units l
  JOIN departments d ON l.level4 = d.level_4_code
  JOIN colleges c ON d.manage_level_3 = c.level_3_code
)"""

PLACED = """
placed AS (
  SELECT cur.year_id, cur.row_id, cur.value, org.college_code, org.dept_code
  FROM cur JOIN org ON cur.auc_id = org.auc_id JOIN fiscal_years y ON y.year_id = cur.year_id
)"""

SUMS = """
sums AS (
  SELECT 'dept' AS level, college_code, dept_code, year_id, row_id, CAST(sum(CAST(value AS DECIMAL(38, 10))) AS DOUBLE) AS v
  FROM placed GROUP BY college_code, dept_code, year_id, row_id
  UNION ALL
  SELECT 'college', college_code, NULL, year_id, row_id, CAST(sum(CAST(value AS DECIMAL(38, 10))) AS DOUBLE)
  FROM placed GROUP BY college_code, year_id, row_id
  UNION ALL
  SELECT 'total', NULL, NULL, year_id, row_id, CAST(sum(CAST(value AS DECIMAL(38, 10))) AS DOUBLE)
  FROM placed GROUP BY year_id, row_id
)"""


def wide_sums_sql(source: str, name: str = "wide") -> str:
    ids = (46, 42, 43, 44, 45, 108, 37, 153, 882, 883, 376, 375, 81, 5, 6, 487, 488, 19)
    cols = ",\n         ".join(f"max(v) FILTER (WHERE row_id = {i}) AS m{i}" for i in ids)
    return f"""
{name} AS (
  SELECT level, college_code, dept_code, year_id,
         {cols}
  FROM {source} GROUP BY level, college_code, dept_code, year_id
)"""


def catalog_metrics_sql(source: str, positive: bool = False, name: str = "metrics") -> str:
    cmp = ">" if positive else "<>"
    return f"""
{name} AS (
  SELECT level, college_code, dept_code, year_id,
    m46 AS Total_Student, m42 AS Undergraduates, m43 AS Masters, m44 AS Doctoral, m45 AS Grad_Prof,
    CASE WHEN m37 {cmp} 0 THEN m108 / m37 END AS V1,
    CASE WHEN m153 {cmp} 0 THEN m37 / m153 END AS V2,
    CASE WHEN m883 {cmp} 0 THEN m882 / m883 END AS V3,
    m376 AS V4,
    CASE WHEN m81 {cmp} 0 THEN m375 / m81 END AS V5,
    m5 AS V6, m6 AS V7, m487 + m488 AS V8, m19 AS V9
  FROM {source}
)"""


UMV = f"""
umv AS (
  SELECT level, college_code, dept_code, year_id, metric, value FROM (
    UNPIVOT metrics ON Total_Student, Undergraduates, Masters, Doctoral, Grad_Prof,
                       V1, V2, V3, V4, V5, V6, V7, V8, V9
    INTO NAME metric VALUE value)
  WHERE value IS NOT NULL
)"""

AVAIL = """
avail AS (
  SELECT u.infounit, m.rowid AS row_id, CAST(substr(u.col, 5) AS INTEGER) AS year_id, u.value
  FROM (UNPIVOT availability ON COLUMNS('^Year[0-9]+$') INTO NAME col VALUE value) u
  JOIN unit_metrics m
    ON u.typea IS NOT DISTINCT FROM m.typea AND u.subtype IS NOT DISTINCT FROM m.subtype
   AND u.type IS NOT DISTINCT FROM m.type AND u.suborder IS NOT DISTINCT FROM m.suborder
  WHERE u.value IS NOT NULL
)"""

ANCHORS = """
base_anchor AS (
  SELECT row_id, max(year_id) AS a FROM avail WHERE infounit = '51000' GROUP BY row_id
),
pairs AS (
  SELECT * FROM (VALUES ('Total_Student', 46), ('Undergraduates', 42), ('Masters', 43),
    ('Doctoral', 44), ('Grad_Prof', 45), ('V1', 108), ('V1', 37), ('V2', 37), ('V2', 153),
    ('V3', 882), ('V3', 883), ('V4', 376), ('V5', 375), ('V5', 81), ('V6', 5), ('V7', 6),
    ('V8', 487), ('V8', 488), ('V9', 19)) t(metric, input_id)
),
anchors AS (
  SELECT p.metric, min(b.a) AS anchor_year_id, y.year_name AS anchor_year_name
  FROM pairs p LEFT JOIN base_anchor b ON p.input_id = b.row_id
  LEFT JOIN fiscal_years y ON y.year_id = (SELECT min(b2.a) FROM pairs p2 JOIN base_anchor b2
                                           ON p2.input_id = b2.row_id WHERE p2.metric = p.metric)
  GROUP BY p.metric, y.year_name
  HAVING count(b.a) = count(*)
)"""

MAT = """
mat AS (
  SELECT u.level, u.college_code, u.dept_code, u.metric, u.year_id, y.year_name, u.value
  FROM umv u JOIN anchors a ON u.metric = a.metric AND u.year_id = a.anchor_year_id
  LEFT JOIN fiscal_years y ON y.year_id = u.year_id
)"""

TRAIL = """
trail AS (
  SELECT u.level, u.college_code, u.dept_code, u.metric, a.anchor_year_id - u.year_id AS "offset",
         u.year_id, u.value
  FROM umv u JOIN anchors a ON u.metric = a.metric
  WHERE u.year_id BETWEEN a.anchor_year_id - 5 AND a.anchor_year_id
)"""

CHANGES = """
changes AS (
  SELECT level, college_code, dept_code, metric, v0, v1, v5,
         CASE WHEN v1 <> 0 THEN (v0 - v1) / v1 END AS change_1,
         CASE WHEN v5 <> 0 THEN (v0 - v5) / v5 END AS change_5
  FROM (SELECT level, college_code, dept_code, metric,
               max(value) FILTER (WHERE "offset" = 0) AS v0,
               max(value) FILTER (WHERE "offset" = 1) AS v1,
               max(value) FILTER (WHERE "offset" = 5) AS v5
        FROM trail GROUP BY level, college_code, dept_code, metric)
)"""

STATUS = """
status AS (
  SELECT c.level, c.college_code, c.dept_code, c.metric, c.change_1, c.change_5,
    CASE WHEN c.level = 'total' THEN NULL
         WHEN c.change_1 > t.change_1 THEN CASE WHEN c.metric = 'V1' THEN 'unfavorable' ELSE 'favorable' END
         WHEN c.change_1 < t.change_1 THEN CASE WHEN c.metric = 'V1' THEN 'favorable' ELSE 'unfavorable' END
    END AS status_1,
    CASE WHEN c.level = 'total' THEN NULL
         WHEN c.change_5 > t.change_5 THEN CASE WHEN c.metric = 'V1' THEN 'unfavorable' ELSE 'favorable' END
         WHEN c.change_5 < t.change_5 THEN CASE WHEN c.metric = 'V1' THEN 'favorable' ELSE 'unfavorable' END
    END AS status_5
  FROM changes c LEFT JOIN (SELECT * FROM changes WHERE level = 'total') t ON c.metric = t.metric
)"""

PEERS = f"""
peers AS (
  SELECT college_code, dept_code, metric, value FROM mat
  WHERE level = 'dept' AND college_code IN {INSTRUCTIONAL} AND metric IN ('V1', 'V2', 'V3', 'V4', 'V5')
),
ranked AS (
  SELECT metric, value, row_number() OVER (PARTITION BY metric ORDER BY value) AS rn,
         count(*) OVER (PARTITION BY metric) AS n
  FROM peers
),
cutoffs AS (
  SELECT metric, CAST(any_value(n) AS BIGINT) AS n,
    (max(value) FILTER (WHERE rn = (n * 333 + 999) // 1000) + max(value) FILTER (WHERE rn = (n * 333) // 1000 + 1)) / 2 AS low_cutoff,
    (max(value) FILTER (WHERE rn = (n * 666 + 999) // 1000) + max(value) FILTER (WHERE rn = (n * 666) // 1000 + 1)) / 2 AS high_cutoff
  FROM ranked GROUP BY metric
)"""

BANDS = """
bands AS (
  SELECT p.college_code, p.dept_code, p.metric, p.value, c.low_cutoff, c.high_cutoff,
    CASE WHEN p.value < c.low_cutoff THEN CASE WHEN p.metric = 'V1' THEN 'top' ELSE 'bottom' END
         WHEN p.value > c.high_cutoff THEN CASE WHEN p.metric = 'V1' THEN 'bottom' ELSE 'top' END
         ELSE 'middle' END AS band
  FROM peers p JOIN cutoffs c ON p.metric = c.metric
)"""

UNIT_CHAIN = [CURRENT_FACTS, ORG, PLACED, SUMS, wide_sums_sql("sums"), catalog_metrics_sql("wide"), UMV, AVAIL, ANCHORS]


def with_ctes(parts: list[str], select: str) -> str:
    return "WITH " + ",".join(parts) + "\n" + select


POPULATION = """
pop AS (
  SELECT DISTINCT * FROM student_entries
  WHERE student_level = 'UN' AND level_entry_status = 'FRST'
    AND (entrant_summer_fall = 'Y' OR starts_with(entry_term_code, 'F'))
)"""

RATES = """
rates AS (
  SELECT 'dept' AS level, college_first AS college_code, dept_first AS dept_code, cohort, count(*) AS n,
         avg(persist1) AS persist1, avg(persist2) AS persist2, avg(persist3) AS persist3,
         avg(grad4) AS grad4, avg(grad5) AS grad5, avg(grad6) AS grad6
  FROM pop GROUP BY college_first, dept_first, cohort
  UNION ALL
  SELECT 'college', college_first, NULL, cohort, count(*), avg(persist1), avg(persist2), avg(persist3),
         avg(grad4), avg(grad5), avg(grad6)
  FROM pop GROUP BY college_first, cohort
  UNION ALL
  SELECT 'total', NULL, NULL, cohort, count(*), avg(persist1), avg(persist2), avg(persist3),
         avg(grad4), avg(grad5), avg(grad6)
  FROM pop GROUP BY cohort
)"""

TTD = """
ttd AS (
  SELECT 'dept' AS level, college_degree AS college_code, dept_degree AS dept_code, graduating_cohort,
         count(*) AS n, avg(ttd_in_years) AS ttd
  FROM pop WHERE graduating_cohort IS NOT NULL GROUP BY college_degree, dept_degree, graduating_cohort
  UNION ALL
  SELECT 'college', college_degree, NULL, graduating_cohort, count(*), avg(ttd_in_years)
  FROM pop WHERE graduating_cohort IS NOT NULL GROUP BY college_degree, graduating_cohort
  UNION ALL
  SELECT 'total', NULL, NULL, graduating_cohort, count(*), avg(ttd_in_years)
  FROM pop WHERE graduating_cohort IS NOT NULL GROUP BY graduating_cohort
)"""

ACTIVE = """
active AS (
  SELECT DISTINCT position_id, cyear, mau_code, dept_code,
    CASE WHEN emp_cat_cd_1 = 'S' THEN '4 Support Staff'
         WHEN employee_category IN ('Fix Staff', 'Cont Staff') THEN '3 Other Academics'
         WHEN employee_category = 'Tenure Sys' THEN '1 Tenure System Faculty'
         ELSE '2 Fixed Term Faculty' END AS employee_group,
    CASE WHEN ethnc_cd = 'E1' THEN ethnc_nm
         WHEN racial_cat_cd_2 IS NOT NULL THEN 'Two or More Races'
         WHEN racial_cat_cd_1 IS NOT NULL THEN racial_cat_nm_1
         ELSE 'Unknown' END AS race_ethnicity,
    CASE WHEN res_status_cd IN ('C', 'N', 'T') THEN 'Citizen or Permanent Resident'
         WHEN res_status_cd IN ('A', 'S') THEN 'Non-Resident Alien'
         ELSE 'Unknown' END AS citizenship
  FROM positions
  WHERE anl_sal > 0 AND facstafposflag = 1 AND temponcall = 'N' AND ltd = 'N'
    AND (emp_sgrp_cd IS NULL OR emp_sgrp_cd NOT IN ('AT','AS','B4','AC','A1','AW','AD','AX','B7','B8'))
)"""

PLACED_POSITIONS = """
pu AS (
  SELECT a.position_id, a.cyear, org.college_code, org.dept_code, a.employee_group,
         a.race_ethnicity, a.citizenship
  FROM active a
  JOIN unit_crosswalk x ON a.mau_code || a.dept_code || '00' = x.detail_text
  JOIN org ON x.aggregated_unit_code = org.auc_id
)"""

COMPOSITION = """
comp AS (
  SELECT cyear, employee_group, 'dept' AS level, college_code, dept_code, race_ethnicity AS category,
         count(*) AS headcount FROM pu WHERE cyear IN ('2015', '2020')
  GROUP BY cyear, employee_group, college_code, dept_code, race_ethnicity
  UNION ALL
  SELECT cyear, employee_group, 'dept', college_code, dept_code, 'Total', count(*) FROM pu
  WHERE cyear IN ('2015', '2020') GROUP BY cyear, employee_group, college_code, dept_code
  UNION ALL
  SELECT cyear, employee_group, 'college', college_code, NULL, race_ethnicity, count(*) FROM pu
  WHERE cyear IN ('2015', '2020') GROUP BY cyear, employee_group, college_code, race_ethnicity
  UNION ALL
  SELECT cyear, employee_group, 'college', college_code, NULL, 'Total', count(*) FROM pu
  WHERE cyear IN ('2015', '2020') GROUP BY cyear, employee_group, college_code
)"""


def number_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN CAST(trim({col}) AS DOUBLE) END")


COLLEGE_MAP = ("CASE college WHEN 'AG' THEN '02' WHEN 'CAL' THEN '04' WHEN 'BUS' THEN '08' "
               "WHEN 'COMM' THEN '10' WHEN 'ED' THEN '14' WHEN 'ENG' THEN '16' WHEN 'CHM' THEN '22' "
               "WHEN 'MUS' THEN '30' WHEN 'CNS' THEN '32' WHEN 'NUR' THEN '33' WHEN 'COM' THEN '34' "
               "WHEN 'SOC' THEN '38' WHEN 'VET' THEN '46' END")

DEPT_RESEARCH = f"""
dr AS (
  SELECT year, college, {COLLEGE_MAP} AS college_code, dept, taxonomy,
         {number_sql('pct_schlr_rsch_index')} AS idx
  FROM dept_research
)"""


# ---- cohort snapshots and trends -------------------------------------------------------

MATURE = """
mature AS (SELECT max(cohort) FILTER (WHERE grad6 IS NOT NULL) AS m FROM pop)"""


def tertile_cutoffs_sql(source: str, by: str, value: str) -> str:
    """Empirical cutoffs over non-null ``value`` per ``by`` from ``source`` (rank rule in thousandths)."""
    return f"""
SELECT {by}, CAST(any_value(n) AS BIGINT) AS n,
  (max({value}) FILTER (WHERE rn = (n * 333 + 999) // 1000) + max({value}) FILTER (WHERE rn = (n * 333) // 1000 + 1)) / 2 AS low_cutoff,
  (max({value}) FILTER (WHERE rn = (n * 666 + 999) // 1000) + max({value}) FILTER (WHERE rn = (n * 666) // 1000 + 1)) / 2 AS high_cutoff
FROM (SELECT {by}, {value}, row_number() OVER (PARTITION BY {by} ORDER BY {value}) AS rn,
             count(*) OVER (PARTITION BY {by}) AS n
      FROM {source} WHERE {value} IS NOT NULL)
GROUP BY {by}"""


COHORT_LONG = """
snap_src AS (SELECT r.* FROM rates r JOIN mature ON r.cohort = mature.m WHERE level IN ('dept', 'college')),
snap AS (
  SELECT level, college_code, dept_code, cohort, upper(metric) AS metric, n, value
  FROM snap_src UNPIVOT INCLUDE NULLS (value FOR metric IN (persist1, persist2, persist3, grad4, grad5, grad6))
)"""

SERIES = """
rate_series AS (
  SELECT level, college_code, dept_code, upper(metric) AS metric, cohort AS period, value / 100.0 AS value
  FROM (UNPIVOT (SELECT * FROM rates WHERE cohort >= (SELECT m FROM mature) - 5)
        ON persist1, persist2, persist3, grad4, grad5, grad6 INTO NAME metric VALUE value)
  WHERE value IS NOT NULL
),
ttd_series AS (
  SELECT level, college_code, dept_code, 'TTD' AS metric, CAST(substr(graduating_cohort, 1, 4) AS INTEGER) AS period,
         ttd AS value
  FROM ttd WHERE regexp_full_match(graduating_cohort, '[0-9]{4}-[0-9]{4}') AND ttd IS NOT NULL
    AND CAST(substr(graduating_cohort, 1, 4) AS INTEGER) BETWEEN 2014 AND 2019
),
series AS (SELECT * FROM rate_series UNION ALL SELECT * FROM ttd_series),
anchor AS (SELECT metric, max(period) AS a FROM series WHERE level = 'total' GROUP BY metric),
win AS (
  SELECT s.*, a.a - s.period AS "offset" FROM series s JOIN anchor a ON s.metric = a.metric
  WHERE s.period BETWEEN a.a - 5 AND a.a
),
ch AS (
  SELECT level, college_code, dept_code, metric,
         CASE WHEN v1 <> 0 THEN (v0 - v1) / v1 END AS change_1,
         CASE WHEN v5 <> 0 THEN (v0 - v5) / v5 END AS change_5
  FROM (SELECT level, college_code, dept_code, metric,
               max(value) FILTER (WHERE "offset" = 0) AS v0, max(value) FILTER (WHERE "offset" = 1) AS v1,
               max(value) FILTER (WHERE "offset" = 5) AS v5
        FROM win GROUP BY ALL)
),
judged AS (
  SELECT w.*, c.change_1, c.change_5,
    CASE WHEN w.level = 'total' THEN NULL
         WHEN c.change_1 > t.change_1 THEN CASE WHEN w.metric = 'TTD' THEN 'unfavorable' ELSE 'favorable' END
         WHEN c.change_1 < t.change_1 THEN CASE WHEN w.metric = 'TTD' THEN 'favorable' ELSE 'unfavorable' END END AS status_1,
    CASE WHEN w.level = 'total' THEN NULL
         WHEN c.change_5 > t.change_5 THEN CASE WHEN w.metric = 'TTD' THEN 'unfavorable' ELSE 'favorable' END
         WHEN c.change_5 < t.change_5 THEN CASE WHEN w.metric = 'TTD' THEN 'favorable' ELSE 'unfavorable' END END AS status_5
  FROM win w
  JOIN ch c ON c.level = w.level AND c.college_code IS NOT DISTINCT FROM w.college_code
           AND c.dept_code IS NOT DISTINCT FROM w.dept_code AND c.metric = w.metric
  LEFT JOIN (SELECT * FROM ch WHERE level = 'total') t ON t.metric = w.metric
)"""

PROGRAMS = f"""
prog AS (
  SELECT version, year, college, {COLLEGE_MAP} AS college_code, phd_program, taxonomy,
         {number_sql('faculty_in_prog')} AS faculty_in_prog,
         CASE WHEN trim(prog_in_mult_taxonomies) = 'Y' THEN 'Y' ELSE 'N' END AS mult_flag,
         {number_sql('pct_schlr_rsch_index')} AS pct_schlr_rsch_index, {number_sql('rank_schlr_rsch_index')} AS rank_schlr_rsch_index,
         {number_sql('pct_journal_pubs_per_faculty')} AS pct_journal_pubs_per_faculty,
         {number_sql('pct_citations_per_faculty')} AS pct_citations_per_faculty,
         {number_sql('pct_grants_per_faculty')} AS pct_grants_per_faculty,
         {number_sql('pct_grant_dollars_per_faculty')} AS pct_grant_dollars_per_faculty,
         {number_sql('pct_awards_per_faculty')} AS pct_awards_per_faculty,
         {number_sql('pct_citations_per_publication')} AS pct_citations_per_publication,
         {number_sql('pct_dollars_per_grant')} AS pct_dollars_per_grant
  FROM program_research
)"""

LEGACY = f"""
lsums AS (
  SELECT 'dept' AS level, college_code, dept_code, year_id, row_id,
         CASE WHEN count(*) FILTER (WHERE value IS NULL) > 0 THEN NULL
              ELSE CAST(sum(CAST(value AS DECIMAL(38, 10))) AS DOUBLE) END AS v
  FROM placed GROUP BY college_code, dept_code, year_id, row_id
  UNION ALL
  SELECT 'college', college_code, NULL, year_id, row_id,
         CASE WHEN count(*) FILTER (WHERE value IS NULL) > 0 THEN NULL
              ELSE CAST(sum(CAST(value AS DECIMAL(38, 10))) AS DOUBLE) END
  FROM placed GROUP BY college_code, year_id, row_id
),{wide_sums_sql("lsums", "lwide")},{catalog_metrics_sql("lwide", positive=True, name="lmetrics")},
llong AS (
  SELECT * FROM (UNPIVOT lmetrics ON Total_Student, Undergraduates, Masters, Doctoral, Grad_Prof,
                 V1, V2, V3, V4, V5, V6, V7, V8, V9 INTO NAME metric VALUE value)
  WHERE value IS NOT NULL
),
extract AS (
  SELECT l.level, l.college_code, l.dept_code, l.metric, y.year_name, l.value
  FROM llong l JOIN (SELECT metric, max(year_id) AS L FROM llong GROUP BY metric) m
    ON l.metric = m.metric AND l.year_id = m.L
  LEFT JOIN fiscal_years y ON y.year_id = l.year_id
  WHERE l.college_code IN {INSTRUCTIONAL}
)"""


# ---- matrices and breakdown tables -----------------------------------------------------

UNIT_NAMES = """
dept_names AS (SELECT level_4_code AS dept_code, trim(level_4_display_name) AS dept_name FROM departments),
college_names AS (SELECT level_3_code AS college_code, trim(level_3_rc_administering_name) AS college_name
                  FROM colleges)"""


def breakdown_sql(table: str, group: str) -> str:
    """Label the units of ``table`` and number them per ``group``: college subtotal first, then by label."""
    return f"""
SELECT t.*, b.unit_label,
       CAST(row_number() OVER (PARTITION BY {group}
                               ORDER BY CASE WHEN t.level = 'college' THEN 0 ELSE 1 END, b.unit_label, t.dept_code)
            AS INTEGER) AS row_order
FROM {table} t
JOIN (SELECT DISTINCT u.level, u.college_code, u.dept_code,
             CASE WHEN u.level = 'college'
                  THEN coalesce(trim(u.college_code), '') || '-' || coalesce(cn.college_name, '') || '-All'
                  ELSE coalesce(trim(u.dept_code), '') || '-' || coalesce(dn.dept_name, '') END AS unit_label
      FROM {table} u LEFT JOIN dept_names dn ON dn.dept_code = u.dept_code
      LEFT JOIN college_names cn ON cn.college_code = u.college_code) b
  ON b.level = t.level AND b.college_code IS NOT DISTINCT FROM t.college_code
 AND b.dept_code IS NOT DISTINCT FROM t.dept_code"""
