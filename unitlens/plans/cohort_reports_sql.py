"""Independent SQL of the cohort reports: one statement per report, named for what it computes.

DuckDB dialect over the warehouse tables registered as views under their names;
the tests run each statement and compare its rows with the report's.
"""

from unitlens.plans.shared_sql import (
    COHORT_LONG, MATURE, POPULATION, RATES, SERIES, TTD, tertile_cutoffs_sql, with_ctes,
)

COHORT_POPULATION_SQL = with_ctes([POPULATION], """
SELECT pid, cohort, student_level, level_entry_status, entrant_summer_fall, entry_term_code,
       college_first, dept_first, persist1, persist2, persist3, grad4, grad5, grad6,
       graduating_cohort, college_degree, dept_degree, ttd_in_years FROM pop""")

LATEST_MATURE_COHORT_SQL = with_ctes([POPULATION], """
SELECT max(cohort) FILTER (WHERE grad6 IS NOT NULL) AS mature_cohort,
       max(cohort) FILTER (WHERE persist1 IS NOT NULL) AS latest_persist1_cohort FROM pop""")

COHORT_RATES_SQL = with_ctes([POPULATION, RATES], "SELECT * FROM rates")

TIME_TO_DEGREE_SQL = with_ctes([POPULATION, TTD], "SELECT * FROM ttd")

COHORT_MEMBER_COUNTS_SQL = with_ctes([POPULATION], """
SELECT cohort, count(*) AS entries, count(DISTINCT pid) AS persons,
       count(graduating_cohort) AS completers FROM pop GROUP BY cohort""")

DEGREE_UNIT_FLOWS_SQL = with_ctes([POPULATION], """
SELECT cohort, college_first, college_degree, count(*) AS completers FROM pop
WHERE graduating_cohort IS NOT NULL GROUP BY cohort, college_first, college_degree""")

COHORT_SCORECARD_SQL = with_ctes([POPULATION, RATES, MATURE, COHORT_LONG], f"""
, cut AS ({tertile_cutoffs_sql("(SELECT * FROM snap WHERE level = 'dept')", "metric", "value")})
SELECT s.level, s.college_code, s.dept_code, s.cohort, s.metric, s.n, s.value,
       CASE WHEN s.level = 'dept' THEN c.low_cutoff END AS low_cutoff,
       CASE WHEN s.level = 'dept' THEN c.high_cutoff END AS high_cutoff,
       CASE WHEN s.level <> 'dept' OR s.value IS NULL OR c.low_cutoff IS NULL THEN NULL
            WHEN s.value < c.low_cutoff THEN 'bottom' WHEN s.value > c.high_cutoff THEN 'top' ELSE 'middle' END AS band
FROM snap s LEFT JOIN cut c ON c.metric = s.metric""")

COMPLETION_SCORECARD_SQL = with_ctes([POPULATION, TTD], f"""
, rows AS (SELECT *, 'TTD' AS m FROM ttd WHERE level IN ('dept', 'college') AND graduating_cohort = '2019-2020'),
cut AS ({tertile_cutoffs_sql("(SELECT * FROM rows WHERE level = 'dept')", "m", "ttd")})
SELECT r.level, r.college_code, r.dept_code, r.graduating_cohort, r.n, r.ttd,
       CASE WHEN r.level = 'dept' THEN c.low_cutoff END AS low_cutoff,
       CASE WHEN r.level = 'dept' THEN c.high_cutoff END AS high_cutoff,
       CASE WHEN r.level <> 'dept' OR r.ttd IS NULL OR c.low_cutoff IS NULL THEN NULL
            WHEN r.ttd < c.low_cutoff THEN 'top' WHEN r.ttd > c.high_cutoff THEN 'bottom' ELSE 'middle' END AS band
FROM rows r LEFT JOIN cut c ON c.m = r.m""")

COLLEGE_COHORT_TREND_SQL = with_ctes([POPULATION, RATES, TTD, MATURE, SERIES], """
SELECT level, college_code, metric, period, "offset", value, change_1, change_5, status_1, status_5
FROM judged WHERE level IN ('college', 'total')""")

DEPARTMENT_COHORT_TREND_SQL = with_ctes([POPULATION, RATES, TTD, MATURE, SERIES], """
SELECT level, college_code, dept_code, metric, period, "offset", value, change_1, change_5, status_1, status_5
FROM judged WHERE level IN ('dept', 'college')""")

TRAILING_COHORTS_SQL = with_ctes([POPULATION, RATES, MATURE, SERIES], """
SELECT s.level, s.college_code, s.metric, s.period AS cohort, s.value
FROM rate_series s JOIN (SELECT level, college_code, metric, max(period) AS l FROM rate_series
                         WHERE level IN ('college', 'total') GROUP BY ALL) m
  ON m.level = s.level AND m.college_code IS NOT DISTINCT FROM s.college_code AND m.metric = s.metric
WHERE s.period >= m.l - 5""")


def cohort_matrix_sql(trend_sql: str, units: str) -> str:
    """Pivot a cohort trend statement: offsets 5..0 across, anchor period and changes per unit and metric."""
    cells = ", ".join(f'sum(value) FILTER (WHERE "offset" = {k}) AS y{k}' for k in (5, 4, 3, 2, 1, 0))
    return f"""
SELECT {units}, metric, CAST(max(period + "offset") AS INTEGER) AS anchor_period, {cells},
       max(change_1) AS change_1, max(change_5) AS change_5, max(status_1) AS status_1, max(status_5) AS status_5
FROM ({trend_sql}) t
GROUP BY {units}, metric"""


COLLEGE_COHORT_MATRIX_SQL = cohort_matrix_sql(COLLEGE_COHORT_TREND_SQL, "level, college_code")

DEPARTMENT_COHORT_MATRIX_SQL = cohort_matrix_sql(DEPARTMENT_COHORT_TREND_SQL, "level, college_code, dept_code")

COHORT_METRIC_LABELS_SQL = f"""
SELECT l.metric, l.label, l.trend_order, CASE l.metric WHEN 'TTD' THEN 'Graduating Cohort' ELSE 'Entering Cohort' END AS period_kind,
       CAST(max(t.period) AS INTEGER) AS anchor_period
FROM ({COLLEGE_COHORT_TREND_SQL}) t
JOIN (VALUES ('PERSIST1', 'Persist 1st Returning Fall', 1), ('PERSIST2', 'Persist 2nd Returning Fall', 2),
             ('PERSIST3', 'Persist 3rd Returning Fall', 3), ('GRAD4', 'Graduated by 4th Yr', 4), ('GRAD5', 'Graduated by 5th Yr', 5),
             ('GRAD6', 'Graduated by 6th Yr', 6), ('TTD', 'Time-to-Degree in Year', 7)) l(metric, label, trend_order) USING (metric)
WHERE t."offset" = 0 GROUP BY ALL"""

_BASES = ("ENTERED", "PERSIST1", "PERSIST2", "PERSIST3", "GRAD4", "GRAD5")

GRADUATION_OUTLOOK_SQL = with_ctes([POPULATION, RATES, MATURE], f"""
, outcomes AS (
  SELECT * FROM ({" UNION ALL ".join(
      f"SELECT level, college_code, cohort, n, grad6, '{b}' AS basis, {i} AS place, {'100.0::DOUBLE' if i == 0 else b.lower()} AS rate FROM rates WHERE level <> 'dept'"
      for i, b in enumerate(_BASES))}) WHERE rate IS NOT NULL
),
past AS (
  SELECT level, college_code, basis, CASE WHEN sum(rate) <> 0 THEN sum(grad6) / sum(rate) END AS ratio
  FROM outcomes, mature WHERE cohort BETWEEN m - 4 AND m AND grad6 IS NOT NULL GROUP BY ALL
),
young AS (
  SELECT o.* FROM outcomes o, mature WHERE cohort > m
  QUALIFY row_number() OVER (PARTITION BY level, college_code, cohort ORDER BY place DESC) = 1
)
SELECT y.level, y.college_code, y.cohort, y.n, y.basis, y.rate AS basis_rate, p.ratio,
       CASE WHEN y.rate * p.ratio > 100 THEN 100 ELSE y.rate * p.ratio END AS projected_grad6,
       y.n * CASE WHEN y.rate * p.ratio > 100 THEN 100 ELSE y.rate * p.ratio END / 100 AS expected_graduates
FROM young y LEFT JOIN past p ON p.level = y.level AND p.college_code IS NOT DISTINCT FROM y.college_code AND p.basis = y.basis""")
