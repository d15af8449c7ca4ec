"""Independent SQL of the workforce reports: one statement per report, named for what it computes.

DuckDB dialect over the warehouse tables registered as views under their names;
the tests run each statement and compare its rows with the report's.
"""

from unitlens.plans.shared_sql import (
    ACTIVE, COMPOSITION, ORG, PLACED_POSITIONS, UNIT_NAMES, breakdown_sql, with_ctes,
)

ACTIVE_POSITIONS_SQL = with_ctes([ACTIVE], "SELECT * FROM active")

POSITION_UNITS_SQL = with_ctes([ACTIVE, ORG, PLACED_POSITIONS], "SELECT * FROM pu")

WORKFORCE_COMPOSITION_SQL = with_ctes([ACTIVE, ORG, PLACED_POSITIONS, COMPOSITION], "SELECT * FROM comp")

WORKFORCE_CHANGE_SQL = with_ctes([ACTIVE, ORG, PLACED_POSITIONS, COMPOSITION], """
SELECT employee_group, level, college_code, dept_code, category,
       CAST(sum(headcount) FILTER (WHERE cyear = '2015') AS BIGINT) AS "before",
       CAST(sum(headcount) FILTER (WHERE cyear = '2020') AS BIGINT) AS "after",
       CAST(coalesce(sum(headcount) FILTER (WHERE cyear = '2020'), 0)
            - coalesce(sum(headcount) FILTER (WHERE cyear = '2015'), 0) AS BIGINT) AS change,
       CASE WHEN coalesce(sum(headcount) FILTER (WHERE cyear = '2020'), 0)
                 - coalesce(sum(headcount) FILTER (WHERE cyear = '2015'), 0) > 0 THEN 'favorable'
            WHEN coalesce(sum(headcount) FILTER (WHERE cyear = '2020'), 0)
                 - coalesce(sum(headcount) FILTER (WHERE cyear = '2015'), 0) < 0 THEN 'unfavorable'
       END AS status
FROM comp GROUP BY employee_group, level, college_code, dept_code, category""")

WORKFORCE_CITIZENSHIP_SQL = with_ctes([ACTIVE, ORG, PLACED_POSITIONS], """
SELECT cyear, college_code, citizenship, count(*) AS headcount FROM pu
GROUP BY cyear, college_code, citizenship""")

UNMAPPED_POSITIONS_SQL = with_ctes([ACTIVE, ORG, PLACED_POSITIONS], """
SELECT a.cyear, count(*) AS active, count(*) FILTER (WHERE pu.position_id IS NULL) AS unmapped
FROM active a LEFT JOIN pu ON pu.position_id = a.position_id AND pu.cyear = a.cyear
GROUP BY a.cyear""")

WORKFORCE_BREAKDOWN_SQL = with_ctes([ACTIVE, ORG, PLACED_POSITIONS, COMPOSITION, UNIT_NAMES], """
, tab AS (
  SELECT cyear, employee_group, level, college_code, dept_code,
         list({'category': category, 'headcount': headcount} ORDER BY category NULLS FIRST, headcount)
           FILTER (WHERE category IS DISTINCT FROM 'Total') AS cells,
         max(headcount) FILTER (WHERE category = 'Total') AS total
  FROM comp GROUP BY cyear, employee_group, level, college_code, dept_code
)""" + breakdown_sql("tab", "t.cyear, t.employee_group, t.college_code"))

WORKFORCE_CHANGE_BREAKDOWN_SQL = with_ctes([ACTIVE, ORG, PLACED_POSITIONS, COMPOSITION, UNIT_NAMES], f"""
, wch AS (
  SELECT employee_group, level, college_code, dept_code, category,
         coalesce(sum(headcount) FILTER (WHERE cyear = '2020'), 0)
           - coalesce(sum(headcount) FILTER (WHERE cyear = '2015'), 0) AS change
  FROM comp GROUP BY employee_group, level, college_code, dept_code, category
),
tab AS (
  SELECT employee_group, level, college_code, dept_code,
         list({{'category': category, 'change': change,
                'status': CASE WHEN change > 0 THEN 'favorable' WHEN change < 0 THEN 'unfavorable' END}}
              ORDER BY category NULLS FIRST, change) FILTER (WHERE category IS DISTINCT FROM 'Total') AS cells,
         max(change) FILTER (WHERE category = 'Total') AS total_change,
         max(CASE WHEN change > 0 THEN 'favorable' WHEN change < 0 THEN 'unfavorable' END)
           FILTER (WHERE category = 'Total') AS total_status
  FROM wch GROUP BY employee_group, level, college_code, dept_code
)""" + breakdown_sql("tab", "t.employee_group, t.college_code"))

_LEVELS = (("dept", "college_code", "dept_code"), ("college", "college_code", "NULL"), ("total", "NULL", "NULL"))

PAYROLL_DRIVERS_SQL = with_ctes([ACTIVE, ORG, PLACED_POSITIONS], f"""
, paid AS (
  SELECT pu.*, s.anl_sal FROM pu JOIN (SELECT DISTINCT position_id, cyear, anl_sal FROM positions) s USING (position_id, cyear)
),
unit_positions AS ({" UNION ALL ".join(
    f"SELECT '{level}' AS level, {college} AS college_code, {dept} AS dept_code, employee_group, cyear, anl_sal FROM paid WHERE cyear IN ('2015', '2020')"
    for level, college, dept in _LEVELS)}),
groups AS (
  SELECT level, college_code, dept_code, employee_group, count(*) FILTER (WHERE cyear = '2015') AS h0, count(*) FILTER (WHERE cyear = '2020') AS h1,
         coalesce(sum(anl_sal) FILTER (WHERE cyear = '2015'), 0) AS p0, coalesce(sum(anl_sal) FILTER (WHERE cyear = '2020'), 0) AS p1,
         coalesce(avg(anl_sal) FILTER (WHERE cyear = '2015'), avg(anl_sal) FILTER (WHERE cyear = '2020')) AS a0
  FROM unit_positions GROUP BY ALL
),
units AS (SELECT level, college_code, dept_code, sum(h0) AS u0, sum(h1) AS u1, sum(p0) AS q0, sum(p1) AS q1 FROM groups GROUP BY ALL)
SELECT u.level, u.college_code, u.dept_code, CAST(u0 AS BIGINT) AS headcount_before, CAST(u1 AS BIGINT) AS headcount_after,
       q0 AS pay_before, q1 AS pay_after, CASE WHEN u0 = 0 THEN q1 ELSE q0 * (u1 / u0 - 1) END AS headcount_effect,
       CASE WHEN u0 = 0 THEN 0 ELSE sum(a0 * (h1 - h0 * u1 / u0)) END AS mix_effect,
       CASE WHEN u0 = 0 THEN 0 ELSE q1 - sum(a0 * h1) END AS pay_effect
FROM units u JOIN groups g ON g.level = u.level AND g.college_code IS NOT DISTINCT FROM u.college_code AND g.dept_code IS NOT DISTINCT FROM u.dept_code
GROUP BY u.level, u.college_code, u.dept_code, u0, u1, q0, q1""")

WORKFORCE_TURNOVER_SQL = with_ctes([ACTIVE, ORG, PLACED_POSITIONS], f"""
, years AS (SELECT cyear AS from_year, lead(cyear) OVER (ORDER BY cyear) AS to_year FROM (SELECT DISTINCT cyear FROM pu)),
unit_positions AS ({" UNION ALL ".join(
    f"SELECT '{level}' AS level, {college} AS college_code, {dept} AS dept_code, employee_group, cyear, position_id FROM pu"
    for level, college, dept in _LEVELS)}),
pairs AS (
  SELECT from_year, to_year, employee_group, level, college_code, dept_code, position_id,
         bool_or(cyear = from_year) AS was, bool_or(cyear = to_year) AS remains
  FROM unit_positions JOIN years ON to_year IS NOT NULL AND cyear IN (from_year, to_year) GROUP BY ALL
)
SELECT from_year, to_year, employee_group, level, college_code, dept_code, count(*) FILTER (WHERE was) AS opening,
       count(*) FILTER (WHERE was AND remains) AS stayed, count(*) FILTER (WHERE was AND NOT remains) AS departed,
       count(*) FILTER (WHERE remains AND NOT was) AS joined, count(*) FILTER (WHERE remains) AS closing,
       CASE WHEN count(*) FILTER (WHERE was) > 0 THEN count(*) FILTER (WHERE was AND NOT remains) / count(*) FILTER (WHERE was) END AS turnover
FROM pairs GROUP BY from_year, to_year, employee_group, level, college_code, dept_code""")
