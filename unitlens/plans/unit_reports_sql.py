"""Independent SQL of the unit-metric reports: one statement per report, named for what it computes.

DuckDB dialect over the warehouse tables registered as views under their names;
the tests run each statement and compare its rows with the report's.
"""

from unitlens.plans.shared_sql import (
    ANCHORS, AVAIL, BANDS, CHANGES, INSTRUCTIONAL, MAT, ORG,
    PEERS, STATUS, TRAIL, UNIT_CHAIN, tertile_cutoffs_sql, with_ctes,
)

ORG_HIERARCHY_SQL = with_ctes([ORG], "SELECT * FROM org")

AVAILABILITY_LONG_SQL = with_ctes([AVAIL], "SELECT * FROM avail")

UNIT_METRIC_VALUES_SQL = with_ctes(UNIT_CHAIN, "SELECT * FROM umv")

METRIC_ANCHOR_YEARS_SQL = with_ctes(UNIT_CHAIN, "SELECT * FROM anchors")

METRIC_AT_ANCHOR_SQL = with_ctes(UNIT_CHAIN + [MAT], "SELECT * FROM mat")

TRAILING_SIX_YEARS_SQL = with_ctes(UNIT_CHAIN + [TRAIL], "SELECT * FROM trail")

PERIOD_CHANGES_SQL = with_ctes(UNIT_CHAIN + [TRAIL, CHANGES], "SELECT * FROM changes")

BENCHMARK_STATUS_SQL = with_ctes(UNIT_CHAIN + [TRAIL, CHANGES, STATUS], "SELECT * FROM status")

PEER_CUTOFFS_SQL = with_ctes(UNIT_CHAIN + [MAT, PEERS], "SELECT * FROM cutoffs")

TERTILE_BANDS_SQL = with_ctes(UNIT_CHAIN + [MAT, PEERS, BANDS], "SELECT * FROM bands")

COLLEGE_TREND_SQL = with_ctes(UNIT_CHAIN + [TRAIL, CHANGES, STATUS], f"""
SELECT t.level, t.college_code, t.metric, t."offset", y.year_name, t.value,
       s.change_1, s.change_5, s.status_1, s.status_5
FROM trail t LEFT JOIN fiscal_years y ON y.year_id = t.year_id
JOIN status s ON s.level = t.level AND s.college_code IS NOT DISTINCT FROM t.college_code
             AND s.dept_code IS NOT DISTINCT FROM t.dept_code AND s.metric = t.metric
WHERE t.metric <> 'Grad_Prof'
  AND (t.level = 'total' OR (t.level = 'college' AND t.college_code IN {INSTRUCTIONAL}))""")

DEPARTMENT_TREND_SQL = with_ctes(UNIT_CHAIN + [TRAIL, CHANGES, STATUS], f"""
SELECT t.level, t.college_code, t.dept_code, t.metric, t."offset", y.year_name, t.value,
       s.change_1, s.change_5, s.status_1, s.status_5
FROM trail t LEFT JOIN fiscal_years y ON y.year_id = t.year_id
JOIN status s ON s.level = t.level AND s.college_code IS NOT DISTINCT FROM t.college_code
             AND s.dept_code IS NOT DISTINCT FROM t.dept_code AND s.metric = t.metric
WHERE t.metric <> 'Grad_Prof' AND t.level IN ('dept', 'college') AND t.college_code IN {INSTRUCTIONAL}""")

UNIT_SCORECARD_SQL = with_ctes(UNIT_CHAIN + [MAT, PEERS, BANDS], f"""
, vis AS (
  SELECT college_code, max(value) FILTER (WHERE metric = 'Grad_Prof') AS mx FROM mat
  WHERE college_code IN {INSTRUCTIONAL} AND level IN ('dept', 'college') GROUP BY college_code
)
SELECT m.level, m.college_code, m.dept_code,
       CASE WHEN m.level = 'dept' THEN trim(d.level_4_display_name) END AS dept_name,
       m.metric, m.year_name, m.value, b.low_cutoff, b.high_cutoff, b.band,
       CASE WHEN m.metric = 'Grad_Prof' THEN coalesce(vis.mx <> 0, true) ELSE true END AS visible
FROM mat m
LEFT JOIN departments d ON d.level_4_code = m.dept_code
LEFT JOIN bands b ON m.level = 'dept' AND b.college_code = m.college_code AND b.dept_code = m.dept_code
                 AND b.metric = m.metric
LEFT JOIN vis ON vis.college_code = m.college_code
WHERE m.level IN ('dept', 'college') AND m.college_code IN {INSTRUCTIONAL}
  AND m.metric IN ('Undergraduates', 'Masters', 'Doctoral', 'Grad_Prof', 'V1', 'V2', 'V3', 'V4', 'V5')
""")

DEPARTMENT_PERIOD_MATRIX_SQL = f"""
SELECT level, college_code, dept_code, metric,
       sum(value) FILTER (WHERE "offset" = 5) AS y5, sum(value) FILTER (WHERE "offset" = 4) AS y4,
       sum(value) FILTER (WHERE "offset" = 3) AS y3, sum(value) FILTER (WHERE "offset" = 2) AS y2,
       sum(value) FILTER (WHERE "offset" = 1) AS y1, sum(value) FILTER (WHERE "offset" = 0) AS y0,
       max(change_1) AS change_1, max(change_5) AS change_5, max(status_1) AS status_1, max(status_5) AS status_5
FROM ({DEPARTMENT_TREND_SQL}) t
GROUP BY level, college_code, dept_code, metric"""

COLLEGE_PERIOD_MATRIX_SQL = f"""
SELECT level, college_code, metric,
       sum(value) FILTER (WHERE "offset" = 5) AS y5, sum(value) FILTER (WHERE "offset" = 4) AS y4,
       sum(value) FILTER (WHERE "offset" = 3) AS y3, sum(value) FILTER (WHERE "offset" = 2) AS y2,
       sum(value) FILTER (WHERE "offset" = 1) AS y1, sum(value) FILTER (WHERE "offset" = 0) AS y0
FROM ({COLLEGE_TREND_SQL}) t
GROUP BY level, college_code, metric"""

PROFESSIONAL_VISIBILITY_SQL = with_ctes(UNIT_CHAIN + [MAT], f"""
SELECT college_code, max(value) FILTER (WHERE metric = 'Grad_Prof') AS max_grad_prof,
       coalesce(max(value) FILTER (WHERE metric = 'Grad_Prof') <> 0, true) AS visible
FROM mat WHERE college_code IN {INSTRUCTIONAL} AND level IN ('dept', 'college')
GROUP BY college_code""")

ACTIVE_UNITS = """
act AS (
  SELECT college_code, dept_code, max(value) FILTER (WHERE metric = 'Undergraduates') AS undergraduates,
         max(value) FILTER (WHERE metric = 'Total_Student') AS total_student
  FROM mat WHERE level = 'dept' GROUP BY college_code, dept_code
  HAVING max(value) FILTER (WHERE metric = 'Undergraduates') > 0
     AND max(value) FILTER (WHERE metric = 'Total_Student') > 0
)"""

ACTIVE_UNITS_SQL = with_ctes(UNIT_CHAIN + [MAT, ACTIVE_UNITS], "SELECT * FROM act")

ENROLLED_UNITS = """
act AS (
  SELECT college_code, dept_code FROM mat WHERE level = 'dept' GROUP BY college_code, dept_code
  HAVING max(value) FILTER (WHERE metric = 'Total_Student') > 0
)"""


def switched_scorecard_sql(kept: str) -> str:
    """The scorecard whose department rows and peers are the departments of CTE ``act`` in ``kept``."""
    return with_ctes(UNIT_CHAIN + [MAT, kept], f"""
, tpeers AS (
  SELECT m.college_code, m.dept_code, m.metric, m.value FROM mat m
  JOIN act a ON a.college_code = m.college_code AND a.dept_code = m.dept_code
  WHERE m.level = 'dept' AND m.college_code IN {INSTRUCTIONAL} AND m.metric IN ('V1', 'V2', 'V3', 'V4', 'V5')
),
cut AS ({tertile_cutoffs_sql("tpeers", "metric", "value")}),
vis AS (
  SELECT college_code, max(value) FILTER (WHERE metric = 'Grad_Prof') AS mx FROM mat
  WHERE college_code IN {INSTRUCTIONAL} AND level IN ('dept', 'college') GROUP BY college_code
),
rows AS (
  SELECT m.* FROM mat m
  WHERE m.level = 'college'
     OR (m.level = 'dept' AND EXISTS (SELECT 1 FROM act a WHERE a.college_code = m.college_code
                                                          AND a.dept_code = m.dept_code))
)
SELECT m.level, m.college_code, m.dept_code,
       CASE WHEN m.level = 'dept' THEN trim(d.level_4_display_name) END AS dept_name,
       m.metric, m.year_name, m.value,
       CASE WHEN m.level = 'dept' AND m.metric IN ('V1', 'V2', 'V3', 'V4', 'V5') THEN c.low_cutoff END AS low_cutoff,
       CASE WHEN m.level = 'dept' AND m.metric IN ('V1', 'V2', 'V3', 'V4', 'V5') THEN c.high_cutoff END AS high_cutoff,
       CASE WHEN m.level <> 'dept' OR m.metric NOT IN ('V1', 'V2', 'V3', 'V4', 'V5') OR c.low_cutoff IS NULL THEN NULL
            WHEN m.value < c.low_cutoff THEN CASE WHEN m.metric = 'V1' THEN 'top' ELSE 'bottom' END
            WHEN m.value > c.high_cutoff THEN CASE WHEN m.metric = 'V1' THEN 'bottom' ELSE 'top' END
            ELSE 'middle' END AS band,
       CASE WHEN m.metric = 'Grad_Prof' THEN coalesce(vis.mx <> 0, true) ELSE true END AS visible
FROM rows m
LEFT JOIN departments d ON d.level_4_code = m.dept_code
LEFT JOIN cut c ON c.metric = m.metric
LEFT JOIN vis ON vis.college_code = m.college_code
WHERE m.college_code IN {INSTRUCTIONAL}
  AND m.metric IN ('Undergraduates', 'Masters', 'Doctoral', 'Grad_Prof', 'V1', 'V2', 'V3', 'V4', 'V5')""")


TEACHING_UNIT_SCORECARD_SQL = switched_scorecard_sql(ACTIVE_UNITS)

ENROLLED_UNIT_SCORECARD_SQL = switched_scorecard_sql(ENROLLED_UNITS)

_WIDE_METRICS = ("Undergraduates", "Masters", "Doctoral", "Grad_Prof", "V1", "V2", "V3", "V4", "V5")

SCORECARD_WIDE_SQL = "SELECT level, college_code, dept_code, " + ", ".join(
    f"max(value) FILTER (WHERE metric = '{m}') AS {m.lower()}, "
    f"max(year_name) FILTER (WHERE metric = '{m}') AS {m.lower()}_year" for m in _WIDE_METRICS
) + f"\nFROM ({UNIT_SCORECARD_SQL}) s GROUP BY level, college_code, dept_code"

BAND_PROFILE_SQL = f"""
SELECT college_code, dept_code,
       CAST(count(*) FILTER (WHERE metric IN ('V1', 'V2', 'V3', 'V4', 'V5') AND band = 'top') AS INTEGER) AS top,
       CAST(count(*) FILTER (WHERE metric IN ('V1', 'V2', 'V3', 'V4', 'V5') AND band = 'middle') AS INTEGER) AS middle,
       CAST(count(*) FILTER (WHERE metric IN ('V1', 'V2', 'V3', 'V4', 'V5') AND band = 'bottom') AS INTEGER) AS bottom,
       CAST(5 - count(*) FILTER (WHERE metric IN ('V1', 'V2', 'V3', 'V4', 'V5') AND band IS NOT NULL) AS INTEGER)
         AS unranked
FROM ({UNIT_SCORECARD_SQL}) s WHERE level = 'dept' GROUP BY college_code, dept_code"""

REPORT_ROW_ORDER_SQL = f"""
SELECT u.level, u.college_code, u.dept_code,
       CASE WHEN u.level = 'college'
            THEN coalesce(trim(u.college_code), '') || '-' || coalesce(trim(c.level_3_rc_administering_name), '') || '-All'
            ELSE coalesce(trim(u.dept_code), '') || '-' || coalesce(trim(d.level_4_display_name), '') END AS unit_label,
       CAST(row_number() OVER (PARTITION BY u.college_code
                               ORDER BY CASE WHEN u.level = 'college' THEN 1 ELSE 0 END,
                                        coalesce(trim(d.level_4_display_name), ''), u.dept_code) AS INTEGER) AS row_order
FROM (SELECT DISTINCT level, college_code, dept_code FROM ({UNIT_SCORECARD_SQL}) s) u
LEFT JOIN departments d ON u.level = 'dept' AND d.level_4_code = u.dept_code
LEFT JOIN colleges c ON c.level_3_code = u.college_code"""

ENROLLMENT_GROWTH_LEADERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY t.change_5 DESC, t.college_code, t.dept_code) AS INTEGER) AS rank,
       t.college_code, t.dept_code, t.change_5, b.change_5 AS inst_change_5, t.status_5
FROM (SELECT DISTINCT college_code, dept_code, change_5, status_5 FROM ({DEPARTMENT_TREND_SQL}) d
      WHERE level = 'dept' AND metric = 'Total_Student' AND change_5 IS NOT NULL) t
LEFT JOIN (SELECT change_5 FROM ({BENCHMARK_STATUS_SQL}) s WHERE level = 'total' AND metric = 'Total_Student') b
  ON true
QUALIFY rank <= 10"""

METRIC_PERIOD_LABELS_SQL = with_ctes([AVAIL, ANCHORS], """
SELECT a.metric, l.label, l.trend_order, a.anchor_year_name AS year_name
FROM anchors a JOIN (VALUES
  ('Total_Student', 'Total Fall Enrollment', 1), ('Undergraduates', 'Undergraduates Fall Enrollment', 2),
  ('Masters', 'Masters Fall Enrollment', 3), ('Doctoral', 'Doctoral Fall Enrollment', 4),
  ('V1', 'General Fund Budget/FY Admin SCH', 5), ('V2', 'Admin Based SCH per Rank Faculty FY', 6),
  ('V3', 'Tuition Revenue/Instructional Cost', 7), ('V4', 'Total Grants - 3 Year Average-PI-Real$', 8),
  ('V5', 'Total Grant PI Based/TS AF-FTE', 9), ('V6', 'Tenure System Faculty Headcount', 10),
  ('V7', 'Fixed Term Faculty Headcount', 11), ('V8', 'Other Academics Headcount', 12),
  ('V9', 'Tenure System New Hire Headcount', 13)) l(metric, label, trend_order) ON l.metric = a.metric""")

GROWTH_CONTRIBUTIONS_SQL = f"""
WITH t AS ({DEPARTMENT_TREND_SQL}),
e AS (
  SELECT level, college_code, dept_code, metric, max(value) FILTER (WHERE "offset" = 5) AS value_5,
         max(value) FILTER (WHERE "offset" = 0) AS value_0, max(change_5) AS change_5
  FROM t WHERE metric IN ('Total_Student', 'Undergraduates', 'Masters', 'Doctoral', 'V4', 'V6', 'V7', 'V9') GROUP BY ALL
)
SELECT d.college_code, d.dept_code, d.metric, d.value_5, d.value_0,
       (coalesce(d.value_0, 0) - coalesce(d.value_5, 0)) / c.value_5 AS contribution, c.change_5 AS college_change_5
FROM e d JOIN e c ON c.level = 'college' AND c.college_code = d.college_code AND c.metric = d.metric AND c.change_5 IS NOT NULL
WHERE d.level = 'dept' AND coalesce(d.value_0, d.value_5) IS NOT NULL"""

_EARLIER = "FROM (SELECT * FROM unit_facts WHERE loaded_at <= TIMESTAMPTZ '2020-12-01 00:00:00+00') f"

SCORECARD_REVISIONS_SQL = f"""
WITH a AS ({UNIT_SCORECARD_SQL.replace("FROM unit_facts", _EARLIER)}), b AS ({UNIT_SCORECARD_SQL}),
m AS (
  SELECT coalesce(a.level, b.level) AS level, coalesce(a.college_code, b.college_code) AS college_code,
         coalesce(a.dept_code, b.dept_code) AS dept_code, coalesce(a.metric, b.metric) AS metric,
         coalesce(a.year_name, b.year_name) AS year_name, a.value AS value_before, b.value AS value_now,
         b.value - a.value AS change, a.band AS band_before, b.band AS band_now
  FROM a FULL JOIN b ON a.level = b.level AND a.college_code = b.college_code AND a.metric = b.metric
                    AND coalesce(a.dept_code, '') = coalesce(b.dept_code, '')
)
SELECT * FROM m WHERE value_before IS NULL OR value_now IS NULL OR band_before IS DISTINCT FROM band_now
   OR abs(change) > 1e-9 * greatest(abs(value_before), abs(value_now))"""
