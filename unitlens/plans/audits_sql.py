"""Independent SQL of the audits: one statement per check, named for what it computes.

DuckDB dialect over the warehouse tables registered as views under their names;
the tests run each statement and compare its rows with the report's.
"""

from unitlens.plans.shared_sql import CURRENT_FACTS, INSTRUCTIONAL, ORG, UNIT_CHAIN, with_ctes

_LINKS = (
    ("leaf_units", "level4", "departments", "level_4_code"), ("student_entries", "dept_first", "departments", "level_4_code"),
    ("student_entries", "dept_degree", "departments", "level_4_code"), ("departments", "manage_level_3", "colleges", "level_3_code"),
    ("student_entries", "college_first", "colleges", "level_3_code"), ("student_entries", "college_degree", "colleges", "level_3_code"),
    ("unit_crosswalk", "aggregated_unit_code", "leaf_units", "atoms"), ("unit_facts", "auc_id", "leaf_units", "atoms"),
    ("unit_facts", "row_id", "unit_metrics", "rowid"), ("unit_facts", "year_id", "fiscal_years", "year_id"),
    ("positions", "dept_code", "unit_crosswalk", "detail_text"),
)


def _link_sql(table: str, column: str, parent: str, code: str) -> str:
    looked_up = "mau_code || dept_code || '00'" if table == "positions" else column
    missing = f"c IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{code} = c)"
    return f"""
SELECT '{table}.{column}' AS child, '{parent}.{code}' AS parent, count(*) AS n_rows, count(*) FILTER (WHERE c IS NULL) AS null_rows,
       count(*) FILTER (WHERE orphan) AS orphan_rows, count(DISTINCT c) FILTER (WHERE orphan) AS orphan_codes,
       (SELECT count(DISTINCT {code}) FROM {parent} WHERE {code} NOT IN (SELECT {looked_up} FROM {table} WHERE {looked_up} IS NOT NULL)) AS unused_codes
FROM (SELECT c, {missing} AS orphan FROM (SELECT {looked_up} AS c FROM {table}))"""


REFERENCE_AUDIT_SQL = " UNION ALL ".join(_link_sql(*link) for link in _LINKS)

SUSPECT_FACTS_SQL = with_ctes([CURRENT_FACTS, ORG], """
, others AS (
  SELECT f.year_id, f.row_id, f.auc_id, f.value, median(o.value) AS typical
  FROM cur f JOIN cur o ON o.auc_id = f.auc_id AND o.row_id = f.row_id AND o.year_id <> f.year_id
  WHERE f.value IS NOT NULL AND o.value IS NOT NULL
  GROUP BY f.year_id, f.row_id, f.auc_id, f.value HAVING count(*) >= 4
),
kinds AS (
  SELECT *, CASE WHEN sign(value) <> sign(typical) THEN 'sign' WHEN abs(value) > 3 * abs(typical) THEN 'high'
                 WHEN 3 * abs(value) < abs(typical) THEN 'low' END AS kind
  FROM others WHERE value <> 0 AND typical <> 0
)
SELECT k.year_id, k.row_id, k.auc_id, org.college_code, org.dept_code, k.value, k.typical, k.kind
FROM kinds k LEFT JOIN org ON org.auc_id = k.auc_id WHERE kind IS NOT NULL""")

SCORECARD_GAPS_SQL = with_ctes(UNIT_CHAIN, f"""
, cells AS (
  SELECT DISTINCT o.college_code, o.dept_code, p.metric FROM org o, pairs p
  WHERE o.college_code IN {INSTRUCTIONAL} AND p.metric IN ('Undergraduates', 'Masters', 'Doctoral', 'Grad_Prof', 'V1', 'V2', 'V3', 'V4', 'V5')
),
blank AS (
  SELECT c.* FROM cells c LEFT JOIN anchors a ON a.metric = c.metric
  WHERE NOT EXISTS (SELECT 1 FROM umv u WHERE u.level = 'dept' AND u.college_code = c.college_code AND u.dept_code = c.dept_code
                                          AND u.metric = c.metric AND u.year_id = a.anchor_year_id)
),
states AS (
  SELECT b.college_code, b.dept_code, b.metric, p.input_id, any_value(ba.a) AS base, count(s.year_id) AS facts, count(s.value) AS vals
  FROM blank b JOIN pairs p ON p.metric = b.metric LEFT JOIN base_anchor ba ON ba.row_id = p.input_id
  LEFT JOIN anchors a ON a.metric = b.metric
  LEFT JOIN placed s ON s.college_code = b.college_code AND s.dept_code = b.dept_code AND s.row_id = p.input_id AND s.year_id = a.anchor_year_id
  GROUP BY ALL
),
reasons AS (
  SELECT college_code, dept_code, metric, min(input_id) FILTER (WHERE base IS NULL) AS r0, min(input_id) FILTER (WHERE facts = 0) AS r1,
         min(input_id) FILTER (WHERE vals = 0) AS r2,
         CASE metric WHEN 'V1' THEN 37 WHEN 'V2' THEN 153 WHEN 'V3' THEN 883 WHEN 'V5' THEN 81 END AS r3
  FROM states GROUP BY ALL
)
SELECT r.college_code, r.dept_code, r.metric,
       CASE WHEN r0 IS NOT NULL THEN 'no_anchor' WHEN r1 IS NOT NULL THEN 'no_fact' WHEN r2 IS NOT NULL THEN 'null_value' ELSE 'zero_denominator' END AS reason,
       coalesce(r0, r1, r2, r3) AS row_id,
       (SELECT arg_max(y.year_name, y.year_id) FROM umv u JOIN fiscal_years y ON y.year_id = u.year_id
        WHERE u.level = 'dept' AND u.college_code = r.college_code AND u.dept_code = r.dept_code AND u.metric = r.metric) AS last_year_name
FROM reasons r""")
