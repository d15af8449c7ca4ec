"""Independent SQL of the fact maintenance reports: one statement per report, named for what it computes.

DuckDB dialect over the warehouse tables registered as views under their names;
the tests run each statement and compare its rows with the report's.
"""

from unitlens.plans.shared_sql import (
    CURRENT_FACTS, with_ctes,
)

CURRENT_UNIT_FACTS_SQL = with_ctes([CURRENT_FACTS], "SELECT * FROM cur")

FACT_RESTATEMENTS_SQL = """
SELECT year_id, row_id, count(*) AS keys, count(*) FILTER (WHERE loads > 1) AS restated,
       min(first_load) AS first_load, max(last_load) AS last_load
FROM (SELECT year_id, row_id, auc_id, count(DISTINCT loaded_at) AS loads,
             min(loaded_at) AS first_load, max(loaded_at) AS last_load
      FROM unit_facts GROUP BY year_id, row_id, auc_id)
GROUP BY year_id, row_id"""

UNIT_FACTS_QUARANTINE_SQL = """
SELECT f.*, CASE WHEN y.year_id IS NULL THEN 'unknown_year'
                 WHEN m.rowid IS NULL THEN 'unknown_metric'
                 WHEN l.atoms IS NULL THEN 'unknown_unit'
                 WHEN f.value IS NULL THEN 'null_value' END AS reason
FROM (SELECT DISTINCT * FROM unit_facts) f
LEFT JOIN fiscal_years y ON y.year_id = f.year_id
LEFT JOIN unit_metrics m ON m.rowid = f.row_id
LEFT JOIN leaf_units l ON l.atoms = f.auc_id
WHERE y.year_id IS NULL OR m.rowid IS NULL OR l.atoms IS NULL OR f.value IS NULL"""

STUDENT_ENTRIES_LOAD_SQL = "SELECT DISTINCT * FROM student_entries"

POSITIONS_LOAD_SQL = "SELECT DISTINCT * FROM positions"

FACT_STORE_VERSIONS_SQL = """
WITH f AS (SELECT DISTINCT *, strftime(loaded_at, '%Y-%m') AS load_month FROM unit_facts),
n AS (SELECT year_id, row_id, auc_id, load_month, count(*) AS n FROM f GROUP BY ALL),
k AS (SELECT *, min(load_month) OVER (PARTITION BY year_id, row_id, auc_id) AS first_month FROM n),
m AS (SELECT load_month, CAST(sum(n) AS BIGINT) AS rows_loaded, count(*) FILTER (WHERE load_month = first_month) AS added,
             count(*) FILTER (WHERE load_month > first_month) AS replaced FROM k GROUP BY load_month)
SELECT CAST(row_number() OVER (ORDER BY load_month) AS INTEGER) AS version, *,
       CAST(sum(added) OVER (ORDER BY load_month) AS BIGINT) AS current_rows FROM m"""
