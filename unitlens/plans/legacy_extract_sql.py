"""Independent SQL of the legacy extract: one statement per report, named for what it computes.

DuckDB dialect over the warehouse tables registered as views under their names;
the tests run each statement and compare its rows with the report's.
"""

from unitlens.plans.shared_sql import (
    CURRENT_FACTS, LEGACY, ORG, PLACED, tertile_cutoffs_sql, with_ctes,
)

LATEST_METRICS_EXTRACT_SQL = with_ctes([CURRENT_FACTS, ORG, PLACED, LEGACY], "SELECT * FROM extract")

INTERPOLATED_CUTOFFS_SQL = with_ctes([CURRENT_FACTS, ORG, PLACED, LEGACY], """
SELECT metric, count(*) AS n, quantile_cont(value, 1.0 / 3) AS low_cutoff, quantile_cont(value, 2.0 / 3) AS high_cutoff
FROM extract WHERE level = 'dept' AND metric IN ('V1', 'V2', 'V3', 'V4', 'V5') GROUP BY metric""")

_BANDED = "('V1', 'V2', 'V3', 'V4', 'V5')"

LEGACY_SCORECARD_SQL = with_ctes([CURRENT_FACTS, ORG, PLACED, LEGACY], f"""
, cut AS ({tertile_cutoffs_sql(f"(SELECT * FROM extract WHERE level = 'dept' AND metric IN {_BANDED})", "metric", "value")}),
vis AS (SELECT college_code, max(value) FILTER (WHERE metric = 'Grad_Prof') AS mx FROM extract GROUP BY college_code)
SELECT e.level, e.college_code, e.dept_code, e.metric, e.year_name, e.value,
       CASE WHEN e.level = 'dept' AND e.metric IN {_BANDED} THEN c.low_cutoff END AS low_cutoff,
       CASE WHEN e.level = 'dept' AND e.metric IN {_BANDED} THEN c.high_cutoff END AS high_cutoff,
       CASE WHEN e.level <> 'dept' OR e.metric NOT IN {_BANDED} OR c.low_cutoff IS NULL THEN NULL
            WHEN e.value < c.low_cutoff THEN CASE WHEN e.metric = 'V1' THEN 'top' ELSE 'bottom' END
            WHEN e.value > c.high_cutoff THEN CASE WHEN e.metric = 'V1' THEN 'bottom' ELSE 'top' END
            ELSE 'middle' END AS band,
       CASE WHEN e.metric = 'Grad_Prof' THEN coalesce(vis.mx <> 0, true) ELSE true END AS visible
FROM extract e LEFT JOIN cut c ON c.metric = e.metric LEFT JOIN vis ON vis.college_code = e.college_code""")
