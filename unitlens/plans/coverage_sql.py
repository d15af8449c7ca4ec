"""Independent SQL of the coverage index, composed from the four sections' own statements."""

from unitlens.plans.cohort_reports_sql import COHORT_SCORECARD_SQL, COMPLETION_SCORECARD_SQL, DEPARTMENT_COHORT_TREND_SQL
from unitlens.plans.research_reports_sql import PROGRAM_SCORECARD_SQL, RESEARCH_TREND_SQL
from unitlens.plans.unit_reports_sql import DEPARTMENT_TREND_SQL, UNIT_SCORECARD_SQL


def coverage_sql(sections: dict[str, str]) -> str:
    """Number the sections present per college; ``sections`` are in order, each a statement with a college_code."""
    present = " UNION ".join(f"SELECT college_code, '{name}' AS section, {i} AS section_order FROM ({sql}) s{i}"
                             for i, (name, sql) in enumerate(sections.items(), start=1))
    return f"""
WITH present AS ({present}), p AS (SELECT * FROM present WHERE college_code IS NOT NULL)
SELECT college_code, section, CAST(section_order AS INTEGER) AS section_order,
       CAST(row_number() OVER (ORDER BY college_code, section_order) AS INTEGER) AS position,
       CAST(count(*) OVER (PARTITION BY college_code) AS INTEGER) AS sections_in_college,
       first_value(section) OVER (PARTITION BY college_code ORDER BY section_order) AS first_section
FROM p"""


SECTION_INDEX_SQL = coverage_sql({"unit_metrics": UNIT_SCORECARD_SQL, "research": PROGRAM_SCORECARD_SQL,
                                  "entering_cohort": COHORT_SCORECARD_SQL, "completion": COMPLETION_SCORECARD_SQL})

TREND_SECTION_INDEX_SQL = coverage_sql({"unit_trend": DEPARTMENT_TREND_SQL, "research": RESEARCH_TREND_SQL,
                                        "cohort_trend": DEPARTMENT_COHORT_TREND_SQL})
