"""Coverage index: which report sections have rows for each college."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitlens.operators.ordering import section_summary, sequence_global
from unitlens.operators.reshape import union_distinct
from unitlens.plans import cohort_reports, research_reports, unit_reports
from unitlens.sources.tables import Warehouse

def coverage_index(sections: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Per college and section with rows: running position, section count and first section.

    ``sections`` are in display order; each frame has a ``college_code``.  The
    position is numbered on the (college x section) list, whose size is bounded by
    the college dimension, never on report rows.
    """
    parts = [rows.select("college_code", F.lit(name).alias("section"), F.lit(order).alias("section_order"))
             for order, (name, rows) in enumerate(sections, start=1)]
    present = union_distinct(parts).filter(F.col("college_code").isNotNull())
    positioned = sequence_global(present, ["college_code", "section_order"])
    return positioned.join(section_summary(present), "college_code", "inner").select(
        "college_code", "section", F.col("section_order").cast("int"), "position",
        "sections_in_college", "first_section")


def section_index(wh: Warehouse) -> DataFrame:
    """The sections of the snapshot report.

    Each section gives its rows before banding: banding only adds columns, so these have
    the same colleges as the scorecards themselves without computing their cutoffs.
    """
    depts, colleges = unit_reports.scorecard_rows(wh)
    entered, finished = cohort_reports.snapshot_colleges(wh)
    return coverage_index([
        ("unit_metrics", depts.select("college_code").unionByName(colleges.select("college_code"))),
        ("research", research_reports.release_programs(wh)),
        ("entering_cohort", entered),
        ("completion", finished),
    ])


def trend_section_index(wh: Warehouse) -> DataFrame:
    """The sections of the trend reports, from their rows before changes are judged."""
    return coverage_index([
        ("unit_trend", unit_reports.department_trend_rows(wh)),
        ("research", research_reports.dept_research_load(wh)),
        ("cohort_trend", cohort_reports.cohort_trend_colleges(wh)),
    ])
