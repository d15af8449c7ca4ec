"""Report functions over a warehouse folder.

Each function takes a SparkSession and the folder holding the warehouse tables
(one Parquet table per name) and returns the report as a lazy DataFrame.  The
report logic lives in ``unitlens.plans``; these are the entry points a user or
a scheduler calls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from unitlens.plans import (
    audits, cohort_reports, coverage, fact_reports, jobs, legacy_extract, publish, report_tables, research_reports,
    unit_reports, workforce_reports,
)
from unitlens.operators.hierarchy import org_hierarchy as _org_hierarchy
from unitlens.sources.tables import Warehouse
from unitlens.streaming.fact_upsert import FactStore, start_fact_upsert
from unitlens.session import scratch_path


def org_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Leaf unit -> department -> managing college dimension."""
    wh = Warehouse(spark, base)
    return _org_hierarchy(wh.leaf_units, wh.departments, wh.colleges)


def current_unit_facts(spark: SparkSession, base: str) -> DataFrame:
    """The current version of every unit fact."""
    return fact_reports.current_unit_facts(Warehouse(spark, base))


def unit_facts_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Fact rows that cannot be reported, with the first failing check."""
    return fact_reports.unit_facts_quarantine(Warehouse(spark, base))


def fact_restatements(spark: SparkSession, base: str) -> DataFrame:
    """Restatement audit per fiscal year and metric."""
    return fact_reports.fact_restatements(Warehouse(spark, base))


def student_entries_load(spark: SparkSession, base: str) -> DataFrame:
    """Student entries with exact repeats once."""
    return fact_reports.student_entries_load(Warehouse(spark, base))


def positions_load(spark: SparkSession, base: str) -> DataFrame:
    """Position snapshots with exact repeats once."""
    return fact_reports.positions_load(Warehouse(spark, base))


def availability_long(spark: SparkSession, base: str) -> DataFrame:
    """Availability as one row per unit, metric id and year with a value."""
    return unit_reports.availability_long(Warehouse(spark, base))


def metric_anchor_years(spark: SparkSession, base: str) -> DataFrame:
    """Each catalog metric's anchor year."""
    return unit_reports.metric_anchor_years(Warehouse(spark, base))


def unit_metric_values(spark: SparkSession, base: str) -> DataFrame:
    """Catalog metrics per unit and year at every level."""
    return unit_reports.unit_metric_values(Warehouse(spark, base))


def metric_at_anchor(spark: SparkSession, base: str) -> DataFrame:
    """Each unit's metric value at the metric's anchor year."""
    return unit_reports.metric_at_anchor(Warehouse(spark, base))


def trailing_six_years(spark: SparkSession, base: str) -> DataFrame:
    """The anchor year and the five years before it."""
    return unit_reports.trailing_six_years(Warehouse(spark, base))


def period_changes(spark: SparkSession, base: str) -> DataFrame:
    """One- and five-year relative change from the anchor."""
    return unit_reports.period_changes(Warehouse(spark, base))


def benchmark_status(spark: SparkSession, base: str) -> DataFrame:
    """Changes judged against the institution's change."""
    return unit_reports.benchmark_status(Warehouse(spark, base))


def peer_cutoffs(spark: SparkSession, base: str) -> DataFrame:
    """Exact tertile cutoffs over department peers."""
    return unit_reports.peer_cutoffs(Warehouse(spark, base))


def approx_peer_cutoffs(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based tertile cutoffs for very large peer sets."""
    return unit_reports.approx_peer_cutoffs(Warehouse(spark, base))


def tertile_bands(spark: SparkSession, base: str) -> DataFrame:
    """Each peer department's band per scorecard ratio."""
    return unit_reports.tertile_bands(Warehouse(spark, base))


def professional_visibility(spark: SparkSession, base: str) -> DataFrame:
    """Whether each college shows professional enrollment."""
    return unit_reports.professional_visibility(Warehouse(spark, base))


def active_units(spark: SparkSession, base: str) -> DataFrame:
    """Departments with undergraduates and enrollment at their anchors."""
    return unit_reports.active_units(Warehouse(spark, base))


def unit_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """The latest-year unit scorecard with peer bands."""
    return unit_reports.unit_scorecard(Warehouse(spark, base))


def college_trend(spark: SparkSession, base: str) -> DataFrame:
    """Six-year trend for instructional colleges and the institution."""
    return unit_reports.college_trend(Warehouse(spark, base))


def department_trend(spark: SparkSession, base: str) -> DataFrame:
    """Six-year trend for departments and their college."""
    return unit_reports.department_trend(Warehouse(spark, base))


def college_period_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Trend matrix with offsets across."""
    return unit_reports.college_period_matrix(Warehouse(spark, base))


def department_period_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Department trend matrix with offsets across and each unit's changes."""
    return unit_reports.department_period_matrix(Warehouse(spark, base))


def enrollment_growth_leaders(spark: SparkSession, base: str) -> DataFrame:
    """Top ten departments by five-year enrollment growth."""
    return unit_reports.enrollment_growth_leaders(Warehouse(spark, base))


def metric_period_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labels, order and anchor year of the trend metrics."""
    return unit_reports.metric_period_labels(Warehouse(spark, base))


def scorecard_wide(spark: SparkSession, base: str) -> DataFrame:
    """One row per scorecard unit with each metric's value and year."""
    return unit_reports.scorecard_wide(Warehouse(spark, base))


def report_row_order(spark: SparkSession, base: str) -> DataFrame:
    """Display label and row order of scorecard units."""
    return unit_reports.report_row_order(Warehouse(spark, base))


def formatted_cells(spark: SparkSession, base: str) -> DataFrame:
    """Display text of every scorecard value."""
    return unit_reports.formatted_cells(Warehouse(spark, base))


def band_profile(spark: SparkSession, base: str) -> DataFrame:
    """Band counts per scorecard department."""
    return unit_reports.band_profile(Warehouse(spark, base))


def cohort_population(spark: SparkSession, base: str) -> DataFrame:
    """The reported first-time summer or fall undergraduate entries."""
    return cohort_reports.cohort_population(Warehouse(spark, base))


def latest_mature_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Latest cohort with a known six-year graduation outcome."""
    return cohort_reports.latest_mature_cohort(Warehouse(spark, base))


def cohort_rates(spark: SparkSession, base: str) -> DataFrame:
    """Entrants and outcome rates per cohort and unit."""
    return cohort_reports.cohort_rates(Warehouse(spark, base))


def time_to_degree(spark: SparkSession, base: str) -> DataFrame:
    """Graduates and mean years to degree per graduating cohort and unit."""
    return cohort_reports.time_to_degree(Warehouse(spark, base))


def cohort_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Banded outcome snapshot of the latest mature cohort."""
    return cohort_reports.cohort_scorecard(Warehouse(spark, base))


def completion_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Banded time-to-degree snapshot of the reported graduating cohort."""
    return cohort_reports.completion_scorecard(Warehouse(spark, base))


def college_cohort_trend(spark: SparkSession, base: str) -> DataFrame:
    """Six-period outcome trend for colleges and the institution."""
    return cohort_reports.college_cohort_trend(Warehouse(spark, base))


def department_cohort_trend(spark: SparkSession, base: str) -> DataFrame:
    """Six-period outcome trend for departments and colleges."""
    return cohort_reports.department_cohort_trend(Warehouse(spark, base))


def college_cohort_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Cohort outcome matrix for colleges and the institution, six periods across, with changes."""
    return cohort_reports.college_cohort_matrix(Warehouse(spark, base))


def department_cohort_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Cohort outcome matrix for departments and their college, six periods across, with changes."""
    return cohort_reports.department_cohort_matrix(Warehouse(spark, base))


def trailing_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Each college's own six-cohort window per outcome."""
    return cohort_reports.trailing_cohorts(Warehouse(spark, base))


def cohort_member_counts(spark: SparkSession, base: str) -> DataFrame:
    """Entries, persons and completers per cohort."""
    return cohort_reports.cohort_member_counts(Warehouse(spark, base))


def degree_unit_flows(spark: SparkSession, base: str) -> DataFrame:
    """Completers from entry college to degree college."""
    return cohort_reports.degree_unit_flows(Warehouse(spark, base))


def approx_distinct_students(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct persons per cohort and first college."""
    return cohort_reports.approx_distinct_students(Warehouse(spark, base))


def active_positions(spark: SparkSession, base: str) -> DataFrame:
    """Active positions with their classifications."""
    return workforce_reports.active_positions(Warehouse(spark, base))


def position_units(spark: SparkSession, base: str) -> DataFrame:
    """Active positions in their reporting units."""
    return workforce_reports.position_units(Warehouse(spark, base))


def workforce_composition(spark: SparkSession, base: str) -> DataFrame:
    """Headcount by year, group, unit and category."""
    return workforce_reports.workforce_composition(Warehouse(spark, base))


def workforce_change(spark: SparkSession, base: str) -> DataFrame:
    """Headcount change between two snapshot years."""
    return workforce_reports.workforce_change(Warehouse(spark, base))


def workforce_citizenship(spark: SparkSession, base: str) -> DataFrame:
    """Headcount by year, college and citizenship."""
    return workforce_reports.workforce_citizenship(Warehouse(spark, base))


def workforce_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Race or ethnicity breakdown tables per snapshot year, employee group and college."""
    return workforce_reports.workforce_breakdown(Warehouse(spark, base))


def workforce_change_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Five-year headcount difference tables per employee group and college."""
    return workforce_reports.workforce_change_breakdown(Warehouse(spark, base))


def unmapped_positions(spark: SparkSession, base: str) -> DataFrame:
    """Active positions that cannot be placed, per year."""
    return workforce_reports.unmapped_positions(Warehouse(spark, base))


def program_research_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed program research percentiles."""
    return research_reports.program_research_load(Warehouse(spark, base))


def dept_research_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed department research percentiles."""
    return research_reports.dept_research_load(Warehouse(spark, base))


def program_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Banded research percentiles of one release."""
    return research_reports.program_scorecard(Warehouse(spark, base))


def program_release_change(spark: SparkSession, base: str) -> DataFrame:
    """Program research index across the last three releases."""
    return research_reports.program_release_change(Warehouse(spark, base))


def research_trend(spark: SparkSession, base: str) -> DataFrame:
    """Department research index over three years."""
    return research_reports.research_trend(Warehouse(spark, base))


def research_index_by_college(spark: SparkSession, base: str) -> DataFrame:
    """Mean department research index per college and year."""
    return research_reports.research_index_by_college(Warehouse(spark, base))


def latest_metrics_extract(spark: SparkSession, base: str) -> DataFrame:
    """Legacy latest-year extract with null-propagating sums."""
    return legacy_extract.latest_metrics_extract(Warehouse(spark, base))


def interpolated_cutoffs(spark: SparkSession, base: str) -> DataFrame:
    """Legacy interpolated tertile cutoffs."""
    return legacy_extract.interpolated_cutoffs(Warehouse(spark, base))


def legacy_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Legacy scorecard: the latest-year extract with recomputed empirical cutoffs, bands and visibility."""
    return legacy_extract.legacy_scorecard(Warehouse(spark, base))


def section_index(spark: SparkSession, base: str) -> DataFrame:
    """Which report sections have rows for each college."""
    return coverage.section_index(Warehouse(spark, base))


def publish_scorecards(spark: SparkSession, base: str) -> DataFrame:
    """All scorecard and trend sections stacked as one dated cell table."""
    return publish.publish_scorecards(Warehouse(spark, base))


def teaching_unit_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """The unit scorecard restricted to teaching departments, with peers recomputed over them."""
    return unit_reports.unit_scorecard(Warehouse(spark, base), departments="teaching")


def enrolled_unit_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """The unit scorecard restricted to departments with enrollment, with peers recomputed over them."""
    return unit_reports.unit_scorecard(Warehouse(spark, base), departments="enrolled")


def cohort_report_table(spark: SparkSession, base: str) -> DataFrame:
    """The entering-cohort and time-to-degree tables as printed."""
    return report_tables.cohort_report_table(Warehouse(spark, base))


def research_report_table(spark: SparkSession, base: str) -> DataFrame:
    """The research table as printed."""
    return report_tables.research_report_table(Warehouse(spark, base))


def _read_back(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """A partitioned report with its columns in order; declared types keep codes such as 02 as text."""
    return spark.read.schema(", ".join(f"{name} {kind}" for name, kind in columns.items())).parquet(path).select(*columns)


def snapshot_report(spark: SparkSession, base: str) -> DataFrame:
    """Write today's snapshot report under the checkpoint root and return its printed cells."""
    out = jobs.write_snapshot_report(spark, base, scratch_path(spark, "snapshot_report"), dt.date.today())
    kinds = {"section_order": "int", "row_order": "int", "column_order": "int", "value": "double"}
    return _read_back(spark, out, {c: kinds.get(c, "string") for c in report_tables.CELL_COLUMNS})


def trend_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the trend reports under the checkpoint root and return their printed rows."""
    out = jobs.write_trend_report(spark, base, scratch_path(spark, "trend_report"))
    columns = ("report", "table_order", "metric", "level", "college_code", "dept_code", "row_order", "unit_label",
               *report_tables.PERIOD_COLUMNS, "change_5", "change_1", "status_5", "status_1")
    return _read_back(spark, out, {c: "int" if c.endswith("_order") else "string" for c in columns})


def cohort_metric_labels(spark: SparkSession, base: str) -> DataFrame:
    """Labels, order and latest period of the cohort metrics."""
    return cohort_reports.cohort_metric_labels(Warehouse(spark, base))


def trend_section_index(spark: SparkSession, base: str) -> DataFrame:
    """Which trend sections have rows for each college."""
    return coverage.trend_section_index(Warehouse(spark, base))


def workforce_turnover(spark: SparkSession, base: str) -> DataFrame:
    """Positions that stayed, departed and joined between consecutive snapshots."""
    return workforce_reports.workforce_turnover(Warehouse(spark, base))


def growth_contributions(spark: SparkSession, base: str) -> DataFrame:
    """Parts of each college's five-year change by department."""
    return unit_reports.growth_contributions(Warehouse(spark, base))


def scorecard_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Scorecard cells changed by facts loaded since December 2020."""
    return unit_reports.scorecard_revisions(Warehouse(spark, base))


def payroll_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Headcount, mix and pay effects behind each unit's payroll change."""
    return workforce_reports.payroll_drivers(Warehouse(spark, base))


def graduation_outlook(spark: SparkSession, base: str) -> DataFrame:
    """Projected six-year graduation of the cohorts too young to have it."""
    return cohort_reports.graduation_outlook(Warehouse(spark, base))


def reference_audit(spark: SparkSession, base: str) -> DataFrame:
    """Write the codes that no lookup table has under the checkpoint root and return the faults of each link."""
    return jobs.write_reference_audit(spark, base, scratch_path(spark, "reference_audit"))


def suspect_facts(spark: SparkSession, base: str) -> DataFrame:
    """Facts that break with the other years of their unit and metric."""
    return audits.suspect_facts(Warehouse(spark, base))


def scorecard_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Why department cells of the unit scorecard are blank."""
    return audits.scorecard_gaps(Warehouse(spark, base))


def fact_store_versions(spark: SparkSession, base: str) -> DataFrame:
    """Load the facts month by month into a new versioned store and report what each load changed."""
    store = jobs.load_fact_months(spark, base, scratch_path(spark, "fact_store"))
    return fact_reports.fact_store_versions(Warehouse(spark, base), store)


def unit_facts_stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Stream the fact table into a fresh current-fact store and return the current table.

    The store and the stream checkpoint go to a new folder under the cluster's
    checkpoint root; the stream reads every file available now and stops.
    """
    run = scratch_path(spark, "fact_upsert")
    store = FactStore(f"{run}/store")
    source = f"{base.rstrip('/')}/unit_facts.parque[t]"
    query = start_fact_upsert(spark, source, store, f"{run}/checkpoint")
    query.awaitTermination()
    return store.current(spark)
