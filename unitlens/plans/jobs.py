"""Batch jobs that write report tables.

Each job builds its plan from one warehouse folder and writes to a path the
caller names.  Writes overwrite, so a rerun replaces the table instead of
appending: what a new run lacks is gone from the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from unitlens.functions.formats import stamp_run
from unitlens.plans import audits, cohort_reports, fact_reports, legacy_extract, report_tables, unit_reports
from unitlens.plans.publish import PARTITIONS, materialize_cohorts, materialize_units
from unitlens.session import checkpoint_root
from unitlens.sources.lookups import load_lookup
from unitlens.sources.sinks import overwrite_partitions, write_table
from unitlens.sources.tables import Warehouse
from unitlens.streaming.fact_upsert import FactStore


def write_unit_scorecard(spark: SparkSession, base: str, out: str, departments: str = "all") -> str:
    """The latest-year scorecard (with its department switch), partitioned by college."""
    return write_table(unit_reports.unit_scorecard(Warehouse(spark, base), departments), out, ["college_code"])


def write_college_trend(spark: SparkSession, base: str, out: str) -> str:
    """The college trend table, partitioned by college (the institution lands in the null partition)."""
    return write_table(unit_reports.college_trend(Warehouse(spark, base)), out, ["college_code"])


def write_department_trend(spark: SparkSession, base: str, out: str) -> str:
    """The department trend table, partitioned by college."""
    return write_table(unit_reports.department_trend(Warehouse(spark, base)), out, ["college_code"])


def write_cohort_trends(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    wh = Warehouse(spark, base)
    return {
        "college_cohort_trend": write_table(cohort_reports.college_cohort_trend(wh), f"{out}/college_cohort_trend"),
        "department_cohort_trend": write_table(cohort_reports.department_cohort_trend(wh),
                                               f"{out}/department_cohort_trend", partition_by=["college_code"]),
    }


def write_snapshot_report(spark: SparkSession, base: str, out: str, run_date: dt.date | str, glossary: str | None = None,
                          materialize: bool = True) -> str:
    """The printed snapshot report, divided by run date, section and college.

    A run replaces only the partitions it writes.  ``glossary`` names a headed CSV file of
    terms to print instead of the warehouse's own.  Figures, cutoffs and labels all start from
    the units' sums; with ``materialize`` these are computed once, in the checkpoint folder.
    """
    terms, wh = None if glossary is None else load_lookup(spark, glossary), Warehouse(spark, base)
    if materialize:
        checkpoint_root(spark)
        materialize_cohorts(wh)
        materialize_units(wh)
    report = report_tables.snapshot_report(wh, terms).withColumn("run_date", stamp_run(run_date))
    return overwrite_partitions(report, out, PARTITIONS)


def write_trend_report(spark: SparkSession, base: str, out: str) -> str:
    """The printed trend reports, divided by report and college (the institution lands in the null partition)."""
    return write_table(report_tables.trend_report(Warehouse(spark, base)), out, ["report", "college_code"])


def load_student_entries(spark: SparkSession, base: str, out: str) -> str:
    """Clean student entries (exact repeats once), partitioned by entering cohort."""
    return write_table(fact_reports.student_entries_load(Warehouse(spark, base)), out, partition_by=["cohort"])


def load_positions(spark: SparkSession, base: str, out: str) -> str:
    """Clean position snapshots (exact repeats once), partitioned by snapshot year."""
    return write_table(fact_reports.positions_load(Warehouse(spark, base)), out, partition_by=["cyear"])


def quarantine_unit_facts(spark: SparkSession, base: str, quarantine_out: str, clean_out: str) -> dict[str, str]:
    """Split the facts: rows failing a check with their reason, and rows passing every check."""
    wh = Warehouse(spark, base)
    return {
        "quarantine": write_table(fact_reports.unit_facts_quarantine(wh), quarantine_out,
                                  partition_by=["reason"]),
        "clean": write_table(fact_reports.reportable_unit_facts(wh), clean_out, partition_by=["year_id"]),
    }


def write_reference_audit(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write every code that its lookup table lacks, with its rows, divided by link; return the summary of the links.

    The tables are read once: codes are counted into a checkpoint that both results start from.
    """
    wh = Warehouse(spark, base)
    codes = audits.reference_codes(wh).checkpoint()
    write_table(audits.orphan_codes(codes), out, ["child"])
    return audits.reference_audit(wh, codes)


def refresh_current_facts(spark: SparkSession, base: str, store_path: str, load_id: str,
                          compact_out: str | None = None) -> FactStore:
    """Upsert one fact extract into the current fact store; optionally write the table for outside readers.

    Rerunning with the same ``load_id`` changes nothing; a different load id adds a
    load, and the latest ``loaded_at`` still wins.
    """
    store = FactStore(store_path)
    store.upsert(Warehouse(spark, base).unit_facts, load_id)
    if compact_out:
        store.compact(spark, compact_out)
    return store


def load_fact_months(spark: SparkSession, base: str, store_path: str, keep_apart: int = 12) -> FactStore:
    """Load the facts month by month of ``loaded_at`` (UTC), one version each, and merge all but the newest months.

    A rerun adds only months that are not in the store yet.
    """
    store = FactStore(store_path)
    store.upsert_each(Warehouse(spark, base).unit_facts, fact_reports.load_month())
    store.merge(spark, max(store.version(spark) - keep_apart, 1))
    return store


def stage_latest_metrics(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Write the legacy extract and its interpolated cutoffs side by side."""
    return legacy_extract.stage_legacy_extract(Warehouse(spark, base), out)
