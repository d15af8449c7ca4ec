"""Publish every scorecard and trend table as one dated dataset.

The dataset is divided by run date, section and college; a run overwrites only
the partitions it rewrites.  Shared aggregates are materialised once in the
cluster's checkpoint folder so the many sections do not rescan the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitlens.functions.formats import stamp_run
from unitlens.operators.reshape import stack_tables
from unitlens.plans import cohort_reports, research_reports, unit_reports, workforce_reports
from unitlens.sources.sinks import overwrite_partitions
from unitlens.sources.tables import Warehouse

PARTITIONS = ("run_date", "section", "college_code")


def report_sections(wh: Warehouse) -> dict[str, DataFrame]:
    return {
        "unit_scorecard": unit_reports.unit_scorecard(wh),
        "college_trend": unit_reports.college_trend(wh),
        "department_trend": unit_reports.department_trend(wh),
        "cohort_scorecard": cohort_reports.cohort_scorecard(wh),
        "completion_scorecard": cohort_reports.completion_scorecard(wh),
        "college_cohort_trend": cohort_reports.college_cohort_trend(wh),
        "department_cohort_trend": cohort_reports.department_cohort_trend(wh),
        "workforce_composition": workforce_reports.workforce_composition(wh),
        "workforce_change": workforce_reports.workforce_change(wh),
        "program_scorecard": research_reports.program_scorecard(wh),
        "research_trend": research_reports.research_trend(wh),
    }


def materialize_cohorts(wh: Warehouse) -> None:
    """Checkpoint the cohort rates and times to degree, which are bounded by the units and cohorts.

    They are written as one table, so the entries are scanned and shuffled once for both.
    """
    rates, degrees = cohort_reports.cohort_rates(wh), cohort_reports.time_to_degree(wh, beside_rates=True)
    both = stack_tables([df.withColumn("_of", F.lit(name)) for name, df in (("rates", rates), ("degrees", degrees))]).checkpoint()
    of_rates, of_degrees = (both.filter(F.col("_of") == name).select(*df.columns) for name, df in (("rates", rates), ("degrees", degrees)))
    wh.put("cohort_rates", of_rates)
    for beside_rates in (False, True):
        wh.put(("time_to_degree", beside_rates), of_degrees)


def materialize_units(wh: Warehouse) -> None:
    """Checkpoint the unit metrics, which are bounded by the units, years and catalog."""
    wh.put("unit_metric_values", unit_reports.unit_metric_values(wh).checkpoint())


def materialize_shared(wh: Warehouse) -> None:
    """Checkpoint the aggregates many sections read, cutting their lineage.

    All are bounded by the dimensions; the headcounts serve the composition and its change.
    """
    materialize_cohorts(wh)
    materialize_units(wh)
    headcounts = workforce_reports.workforce_composition(wh)
    wh.put(workforce_reports.composition_key(), headcounts.checkpoint())


def publish_scorecards(wh: Warehouse, run_date: dt.date | str = "2020-10-01",
                       version: str | None = None) -> DataFrame:
    """All sections stacked into one long cell table, tagged with run date and section.

    ``version`` (the source data version the run read) is carried as
    ``data_version`` on every row; the column is always present (null when no
    version is given) so runs with and without one share a schema.
    """
    parts = [df.withColumn("section", F.lit(name)) for name, df in report_sections(wh).items()]
    out = stack_tables(parts).withColumn("run_date", stamp_run(run_date))
    return out.withColumn("data_version", F.lit(None if version is None else str(version)).cast("string"))


def publish_job(wh: Warehouse, path: str, run_date: dt.date | str, materialize: bool = True,
                version: str | None = None) -> str:
    """Write the dated dataset, replacing only this run's (run_date, section, college) partitions."""
    if materialize:
        from unitlens.session import checkpoint_root
        checkpoint_root(wh.spark)
        materialize_shared(wh)
    return overwrite_partitions(publish_scorecards(wh, run_date, version), path, PARTITIONS)
