"""Legacy extract: latest-year unit metrics with null-propagating sums, staged with cutoffs.

Differs from the snapshot scorecard on purpose: no availability table (each
metric's year is the latest with any value), a missing contributing value makes
a sum missing, and a ratio needs a positive denominator.  A later report job
reads the staged tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitlens import catalog
from unitlens.functions.rules import in_list
from unitlens.operators.peers import (
    attach_benchmark, empirical_cutoffs, interpolated_cutoffs as interpolate, metric_visibility, tertile_band,
)
from unitlens.operators.periods import keep_latest_period
from unitlens.operators.rollup import HIERARCHY, base_metric_sums, derive_metrics
from unitlens.plans.unit_reports import current_facts_in_hierarchy
from unitlens.sources.sinks import read_staged, stage_extract
from unitlens.sources.tables import Warehouse


def latest_metrics_extract(wh: Warehouse) -> DataFrame:
    """Each department's and college's catalog metrics at the metric's latest year with any value."""
    def build():
        wide = base_metric_sums(current_facts_in_hierarchy(wh), catalog.BASE_METRIC_IDS,
                                skip_nulls=False, include_total=False)
        long = derive_metrics(wide, catalog.UNIT_METRICS, ["level", *HIERARCHY, "year_id"], guard="positive")
        latest = keep_latest_period(long, ["metric"])
        names = F.broadcast(wh.fiscal_years.select("year_id", "year_name"))
        return (latest.filter(in_list("college_code", catalog.INSTRUCTIONAL_COLLEGES))
                .join(names, "year_id", "left")
                .select("level", *HIERARCHY, "metric", "year_name", "value"))
    return wh.memo("latest_metrics_extract", build)


def interpolated_cutoffs(wh: Warehouse) -> DataFrame:
    """Legacy tertile cutoffs by linear interpolation over department values of the extract."""
    rows = latest_metrics_extract(wh).filter(
        (F.col("level") == "dept") & in_list("metric", catalog.BANDED_METRICS))
    return interpolate(rows, ["metric"]).select("metric", "n", "low_cutoff", "high_cutoff")


def stage_legacy_extract(wh: Warehouse, path: str) -> dict[str, str]:
    """Write the extract and its cutoffs side by side for the later report job."""
    return stage_extract({"latest_metrics_extract": latest_metrics_extract(wh),
                          "interpolated_cutoffs": interpolated_cutoffs(wh)}, path)


def scorecard_from_extract(extract: DataFrame) -> DataFrame:
    """The legacy report's scorecard, from an extract read back from its stage (or built in the same run).

    Cutoffs are recomputed from the extract's department rows by the empirical
    rule (not taken from the staged interpolated ones), department rows of the
    banded ratios get a band (top and bottom swap where lower is better), and
    professional enrollment is hidden for a college whose maximum is exactly 0.
    The extract has one row per unit and metric, so everything here is bounded
    by the department dimension.
    """
    dept = F.col("level") == "dept"
    banded = in_list("metric", catalog.BANDED_METRICS)
    cut = empirical_cutoffs(extract.filter(dept & banded), ["metric"]).drop("n")
    rows = attach_benchmark(extract, cut)
    rows = rows.withColumns({c: F.when(dept & banded, F.col(c)) for c in ("low_cutoff", "high_cutoff")})
    low_better = in_list("metric", catalog.LOW_IS_BETTER)
    rows = rows.withColumn("band", tertile_band(F.col("value"), F.col("low_cutoff"), F.col("high_cutoff"), low_better))
    grad = extract.withColumn("value", F.when(F.col("metric") == "Grad_Prof", F.col("value")))
    vis = metric_visibility(grad, ["college_code"]).select("college_code", F.col("visible").alias("_vis"))
    rows = rows.join(F.broadcast(vis), "college_code", "left").withColumn(
        "visible", F.when(F.col("metric") == "Grad_Prof", F.coalesce("_vis", F.lit(True))).otherwise(F.lit(True)))
    return rows.select("level", *HIERARCHY, "metric", "year_name", "value", "low_cutoff", "high_cutoff", "band",
                       "visible")


def legacy_scorecard(wh: Warehouse) -> DataFrame:
    """The legacy scorecard over the extract computed from the warehouse in this run."""
    return scorecard_from_extract(latest_metrics_extract(wh))


def legacy_report_from_stage(spark: SparkSession, path: str) -> DataFrame:
    """The later report job: read the staged extract and build the legacy scorecard from it."""
    return scorecard_from_extract(read_staged(spark, path, "latest_metrics_extract"))
