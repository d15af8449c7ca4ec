"""Plan checks: no Python in the hot path, no cartesian products, filters reach the scan."""

import os

import pytest

from unitlens import api

REPORTS = ["unit_scorecard", "college_trend", "department_trend", "cohort_scorecard",
           "college_cohort_trend", "workforce_composition", "workforce_change", "program_scorecard",
           "research_trend", "latest_metrics_extract", "section_index"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cartesian(spark, data_dir, name):
    text = plan_text(getattr(api, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_fact_filter_and_pruning_reach_scan(spark, data_dir):
    text = plan_text(api.unit_metric_values(spark, os.path.join(data_dir, "sf0.001")))
    scan = [line for line in text.splitlines() if "unit_facts.parquet" in line]
    assert scan and "row_id" in scan[0] and "In(row_id" in scan[0]


@pytest.fixture()
def full_metadata(spark):
    """Plan strings with untruncated scan metadata (pushed filters, read schema)."""
    key = "spark.sql.maxMetadataStringLength"
    old = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield
    spark.conf.set(key, old)


def scan_line(df, table: str) -> str:
    lines = [line for line in plan_text(df).splitlines() if f"{table}.parquet" in line]
    assert lines, table
    return lines[0]


def test_population_filter_reaches_scan(spark, data_dir, full_metadata):
    line = scan_line(api.cohort_rates(spark, os.path.join(data_dir, "sf0.001")), "student_entries")
    pushed = line.split("PushedFilters: ")[1].split("]")[0]
    assert "EqualTo(student_level,UN)" in pushed and "EqualTo(level_entry_status,FRST)" in pushed


@pytest.mark.parametrize("name", ["college_cohort_trend", "department_cohort_trend"])
def test_cohort_trends_scan_entries_once(spark, data_dir, name, full_metadata):
    # Without adaptive execution the plan shows the reuse that it would otherwise find at run time.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(getattr(api, name)(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("student_entries.parquet") == 1


def test_scans_read_only_needed_columns(spark, data_dir, full_metadata):
    base = os.path.join(data_dir, "sf0.001")
    schema = scan_line(api.approx_distinct_students(spark, base), "student_entries").split("ReadSchema: ")[1]
    assert schema.startswith("struct<pid:string,cohort:int,college_first:string>")
    schema = scan_line(api.unit_metric_values(spark, base), "unit_facts").split("ReadSchema: ")[1]
    assert schema.startswith("struct<year_id:int,row_id:int,auc_id:string,value:double,loaded_at:timestamp>")
    schema = scan_line(api.workforce_citizenship(spark, base), "positions").split("ReadSchema: ")[1]
    assert "anl_sal" in schema and "ethnc_nm" not in schema and "racial_cat_nm_1" not in schema


@pytest.mark.parametrize("name", ["student_entries_load", "positions_load", "cohort_population"])
def test_wide_rows_are_dealt_out_before_they_are_compared(spark, data_dir, name):
    text = plan_text(getattr(api, name)(spark, os.path.join(data_dir, "sf0.001")))
    before, after = text.split("Exchange ", 1)
    assert "Aggregate" in before and "Aggregate" not in after
