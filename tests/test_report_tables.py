"""Printed cells, run parameters, staff turnover and the laws of the split and revised figures; all rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from test_cases import entry, hierarchy_tables, position, write
from unitlens import api
from unitlens.functions.formats import format_value
from unitlens.plans import cohort_reports, publish, report_tables, unit_reports
from unitlens.sources.tables import Warehouse


@pytest.mark.parametrize("fmt, value, text", [
    ("count", 1234567.5, "1,234,568"), ("count", -0.4, "0"), ("count", -2.5, "-3"), ("decimal1", 12.25, "12.3"),
    ("decimal2", 6.165, "6.17"), ("decimal2", 1.005, "1.01"), ("currency", -1500.0, "-$1,500"), ("percent", 0.285, "29%"),
    ("percent1", -0.0655, "-6.6%"), ("percent1", 0.0, "0.0%"), ("decimal1", None, "")])
def test_cell_formats(spark, fmt, value, text):
    assert spark.range(1).select(format_value(F.lit(value).cast("double"), fmt)).first()[0] == text


def test_run_parameters_must_have_one_value(spark, scratch):
    write(spark, scratch, "report_parameters", [("ONE", "a"), ("ONE", " a "), ("TWO", "a"), ("TWO", "b")])
    wh = Warehouse(spark, scratch)
    assert spark.range(1).select(report_tables.run_parameter(wh, "ONE")).first()[0] == "a"
    for name in ("TWO", "NONE"):
        with pytest.raises(Exception, match=f"parameter {name} must have exactly one value"):
            spark.range(1).select(report_tables.run_parameter(wh, name)).collect()


def test_turnover_follows_each_position(spark, scratch):
    hierarchy_tables(spark, scratch)
    write(spark, scratch, "unit_crosswalk", [("HRD000100", "1000001"), ("HRD000200", "1000002"), ("HRD000300", "9999999")])
    write(spark, scratch, "positions", [
        position(1, "2015", "A"), position(1, "2016", "A"),                    # stays
        position(2, "2015", "A"), position(2, "2016", "A", dept="D0002"),      # moves within the college
        position(3, "2015", "A"), position(3, "2016", "A", cat="S"),           # changes its employee group
        position(4, "2015", "A"), position(4, "2016", "A", dept="D0003"),      # moves where no unit is known
        position(5, "2015", "A"), position(5, "2018", "A"),                    # away for one snapshot
        position(6, "2016", "A"), position(6, "2016", "A"),                    # new, and repeated
    ])
    found = {(r.from_year, r.employee_group[0], r.level, r.dept_code): (r.opening, r.stayed, r.departed, r.joined, r.closing)
             for r in api.workforce_turnover(spark, scratch).collect()}
    assert found[("2015", "1", "dept", "10001")] == (5, 1, 4, 1, 2)
    assert found[("2015", "1", "dept", "10002")] == (0, 0, 0, 1, 1)
    assert found[("2015", "1", "college", None)] == found[("2015", "1", "total", None)] == (5, 2, 3, 1, 3)
    assert found[("2015", "4", "dept", "10001")] == (0, 0, 0, 1, 1)
    # 2018 is the snapshot after 2016.
    assert found[("2016", "1", "total", None)] == (3, 0, 3, 1, 1)


def test_contributions_add_up_to_the_change(spark, data_dir):
    parts = api.growth_contributions(spark, os.path.join(data_dir, "sf0.001"))
    sums = parts.groupBy("college_code", "metric").agg(F.sum("contribution").alias("s"), F.max("college_change_5").alias("c")).collect()
    assert sums and all(r.s == pytest.approx(r.c, abs=1e-9) for r in sums)


def test_nothing_is_revised_after_every_load(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    later, earlier = (dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc) for year in (2100, 1990))
    assert unit_reports.scorecard_revisions(wh, later).count() == 0
    rows = unit_reports.scorecard_revisions(wh, earlier)
    assert rows.filter("value_before IS NULL AND change IS NULL").count() == rows.count() == unit_reports.unit_scorecard(wh).count()


def test_kept_cohort_figures_need_no_entries(spark, scratch):
    """Repeated entries, null outcomes and a null unit among them."""
    placed = entry("A1", 2010, 100.0, grad="2013-2014", ttd=4.0)
    write(spark, scratch, "student_entries", [
        placed, placed, entry("A2", 2010, None), entry("A3", 2011, 0.0, grad="2013-2014"), (*placed[:6], None, None, None, None, *placed[10:])])
    plain, kept = Warehouse(spark, scratch), Warehouse(spark, scratch)
    publish.materialize_cohorts(kept)
    for figures in (cohort_reports.cohort_rates, lambda wh: cohort_reports.time_to_degree(wh, beside_rates=True)):
        rows = figures(kept)
        assert "student_entries" not in rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() >= 3 and rows.columns == figures(plain).columns
        assert sorted(map(str, rows.collect())) == sorted(map(str, figures(plain).collect()))
