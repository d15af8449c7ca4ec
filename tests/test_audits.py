"""Audits, projections and payroll effects on small tables worked out by hand."""

import os

import pytest
from pyspark.sql import functions as F

from unitlens import api, catalog
from unitlens.plans import audits, cohort_reports, jobs
from unitlens.sources.tables import Warehouse


@pytest.fixture()
def wh(spark, data_dir):
    return Warehouse(spark, os.path.join(data_dir, "sf0.001"))


def _facts(spark, series):
    """Facts of unit and metric with one value a year from 1 up, all loaded at once."""
    rows = [(year, row, unit, value) for (unit, row), values in series.items() for year, value in enumerate(values, 1)]
    return spark.createDataFrame(rows, "year_id int, row_id int, auc_id string, value double").withColumn("loaded_at", F.timestamp_seconds(F.lit(0)))


def test_suspect_facts(spark, wh):
    series = {("a", 1): [10.0, 11.0, 12.0, 13.0, 120.0], ("a", 2): [10.0, 11.0, 12.0, 120.0], ("b", 1): [5.0, 5.0, -5.0, 5.0, 5.0, 0.0],
              ("b", 2): [9.0, 9.0, 9.0, 9.0, 2.0, None], ("b", 3): [0.0, 0.0, 0.0, 0.0, 7.0], ("c", 1): [1.0, 3.0, 3.0, 3.0, 9.0]}

    def found(factor):
        scaled = {key: [None if v is None else v * factor for v in values] for key, values in series.items()}
        wh.unit_facts = _facts(spark, scaled)
        return {(r.auc_id, r.row_id, r.year_id): (r.value / factor, r.typical / factor, r.kind) for r in audits.suspect_facts(wh).collect()}
    # Three times as high is not suspect, nor is a third; a unit outside the hierarchy stays.
    expected = {("a", 1, 5): (120.0, 11.5, "high"), ("b", 1, 3): (-5.0, 5.0, "sign"), ("b", 2, 5): (2.0, 9.0, "low")}
    assert found(1) == expected
    assert found(4) == expected


def test_payroll_effects_add_up(spark, data_dir):
    for extract in ("sf0.01", "odd"):
        rows = api.payroll_drivers(spark, os.path.join(data_dir, extract)).collect()
        assert rows and all(abs(r.headcount_effect + r.mix_effect + r.pay_effect - (r.pay_after - r.pay_before)) < 0.01 for r in rows)
        for total in (r for r in rows if r.level == "total"):
            assert total.headcount_after == sum(r.headcount_after for r in rows if r.level == "dept")


def test_gaps_complete_the_scorecard(spark, data_dir):
    for extract in ("sf0.01", "odd"):
        base = os.path.join(data_dir, extract)
        cells = api.unit_scorecard(spark, base).filter("level = 'dept'").select("college_code", "dept_code", "metric")
        gaps = api.scorecard_gaps(spark, base).select("college_code", "dept_code", "metric")
        both = gaps.union(cells)
        departments = api.org_hierarchy(spark, base).filter(F.col("college_code").isin(*catalog.INSTRUCTIONAL_COLLEGES))
        assert both.count() == both.distinct().count() == 9 * departments.select("college_code", "dept_code").distinct().count()


def test_outlook_scales_the_latest_outcome(spark, wh):
    def row(cohort, n, level="college", **rates):
        return (level, "02", None, cohort, n, *[rates.get(o) for o in ("persist1", "persist2", "persist3", "grad4", "grad5", "grad6")])
    rows = [row(2010, 9, persist1=90.0, grad6=40.0), row(2011, 9, persist1=80.0, grad6=60.0), row(2005, 9, persist1=10.0, grad6=100.0),
            row(2012, 50, persist1=85.0), row(2013, 40), row(2011, 9, "total", grad6=60.0)]
    wh.put("cohort_rates", spark.createDataFrame(rows, "level string, college_code string, dept_code string, cohort int, n long, persist1 double, "
                                                       "persist2 double, persist3 double, grad4 double, grad5 double, grad6 double"))
    found = {r.cohort: r for r in cohort_reports.graduation_outlook(wh).collect()}
    assert set(found) == {2012, 2013}
    assert (found[2012].basis, found[2012].projected_grad6, found[2012].expected_graduates) == ("PERSIST1", pytest.approx(50), pytest.approx(25))
    assert (found[2013].basis, found[2013].basis_rate, found[2013].projected_grad6) == ("ENTERED", 100, pytest.approx(50))


def test_audit_writes_orphan_codes(spark, data_dir, scratch):
    base = os.path.join(data_dir, "odd")
    out = os.path.join(scratch, "orphans")
    summary = {r.child: (r.orphan_rows, r.orphan_codes) for r in jobs.write_reference_audit(spark, base, out).collect()}
    written = spark.read.schema("code string, n_rows long, child string").parquet(out).groupBy("child").agg(F.sum("n_rows").alias("n"), F.count("*").alias("codes"))
    assert len(summary) == 11
    assert {r.child: (r.n, r.codes) for r in written.collect()} == {child: counts for child, counts in summary.items() if counts[1]}
