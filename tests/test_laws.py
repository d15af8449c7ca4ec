"""Laws the reports obey, checked on the extracts and on generated inputs."""

import datetime as dt
import math
import os
import shutil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from unitlens import api
from unitlens.operators.facts import latest_per_key

BASE_METRICS = ("Total_Student", "Undergraduates", "Masters", "Doctoral", "Grad_Prof", "V4", "V6", "V7", "V9")


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_departments_sum_to_college_and_colleges_to_total(spark, data_dir, extract):
    base = os.path.join(data_dir, extract)
    rows = api.unit_metric_values(spark, base).filter(F.col("metric").isin(*BASE_METRICS)).collect()
    dept, college, total = {}, {}, {}
    for r in rows:
        if r.level == "dept":
            dept.setdefault((r.college_code, r.year_id, r.metric), []).append(r.value)
        elif r.level == "college":
            college[(r.college_code, r.year_id, r.metric)] = r.value
        else:
            total[(r.year_id, r.metric)] = r.value
    assert college.keys() == dept.keys()
    for key, values in dept.items():
        assert close(college[key], sum(values)), key
    per_total = {}
    for (_, year, metric), value in college.items():
        per_total.setdefault((year, metric), []).append(value)
    assert per_total.keys() == total.keys()
    for key, values in per_total.items():
        assert close(total[key], sum(values)), key


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_headcount_laws(spark, data_dir, extract):
    base = os.path.join(data_dir, extract)
    comp = api.workforce_composition(spark, base).collect()
    cells = {(r.cyear, r.employee_group, r.level, r.college_code, r.dept_code, r.category): r.headcount for r in comp}
    totals, by_college = {}, {}
    for (year, group, level, college, dept, category), n in cells.items():
        if category != "Total":
            key = (year, group, level, college, dept)
            totals[key] = totals.get(key, 0) + n
        if level == "dept":
            key = (year, group, college, category)
            by_college[key] = by_college.get(key, 0) + n
    for (year, group, level, college, dept), n in totals.items():
        assert cells[(year, group, level, college, dept, "Total")] == n
    for (year, group, college, category), n in by_college.items():
        assert cells[(year, group, "college", college, None, category)] == n
    change = {}
    for r in api.workforce_change(spark, base).collect():
        key = (r.employee_group, r.level, r.college_code, r.dept_code)
        part = change.setdefault(key, {"sum": 0, "total": None})
        if r.category == "Total":
            part["total"] = r.change
        else:
            part["sum"] += r.change
    assert all(v["total"] == v["sum"] for v in change.values())


def test_results_do_not_depend_on_file_layout_or_row_order(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    copy = os.path.join(scratch, "reshuffled")
    os.makedirs(copy)
    for name in os.listdir(base):
        if name.endswith(".parquet") and name not in ("unit_facts.parquet", "student_entries.parquet"):
            src = os.path.join(base, name)
            (shutil.copytree if os.path.isdir(src) else shutil.copy)(src, os.path.join(copy, name))
    for table in ("unit_facts", "student_entries"):
        df = spark.read.parquet(os.path.join(base, f"{table}.parquet"))
        (df.withColumn("_r", F.rand(7)).repartition(7, "_r").sortWithinPartitions(F.col("_r").desc()).drop("_r")
         .write.parquet(os.path.join(copy, f"{table}.parquet")))
    for report in (api.college_trend, api.unit_scorecard, api.cohort_scorecard, api.current_unit_facts):
        a, b = report(spark, base), report(spark, copy)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, report.__name__


def test_fact_scans_do_not_grow_with_colleges(spark, data_dir):
    # Colleges are a column, never a loop: the static plan holds one fact scan per consumer of
    # the shared unit values, and adaptive execution reuses the shared stages when it runs.
    for report in (api.college_trend, api.department_trend, api.unit_scorecard):
        df = report(spark, os.path.join(data_dir, "sf0.001"))
        assert df._jdf.queryExecution().executedPlan().toString().count("unit_facts.parquet") <= 4
        df.collect()
        assert "ReusedExchange" in df._jdf.queryExecution().executedPlan().toString(), report.__name__


# Made-up fact loads: small keys so that restatements and exact repeats are common.
fact_rows = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 2), st.sampled_from(["a", "b"]), st.integers(0, 5),
              st.one_of(st.none(), st.integers(-3, 9))),
    min_size=1, max_size=25)


@settings(max_examples=12, deadline=None)
@given(rows=fact_rows, parts=st.integers(1, 4))
def test_latest_per_key_matches_brute_force(spark, rows, parts):
    # Key and load time identify a row; an exact repeat repeats the value too.
    seen = {}
    for year, metric, unit, minute, value in rows:
        seen.setdefault((year, metric, unit, minute), value)
    data = [(y, m, u, None if v is None else float(v), dt.datetime(2020, 1, 1, 0, t))
            for (y, m, u, t), v in seen.items()]
    data += data[: len(data) // 3]
    df = spark.createDataFrame(data, "year_id int, row_id int, auc_id string, value double, loaded_at timestamp")
    got = {(r.year_id, r.row_id, r.auc_id): (r.value, r.loaded_at) for r in latest_per_key(df.repartition(parts)).collect()}
    expected = {}
    for y, m, u, v, t in data:
        if (y, m, u) not in expected or t > expected[(y, m, u)][1]:
            expected[(y, m, u)] = (v, t)
    assert got == expected
