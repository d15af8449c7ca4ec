"""Hand-computed cases run end to end: each test writes a tiny warehouse and runs the reports on it.

The rows are made up for the tests; they include repeated rows, nulls and codes
that do not resolve, next to the rows the expected values are computed from.
"""

import datetime as dt
import os

import pytest

from unitlens import api
from unitlens.sources.tables import SCHEMAS, RESEARCH_TEXT_MEASURES

COLLEGES = [("02", "College of Agriculture "), ("99", "Administration")]
DEPARTMENTS = [("10001", "Small Animal Clinical Sciences ", "02"), ("10002", "Surgery", "02"),
               ("10003", "Pathobiology", "02"), ("20001", "Budget Office", "99")]
LEAVES = [("1000001", "10001", "02"), ("1000002", "10002", "02"), ("1000003", "10003", "02"),
          ("2000001", "20001", "99"), ("3000001", None, "02")]


def write(spark, base, name, rows, schema=None):
    spark.createDataFrame(rows, schema or SCHEMAS[name]).coalesce(1).write.parquet(
        os.path.join(base, f"{name}.parquet"))


def hierarchy_tables(spark, base):
    write(spark, base, "colleges", COLLEGES)
    write(spark, base, "departments", DEPARTMENTS)
    write(spark, base, "leaf_units", LEAVES)


def test_rollup_keeps_all_departments_and_filters_colleges_after(spark, scratch):
    base = scratch
    hierarchy_tables(spark, base)
    write(spark, base, "fiscal_years", [(9, "2012-13"), (10, "2013-14")])
    write(spark, base, "unit_metrics", [(46, "Total Enrollment", "S", "E", "T", 1)])
    write(spark, base, "availability", [("51000", "S", "E", "T", 1, 1.0, 1.0), ("10001", "S", "E", "T", 1, None, 1.0)],
          "infounit string, typea string, subtype string, type string, suborder int, Year9 double, Year10 double")
    t0, t1 = dt.datetime(2014, 10, 1), dt.datetime(2015, 6, 1)
    write(spark, base, "unit_facts", [
        (10, 46, "1000001", 10.0, t0),   # "Small Animal ..." is a department, not a subtotal
        (10, 46, "1000002", 7.0, t0),
        (10, 46, "1000002", 20.0, t1),   # later restatement wins
        (10, 46, "1000002", 20.0, t1),   # exact repeat
        (10, 46, "2000001", 5.0, t0),    # college outside the list: counts in the total only
        (10, 46, "9999999", 100.0, t0),  # unknown leaf unit: dropped
        (10, 46, "3000001", 100.0, t0),  # leaf without a department: dropped
        (9, 46, "1000001", 8.0, t0),
    ])
    vals = {(r.level, r.college_code, r.dept_code): r.value
            for r in api.unit_metric_values(spark, base).filter("metric = 'Total_Student' AND year_id = 10").collect()}
    assert vals == {("dept", "02", "10001"): 10.0, ("dept", "02", "10002"): 20.0, ("college", "02", None): 30.0,
                    ("dept", "99", "20001"): 5.0, ("college", "99", None): 5.0, ("total", None, None): 35.0}
    trend = {(r.level, r.college_code, r.offset): (r.value, r.year_name)
             for r in api.college_trend(spark, base).filter("metric = 'Total_Student'").collect()}
    assert trend == {("college", "02", 0): (30.0, "2013-14"), ("college", "02", 1): (8.0, "2012-13"),
                     ("total", None, 0): (35.0, "2013-14"), ("total", None, 1): (8.0, "2012-13")}
    rows = api.department_trend(spark, base).filter("metric = 'Total_Student' AND offset = 0").collect()
    assert {(r.level, r.dept_code) for r in rows} == {("dept", "10001"), ("dept", "10002"), ("college", None)}


def position(pid, year, race, group="Tenure Sys", cat="F", dept="D0001", salary=50000.0, sub=None):
    return (pid, year, "HR", dept, salary, sub, 1, "N", "N", cat, group, "C", None, None,
            None if race is None else "R1", race, None)


def test_headcount_change_counts_absent_sides_as_zero(spark, scratch):
    base = scratch
    hierarchy_tables(spark, base)
    write(spark, base, "unit_crosswalk", [("HRD000100", "1000001"), ("HRD000200", "9999999")])
    rows = [position(1, "2015", "A"), position(2, "2015", "A"), position(3, "2015", "B"),
            position(1, "2020", "A"), position(2, "2020", "A"),
            position(4, "2020", "C"), position(5, "2020", "C"), position(6, "2020", "C"),
            position(6, "2020", "C"),                            # exact repeat
            position(7, "2020", "C", salary=0.0),               # unpaid: not active
            position(8, "2020", "C", sub="AT"),                 # excluded subgroup
            position(9, "2020", "C", dept="D0002")]             # crosswalk points at no leaf
    # Seven categories, each up by one, for support staff.
    for k in range(7):
        rows.append(position(100 + k, "2015", f"K{k}", cat="S"))
        rows += [position(200 + k, "2020", f"K{k}", cat="S"), position(300 + k, "2020", f"K{k}", cat="S")]
    write(spark, base, "positions", rows)
    out = {(r.employee_group, r.level, r.category): (r.before, r.after, r.change, r.status)
           for r in api.workforce_change(spark, base).collect()}
    faculty = "1 Tenure System Faculty"
    for level in ("dept", "college"):
        assert out[(faculty, level, "A")] == (2, 2, 0, None)
        assert out[(faculty, level, "B")] == (1, None, -1, "unfavorable")
        assert out[(faculty, level, "C")] == (None, 3, 3, "favorable")
        assert out[(faculty, level, "Total")] == (3, 5, 2, "favorable")
        assert out[("4 Support Staff", level, "Total")] == (7, 14, 7, "favorable")
    unmapped = {r.cyear: (r.active, r.unmapped) for r in api.unmapped_positions(spark, base).collect()}
    assert unmapped == {"2015": (10, 0), "2020": (20, 1)}
    table = api.workforce_change_breakdown(spark, base).filter(f"employee_group = '{faculty}'").orderBy("row_order")
    first, second = table.collect()
    assert (first.level, first.unit_label, first.total_change) == ("college", "02-College of Agriculture-All", 2)
    assert (second.level, second.unit_label) == ("dept", "10001-Small Animal Clinical Sciences")
    assert [(c.category, c.change, c.status) for c in second.cells] == [
        ("A", 0, None), ("B", -1, "unfavorable"), ("C", 3, "favorable")]


def research_row(year, college, dept, index, flag=" Y"):
    measures = [index] + [None] * (len(RESEARCH_TEXT_MEASURES) - 1)
    return (year, college, dept, "Taxonomy", flag, *measures)


def program_row(version, program, index, college="AG"):
    measures = [index] + [None] * (len(RESEARCH_TEXT_MEASURES) - 1)
    return (version, version[:4], college, program, "Taxonomy", "12", None, *measures)


def test_three_period_changes(spark, scratch):
    base = scratch
    write(spark, base, "dept_research", [
        research_row("2017", "AG", "Animal Science", "40"), research_row("2018", "AG", "Animal Science", " 50 "),
        research_row("2019", "AG", "Animal Science", "60"), research_row("2020", "AG", "Animal Science", "90"),
        research_row("2017", "AG", "Forestry", "0"), research_row("2018", "AG", "Forestry", "N/A"),
        research_row("2019", "AG", "Forestry", "10"),
        research_row("2017", "LAW", "Law", "70", flag=None)])
    write(spark, base, "program_research", [
        program_row("2019.1", "Animal Science PhD", "40"), program_row("2020.1", "Animal Science PhD", "50"),
        program_row("2021.1", "Animal Science PhD", "60"), program_row("2018.1", "Animal Science PhD", "1"),
        program_row("2021.1", "New PhD", "NaN", college="LAW")])
    trend = {r.dept: r for r in api.research_trend(spark, base).collect()}
    a = trend["Animal Science"]
    assert (a.year_1, a.year_2, a.year_3, a.college_code) == ("2017", "2018", "2019", "02")
    assert a.change_long == pytest.approx(0.5) and a.change_short == pytest.approx(0.2)
    assert (a.status_long, a.status_short) == ("favorable", "favorable")
    f = trend["Forestry"]
    assert (f.value_1, f.value_2, f.value_3, f.change_long, f.change_short) == (0.0, None, 10.0, None, None)
    law = trend["Law"]
    assert (law.college_code, law.year_2, law.change_long) == (None, None, None)
    rel = {r.phd_program: r for r in api.program_release_change(spark, base).collect()}
    p = rel["Animal Science PhD"]
    assert (p.release_1, p.release_3) == ("2019.1", "2021.1")
    assert p.change_long == pytest.approx(0.5) and p.change_short == pytest.approx(0.2)
    assert rel["New PhD"].value_3 is None and rel["New PhD"].status_long is None


def entry(pid, cohort, persist1, level="UN", status="FRST", flag="Y", term="FS10", grad=None, ttd=None):
    return (pid, cohort, level, status, flag, term, "02", "College", "10001", "Dept", persist1, None, None,
            None, None, None, grad, "02" if grad else None, None, "10001" if grad else None, None, ttd)


def test_rates_skip_null_outcomes(spark, scratch):
    base = scratch
    write(spark, base, "student_entries", [
        entry("A000000001", 2010, 100.0), entry("A000000002", 2010, 0.0), entry("A000000003", 2010, None),
        entry("A000000003", 2010, None),                      # exact repeat
        entry("A000000004", 2010, 100.0, level="un"),         # wrong case: not in the population
        entry("A000000005", 2010, 100.0, flag=None, term="FS10"),  # null flag, fall term: in
        entry("A000000006", 2010, 0.0, flag=None, term="SS11")])   # null flag, spring term: out
    rates = {r.level: (r.n, r.persist1) for r in api.cohort_rates(spark, base).filter("cohort = 2010").collect()}
    assert rates == {"dept": (4, 200.0 / 3), "college": (4, 200.0 / 3), "total": (4, 200.0 / 3)}


def test_department_switches_narrow_rows_and_peers(spark, scratch):
    base = scratch
    hierarchy_tables(spark, base)
    write(spark, base, "fiscal_years", [(10, "2013-14")])
    write(spark, base, "unit_metrics", [(42, "Undergraduates", "S", "U", "T", 1), (46, "Total", "S", "E", "T", 1)])
    write(spark, base, "availability", [("51000", "S", "U", "T", 1, 1.0), ("51000", "S", "E", "T", 1, 1.0)],
          "infounit string, typea string, subtype string, type string, suborder int, Year10 double")
    t0 = dt.datetime(2014, 10, 1)
    write(spark, base, "unit_facts", [
        (10, 42, "1000001", 0.0, t0), (10, 46, "1000001", 5.0, t0),   # enrolled, no undergraduates
        (10, 42, "1000002", 3.0, t0), (10, 46, "1000002", 4.0, t0),   # teaching
        (10, 42, "1000003", 2.0, t0), (10, 46, "1000003", 0.0, t0),   # no enrollment
        (10, 46, "1000003", None, dt.datetime(2013, 1, 1))])          # older null load loses
    depts = {}
    for switch, report in (("all", api.unit_scorecard), ("teaching", api.teaching_unit_scorecard),
                           ("enrolled", api.enrolled_unit_scorecard)):
        rows = report(spark, base).collect()
        depts[switch] = {r.dept_code for r in rows if r.level == "dept"}
        assert {(r.level, r.value) for r in rows if r.level == "college"} == {("college", 5.0)}
    assert depts == {"all": {"10001", "10002", "10003"}, "teaching": {"10002"}, "enrolled": {"10001", "10002"}}


def graduate(pid, college, dept, ttd, cohort="2019-2020"):
    return (pid, 2014, "UN", "FRST", "Y", "FS14", college, "College", dept, "Dept", 100.0, 100.0, 100.0,
            100.0, 100.0, 100.0, cohort, college, None, dept, None, ttd)


def test_switches_for_subtotal_bands_null_subgroups_and_research_years(spark, scratch):
    from unitlens.plans import cohort_reports, research_reports, workforce_reports
    from unitlens.sources.tables import Warehouse
    base = scratch
    hierarchy_tables(spark, base)
    write(spark, base, "student_entries", [
        graduate("A1", "02", "10001", 4.0), graduate("A2", "02", "10001", 4.0), graduate("A3", "02", "10002", 5.0),
        graduate("A4", "99", "20001", 6.0), graduate("A5", "99", "20001", None)])
    wh = Warehouse(spark, base)
    plain = {(r.level, r.college_code): r.band for r in cohort_reports.completion_scorecard(wh).collect()}
    ranked = {(r.level, r.college_code, r.dept_code): (r.ttd, r.band)
              for r in cohort_reports.completion_scorecard(wh, rank_subtotals=True).collect()}
    assert plain[("college", "02")] is None and plain[("college", "99")] is None
    # Department cutoffs over 4, 5, 6 are 4 and 5; shorter is better.
    assert ranked[("dept", "02", "10001")] == (4.0, "middle")
    assert ranked[("college", "02", None)] == (pytest.approx(13 / 3), "middle")
    assert ranked[("college", "99", None)] == (6.0, "bottom")

    write(spark, base, "unit_crosswalk", [("HRD000100", "1000001")])
    write(spark, base, "positions", [position(1, "2020", "A"), position(2, "2020", "A", sub="ZZ"),
                                     position(3, "2020", "A", sub="AT")])
    kept = {r.cyear: r.active for r in workforce_reports.unmapped_positions(wh).collect()}
    strict = {r.cyear: r.active for r in workforce_reports.unmapped_positions(wh, keep_null_subgroup=False).collect()}
    assert kept == {"2020": 2} and strict == {"2020": 1}

    write(spark, base, "dept_research", [
        research_row("2017", "AG", "Animal Science", "40"), research_row("2018", "AG", "Animal Science", "50"),
        research_row("2019", "AG", "Animal Science", "60"), research_row("2020", "AG", "Animal Science", "90"),
        research_row("2017", "LAW", "Law", "70")])
    chosen = {r.dept: r for r in research_reports.research_trend(wh, years=("2018", "2019", "2020")).collect()}
    a = chosen["Animal Science"]
    assert (a.year_1, a.year_3, a.value_1, a.value_3) == ("2018", "2020", 50.0, 90.0)
    assert a.change_long == pytest.approx(0.8) and a.change_short == pytest.approx(0.5)
    assert (chosen["Law"].value_1, chosen["Law"].change_long) == (None, None)


def test_named_entering_cohort(spark, scratch):
    from unitlens.plans import cohort_reports
    from unitlens.sources.tables import Warehouse
    base = scratch
    write(spark, base, "student_entries", [
        entry("A1", 2010, 100.0), entry("A2", 2010, 0.0), entry("A3", 2011, 100.0)])
    wh = Warehouse(spark, base)
    named = cohort_reports.cohort_scorecard(wh, cohort=2010).filter("metric = 'PERSIST1'").collect()
    assert {(r.level, r.cohort, r.n, r.value) for r in named} == {("dept", 2010, 2, 50.0), ("college", 2010, 2, 50.0)}
    # No grad6 outcome is known, so there is no mature cohort and the default snapshot is empty.
    assert cohort_reports.cohort_scorecard(wh).count() == 0
