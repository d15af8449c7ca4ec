"""Hand-computed cases for the operators, on small frames built here (odd rows included)."""

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from unitlens import catalog
from unitlens.functions.formats import format_value
from unitlens.functions.rules import citizenship, employee_group, race_ethnicity
from unitlens.functions.text import (
    extract_code, find_text, normalize_flag, pad_code, parse_number, row_min, row_sum, safe_ratio, short_name,
    unit_label,
)
from unitlens.operators.facts import latest_per_key
from unitlens.operators.peers import (
    approximate_cutoffs, benchmark_status, empirical_cutoffs, interpolated_cutoffs, metric_visibility,
    sign_status, tertile_band,
)
from unitlens.operators.periods import derive_anchors, keep_latest_period, period_change, trailing_by_group
from unitlens.operators.ordering import order_with_subtotals, sequence_in_group
from unitlens.operators.reshape import (
    category_cells, crosstab_with_totals, period_matrix, pivot_metrics, stack_tables, union_distinct,
    unpivot_metrics,
)
from unitlens.operators.rollup import base_metric_sums, derive_metrics


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ratio_of_sums_not_mean_of_ratios(spark):
    facts = spark.createDataFrame(
        [(1, 108, "c", "d1", 100.0), (1, 37, "c", "d1", 10.0), (1, 108, "c", "d2", 100.0), (1, 37, "c", "d2", 40.0)],
        "year_id int, row_id int, college_code string, dept_code string, value double")
    wide = base_metric_sums(facts, [108, 37])
    out = derive_metrics(wide, [catalog.METRICS_BY_NAME["V1"]], ["level", "college_code", "dept_code", "year_id"])
    got = {(r.level, r.dept_code): r.value for r in out.collect()}
    assert got[("dept", "d1")] == 10.0 and got[("dept", "d2")] == 2.5
    assert got[("college", None)] == 4.0 and got[("total", None)] == 4.0


def test_ratio_guards(spark):
    df = spark.createDataFrame([(5.0, 0.0), (None, 2.0), (6.0, -2.0)], "n double, d double")
    plain = [r[0] for r in df.select(safe_ratio(F.col("n"), F.col("d"))).collect()]
    positive = [r[0] for r in df.select(safe_ratio(F.col("n"), F.col("d"), "positive")).collect()]
    assert plain == [None, None, -3.0]
    assert positive == [None, None, None]


def test_null_rules(spark):
    facts = spark.createDataFrame([(1, 5, "c", "d", 3.0), (1, 5, "c", "d", None)],
                                  "year_id int, row_id int, college_code string, dept_code string, value double")
    skip = base_metric_sums(facts, [5]).filter("level = 'dept'").first().m5
    keep = base_metric_sums(facts, [5], skip_nulls=False).filter("level = 'dept'").first().m5
    assert skip == 3.0 and keep is None
    df = spark.createDataFrame([(3.0, None)], "a double, b double")
    r = df.select((F.col("a") + F.col("b")).alias("plus"), row_sum(["a", "b"]).alias("rs"),
                  row_min(["a", "b"]).alias("rm")).first()
    assert r.plus is None and r.rs == 3.0 and r.rm == 3.0


def test_total_includes_colleges_outside_the_list(spark):
    facts = spark.createDataFrame([(1, 46, "02", "d1", 30.0), (1, 46, "99", "d9", 5.0)],
                                  "year_id int, row_id int, college_code string, dept_code string, value double")
    out = base_metric_sums(facts, [46])
    shown = out.filter(F.col("college_code").isin(*catalog.INSTRUCTIONAL_COLLEGES) | (F.col("level") == "total"))
    got = {(r.level, r.college_code): r.m46 for r in shown.filter("level != 'dept'").collect()}
    assert got == {("college", "02"): 30.0, ("total", None): 35.0}


def test_derived_anchor_is_earliest_input(spark):
    base = spark.createDataFrame([(108, 10), (37, 9)], "row_id int, base_anchor int")
    pairs = spark.createDataFrame([("V1", 108), ("V1", 37), ("V9", 19)], "metric string, input_id int")
    assert rows(derive_anchors(base, pairs), "metric", "anchor_year_id") == [("V1", 9)]


@pytest.mark.parametrize("n,low,high", [(6, 2.0, 4.0), (500, 167.0, 333.5), (1000, 333.5, 666.5)])
def test_empirical_cutoffs(spark, n, low, high):
    df = spark.range(1, n + 1).select(F.lit("m").alias("metric"), F.col("id").cast("double").alias("value"))
    r = empirical_cutoffs(df, ["metric"]).first()
    assert (r.n, r.low_cutoff, r.high_cutoff) == (n, low, high)


def test_empirical_cutoffs_ignore_nulls_and_keep_repeats(spark):
    df = spark.createDataFrame([("m", 7.0), ("m", 7.0), ("m", 7.0), ("m", None)], "metric string, value double")
    r = empirical_cutoffs(df, ["metric"]).first()
    assert (r.n, r.low_cutoff, r.high_cutoff) == (3, 7.0, 7.0)
    banded = df.select(tertile_band(F.col("value"), F.lit(r.low_cutoff), F.lit(r.high_cutoff)).alias("b"))
    assert sorted([x.b for x in banded.collect()], key=str) == [None, "middle", "middle", "middle"]


def test_bands_and_direction_swap(spark):
    df = spark.range(1, 7).select(F.col("id").cast("double").alias("value"))
    high = [r.b for r in df.select(tertile_band(F.col("value"), F.lit(2.0), F.lit(4.0)).alias("b")).collect()]
    low = [r.b for r in df.select(tertile_band(F.col("value"), F.lit(2.0), F.lit(4.0), True).alias("b")).collect()]
    assert high == ["bottom", "middle", "middle", "middle", "top", "top"]
    swap = {"top": "bottom", "bottom": "top", "middle": "middle"}
    assert low == [swap[b] for b in high]


def test_interpolated_and_approximate_cutoffs(spark):
    df = spark.range(1, 7).select(F.lit("m").alias("metric"), F.col("id").cast("double").alias("value"))
    r = interpolated_cutoffs(df, ["metric"]).first()
    assert r.low_cutoff == pytest.approx(8 / 3) and r.high_cutoff == pytest.approx(13 / 3)
    big = spark.range(1, 30001).select(F.lit("m").alias("metric"), F.col("id").cast("double").alias("value"))
    a = approximate_cutoffs(big, ["metric"]).first()
    e = 300
    assert 9990 - e <= a.low_cutoff <= 9991 + e and 19980 - e <= a.high_cutoff <= 19981 + e


def test_period_change_by_offset(spark):
    df = spark.createDataFrame([("u", 5, 80.0), ("u", 1, 100.0), ("u", 0, 120.0),
                                ("gap", 5, 0.0), ("gap", 0, 10.0)], "unit string, offset int, value double")
    got = {r.unit: (r.change_1, r.change_5) for r in period_change(df, ["unit"]).collect()}
    assert got["u"][0] == pytest.approx(0.2) and got["u"][1] == pytest.approx(0.5)
    assert got["gap"] == (None, None)


def test_benchmark_status(spark):
    df = spark.createDataFrame([(0.2,), (0.1,), (0.05,), (None,)], "c double")
    high = [r.s for r in df.select(benchmark_status(F.col("c"), F.lit(0.1)).alias("s")).collect()]
    low = [r.s for r in df.select(benchmark_status(F.col("c"), F.lit(0.1), True).alias("s")).collect()]
    none = [r.s for r in df.select(benchmark_status(F.col("c"), F.lit(None).cast("double")).alias("s")).collect()]
    assert high == ["favorable", None, "unfavorable", None]
    assert low == ["unfavorable", None, "favorable", None]
    assert none == [None] * 4
    signs = [r.s for r in spark.createDataFrame([(1,), (0,), (-2,), (None,)], "c int")
             .select(sign_status(F.col("c")).alias("s")).collect()]
    assert signs == ["favorable", None, "unfavorable", None]


def test_cohort_window_per_group(spark):
    data = [("GRAD6", c) for c in range(2005, 2015)] + [("PERSIST1", c) for c in range(2005, 2020)]
    df = spark.createDataFrame(data, "metric string, cohort int")
    kept = trailing_by_group(df, ["metric"]).groupBy("metric").agg(F.min("cohort"), F.max("cohort"))
    assert rows(kept, "metric", "min(cohort)", "max(cohort)") == [("GRAD6", 2009, 2014), ("PERSIST1", 2014, 2019)]


def test_keep_latest_period(spark):
    df = spark.createDataFrame([("m", 1, 5.0), ("m", 2, None), ("m", 2, None), ("m", 1, 6.0)],
                               "metric string, year_id int, value double")
    assert rows(keep_latest_period(df, ["metric"]), "year_id", "value") == [(1, 5.0), (1, 6.0)]


def test_visibility(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 0.0), ("b", None), ("c", 4.0), ("c", None)],
                               "college string, value double")
    assert rows(metric_visibility(df, ["college"]), "college", "visible") == [
        ("a", False), ("b", True), ("c", True)]


def test_classification_rules(spark):
    # Made-up position rows covering each rule branch.
    df = spark.createDataFrame([
        Row(ethnc_cd="E1", ethnc_nm="Hispanic or Latino", racial_cat_cd_1="R1", racial_cat_nm_1="Asian",
            racial_cat_cd_2="R2", res_status_cd="A", emp_cat_cd_1="S", employee_category="Tenure Sys"),
        Row(ethnc_cd="E2", ethnc_nm="Not", racial_cat_cd_1="R1", racial_cat_nm_1="Asian", racial_cat_cd_2="R2",
            res_status_cd="C", emp_cat_cd_1="F", employee_category="Fix Staff"),
        Row(ethnc_cd=None, ethnc_nm=None, racial_cat_cd_1=None, racial_cat_nm_1=None, racial_cat_cd_2=None,
            res_status_cd=None, emp_cat_cd_1=None, employee_category="Tenure Sys"),
        Row(ethnc_cd="E2", ethnc_nm="Not", racial_cat_cd_1="R3", racial_cat_nm_1="White", racial_cat_cd_2=None,
            res_status_cd="X", emp_cat_cd_1="A", employee_category=None),
    ])
    out = [tuple(r) for r in df.select(race_ethnicity(), citizenship(), employee_group()).collect()]
    assert out == [
        ("Hispanic or Latino", "Non-Resident Alien", "4 Support Staff"),
        ("Two or More Races", "Citizen or Permanent Resident", "3 Other Academics"),
        ("Unknown", "Unknown", "1 Tenure System Faculty"),
        ("White", "Unknown", "2 Fixed Term Faculty"),
    ]


def test_text_functions(spark):
    df = spark.createDataFrame([(" 12.5 ",), ("N/A",), ("NaN",), ("",), (None,), ("-.5",), ("1d",), ("5.",)], "t string")
    assert [r[0] for r in df.select(parse_number("t")).collect()] == [12.5, None, None, None, None, -0.5, None, 5.0]
    assert spark.range(1).select(parse_number(F.lit("2018-2019"), 4)).first()[0] == 2018.0
    flags = spark.createDataFrame([(" Y",), ("y",), (None,), ("Y",)], "f string")
    assert [r[0] for r in flags.select(normalize_flag("f")).collect()] == ["Y", "N", "N", "Y"]
    lab = spark.createDataFrame([("02", " Agri ", None)], "c string, n string, m string")
    assert lab.select(unit_label("c", "n", "All"), unit_label("c", "m")).first() == ("02-Agri-All", "02-")


def test_formats(spark):
    df = spark.createDataFrame([(1234.5, "currency"), (-0.125, "percent"), (None, "count"), (-1234.5, "currency"),
                                (1234567.0, "count"), (-0.4, "currency")], "v double, f string")
    got = [r[0] for r in df.select(format_value(F.col("v"), F.col("f"))).collect()]
    assert got == ["$1,235", "-13%", "", "-$1,235", "1,234,567", "$0"]


def test_latest_per_key_is_order_free_and_keeps_null_winner(spark):
    data = [(1, 1, "a", 5.0, "2020-01-01 00:00:00"), (1, 1, "a", None, "2021-01-01 00:00:00"),
            (1, 1, "a", None, "2021-01-01 00:00:00"), (1, 2, "a", 7.0, "2019-01-01 00:00:00")]
    df = spark.createDataFrame(data, "year_id int, row_id int, auc_id string, value double, loaded_at string") \
        .withColumn("loaded_at", F.to_timestamp("loaded_at"))
    once = latest_per_key(df)
    twice = latest_per_key(df.union(df).repartition(5))
    assert rows(once, "row_id", "value") == [(1, None), (2, 7.0)]
    assert rows(twice, "row_id", "value") == rows(once, "row_id", "value")
    assert rows(latest_per_key(once.union(df)), "row_id", "value") == rows(once, "row_id", "value")


def test_reshape_round_trip(spark):
    long = spark.createDataFrame([("u1", "a", 1.0), ("u1", "b", None), ("u2", "a", 3.0)],
                                 "unit string, metric string, value double")
    wide = pivot_metrics(long, ["unit"], ["a", "b"])
    back = unpivot_metrics(wide, ["unit"], ["a", "b"], drop_nulls=True)
    assert rows(back, "unit", "metric", "value") == [("u1", "a", 1.0), ("u2", "a", 3.0)]
    dup = long.union(long)
    with pytest.raises(Exception):
        pivot_metrics(dup, ["unit"], ["a"]).collect()
    m = period_matrix(spark.createDataFrame([("u", 0, 1.0), ("u", 0, 2.0), ("u", 5, 4.0)],
                                            "unit string, offset int, value double"), ["unit"])
    r = m.first()
    assert (r.y0, r.y5, r.y1) == (3.0, 4.0, None)


def test_set_operations(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    assert stack_tables([a, b]).count() == 4
    assert union_distinct([a, b]).count() == 2


def test_category_cells_keep_null_category_and_total_apart(spark):
    comp = spark.createDataFrame(
        [("u1", "White", 3), ("u1", None, 1), ("u1", "Asian", 2), ("u1", "Total", 6), ("u2", "Total", 0)],
        "unit string, category string, headcount long")
    is_total = F.col("category").eqNullSafe(F.lit("Total"))
    out = category_cells(comp, ["unit"], "category", ["headcount"], include=~is_total,
                         extra=[F.max(F.when(is_total, F.col("headcount"))).alias("total")])
    got = {r.unit: ([(c.category, c.headcount) for c in r.cells], r.total) for r in out.collect()}
    assert got["u1"] == ([(None, 1), ("Asian", 2), ("White", 3)], 6)
    assert got["u2"] == ([], 0)


def test_subtotal_first_per_table(spark):
    df = spark.createDataFrame(
        [("2015", "c", "college", None, "c-All"), ("2015", "c", "dept", "d2", "b-x"), ("2015", "c", "dept", "d1", "a-y"),
         ("2020", "c", "dept", "d1", "a-y"), ("2020", "c", "college", None, "c-All"),
         ("2020", "c", "dept", "d3", "a-y")],
        "year string, college string, level string, dept string, label string")
    out = order_with_subtotals(df, ["year", "college"], F.col("level") == "college", F.col("label"),
                               tiebreak=["dept"], subtotal_last=False)
    got = rows(out, "year", "row_order", "level", "dept")
    assert got == [("2015", 1, "college", None), ("2015", 2, "dept", "d1"), ("2015", 3, "dept", "d2"),
                   ("2020", 1, "college", None), ("2020", 2, "dept", "d1"), ("2020", 3, "dept", "d3")]


def test_period_matrix_carries_unit_columns(spark):
    df = spark.createDataFrame([("u", 0, 4.0, 0.5), ("u", 1, 2.0, 0.5), ("u", 5, None, 0.5)],
                               "unit string, offset int, value double, change double")
    r = period_matrix(df, ["unit"], carry=["change"]).first()
    assert (r.y0, r.y1, r.y2, r.y5, r.change) == (4.0, 2.0, None, None, 0.5)


def test_code_and_name_functions(spark):
    df = spark.createDataFrame([("02-Agriculture-Main", "FS19", 7), ("10-all Media", "SS20", 1234567), (None, None, None)],
                               "name string, term string, code int")
    got = df.select(short_name("name").alias("first"), short_name("name", 2, upper=True).alias("second"),
                    extract_code("term", 1, 1).alias("season"), extract_code("term", 3, 2).alias("yy"),
                    find_text("name", "ALL", ignore_case=True).alias("pos"), find_text("name", "ALL").alias("exact"),
                    pad_code("code", 5).alias("padded")).collect()
    assert [tuple(r) for r in got] == [("02", "AGRICULTURE", "F", "19", 0, 0, "00007"),
                                       ("10", "ALL MEDIA", "S", "20", 4, 0, "1234567"),
                                       (None, None, None, None, None, None, None)]


def test_crosstab_keeps_empty_cells_null(spark):
    df = spark.createDataFrame([("d1", "A", 2), ("d1", "B", 1), ("d2", "B", 3), ("d2", None, 1)],
                               "dept string, cat string, n long")
    got = {r.dept: (r.A, r.B, r.Total) for r in crosstab_with_totals(df, ["dept"], "cat", "n", ["A", "B"]).collect()}
    assert got == {"d1": (2, 1, 3), "d2": (None, 3, 4)}


def test_sequence_restarts_per_group(spark):
    df = spark.createDataFrame([("c1", "b"), ("c1", "a"), ("c2", "z"), (None, "y"), (None, "x")], "g string, v string")
    got = {(r.g, r.v, r.seq) for r in sequence_in_group(df, ["g"], ["v"], start=0).collect()}
    assert got == {("c1", "a", 0), ("c1", "b", 1), ("c2", "z", 0), (None, "x", 0), (None, "y", 1)}


def test_shuffle_sizing():
    from unitlens.session import shuffle_partitions_for
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(2 << 40) == 16384
    assert shuffle_partitions_for(20 << 40) == 163840
