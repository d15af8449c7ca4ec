"""Cohort reports: persistence, graduation and time to degree.

Plan shape: the student scan is filtered to the reported population (pushed to
the reader), exact repeats are dropped (the one fact-sized shuffle), and
outcomes are summed and counted per department before a grouping-sets pass
builds college and institution rows from those sums.  Means divide sums by the
count of non-null outcomes, so they stay exact across levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitlens import catalog
from unitlens.functions.rules import in_list
from unitlens.functions.text import extract_code, relative_change
from unitlens.operators.facts import distinct_rows
from unitlens.operators.peers import attach_benchmark, benchmark_status, empirical_cutoffs, tertile_band
from unitlens.operators.reshape import period_matrix, unpivot_metrics
from unitlens.operators.rollup import EXACT, rollup_levels
from unitlens.sources.tables import Warehouse, literal_frame

POPULATION_COLUMNS = (
    "pid", "cohort", "student_level", "level_entry_status", "entrant_summer_fall", "entry_term_code",
    "college_first", "dept_first", *catalog.COHORT_OUTCOMES,
    "graduating_cohort", "college_degree", "dept_degree", "ttd_in_years",
)
UNIT_KEYS = ("level", "college_code", "dept_code")
COHORT_METRICS = tuple(o.upper() for o in catalog.COHORT_OUTCOMES)
GRAD_COHORT_PATTERN = r"^[0-9]{4}-[0-9]{4}$"


def population_rule() -> Column:
    """First-time summer or fall undergraduates; comparisons are exact and a null fails only its own test."""
    return ((F.col("student_level") == "UN") & (F.col("level_entry_status") == "FRST")
            & ((F.col("entrant_summer_fall") == "Y") | F.col("entry_term_code").startswith("F")))


def cohort_population(wh: Warehouse) -> DataFrame:
    """The reported entries, exact repeated rows once."""
    return wh.memo("cohort_population", lambda: (
        distinct_rows(wh.student_entries, population_rule()).select(*POPULATION_COLUMNS)))


def latest_mature_cohort(wh: Warehouse) -> DataFrame:
    """Latest cohort with a known six-year graduation outcome, and latest with first-year persistence."""
    return wh.memo("latest_mature_cohort", lambda: cohort_population(wh).agg(
        F.max(F.when(F.col("grad6").isNotNull(), F.col("cohort"))).alias("mature_cohort"),
        F.max(F.when(F.col("persist1").isNotNull(), F.col("cohort"))).alias("latest_persist1_cohort")))


def _mature_cohort(wh: Warehouse) -> DataFrame:
    """The mature cohort as one row, taken from the cohort rates: their reader scans no entries again."""
    return (cohort_rates(wh).filter((F.col("level") == "total") & F.col("grad6").isNotNull())
            .agg(F.max("cohort").alias("cohort")))


def _rates(rows: DataFrame, period: str, college: str, dept: str, outcomes: dict[str, str]) -> DataFrame:
    """Count and mean outcomes per period at department, college and institution level.

    Null codes are group values of their own; ``level`` tells them from subtotals.
    """
    dept_aggs = [F.count(F.lit(1)).alias("_n")]
    for out, src in outcomes.items():
        dept_aggs += [F.sum(F.col(src).cast(EXACT)).alias(f"_s_{out}"), F.count(src).alias(f"_c_{out}")]
    per_dept = rows.groupBy(period, F.col(college).alias("college_code"),
                            F.col(dept).alias("dept_code")).agg(*dept_aggs)
    roll = [F.sum("_n").alias("n")]
    for out in outcomes:
        roll += [F.sum(f"_s_{out}").alias(f"_s_{out}"), F.sum(f"_c_{out}").alias(f"_c_{out}")]
    rolled = rollup_levels(per_dept, [period], roll)
    means = [F.when(F.col(f"_c_{o}") > 0, F.col(f"_s_{o}").cast("double") / F.col(f"_c_{o}")).alias(o)
             for o in outcomes]
    return rolled.select(*UNIT_KEYS, period, F.col("n").cast("long").alias("n"), *means)


def cohort_rates(wh: Warehouse) -> DataFrame:
    """Entrants and mean outcomes (0-100) per entering cohort by first department, college and institution."""
    return wh.memo("cohort_rates", lambda: _rates(
        cohort_population(wh), "cohort", "college_first", "dept_first",
        {o: o for o in catalog.COHORT_OUTCOMES}))


def time_to_degree(wh: Warehouse, beside_rates: bool = False) -> DataFrame:
    """Graduates and mean years to degree per graduating cohort text, by degree unit.

    Alone, only graduates are shuffled.  A report that also reads ``cohort_rates`` sets
    ``beside_rates``: graduates are then told apart after the sums, so both start from the
    same rows and the entries are scanned and shuffled once.
    """
    def build():
        graduated = F.col("graduating_cohort").isNotNull()
        rows = cohort_population(wh) if beside_rates else cohort_population(wh).filter(graduated)
        out = _rates(rows, "graduating_cohort", "college_degree", "dept_degree", {"ttd": "ttd_in_years"})
        return out.filter(graduated).select(*UNIT_KEYS, "graduating_cohort", "n", "ttd")
    return wh.memo(("time_to_degree", beside_rates), build)


def cohort_member_counts(wh: Warehouse) -> DataFrame:
    """Entries, distinct persons and completers per entering cohort of the population."""
    return cohort_population(wh).groupBy("cohort").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("pid").alias("persons"),
        F.count("graduating_cohort").alias("completers"))


def degree_unit_flows(wh: Warehouse) -> DataFrame:
    """Completers from entry college to degree college per entering cohort."""
    return (cohort_population(wh).filter(F.col("graduating_cohort").isNotNull())
            .groupBy("cohort", "college_first", "college_degree")
            .agg(F.count(F.lit(1)).alias("completers")))


def approx_distinct_students(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Entries and an approximate distinct-person count per cohort and first college, all entries.

    HyperLogLog++ sketches merge map-side, so a college holding a large share
    of the entries never gathers its person ids in one task.
    """
    return wh.student_entries.groupBy("cohort", "college_first").agg(
        F.count(F.lit(1)).alias("entries"),
        F.approx_count_distinct("pid", rsd).cast("long").alias("persons"))


def graduation_outlook(wh: Warehouse) -> DataFrame:
    """Projected six-year graduation of every cohort after the mature one, per college and institution.

    A cohort's latest known outcome (its ``basis``) is scaled by how the unit's last five mature
    cohorts went on from that outcome to graduation; a cohort without any outcome starts from
    its entrants, all 100 percent of them.  Projections end at 100 percent.
    """
    bases = {"ENTERED": "100D", **{o.upper(): o for o in catalog.COHORT_OUTCOMES if o != "grad6"}}
    rates = (cohort_rates(wh).filter(in_list("level", ("college", "total")))
             .withColumn("_mature", _mature_cohort(wh).scalar()).filter("cohort >= _mature - 4"))
    # A unit has one row per cohort here, so its rows of one window are few.
    both = "CASE WHEN cohort <= _mature AND {0} IS NOT NULL AND grad6 IS NOT NULL THEN {1} END"
    over = "OVER (PARTITION BY level, college_code)"
    ratios = {f"_r_{name}": F.expr(f"try_divide(sum({both.format(value, 'grad6')}) {over}, sum({both.format(value, value)}) {over})")
              for name, value in bases.items()}
    latest = ", ".join(f"CASE WHEN {value} IS NOT NULL THEN struct('{name}' AS basis, {value} AS basis_rate, _r_{name} AS ratio) END"
                       for name, value in reversed(bases.items()))
    found = rates.withColumns(ratios).filter("cohort > _mature").withColumn("_basis", F.expr(f"coalesce({latest})"))
    return (found.select("level", "college_code", "cohort", "n", "_basis.*")
            .withColumn("projected_grad6", F.expr("if(basis_rate * ratio > 100, 100D, basis_rate * ratio)"))
            .withColumn("expected_graduates", F.col("n") * F.col("projected_grad6") / 100))


# ---- snapshots -------------------------------------------------------------------------

def _banded_snapshot(rows: DataFrame, by_metric: str, value: str, low_is_better: bool,
                     rank_subtotals: bool = False) -> DataFrame:
    """Cutoffs over department rows with a value; bands on department rows only.

    With ``rank_subtotals`` college rows are banded too, against the same
    department cutoffs (they never join the peer set).
    """
    dept = F.col("level") == "dept"
    cut = empirical_cutoffs(rows.filter(dept), [by_metric], value).drop("n")
    out = attach_benchmark(rows, cut, [by_metric])
    if not rank_subtotals:
        out = out.withColumn("low_cutoff", F.when(dept, F.col("low_cutoff"))) \
                 .withColumn("high_cutoff", F.when(dept, F.col("high_cutoff")))
    return out.withColumn("band", tertile_band(F.col(value), F.col("low_cutoff"), F.col("high_cutoff"),
                                               low_is_better))


def snapshot_cohort_rows(wh: Warehouse, cohort: int | None = None) -> DataFrame:
    """Department and college rates of the reported cohort (the latest mature one unless named).

    The cohort scorecard unpivots these rows keeping missing rates, so it has
    exactly their units.
    """
    rows = cohort_rates(wh).filter(in_list("level", ("dept", "college")))
    if cohort is None:
        return rows.join(F.broadcast(_mature_cohort(wh)), "cohort", "inner")
    return rows.filter(F.col("cohort") == F.lit(int(cohort)))


def cohort_scorecard(wh: Warehouse, rank_subtotals: bool = False, cohort: int | None = None) -> DataFrame:
    """The latest mature cohort: entrants and six banded outcome rates per entry department and college.

    ``cohort`` reports a named entering cohort instead of the latest mature one.
    College rows are unranked unless ``rank_subtotals``.
    """
    rows = snapshot_cohort_rows(wh, cohort)
    long = unpivot_metrics(rows, [*UNIT_KEYS, "cohort", "n"], list(catalog.COHORT_OUTCOMES))
    long = long.withColumn("metric", F.upper("metric"))
    out = _banded_snapshot(long, "metric", "value", False, rank_subtotals)
    return out.select(*UNIT_KEYS, "cohort", "metric", "n", "value", "low_cutoff", "high_cutoff", "band")


def completion_scorecard(wh: Warehouse, ceiling: Column | str = catalog.DEFAULT_GRADUATING_CEILING,
                         rank_subtotals: bool = False, beside_rates: bool = False) -> DataFrame:
    """Time to degree for the reported graduating cohort, banded with shorter as better.

    ``ceiling`` is the cohort's text, or a column holding it such as a run parameter.
    College rows are unranked unless ``rank_subtotals``.  ``beside_rates`` as in ``time_to_degree``.
    """
    rows = time_to_degree(wh, beside_rates).filter(in_list("level", ("dept", "college"))
                                                   & (F.col("graduating_cohort") == _text(ceiling)))
    out = _banded_snapshot(rows.withColumn("_m", F.lit(catalog.TTD_METRIC)), "_m", "ttd", True, rank_subtotals)
    return out.select(*UNIT_KEYS, "graduating_cohort", "n", "ttd", "low_cutoff", "high_cutoff", "band")


def snapshot_colleges(wh: Warehouse, ceiling: str = catalog.DEFAULT_GRADUATING_CEILING) -> tuple[DataFrame, DataFrame]:
    """Colleges in the cohort scorecard and in the completion scorecard, without computing their figures.

    Repeated rows change neither a maximum nor a distinct list, so these scans read a few
    columns and shuffle one row per college and task.
    """
    entries = wh.student_entries.filter(population_rule())
    mature = entries.filter(F.col("grad6").isNotNull()).agg(F.max("cohort").alias("cohort"))
    entered = entries.join(F.broadcast(mature), "cohort").select(F.col("college_first").alias("college_code")).distinct()
    finished = entries.filter(F.col("graduating_cohort") == ceiling).select(F.col("college_degree").alias("college_code")).distinct()
    return entered, finished


# ---- trends ----------------------------------------------------------------------------

def _text(value: Column | str) -> Column:
    return F.lit(value) if isinstance(value, str) else value


def _outcome_series(wh: Warehouse, levels: tuple[str, ...], ceiling: Column | str) -> tuple[DataFrame, DataFrame]:
    """Long series (unit, metric, period, value): rates as fractions from M-5 up, and TTD over C-5..C."""
    rates = cohort_rates(wh).filter(
        in_list("level", levels)
        & (F.col("cohort") >= _mature_cohort(wh).scalar() - catalog.TREND_BACK_YEARS))
    long = unpivot_metrics(rates, [*UNIT_KEYS, "cohort"], list(catalog.COHORT_OUTCOMES), drop_nulls=True)
    long = long.select(*UNIT_KEYS, F.upper("metric").alias("metric"), F.col("cohort").alias("period"),
                       (F.col("value") / catalog.RATE_SCALE).alias("value"))
    first_year = extract_code(_text(ceiling), 1, 4).cast("int")
    ttd = (time_to_degree(wh, beside_rates=True)
           .filter(in_list("level", levels) & F.col("graduating_cohort").rlike(GRAD_COHORT_PATTERN)
                   & F.col("ttd").isNotNull())
           .select(*UNIT_KEYS, F.lit(catalog.TTD_METRIC).alias("metric"),
                   extract_code("graduating_cohort", 1, 4).cast("int").alias("period"),
                   F.col("ttd").alias("value"))
           .filter(F.col("period").between(first_year - catalog.TREND_BACK_YEARS, first_year)))
    return long, ttd


def _cohort_trend(wh: Warehouse, levels: tuple[str, ...], ceiling: Column | str) -> DataFrame:
    rates, ttd = _outcome_series(wh, levels, ceiling)
    series = rates.unionByName(ttd)
    # A: per metric, the latest period with an institution value; every unit is measured on it.
    anchors = (series.filter(F.col("level") == "total").groupBy("metric")
               .agg(F.max("period").alias("_a")))
    win = (series.join(F.broadcast(anchors), "metric", "inner")
           .withColumn("offset", (F.col("_a") - F.col("period")).cast("int"))
           .filter(F.col("offset").between(0, catalog.TREND_BACK_YEARS)).drop("_a"))
    return win


def _judged(win: DataFrame) -> DataFrame:
    """Each unit's one- and five-period changes beside its values, judged against the institution's."""
    unit = Window.partitionBy(*UNIT_KEYS, "metric")
    out = win.withColumns({f"_v{k}": F.max(F.when(F.col("offset") == k, F.col("value"))).over(unit) for k in (0, 1, 5)})
    out = out.withColumns({f"change_{k}": relative_change(F.col("_v0"), F.col(f"_v{k}")) for k in (1, 5)})
    bench = out.filter(F.col("level") == "total").groupBy("metric").agg(
        F.max("change_1").alias("bench_1"), F.max("change_5").alias("bench_5"))
    low = in_list("metric", catalog.COHORT_LOW_IS_BETTER)
    not_total = F.col("level") != "total"
    return attach_benchmark(out, bench).withColumns({
        f"status_{k}": F.when(not_total, benchmark_status(F.col(f"change_{k}"), F.col(f"bench_{k}"), low))
        for k in (1, 5)})


def college_cohort_trend(wh: Warehouse, ceiling: Column | str = catalog.DEFAULT_GRADUATING_CEILING) -> DataFrame:
    """Six-period outcome trend for each college and the institution, judged against the institution.

    Time to degree ends with the graduating cohort ``ceiling``: its text, or a column holding it.
    """
    out = _judged(_cohort_trend(wh, ("college", "total"), ceiling))
    return out.select("level", "college_code", "metric", "period", "offset", "value",
                      "change_1", "change_5", "status_1", "status_5")


def department_cohort_trend(wh: Warehouse, ceiling: Column | str = catalog.DEFAULT_GRADUATING_CEILING) -> DataFrame:
    """The outcome trend for every department and college, on the institution's periods and benchmark."""
    out = _judged(_cohort_trend(wh, ("dept", "college", "total"), ceiling)).filter(F.col("level") != "total")
    return out.select("level", "college_code", "dept_code", "metric", "period", "offset", "value",
                      "change_1", "change_5", "status_1", "status_5")


def cohort_trend_colleges(wh: Warehouse, ceiling: Column | str = catalog.DEFAULT_GRADUATING_CEILING) -> DataFrame:
    """Colleges with rows in the department cohort trend, without their changes and judgements."""
    return _cohort_trend(wh, ("dept", "college", "total"), ceiling).filter(F.col("level") != "total").select("college_code")


def cohort_metric_labels(wh: Warehouse, ceiling: Column | str = catalog.DEFAULT_GRADUATING_CEILING) -> DataFrame:
    """Label, display order, kind of period and latest period of each cohort metric in the trend."""
    latest = (_cohort_trend(wh, ("total",), ceiling).groupBy("metric")
              .agg(F.max("period").cast("int").alias("anchor_period")))
    rows = [(m.name, m.label, m.trend_order, m.period_kind) for m in catalog.COHORT_METRICS]
    labels = literal_frame(wh.spark, rows, "metric string, label string, trend_order int, period_kind string")
    return latest.join(F.broadcast(labels), "metric").select("metric", "label", "trend_order", "period_kind", "anchor_period")


def _cohort_matrix(trend: DataFrame, units: list[str]) -> DataFrame:
    """Trend rows as a matrix: offsets 5..0 across, the metric's anchor period and the unit's changes."""
    rows = trend.withColumn("anchor_period", (F.col("period") + F.col("offset")).cast("int"))
    out = period_matrix(rows, [*units, "metric"],
                        carry=("anchor_period", "change_1", "change_5", "status_1", "status_5"))
    return out.select(*units, "metric", "anchor_period", "y5", "y4", "y3", "y2", "y1", "y0",
                      "change_1", "change_5", "status_1", "status_5")


def college_cohort_matrix(wh: Warehouse, ceiling: str = catalog.DEFAULT_GRADUATING_CEILING) -> DataFrame:
    """The college cohort trend as a matrix: colleges and the institution down, six periods across.

    Column ``y<k>`` holds the value ``k`` periods before the metric's anchor
    period (``anchor_period``, the same for every unit of a metric), with the
    unit's one- and five-period changes and their status beside them.
    """
    return _cohort_matrix(college_cohort_trend(wh, ceiling), ["level", "college_code"])


def department_cohort_matrix(wh: Warehouse, ceiling: str = catalog.DEFAULT_GRADUATING_CEILING) -> DataFrame:
    """The department cohort trend as a matrix: departments and their college down, six periods across."""
    return _cohort_matrix(department_cohort_trend(wh, ceiling), ["level", "college_code", "dept_code"])


def trailing_cohorts(wh: Warehouse) -> DataFrame:
    """Per college (and the institution) and outcome: its own latest cohort with a value and the five before."""
    rates, _ = _outcome_series(wh, ("college", "total"), catalog.DEFAULT_GRADUATING_CEILING)
    latest = rates.groupBy("level", "college_code", "metric").agg(F.max("period").alias("_l"))
    cond = [F.col("level") == F.col("_lv"), F.col("college_code").eqNullSafe(F.col("_cc")),
            F.col("metric") == F.col("_mt")]
    latest = latest.select(F.col("level").alias("_lv"), F.col("college_code").alias("_cc"),
                           F.col("metric").alias("_mt"), "_l")
    out = rates.join(latest, cond, "inner").filter(
        F.col("period") >= F.col("_l") - catalog.TREND_BACK_YEARS)
    return out.select("level", "college_code", "metric", F.col("period").alias("cohort"), "value")
