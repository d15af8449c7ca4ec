"""Unit-metric reports: rollups, anchors, trends, peer bands and scorecards.

Plan shape: the fact scan is filtered to the base metric ids (pushed to the
reader), reduced to the current version of each fact (map-side first, so
copies never travel), joined to the leaf hierarchy and summed to departments.
Everything after that works on unit x year x metric rows, whose count is
bounded by the department dimension and the catalog, not by the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitlens import catalog
from unitlens.functions.formats import format_value
from unitlens.functions.rules import in_list, recode
from unitlens.functions.text import unit_label
from unitlens.operators.facts import latest_per_key, versions_per_key
from unitlens.operators.hierarchy import attach_hierarchy, college_names, department_names, org_hierarchy
from unitlens.operators.peers import (
    approximate_cutoffs, attach_benchmark, benchmark_status_sql as status_sql, empirical_cutoffs,
    metric_visibility, tertile_band,
)
from unitlens.operators.periods import (
    at_anchor_period, availability_long as avail_long_op, derive_anchors, latest_available_period,
    metric_input_pairs, period_change, trailing_periods,
)
from unitlens.operators.reshape import period_matrix, pivot_metrics, pivot_with_periods
from unitlens.operators.rollup import EXACT, HIERARCHY, base_metric_sums, derive_metrics
from unitlens.sources.tables import Warehouse, literal_frame

UNIT_KEYS = ("level", "college_code", "dept_code")


def _low_better() -> str:
    """SQL test for metrics where lower is better."""
    return "metric IN (" + ", ".join(f"'{m}'" for m in catalog.LOW_IS_BETTER) + ")"


def _instructional(col: str = "college_code"):
    return in_list(col, catalog.INSTRUCTIONAL_COLLEGES)


# ---- hierarchy and facts ---------------------------------------------------------------

def hierarchy(wh: Warehouse) -> DataFrame:
    """Leaf unit -> department -> managing college."""
    return wh.memo("org_hierarchy", lambda: org_hierarchy(wh.leaf_units, wh.departments, wh.colleges))


def current_facts_in_hierarchy(wh: Warehouse, ids=catalog.BASE_METRIC_IDS) -> DataFrame:
    """Current version of each fact for the listed ids, placed in its department and college.

    The facts are reduced to their current version before the hierarchy join:
    the reduction aggregates map-side on the full fact key, so repeated rows and
    restatements collapse before anything is shuffled, however many copies one
    fact has.  The join then sees at most one row per fact key (a leaf holds at
    most years x metrics of them), so no join key is hot.  Each leaf has one
    department, so reducing before or after the join gives the same rows.
    """
    def build():
        facts = wh.unit_facts.filter(in_list("row_id", ids))
        return attach_hierarchy(latest_per_key(facts), hierarchy(wh), wh.fiscal_years)
    return wh.memo(("current_facts", tuple(ids)), build)


def unit_metric_values(wh: Warehouse) -> DataFrame:
    """Every catalog metric per unit (department, college, institution) and year."""
    def build():
        wide = base_metric_sums(current_facts_in_hierarchy(wh), catalog.BASE_METRIC_IDS)
        long = derive_metrics(wide, catalog.UNIT_METRICS, ["level", *HIERARCHY, "year_id"])
        return long.select(*UNIT_KEYS, "year_id", "metric", "value")
    return wh.memo("unit_metric_values", build)


# ---- anchors --------------------------------------------------------------------------

def availability_long(wh: Warehouse) -> DataFrame:
    return wh.memo("availability_long", lambda: avail_long_op(wh.availability, wh.unit_metrics))


def metric_anchor_years(wh: Warehouse) -> DataFrame:
    """Each catalog metric's anchor year: the earliest latest-available year of its inputs."""
    def build():
        base = latest_available_period(availability_long(wh))
        anchors = derive_anchors(base, metric_input_pairs(wh.spark))
        names = wh.fiscal_years.select(F.col("year_id").alias("anchor_year_id"),
                                       F.col("year_name").alias("anchor_year_name"))
        return anchors.join(F.broadcast(names), "anchor_year_id", "left").select(
            "metric", "anchor_year_id", "anchor_year_name")
    return wh.memo("metric_anchor_years", build)


def _year_names(wh: Warehouse) -> DataFrame:
    return F.broadcast(wh.fiscal_years.select("year_id", "year_name"))


def metric_at_anchor(wh: Warehouse) -> DataFrame:
    """Each unit's metric value at exactly the metric's anchor year."""
    def build():
        rows = at_anchor_period(unit_metric_values(wh), metric_anchor_years(wh))
        return rows.join(_year_names(wh), "year_id", "left").select(
            *UNIT_KEYS, "metric", "year_id", "year_name", "value")
    return wh.memo("metric_at_anchor", build)


def trailing_six_years(wh: Warehouse) -> DataFrame:
    """The anchor year and the five before it, with offset = anchor - year."""
    def build():
        rows = trailing_periods(unit_metric_values(wh), metric_anchor_years(wh))
        return rows.select(*UNIT_KEYS, "metric", "offset", "year_id", "value")
    return wh.memo("trailing_six_years", build)


# ---- changes and benchmarks -----------------------------------------------------------

def period_changes(wh: Warehouse) -> DataFrame:
    def build():
        out = period_change(trailing_six_years(wh), [*UNIT_KEYS, "metric"])
        return out.select(*UNIT_KEYS, "metric", "v0", "v1", "v5", "change_1", "change_5")
    return wh.memo("period_changes", build)


def institution_changes(wh: Warehouse) -> DataFrame:
    """The institution's one- and five-year change per metric: the benchmark."""
    return (period_changes(wh).filter(F.col("level") == "total")
            .select("metric", F.col("change_1").alias("bench_1"), F.col("change_5").alias("bench_5")))


def _with_status(df: DataFrame, wh: Warehouse) -> DataFrame:
    out = attach_benchmark(df, institution_changes(wh))
    status = {f"status_{k}": F.expr(f"CASE WHEN level <> 'total' THEN "
                                    f"{status_sql(f'change_{k}', f'bench_{k}', _low_better())} END")
              for k in (1, 5)}
    return out.withColumns(status)


def benchmark_status(wh: Warehouse) -> DataFrame:
    """Each unit's change judged against the institution's change for the metric."""
    out = _with_status(period_changes(wh), wh)
    return out.select(*UNIT_KEYS, "metric", "change_1", "change_5", "status_1", "status_5")


def _trend_rows(wh: Warehouse, units) -> DataFrame:
    return trailing_six_years(wh).filter(units & in_list("metric", catalog.TREND_METRICS))


def department_trend_rows(wh: Warehouse) -> DataFrame:
    """The values of the department trend: departments of instructional colleges and the college subtotals."""
    return _trend_rows(wh, in_list("level", ("dept", "college")) & _instructional())


def _trend(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Trailing rows with their year, changes and status."""
    rows = rows.join(_year_names(wh), "year_id", "left")
    over = "OVER (PARTITION BY level, college_code, dept_code, metric)"
    vals = {k: f"max(CASE WHEN offset = {k} THEN value END) {over}" for k in (0, 1, 5)}
    change = "CASE WHEN {base} <> 0 THEN ({latest} - {base}) / {base} END"
    rows = rows.withColumns({f"change_{k}": F.expr(change.format(latest=vals[0], base=vals[k])) for k in (1, 5)})
    return _with_status(rows, wh)


def college_trend(wh: Warehouse) -> DataFrame:
    """Six-year trend for each instructional college and the institution."""
    units = (F.col("level") == "total") | ((F.col("level") == "college") & _instructional())
    out = _trend(wh, _trend_rows(wh, units))
    return out.select("level", "college_code", "metric", "offset", "year_name", "value",
                      "change_1", "change_5", "status_1", "status_5")


def department_trend(wh: Warehouse) -> DataFrame:
    """Six-year trend for every department of every instructional college and its subtotal."""
    out = _trend(wh, department_trend_rows(wh))
    return out.select("level", "college_code", "dept_code", "metric", "offset", "year_name", "value",
                      "change_1", "change_5", "status_1", "status_5")


def growth_contributions(wh: Warehouse) -> DataFrame:
    """Each college's five-year change split into the parts its departments contributed.

    For metrics that add up over departments.  An absent department counts as 0, so a
    college's contributions sum to its change; colleges without a change are left out.
    """
    additive = [m.name for m in catalog.UNIT_METRICS if m.kind == "base" and m.trend_order]
    ends = period_change(department_trend_rows(wh).filter(in_list("metric", additive)), [*UNIT_KEYS, "metric"], lags=(5,))
    colleges = (ends.filter((F.col("level") == "college") & F.col("change_5").isNotNull())
                .select("college_code", "metric", F.col("v5").alias("_base"), F.col("change_5").alias("college_change_5")))
    depts = ends.filter((F.col("level") == "dept") & F.coalesce("v0", "v5").isNotNull())
    change = F.coalesce("v0", F.lit(0.0)) - F.coalesce("v5", F.lit(0.0))
    return depts.drop("change_5").join(F.broadcast(colleges), ["college_code", "metric"]).select(
        "college_code", "dept_code", "metric", F.col("v5").alias("value_5"), F.col("v0").alias("value_0"),
        (change / F.col("_base")).alias("contribution"), "college_change_5")


def college_period_matrix(wh: Warehouse) -> DataFrame:
    """Trend matrix: units down, offsets 5..0 across."""
    return period_matrix(college_trend(wh), ["level", "college_code", "metric"])


def department_period_matrix(wh: Warehouse) -> DataFrame:
    """The department trend as a matrix: departments and their college down, offsets 5..0 across.

    Each row keeps its unit's one- and five-year change and status, the columns
    the trend table shows beside the six years.
    """
    out = period_matrix(department_trend(wh), ["level", "college_code", "dept_code", "metric"],
                        carry=("change_1", "change_5", "status_1", "status_5"))
    return out.select("level", "college_code", "dept_code", "metric", "y5", "y4", "y3", "y2", "y1", "y0",
                      "change_1", "change_5", "status_1", "status_5")


def enrollment_growth_leaders(wh: Warehouse, top: int = 10) -> DataFrame:
    """The departments whose five-year enrollment growth most exceeds the institution's.

    A distributed top-k (``orderBy().limit()`` plans as TakeOrderedAndProject);
    the rank is numbered on the ``top`` rows only.
    """
    cands = (department_trend(wh)
             .filter((F.col("level") == "dept") & (F.col("metric") == "Total_Student")
                     & F.col("change_5").isNotNull())
             .select("college_code", "dept_code", "change_5", "status_5").distinct())
    order = [F.col("change_5").desc(), F.col("college_code").asc(), F.col("dept_code").asc()]
    leaders = cands.orderBy(*order).limit(top)
    bench = institution_changes(wh).select("metric", F.col("bench_5").alias("inst_change_5"))
    ranked = (leaders.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
              .withColumn("metric", F.lit("Total_Student")))
    return ranked.join(F.broadcast(bench), "metric", "left").select(
        "rank", "college_code", "dept_code", "change_5", "inst_change_5", "status_5")


def metric_period_labels(wh: Warehouse) -> DataFrame:
    """Label, display order and anchor year of each trend metric present."""
    rows = [(m.name, m.label, m.trend_order) for m in catalog.UNIT_METRICS if m.trend_order]
    labels = literal_frame(wh.spark, rows, "metric string, label string, trend_order int")
    return (metric_anchor_years(wh).join(F.broadcast(labels), "metric", "inner")
            .select("metric", "label", "trend_order", F.col("anchor_year_name").alias("year_name")))


# ---- peers and scorecards -------------------------------------------------------------

# Scorecard department switches: which departments stay (and form the peer set).
DEPARTMENT_SWITCHES = ("all", "teaching", "enrolled")


def _units_at_anchor(wh: Warehouse) -> DataFrame:
    """Per department: Undergraduates and Total_Student at their anchors (null when absent)."""
    def build():
        dept = metric_at_anchor(wh).filter(
            (F.col("level") == "dept") & in_list("metric", ("Undergraduates", "Total_Student")))
        wide = pivot_metrics(dept, ["college_code", "dept_code"], ["Undergraduates", "Total_Student"])
        return wide.select("college_code", "dept_code", F.col("Undergraduates").alias("undergraduates"),
                           F.col("Total_Student").alias("total_student"))
    return wh.memo("units_at_anchor", build)


def active_units(wh: Warehouse) -> DataFrame:
    """Departments with undergraduates and total enrollment both above 0 at their anchors."""
    return _units_at_anchor(wh).filter((F.col("undergraduates") > 0) & (F.col("total_student") > 0))


def enrolled_units(wh: Warehouse) -> DataFrame:
    """Departments with total enrollment above 0 at its anchor."""
    return _units_at_anchor(wh).filter(F.col("total_student") > 0)


def _scorecard_departments(wh: Warehouse, departments: str) -> DataFrame:
    """Department rows at the anchor in instructional colleges, narrowed by the department switch.

    ``all`` keeps every department; ``teaching`` only those in ``active_units``;
    ``enrolled`` only those in ``enrolled_units``.  The kept list is bounded by
    the department dimension and broadcast.
    """
    if departments not in DEPARTMENT_SWITCHES:
        raise ValueError(f"departments must be one of {DEPARTMENT_SWITCHES}, not {departments!r}")
    rows = metric_at_anchor(wh).filter((F.col("level") == "dept") & _instructional())
    if departments != "all":
        kept = active_units(wh) if departments == "teaching" else enrolled_units(wh)
        rows = rows.join(F.broadcast(kept.select("college_code", "dept_code")),
                         ["college_code", "dept_code"], "left_semi")
    return rows


def peer_rows(wh: Warehouse, departments: str = "all") -> DataFrame:
    return _scorecard_departments(wh, departments).filter(
        in_list("metric", catalog.BANDED_METRICS))


def peer_cutoffs(wh: Warehouse, departments: str = "all") -> DataFrame:
    """Exact tertile cutoffs per banded metric over department peers."""
    return wh.memo(("peer_cutoffs", departments), lambda: empirical_cutoffs(
        peer_rows(wh, departments), ["metric"]).select("metric", "n", "low_cutoff", "high_cutoff"))


def approx_peer_cutoffs(wh: Warehouse) -> DataFrame:
    """Tertile cutoffs from a quantile sketch, for very large peer sets."""
    return approximate_cutoffs(peer_rows(wh), ["metric"]).select("metric", "n", "low_cutoff", "high_cutoff")


def _band(df: DataFrame) -> DataFrame:
    return df.withColumn("band", tertile_band("value", "low_cutoff", "high_cutoff", _low_better()))


def tertile_bands(wh: Warehouse) -> DataFrame:
    """Each peer department's band for each banded metric."""
    rows = attach_benchmark(peer_rows(wh), peer_cutoffs(wh).drop("n"))
    return _band(rows).select("college_code", "dept_code", "metric", "value",
                              "low_cutoff", "high_cutoff", "band")


def professional_visibility(wh: Warehouse) -> DataFrame:
    """Per instructional college: hide professional enrollment when its maximum is exactly 0."""
    def build():
        rows = metric_at_anchor(wh).filter(_instructional() & in_list("level", ("dept", "college")))
        grad = rows.withColumn("value", F.when(F.col("metric") == "Grad_Prof", F.col("value")))
        return metric_visibility(grad, ["college_code"]).select(
            "college_code", F.col("group_max").alias("max_grad_prof"), "visible")
    return wh.memo("professional_visibility", build)


def scorecard_rows(wh: Warehouse, departments: str = "all") -> tuple[DataFrame, DataFrame]:
    """The department rows and the college rows the scorecard shows, before banding and labels.

    Banding and labelling only add columns, so these decide which units and
    colleges the scorecard has.
    """
    metrics = in_list("metric", catalog.SCORECARD_METRICS)
    depts = _scorecard_departments(wh, departments).filter(metrics)
    colls = metric_at_anchor(wh).filter((F.col("level") == "college") & _instructional() & metrics)
    return depts, colls


def unit_scorecard(wh: Warehouse, departments: str = "all", rank_subtotals: bool = False) -> DataFrame:
    """Latest-year scorecard of instructional colleges and their departments.

    Enrollments and the five resource ratios, each at its own anchor; ratios on
    department rows are banded against department peers.  The ``departments``
    switch narrows the department rows, and with them the peers: ``teaching``
    keeps departments with undergraduates and enrollment, ``enrolled`` those
    with enrollment.  College rows stay whatever the switch; their values still
    include every department.  College rows are unranked unless
    ``rank_subtotals``, which bands them against the department cutoffs.
    """
    def build():
        depts, colls = scorecard_rows(wh, departments)
        cut = peer_cutoffs(wh, departments).drop("n")
        depts = _band(attach_benchmark(depts, cut))
        if rank_subtotals:
            colls = _band(attach_benchmark(colls, cut))
        rows = depts.unionByName(colls, allowMissingColumns=True)
        names = F.broadcast(department_names(wh.departments))
        vis = F.broadcast(professional_visibility(wh).select("college_code", F.col("visible").alias("_vis")))
        rows = (rows.join(names, "dept_code", "left").join(vis, "college_code", "left")
                .withColumn("dept_name", F.when(F.col("level") == "dept", F.col("dept_name")))
                .withColumn("visible", F.when(F.col("metric") == "Grad_Prof", F.coalesce("_vis", F.lit(True)))
                            .otherwise(F.lit(True))))
        return rows.select(*UNIT_KEYS, "dept_name", "metric", "year_name", "value",
                           "low_cutoff", "high_cutoff", "band", "visible")
    return wh.memo(("unit_scorecard", departments, rank_subtotals), build)


def scorecard_wide(wh: Warehouse) -> DataFrame:
    """One row per scorecard unit with each metric's value and fiscal year."""
    names = ["Undergraduates", "Masters", "Doctoral", "Grad_Prof", "V1", "V2", "V3", "V4", "V5"]
    return pivot_with_periods(unit_scorecard(wh), list(UNIT_KEYS), names)


def report_row_order(wh: Warehouse) -> DataFrame:
    """Display label and 1-based row order within each college's scorecard."""
    units = unit_scorecard(wh).select(*UNIT_KEYS).distinct()
    units = (units.join(F.broadcast(department_names(wh.departments)), "dept_code", "left")
             .join(F.broadcast(college_names(wh.colleges)), "college_code", "left"))
    is_college = F.col("level") == "college"
    label = F.when(is_college, unit_label("college_code", "college_name", "All")).otherwise(
        unit_label("dept_code", "dept_name"))
    sort_name = F.coalesce(F.col("dept_name"), F.lit(""))
    w = Window.partitionBy("college_code").orderBy(is_college.cast("int"), sort_name, F.col("dept_code"))
    return units.select(*UNIT_KEYS, label.alias("unit_label"),
                        F.row_number().over(w).cast("int").alias("row_order"))


def formatted_cells(wh: Warehouse) -> DataFrame:
    """Display text of every scorecard value."""
    fmt = recode("metric", {m.name: m.fmt for m in catalog.UNIT_METRICS}, F.lit("count"))
    return unit_scorecard(wh).select(*UNIT_KEYS, "metric", "value",
                                     format_value(F.col("value"), fmt).alias("formatted"))


def band_profile(wh: Warehouse) -> DataFrame:
    """How often each scorecard department lands in each third over V1..V5."""
    rows = unit_scorecard(wh).filter(F.col("level") == "dept")
    banded = in_list("metric", catalog.BANDED_METRICS)
    counts = rows.groupBy("college_code", "dept_code").agg(
        *[F.count_if(banded & (F.col("band") == b)).cast("int").alias(b) for b in ("top", "middle", "bottom")])
    n = len(catalog.BANDED_METRICS)
    return counts.withColumn("unranked", (F.lit(n) - F.col("top") - F.col("middle") - F.col("bottom")).cast("int"))


def scorecard_revisions(wh: Warehouse, since: dt.datetime = dt.datetime(2020, 12, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Scorecard cells whose value or band differs between the facts loaded by ``since`` and all facts.

    Both versions of each fact come from one aggregate, so the facts are scanned and
    shuffled once; from the department sums on, the version is one more grouping key.
    Cutoffs belong to a version, so a band can change though the department's value did not.
    """
    versions = ("before", "now")
    facts = versions_per_key(wh.unit_facts.filter(in_list("row_id", catalog.BASE_METRIC_IDS)), since)
    placed = attach_hierarchy(facts, hierarchy(wh), wh.fiscal_years)
    sums = placed.groupBy("year_id", *HIERARCHY, "row_id").agg(*[F.sum(F.col(v).cast(EXACT)).alias(v) for v in versions])
    both = sums.unpivot(["year_id", *HIERARCHY, "row_id"], list(versions), "version", "value")
    wide = base_metric_sums(both, catalog.BASE_METRIC_IDS, by=("year_id", "version"), include_total=False)
    values = derive_metrics(wide, catalog.UNIT_METRICS, ["level", *HIERARCHY, "year_id", "version"])
    cells = at_anchor_period(values, metric_anchor_years(wh)).filter(
        _instructional() & in_list("metric", catalog.SCORECARD_METRICS))
    peers = cells.filter((F.col("level") == "dept") & in_list("metric", catalog.BANDED_METRICS))
    banded = _band(attach_benchmark(cells, empirical_cutoffs(peers, ["version", "metric"]), ["version", "metric"]))

    def of(version: str, column: str) -> str:
        return f"max(CASE WHEN version = '{version}' THEN {column} END) AS {column}_{version}"
    sides = banded.withColumn("band", F.when(F.col("level") == "dept", F.col("band"))).groupBy(*UNIT_KEYS, "metric", "year_id").agg(
        *[F.expr(of(v, c)) for v in versions for c in ("value", "band")])
    change = F.col("value_now") - F.col("value_before")
    largest = F.greatest(F.abs("value_now"), F.abs("value_before"))
    revised = (F.col("value_before").isNull() | F.col("value_now").isNull() | (F.abs(change) > largest * 1e-9)
               | ~F.col("band_before").eqNullSafe(F.col("band_now")))
    return sides.filter(revised).join(_year_names(wh), "year_id", "left").select(
        *UNIT_KEYS, "metric", "year_name", "value_before", "value_now", change.alias("change"), "band_before", "band_now")
