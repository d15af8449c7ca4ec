"""Checks that explain the reports' inputs: codes without a parent, odd facts and blank scorecard cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitlens import catalog
from unitlens.functions.rules import in_list
from unitlens.operators.facts import latest_per_key
from unitlens.operators.periods import latest_available_period, metric_input_pairs
from unitlens.operators.reshape import stack_tables
from unitlens.plans.unit_reports import (
    availability_long, current_facts_in_hierarchy, hierarchy, metric_anchor_years, unit_metric_values,
)
from unitlens.sources.tables import Warehouse, literal_frame

# Table -> its codes that the reports look up elsewhere, and where.
LINKS = {
    "leaf_units": {"level4": "departments.level_4_code"},
    "departments": {"manage_level_3": "colleges.level_3_code"},
    "unit_crosswalk": {"aggregated_unit_code": "leaf_units.atoms"},
    "unit_facts": {"auc_id": "leaf_units.atoms", "row_id": "unit_metrics.rowid", "year_id": "fiscal_years.year_id"},
    "student_entries": {"dept_first": "departments.level_4_code", "dept_degree": "departments.level_4_code",
                        "college_first": "colleges.level_3_code", "college_degree": "colleges.level_3_code"},
    "positions": {"dept_code": "unit_crosswalk.detail_text"},
}
# Codes that are looked up in another form than their column has.
LOOKED_UP_AS = {"positions.dept_code": "concat(mau_code, dept_code, '00')"}
PARENTS = {f"{table}.{column}": parent for table, links in LINKS.items() for column, parent in links.items()}


def reference_codes(wh: Warehouse) -> DataFrame:
    """Every code of every link: ``child``, ``code``, the child's rows with it (``n_rows``) and whether the parent has it.

    A table is scanned once for all its links, and its codes are counted before they are
    shuffled.  Codes of both sides meet in one aggregate, so a code that most rows hold is
    one row per task and no join sees it.
    """
    parts = []
    for table, links in LINKS.items():
        names = [f"{table}.{column}" for column in links]
        codes = wh.table(table).select(*[F.expr(LOOKED_UP_AS.get(name, name.split(".")[1])).cast("string").alias(name) for name in names])
        long = codes.unpivot([], [f"`{name}`" for name in names], "child", "code")
        parts.append(long.groupBy("child", "code").agg(F.count(F.lit(1)).alias("n_rows")))
    for parent in dict.fromkeys(PARENTS.values()):
        table, column = parent.split(".")
        children = F.array(*[F.lit(child) for child, p in PARENTS.items() if p == parent])
        known = wh.table(table).select(F.col(column).cast("string").alias("code")).filter("code IS NOT NULL").distinct()
        parts.append(known.select(F.explode(children).alias("child"), "code", F.lit(True).alias("known")))
    return stack_tables(parts).groupBy("child", "code").agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"), F.coalesce(F.bool_or("known"), F.lit(False)).alias("known"))


def orphan_codes(codes: DataFrame) -> DataFrame:
    """The codes of ``reference_codes`` that their parent lacks, with the number of rows that hold them."""
    return codes.filter("code IS NOT NULL AND NOT known").select("child", "code", "n_rows")


def reference_audit(wh: Warehouse, codes: DataFrame | None = None) -> DataFrame:
    """One row per link: rows, rows without a code, rows and codes that the parent lacks, parent codes never used.

    ``codes`` takes the place of ``reference_codes``, for callers that have saved them.
    """
    links = literal_frame(wh.spark, list(PARENTS.items()), "child string, parent string")
    orphan = "code IS NOT NULL AND NOT known"
    sums = {"n_rows": "sum(n_rows)", "null_rows": "sum(n_rows) FILTER (WHERE code IS NULL)",
            "orphan_rows": f"sum(n_rows) FILTER (WHERE {orphan})", "orphan_codes": f"count_if({orphan})",
            "unused_codes": "count_if(known AND n_rows = 0)"}
    counted = (codes if codes is not None else reference_codes(wh)).groupBy("child").agg(*[F.expr(s).alias(name) for name, s in sums.items()])
    # A link whose tables are both empty still has its row.
    return links.join(counted, "child", "left").select("child", "parent", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in sums])


def suspect_facts(wh: Warehouse, factor: int = 3, least_years: int = 4) -> DataFrame:
    """Current facts that break with the other years of their unit and metric.

    ``typical`` is the median of the other years' values, of which there must be ``least_years``.
    ``kind`` says how the fact departs from it: the other ``sign``, more than ``factor`` times as
    ``high``, or less than its ``factor``-th part (``low``).  Facts that are 0 or whose typical
    value is 0 are never suspect.  A series has one value a year, so it is sorted in place: the
    median without the value at place i is read from the places beside it.
    """
    series = (latest_per_key(wh.unit_facts).filter("value IS NOT NULL").groupBy("auc_id", "row_id")
              .agg(F.sort_array(F.collect_list(F.struct("value", "year_id"))).alias("_all"))
              .filter(F.size("_all") > least_years))
    others = "size(_all) - 1"

    def other(place: str) -> str:
        return f"_all[{place} + if({place} < _place, 0, 1)].value"
    rows = (series.select("auc_id", "row_id", "_all", F.posexplode("_all").alias("_place", "_fact"))
            .select("auc_id", "row_id", "_fact.year_id", "_fact.value",
                    F.expr(f"({other(f'(({others} - 1) div 2)')} + {other(f'(({others}) div 2)')}) / 2").alias("typical")))
    kind = F.expr(f"""CASE WHEN value = 0 OR typical = 0 THEN NULL WHEN signum(value) <> signum(typical) THEN 'sign'
                           WHEN abs(value) > {factor} * abs(typical) THEN 'high' WHEN {factor} * abs(value) < abs(typical) THEN 'low' END""")
    suspects = rows.withColumn("kind", kind).filter("kind IS NOT NULL")
    return suspects.join(hierarchy(wh).select("auc_id", "college_code", "dept_code"), "auc_id", "left").select(
        "year_id", "row_id", "auc_id", "college_code", "dept_code", "value", "typical", "kind")


# Why a scorecard cell is blank, the first that holds.
GAPS = ("no_anchor", "no_fact", "null_value", "zero_denominator")


def scorecard_gaps(wh: Warehouse) -> DataFrame:
    """Each blank department cell of the unit scorecard with its reason, the input at fault and the last year with a value.

    Facts are counted per department, input and year first; all that follows is bounded by
    departments times catalog inputs.
    """
    denominators = [(m.name, m.inputs[1]) for m in catalog.UNIT_METRICS if m.kind == "ratio"]
    base = latest_available_period(availability_long(wh)).withColumnRenamed("row_id", "input_id")
    divides = literal_frame(wh.spark, denominators, "metric string, input_id int").withColumn("_divides", F.lit(True))
    inputs = (metric_input_pairs(wh.spark).join(F.broadcast(base), "input_id", "left")
              .join(F.broadcast(metric_anchor_years(wh).select("metric", "anchor_year_id")), "metric", "left")
              .join(F.broadcast(divides), ["metric", "input_id"], "left"))
    metrics = F.array(*[F.lit(m) for m in catalog.SCORECARD_METRICS])
    cells = (hierarchy(wh).filter(in_list("college_code", catalog.INSTRUCTIONAL_COLLEGES)).select("college_code", "dept_code").distinct()
             .withColumn("metric", F.explode(metrics)).join(F.broadcast(inputs), "metric"))
    facts = current_facts_in_hierarchy(wh).groupBy("college_code", "dept_code", F.col("row_id").alias("input_id"), F.col("year_id").alias("anchor_year_id")).agg(
        F.count(F.lit(1)).alias("_facts"), F.count("value").alias("_values"), F.sum(F.col("value").cast("decimal(38,10)")).alias("_sum"))
    found = cells.join(facts, ["college_code", "dept_code", "input_id", "anchor_year_id"], "left")
    gap = F.expr("CASE WHEN base_anchor IS NULL THEN 0 WHEN anchor_year_id IS NULL THEN NULL WHEN _facts IS NULL THEN 1 "
                 "WHEN _values = 0 THEN 2 WHEN _divides AND _sum = 0 THEN 3 END")
    keys = ["college_code", "dept_code", "metric"]
    first = found.withColumn("_gap", gap).filter("_gap IS NOT NULL").groupBy(*keys).agg(F.min(F.struct("_gap", "input_id")).alias("_first"))
    last = unit_metric_values(wh).filter("level = 'dept'").groupBy(*keys).agg(F.max("year_id").alias("year_id"))
    names = wh.fiscal_years.select("year_id", F.col("year_name").alias("last_year_name"))
    return first.join(last, keys, "left").join(F.broadcast(names), "year_id", "left").select(
        *keys, F.element_at(F.array(*[F.lit(g) for g in GAPS]), F.col("_first._gap") + 1).alias("reason"),
        F.col("_first.input_id").alias("row_id"), "last_year_name")
