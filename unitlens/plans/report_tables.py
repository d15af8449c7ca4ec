"""Report tables as printed: labels, row and column order, formatted cells and bands.

The figures come from the scorecards and trends; this module only lays them out.
Everything here works on report cells, whose number is bounded by the units and
the catalog.  Formats, labels and orders are read from the catalog, and run
parameters from their table, inside the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitlens import catalog
from unitlens.functions.formats import format_value
from unitlens.functions.rules import recode
from unitlens.functions.text import unit_label
from unitlens.operators.hierarchy import college_names, department_names
from unitlens.operators.ordering import sequence_in_group
from unitlens.operators.reshape import period_matrix, stack_tables, unpivot_metrics
from unitlens.plans import cohort_reports, research_reports, unit_reports
from unitlens.sources.lookups import resolve_parameter
from unitlens.sources.tables import Warehouse

UNIT_KEYS = ("level", "college_code", "dept_code")
# Order and columns of every section of the snapshot report.
CELL_COLUMNS = ("section_order", "section", "edition", "college_code", "row_order", "row_label", "column_order",
                "metric", "value", "formatted", "band")
PERIOD_COLUMNS = ("y5", "y4", "y3", "y2", "y1", "y0")


def run_parameter(wh: Warehouse, name: str) -> Column:
    """A run parameter as a column; the run fails when it is missing or has several values."""
    return resolve_parameter(wh.report_parameters, name)


def _place_of(column: str, names: Sequence[str]) -> Column:
    """1-based place of a column's value in a fixed list."""
    return F.array_position(F.array(*[F.lit(n) for n in names]), F.col(column)).cast("int")


def _labelled(df: DataFrame, wh: Warehouse, college_suffix: str | None = "All") -> DataFrame:
    """Add ``row_label``: code and name of the department, or of the college for its own row."""
    named = (df.join(F.broadcast(department_names(wh.departments)), "dept_code", "left")
             .join(F.broadcast(college_names(wh.colleges)), "college_code", "left"))
    label = F.when(F.col("level") == "dept", unit_label("dept_code", "dept_name")).otherwise(
        unit_label("college_code", "college_name", college_suffix))
    return named.withColumn("row_label", label)


def _row_order(group: Sequence[str], order: Sequence[Column | str]) -> Column:
    """Place of a unit within its table, the same for all its cells."""
    return F.dense_rank().over(Window.partitionBy(*group).orderBy(*order)).cast("int")


def cohort_report_table(wh: Warehouse, ceiling: Column | str = catalog.DEFAULT_GRADUATING_CEILING) -> DataFrame:
    """The entering-cohort and time-to-degree tables as printed.

    One row per section, unit and column.  The first column ``N`` is the unit's head count,
    which every scorecard row carries; it is taken from the row of the first outcome.
    Both scorecards start from the same rows, so the entries are scanned once.
    """
    entering = cohort_reports.cohort_scorecard(wh).select(
        F.lit("entering_cohort").alias("section"), F.col("cohort").cast("string").alias("edition"), *UNIT_KEYS,
        "metric", "n", "value", "band")
    completion = cohort_reports.completion_scorecard(wh, ceiling, beside_rates=True).select(
        F.lit("completion").alias("section"), F.col("graduating_cohort").alias("edition"), *UNIT_KEYS,
        F.lit(catalog.TTD_METRIC).alias("metric"), "n", F.col("ttd").alias("value"), "band")
    outcomes = [m.name for m in catalog.COHORT_METRICS if m.name != catalog.TTD_METRIC]
    own = F.struct("metric", "value", "band")
    count = F.struct(F.lit("N").alias("metric"), F.col("n").cast("double").alias("value"), F.lit(None).cast("string").alias("band"))
    first = F.col("metric").isin(outcomes[0], catalog.TTD_METRIC)
    cells = entering.unionByName(completion).select(
        "section", "edition", *UNIT_KEYS, F.explode(F.when(first, F.array(count, own)).otherwise(F.array(own))).alias("cell"))
    cells = _labelled(cells.select("section", "edition", *UNIT_KEYS, "cell.*"), wh)
    formats = recode("metric", {m.name: m.fmt for m in catalog.COHORT_METRICS}, F.lit("count"))
    place = F.when(F.col("metric") == catalog.TTD_METRIC, F.lit(2)).otherwise(_place_of("metric", ["N", *outcomes]))
    order = [(F.col("level") == "college").cast("int"), F.col("dept_code").asc_nulls_first()]
    return cells.select("section", "edition", *UNIT_KEYS, _row_order(["section", "college_code"], order).alias("row_order"),
                        "row_label", place.alias("column_order"), "metric", "value",
                        format_value(F.col("value"), formats, ("decimal1", "decimal2")).alias("formatted"), "band")


def research_report_table(wh: Warehouse, release: Column | str = catalog.DEFAULT_RELEASE) -> DataFrame:
    """The research table of one release as printed: programs in order, thirteen columns each.

    Programs are numbered before they are spread into cells.  The taxonomy flag is text, so
    its cells show a letter and have no value.
    """
    programs = sequence_in_group(research_reports.release_programs(wh, release), ["college_code"],
                                 ["phd_program", "taxonomy"], "row_order")
    programs = programs.withColumn("_flag", F.col("mult_flag")).withColumn("mult_flag", F.lit(None).cast("double"))
    cells = unpivot_metrics(programs, ["college_code", "phd_program", "taxonomy", "row_order", "_flag"], catalog.RESEARCH_TABLE)
    number = format_value(F.col("value"), F.when(F.col("metric").startswith("pct_"), F.lit("decimal2")), ("decimal2",))
    return research_reports.with_bands(cells, "metric").select(
        "college_code", "phd_program", "taxonomy", "row_order",
        F.concat_ws(" / ", "phd_program", "taxonomy").alias("row_label"),
        _place_of("metric", catalog.RESEARCH_TABLE).alias("column_order"), "metric", "value",
        F.when(F.col("metric") == "mult_flag", F.coalesce("_flag", F.lit(""))).otherwise(number).alias("formatted"), "band")


def unit_report_table(wh: Warehouse) -> DataFrame:
    """The unit scorecard as printed: departments by name, then their college; hidden cells are left out."""
    rows = unit_reports.unit_scorecard(wh).drop("dept_name")
    names = F.broadcast(department_names(wh.departments).withColumnRenamed("dept_name", "_sort"))
    rows = _labelled(rows, wh).drop("dept_name").join(names, "dept_code", "left")
    order = [(F.col("level") == "college").cast("int"), F.coalesce("_sort", F.lit("")), "dept_code"]
    formats = recode("metric", {m.name: m.fmt for m in catalog.UNIT_METRICS}, F.lit("count"))
    return rows.withColumn("row_order", _row_order(["college_code"], order)).filter("visible").select(
        *UNIT_KEYS, "row_order", "row_label", _place_of("metric", catalog.SCORECARD_METRICS).alias("column_order"),
        "metric", "value", format_value(F.col("value"), formats).alias("formatted"), "band")


def glossary_table(glossary: DataFrame) -> DataFrame:
    """Terms by section; the list is a fixed-size lookup, numbered in one task."""
    order = Window.orderBy("section", "term")
    return glossary.select(F.row_number().over(order).cast("int").alias("row_order"), F.col("term").alias("row_label"),
                           F.lit(1).alias("column_order"), F.col("section").alias("metric"),
                           F.coalesce("definition", F.lit("")).alias("formatted"))


def snapshot_report(wh: Warehouse, glossary: DataFrame | None = None) -> DataFrame:
    """Every printed cell of the snapshot report: unit metrics, research, both cohort tables and the glossary.

    The data version, the research release and the graduating cohort are run parameters; a missing or
    ambiguous one fails the run.  ``glossary`` replaces the warehouse's own table of terms.
    """
    version, release, ceiling = (run_parameter(wh, name) for name in (
        catalog.DATA_VERSION_PARAMETER, catalog.RELEASE_PARAMETER, catalog.CEILING_PARAMETER))
    cohorts = cohort_report_table(wh, ceiling).withColumn("section_order", F.when(F.col("section") == "completion", 4).otherwise(3))
    sections = [
        unit_report_table(wh).select("*", F.lit(1).alias("section_order"), F.lit("unit_metrics").alias("section"), version.alias("edition")),
        research_report_table(wh, release).select("*", F.lit(2).alias("section_order"), F.lit("research").alias("section"),
                                                  release.alias("edition")),
        cohorts,
        glossary_table(wh.glossary if glossary is None else glossary).select("*", F.lit(5).alias("section_order"), F.lit("glossary").alias("section")),
    ]
    return stack_tables(sections).select(*CELL_COLUMNS)


def trend_report(wh: Warehouse) -> DataFrame:
    """Every table of the college and department trend reports as display text.

    One row per report, metric and unit: six periods, the oldest first, both changes and their status.
    The graduating-cohort ceiling is a run parameter; a missing or ambiguous one fails the run.
    """
    ceiling = run_parameter(wh, catalog.CEILING_PARAMETER)
    trends = {
        "college": (unit_reports.college_trend(wh), cohort_reports.college_cohort_trend(wh, ceiling)),
        "department": (unit_reports.department_trend(wh), cohort_reports.department_cohort_trend(wh, ceiling)),
    }
    columns = ("level", "college_code", "dept_code", "metric", "offset", "value", "change_1", "change_5", "status_1", "status_5")
    rows = stack_tables([
        part.withColumns({c: F.lit(None).cast("string") for c in columns if c not in part.columns}).select(F.lit(report).alias("report"), *columns)
        for report, parts in trends.items() for part in parts])
    table = period_matrix(rows, ["report", *UNIT_KEYS, "metric"], carry=("change_1", "change_5", "status_1", "status_5"))

    metrics = [m for m in (*catalog.UNIT_METRICS, *catalog.COHORT_METRICS) if m.trend_order]
    formats = recode("metric", {m.name: m.trend_fmt for m in metrics})
    by_college = F.col("report") == "college"
    label = (F.when(F.col("level") == "total", F.lit("University Total"))
             .when(by_college, unit_label("college_code", "college_name")).otherwise(F.col("row_label")))
    # The report's widest unit comes last: the institution, or the college of its departments.
    last = F.col("level") == F.when(by_college, F.lit("total")).otherwise(F.lit("college"))
    table = _labelled(table, wh).withColumn("_table", F.when(~by_college, F.col("college_code")))
    order = [last.cast("int"), F.col("college_code").asc_nulls_first(), F.col("dept_code").asc_nulls_first()]
    shown = {c: format_value(F.col(c), formats, ("currency", "percent", "percent1", "decimal2")) for c in PERIOD_COLUMNS}
    shown |= {c: format_value(F.col(c), "percent1") for c in ("change_5", "change_1")}
    return table.select("report", _place_of("metric", [m.name for m in metrics]).alias("table_order"), "metric", *UNIT_KEYS,
                        _row_order(["report", "metric", "_table"], order).alias("row_order"), label.alias("unit_label"),
                        *[text.alias(c) for c, text in shown.items()], "status_5", "status_1")
