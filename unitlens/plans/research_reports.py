"""Research reports: typed percentiles, the program scorecard and research trends.

Research rows are small relative to facts, but nothing here gathers a whole
group: cutoffs pre-count distinct values, and release or year positions are
numbered on the distinct release / year list only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitlens import catalog
from unitlens.functions.rules import college_code_from_abbreviation, in_list, sql_literal
from unitlens.functions.text import normalize_flag, parse_number, relative_change
from unitlens.operators.peers import attach_benchmark, empirical_cutoffs, sign_status, tertile_band
from unitlens.operators.reshape import unpivot_metrics
from unitlens.sources.tables import Warehouse


def program_research_load(wh: Warehouse) -> DataFrame:
    """Program percentiles typed: numbers parsed, flag normalised, college abbreviation mapped."""
    return wh.memo("program_research_load", lambda: wh.program_research.select(
        "version", "year", "college", college_code_from_abbreviation("college").alias("college_code"),
        "phd_program", "taxonomy", parse_number("faculty_in_prog").alias("faculty_in_prog"),
        normalize_flag("prog_in_mult_taxonomies").alias("mult_flag"),
        *[parse_number(m).alias(m) for m in catalog.RESEARCH_MEASURES]))


def dept_research_load(wh: Warehouse) -> DataFrame:
    """Department percentiles typed the same way as programs."""
    return wh.memo("dept_research_load", lambda: wh.dept_research.select(
        "year", "college", college_code_from_abbreviation("college").alias("college_code"),
        "dept", "taxonomy", normalize_flag("prog_in_mult_taxonomies").alias("mult_flag"),
        *[parse_number(m).alias(m) for m in catalog.RESEARCH_MEASURES]))


def release_programs(wh: Warehouse, release: Column | str = catalog.DEFAULT_RELEASE) -> DataFrame:
    """The typed program rows of one release (its name, or a column holding it): the program scorecard's rows."""
    return program_research_load(wh).filter(F.col("version") == (F.lit(release) if isinstance(release, str) else release))


def with_bands(long: DataFrame, measure: str = "measure") -> DataFrame:
    """Rows of ``measure`` and ``value`` with the cutoffs and band of each percentile that is banded."""
    peers = long.filter(in_list(measure, catalog.BANDED_RESEARCH_MEASURES))
    out = attach_benchmark(long, empirical_cutoffs(peers, [measure]).drop("n"), [measure])
    return out.withColumn("band", tertile_band(F.col("value"), F.col("low_cutoff"), F.col("high_cutoff")))


def program_scorecard(wh: Warehouse, release: str = catalog.DEFAULT_RELEASE) -> DataFrame:
    """One release: each program, taxonomy and banded percentile against all the release's programs.

    Every release row yields one row per banded measure (missing values stay,
    unbanded), so the scorecard has exactly the colleges of ``release_programs``.
    """
    rows = release_programs(wh, release)
    keep = ["version", "college", "college_code", "phd_program", "taxonomy", "faculty_in_prog",
            "mult_flag", "pct_schlr_rsch_index", "rank_schlr_rsch_index"]
    long = unpivot_metrics(rows, keep, list(catalog.BANDED_RESEARCH_MEASURES), "measure", "value")
    return with_bands(long).select(*keep, "measure", "value", "low_cutoff", "high_cutoff", "band")


def _three_way_change(df: DataFrame) -> DataFrame:
    for name, base in (("long", "value_1"), ("short", "value_2")):
        df = df.withColumn(f"change_{name}", relative_change(F.col("value_3"), F.col(base)))
    return (df.withColumn("status_long", sign_status(F.col("change_long")))
            .withColumn("status_short", sign_status(F.col("change_short"))))


def program_release_change(wh: Warehouse) -> DataFrame:
    """Each program's research index across the last three releases, judged against zero.

    Programs seen only in older releases stay, without values.
    """
    rows = program_research_load(wh)
    releases = rows.select("version").distinct()
    # Newest three releases, numbered 1 (oldest) to 3 on the distinct release list.
    last = (releases.withColumn("_desc", F.row_number().over(Window.orderBy(F.col("version").desc())))
            .filter(F.col("_desc") <= 3))
    last = last.withColumn("_k", F.row_number().over(Window.orderBy("version")))
    labels = last.agg(*[F.max(F.when(F.col("_k") == k, F.col("version"))).alias(f"release_{k}")
                        for k in (1, 2, 3)])
    tagged = rows.join(F.broadcast(last.select("version", "_k")), "version", "left")
    per = tagged.groupBy("phd_program", "taxonomy").agg(
        F.max_by("college_code", "version").alias("college_code"),
        *[F.max(F.when(F.col("_k") == k, F.col(catalog.RESEARCH_INDEX))).alias(f"value_{k}")
          for k in (1, 2, 3)])
    per = per.withColumns({f"release_{k}": labels.select(f"release_{k}").scalar() for k in (1, 2, 3)})
    out = _three_way_change(per)
    return out.select("phd_program", "taxonomy", "college_code", "release_1", "release_2", "release_3",
                      "value_1", "value_2", "value_3", "change_long", "change_short",
                      "status_long", "status_short")


def research_trend(wh: Warehouse, years: Sequence[str] | None = None) -> DataFrame:
    """Research index per department and taxonomy over three years, changes judged against zero.

    By default the years are each college's first three year texts, sorted.
    ``years`` names three explicit years used for every college instead; a
    college's missing year then gives null values and changes.
    """
    rows = dept_research_load(wh)
    if years is not None:
        if len(years) != 3:
            raise ValueError("research_trend takes exactly three years")
        period = " ".join(f"WHEN {sql_literal(y)} THEN {k}" for k, y in enumerate(years, start=1))
        tagged = rows.withColumn("_k", F.expr(f"CASE year {period} END"))
    else:
        listed = rows.select("college", "year").distinct()
        listed = listed.withColumn("_k", F.row_number().over(Window.partitionBy("college").orderBy("year")))
        first3 = listed.filter(F.col("_k") <= 3)
        labels = first3.groupBy("college").agg(
            *[F.max(F.when(F.col("_k") == k, F.col("year"))).alias(f"year_{k}") for k in (1, 2, 3)])
        tagged = rows.join(first3, ["college", "year"], "left")
    per = tagged.groupBy("college", "dept", "taxonomy").agg(
        F.first("college_code", ignorenulls=True).alias("college_code"),
        *[F.max(F.when(F.col("_k") == k, F.col(catalog.RESEARCH_INDEX))).alias(f"value_{k}")
          for k in (1, 2, 3)])
    if years is not None:
        per = per.withColumns({f"year_{k}": F.lit(y) for k, y in enumerate(years, start=1)})
    else:
        per = per.join(labels, "college", "left")
    out = _three_way_change(per)
    return out.select("college", "college_code", "dept", "taxonomy", "year_1", "year_2", "year_3",
                      "value_1", "value_2", "value_3", "change_long", "change_short",
                      "status_long", "status_short")


def research_index_by_college(wh: Warehouse) -> DataFrame:
    """Mean departmental research index per college and year, with departments reporting."""
    return dept_research_load(wh).groupBy("college", "year").agg(
        F.first("college_code", ignorenulls=True).alias("college_code"),
        F.count(catalog.RESEARCH_INDEX).alias("departments"),
        F.avg(catalog.RESEARCH_INDEX).alias("mean_index")).select(
        "college", "college_code", "year", "departments", "mean_index")
