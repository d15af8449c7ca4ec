"""Hierarchy rollups and catalog-driven metric derivation.

A rollup is one grouping-sets aggregate over rows that were first reduced to
the finest level (department), so the fact-sized data is aggregated once and
the Expand of grouping sets only ever sees department rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from unitlens.catalog import Metric

HIERARCHY = ("college_code", "dept_code")
# Measures are summed as decimals so a sum is exact and does not depend on how
# rows are split across tasks; ties between units then stay ties.
EXACT = DecimalType(38, 10)
LEVEL_NAMES = ("dept", "college", "total")


def hierarchy_sets(by: Sequence[str], levels: Sequence[str] = HIERARCHY,
                   include_total: bool = True) -> list[list[str]]:
    """Grouping sets finest first: by + all levels, by + all but the last, ... by alone."""
    last = 0 if include_total else 1
    return [list(by) + list(levels[:k]) for k in range(len(levels), last - 1, -1)]


def level_column(gid: str = "_gid", n_levels: int = 2, names: Sequence[str] = LEVEL_NAMES) -> Column:
    """Map the ``grouping_id()`` column over (..., level_1, ..., level_n) to a level name.

    Grouping id bit 0 is the last grouping column, so dropping the k finest levels
    gives ``2**k - 1``.  This tells a subtotal from a null code, unlike a label test.
    """
    return F.expr(level_sql(gid, n_levels, names))


def level_sql(gid: str = "_gid", n_levels: int = 2, names: Sequence[str] = LEVEL_NAMES) -> str:
    """``level_column`` as SQL text: one expression, one call into the JVM."""
    cases = " ".join(f"WHEN {gid} = {(1 << k) - 1} THEN '{names[k]}'" for k in range(n_levels + 1))
    return f"CASE {cases} END"


def rollup_levels(df: DataFrame, by: Sequence[str], aggs: Sequence[Column],
                  levels: Sequence[str] = HIERARCHY, include_total: bool = True,
                  names: Sequence[str] = LEVEL_NAMES) -> DataFrame:
    """Aggregate at every hierarchy level in one pass and tag each row's ``level``.

    Codes of the levels above a row's level are null; ``level`` says which.
    """
    sets = hierarchy_sets(by, levels, include_total)
    out = df.groupingSets(sets, *by, *levels).agg(*aggs, F.expr("grouping_id() AS _gid"))
    keep = [c for c in out.columns if c != "_gid"]
    return out.select(*keep, F.expr(f"{level_sql('_gid', len(levels), names)} AS level"))


def base_metric_sums(facts: DataFrame, ids: Sequence[int], by: Sequence[str] = ("year_id",),
                     skip_nulls: bool = True, include_total: bool = True) -> DataFrame:
    """Sum each base metric id per ``by`` at department, college and institution level.

    Output is wide: one ``m<id>`` double column per id, summed exactly as decimals.  With ``skip_nulls`` a sum skips
    null values and is null only when the unit has no value; without it any null
    contributing value makes the sum null.  Facts are summed once per metric id; only
    those sums, bounded by the dimensions, are spread into columns.
    """
    fact_aggs = [f"sum(CAST(value AS {EXACT.simpleString()})) AS _sum"]
    dept_aggs = [f"max(CASE WHEN row_id = {i} THEN _sum END) AS m{i}" for i in ids]
    roll_aggs = [f"sum(m{i}) AS m{i}" for i in ids]
    if not skip_nulls:
        fact_aggs += ["count_if(value IS NULL) AS _nulls"]
        dept_aggs += [f"max(CASE WHEN row_id = {i} THEN _nulls END) AS z{i}" for i in ids]
        roll_aggs += [f"sum(z{i}) AS z{i}" for i in ids]
    per_metric = facts.groupBy(*by, *HIERARCHY, "row_id").agg(*[F.expr(a) for a in fact_aggs])
    dept = per_metric.groupBy(*by, *HIERARCHY).agg(*[F.expr(a) for a in dept_aggs])
    rolled = rollup_levels(dept, by, [F.expr(a) for a in roll_aggs], include_total=include_total)
    if skip_nulls:
        sums = [f"CAST(m{i} AS DOUBLE) AS m{i}" for i in ids]
    else:
        sums = [f"CASE WHEN z{i} > 0 THEN CAST(NULL AS DOUBLE) ELSE CAST(m{i} AS DOUBLE) END AS m{i}" for i in ids]
    return rolled.select(*by, *HIERARCHY, "level", *[F.expr(x) for x in sums])


def metric_sql(metric: Metric, guard: str = "nonzero") -> str:
    """A catalog metric over the wide ``m<id>`` sums of one unit and year, as SQL text.

    Ratios are null when either side is null or the denominator is 0 (not above
    0 with ``guard='positive'``); sums are null when any part is null.
    """
    cols = [f"m{i}" for i in metric.inputs]
    if metric.kind == "base":
        return cols[0]
    if metric.kind == "ratio":
        test = ">" if guard == "positive" else "<>"
        return f"CASE WHEN {cols[1]} {test} 0 THEN {cols[0]} / {cols[1]} END"
    if metric.kind == "sum":
        return " + ".join(cols)
    raise ValueError(f"unknown metric kind {metric.kind!r}")


def metric_expression(metric: Metric, guard: str = "nonzero") -> Column:
    return F.expr(metric_sql(metric, guard))


def derive_metrics(wide: DataFrame, metrics: Sequence[Metric], keys: Sequence[str],
                   guard: str = "nonzero") -> DataFrame:
    """Compute every catalog metric from the sums and return it long, nulls dropped."""
    derived = wide.select(*keys, *[F.expr(f"{metric_sql(m, guard)} AS {m.name}") for m in metrics])
    long = derived.unpivot(list(keys), [m.name for m in metrics], "metric", "value")
    return long.filter(F.col("value").isNotNull())
