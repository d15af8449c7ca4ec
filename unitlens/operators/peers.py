"""Peer cutoffs, bands and benchmark statuses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitlens import catalog


def empirical_cutoffs(df: DataFrame, by: Sequence[str], value: str = "value",
                      points: Sequence[int] = catalog.TERTILE_POINTS,
                      names: Sequence[str] = ("low_cutoff", "high_cutoff")) -> DataFrame:
    """Exact empirical percentiles with averaging, per group.

    For ``n`` sorted non-null values and a point ``p`` in thousandths the cutoff is
    the mean of the values at ranks ``(n*p + 999) div 1000`` and
    ``(n*p) div 1000 + 1``; integer arithmetic keeps ``1000 * 0.333`` exact.

    Values are first counted per distinct value (a map-side combine), and ranks
    come from a running count over those distinct values, so the sorted window
    holds one row per distinct value rather than one per peer.  That is bounded
    by the peer dimension (departments) or by the values' precision (percentiles
    on 0-100), not by row counts; for peer sets whose distinct values grow with
    the data, ``approximate_cutoffs`` never sorts a group in one task.
    """
    keys = ", ".join(f"`{b}`" for b in by)
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(*by, F.col(value).alias("_v")).agg(F.expr("count(1) AS _c")))
    ranked = counts.select("*", F.expr(
        f"sum(_c) OVER (PARTITION BY {keys} ORDER BY _v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _cum"),
        F.expr(f"sum(_c) OVER (PARTITION BY {keys}) AS _n"))
    aggs = [F.expr("CAST(first(_n) AS BIGINT) AS n")]
    for p, name in zip(points, names):
        lo, hi = f"(_n * {int(p)} + 999) div 1000", f"(_n * {int(p)}) div 1000 + 1"
        aggs.append(F.expr(f"(min(CASE WHEN _cum >= {lo} THEN _v END) + min(CASE WHEN _cum >= {hi} THEN _v END)) / 2.0 "
                           f"AS {name}"))
    return ranked.groupBy(*by).agg(*aggs)


def interpolated_cutoffs(df: DataFrame, by: Sequence[str], value: str = "value",
                         probs: Sequence[float] = catalog.LEGACY_TERTILE_PROBS,
                         names: Sequence[str] = ("low_cutoff", "high_cutoff")) -> DataFrame:
    """Linearly interpolated quantiles (h = (n-1)q + 1) per group."""
    q = F.percentile(F.col(value), list(probs))
    out = (df.filter(F.col(value).isNotNull()).groupBy(*by)
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return out.select(*by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approximate_cutoffs(df: DataFrame, by: Sequence[str], value: str = "value",
                        points: Sequence[int] = catalog.TERTILE_POINTS, accuracy: int = 10000,
                        names: Sequence[str] = ("low_cutoff", "high_cutoff")) -> DataFrame:
    """Tertile cutoffs from a mergeable quantile sketch, for peer sets too large to sort.

    Relative rank error is about ``1/accuracy``; the sketch is built map-side
    and merged, so no group is ever gathered into one task.
    """
    q = F.percentile_approx(F.col(value), [p / 1000.0 for p in points], accuracy)
    out = (df.filter(F.col(value).isNotNull()).groupBy(*by)
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return out.select(*by, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def _sql(x) -> str:
    if isinstance(x, bool):
        return "true" if x else "false"
    return x


def tertile_band_sql(value: str, low: str, high: str, low_is_better: str | bool = False) -> str:
    """``tertile_band`` as SQL text over column names or SQL expressions."""
    swap = _sql(low_is_better)
    return (f"CASE WHEN {value} IS NULL OR {low} IS NULL OR {high} IS NULL THEN CAST(NULL AS STRING) "
            f"WHEN {value} < {low} THEN CASE WHEN {swap} THEN 'top' ELSE 'bottom' END "
            f"WHEN {value} > {high} THEN CASE WHEN {swap} THEN 'bottom' ELSE 'top' END "
            f"ELSE 'middle' END")


def tertile_band(value: Column | str, low: Column | str, high: Column | str,
                 low_is_better: Column | str | bool = False) -> Column:
    """Below the low cutoff -> bottom, above the high -> top, other non-null -> middle.

    A value equal to a cutoff is middle, so ties share a band.  When lower is
    better, top and bottom swap.  Null value or cutoffs give null.  String
    arguments are column names or SQL expressions and build one expression.
    """
    if all(isinstance(x, (str, bool)) for x in (value, low, high, low_is_better)):
        return F.expr(tertile_band_sql(value, low, high, low_is_better))
    swap = F.lit(low_is_better) if isinstance(low_is_better, bool) else low_is_better
    below = F.when(swap, F.lit("top")).otherwise(F.lit("bottom"))
    above = F.when(swap, F.lit("bottom")).otherwise(F.lit("top"))
    return (F.when(value.isNull() | low.isNull() | high.isNull(), F.lit(None).cast("string"))
            .when(value < low, below).when(value > high, above).otherwise(F.lit("middle")))


def benchmark_status_sql(change: str, benchmark: str, low_is_better: str | bool = False) -> str:
    """``benchmark_status`` as SQL text."""
    swap = _sql(low_is_better)
    return (f"CASE WHEN {change} > {benchmark} THEN CASE WHEN {swap} THEN 'unfavorable' ELSE 'favorable' END "
            f"WHEN {change} < {benchmark} THEN CASE WHEN {swap} THEN 'favorable' ELSE 'unfavorable' END END")


def benchmark_status(change: Column | str, benchmark: Column | str,
                     low_is_better: Column | str | bool = False) -> Column:
    """Change above the benchmark -> favorable, below -> unfavorable; equal or null -> null."""
    if all(isinstance(x, (str, bool)) for x in (change, benchmark, low_is_better)):
        return F.expr(benchmark_status_sql(change, benchmark, low_is_better))
    swap = F.lit(low_is_better) if isinstance(low_is_better, bool) else low_is_better
    up = F.when(swap, F.lit("unfavorable")).otherwise(F.lit("favorable"))
    down = F.when(swap, F.lit("favorable")).otherwise(F.lit("unfavorable"))
    return F.when(change > benchmark, up).when(change < benchmark, down)


def sign_status(c: Column | str) -> Column:
    """Positive -> favorable, negative -> unfavorable, zero or null -> null."""
    if isinstance(c, str):
        return F.expr(f"CASE WHEN {c} > 0 THEN 'favorable' WHEN {c} < 0 THEN 'unfavorable' END")
    return F.when(c > 0, F.lit("favorable")).when(c < 0, F.lit("unfavorable"))


def attach_benchmark(df: DataFrame, stats: DataFrame, on: Sequence[str] = ("metric",)) -> DataFrame:
    """Give every row its group's benchmark figures; the stats table is one row per group."""
    return df.join(F.broadcast(stats), list(on), "left")


def metric_visibility(df: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Per group, the maximum and whether it is shown: hidden only when exactly 0."""
    out = df.groupBy(*by).agg(F.max(value).alias("group_max"))
    return out.withColumn("visible", ~F.col("group_max").eqNullSafe(F.lit(0.0)))
