"""Periods: availability, per-metric anchor years, anchoring and trailing windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unitlens import catalog
from unitlens.functions.text import relative_change

REF_KEYS = ("typea", "subtype", "type", "suborder")


def unpivot_periods(df: DataFrame, keys: Sequence[str], prefix: str = "Year") -> DataFrame:
    """Wide ``<prefix><k>`` columns -> rows of (keys, year_id=k, value), null cells dropped.

    The period columns are found from the schema, the only data-dependent
    columns any input has.
    """
    cols = [c for c in df.columns if c.startswith(prefix) and c[len(prefix):].isdigit()]
    long = df.unpivot(list(keys), cols, "_col", "value").filter(F.col("value").isNotNull())
    year = F.substring(F.col("_col"), len(prefix) + 1, 10).try_cast("int")
    return long.select(*keys, year.alias("year_id"), F.col("value").cast("double").alias("value"))


def resolve_metric_keys(df: DataFrame, metrics: DataFrame) -> DataFrame:
    """Give rows described by (typea, subtype, type, suborder) their metric id.

    Missing parts match each other (null-safe), and rows that match no metric
    drop out.  The metric list is a fixed-size lookup and is broadcast.
    """
    ref = metrics.selectExpr("rowid AS row_id", *[f"{k} AS _r_{k}" for k in REF_KEYS])
    cond = F.expr(" AND ".join(f"{k} <=> _r_{k}" for k in REF_KEYS))
    joined = df.join(F.broadcast(ref), cond, "inner")
    return joined.drop(*[f"_r_{k}" for k in REF_KEYS])


def availability_long(availability: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per unit, metric id and year that has an availability value."""
    long = unpivot_periods(availability, ["infounit", *REF_KEYS])
    return resolve_metric_keys(long, metrics).select("infounit", "row_id", "year_id", "value")


def latest_available_period(avail_long: DataFrame, unit: str = catalog.INSTITUTION_INFOUNIT) -> DataFrame:
    """Each base metric's anchor: the latest year the defining unit has a value."""
    return (avail_long.filter(F.col("infounit") == unit)
            .groupBy("row_id").agg(F.max("year_id").alias("base_anchor")))


def metric_input_pairs(spark: SparkSession) -> DataFrame:
    """(metric, input id) edges of the catalog as a small broadcastable frame."""
    from unitlens.sources.tables import literal_frame
    return literal_frame(spark, catalog.metric_inputs(), "metric string, input_id int")


def derive_anchors(base_anchors: DataFrame, pairs: DataFrame) -> DataFrame:
    """A metric's anchor is the earliest of its inputs' anchors; any missing input omits it."""
    joined = pairs.join(F.broadcast(base_anchors), F.col("input_id") == F.col("row_id"), "left")
    per = joined.groupBy("metric").agg(
        F.min("base_anchor").alias("anchor_year_id"),
        F.count("base_anchor").alias("_have"), F.count(F.lit(1)).alias("_need"))
    return per.filter(F.col("_have") == F.col("_need")).select("metric", "anchor_year_id")


def at_anchor_period(values: DataFrame, anchors: DataFrame) -> DataFrame:
    """Keep each metric's rows at exactly its anchor year; no fallback to older years."""
    a = anchors.select("metric", F.col("anchor_year_id").alias("year_id"))
    return values.join(F.broadcast(a), ["metric", "year_id"], "inner")


def trailing_periods(values: DataFrame, anchors: DataFrame, back: int = catalog.TREND_BACK_YEARS,
                     period: str = "year_id") -> DataFrame:
    """Rows within ``back`` periods before each metric's anchor, with offset = anchor - period.

    Equi-join on metric plus a range condition; the anchor table has one row per
    metric and is broadcast.  Later periods (negative offsets) are left out and
    gaps stay gaps.
    """
    a = anchors.select("metric", F.col("anchor_year_id").alias("_anchor"))
    joined = values.join(F.broadcast(a), "metric", "inner")
    offset = F.col("_anchor") - F.col(period)
    return (joined.filter((offset >= 0) & (offset <= back))
            .withColumn("offset", offset.cast("int")).drop("_anchor"))


def period_change(df: DataFrame, keys: Sequence[str], lags: Sequence[int] = (1, 5)) -> DataFrame:
    """Per key, the values at offsets 0 and each lag, and the relative change to each.

    Values are addressed by offset from the anchor, so a missing year gives a
    null change instead of bridging to the nearest year.
    """
    offsets = [0, *lags]
    vals = [F.max(F.when(F.col("offset") == k, F.col("value"))).alias(f"v{k}") for k in offsets]
    out = df.groupBy(*keys).agg(*vals)
    for k in lags:
        out = out.withColumn(f"change_{k}", relative_change(F.col("v0"), F.col(f"v{k}")))
    return out


def keep_latest_period(df: DataFrame, by: Sequence[str], period: str = "year_id") -> DataFrame:
    """Rows at the latest period with a value in any unit, per ``by``.

    The latest period per group is a small aggregate, broadcast back by equi-join.
    """
    latest = (df.filter(F.col("value").isNotNull()).groupBy(*by)
              .agg(F.max(period).alias(period)))
    return df.join(F.broadcast(latest), [*by, period], "inner")


def trailing_by_group(df: DataFrame, by: Sequence[str], back: int = catalog.TREND_BACK_YEARS,
                      period: str = "cohort") -> DataFrame:
    """Keep periods within ``back`` of each group's own latest period."""
    latest = F.max(period).over(Window.partitionBy(*by))
    return df.withColumn("_latest", latest).filter(F.col(period) >= F.col("_latest") - back).drop("_latest")
