"""Unit facts: current version per key, validation and restatement audit."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACT_KEY = ("year_id", "row_id", "auc_id")


def latest_per_key(facts: DataFrame, keys: Sequence[str] = FACT_KEY,
                   order: str = "loaded_at", carry: Sequence[str] = ("value",)) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` value.

    The winner's carried columns are kept even when null, so a later null
    replaces an earlier number.  Exact repeats collapse; the result does not
    depend on row order or on how the input was split into loads, and applying
    the same loads again changes nothing.  One hash shuffle on the key, with
    map-side partial aggregation.
    """
    aggs = [F.max_by(F.col(c), F.col(order)).alias(c) for c in carry]
    out = facts.groupBy(*keys).agg(*aggs, F.max(order).alias(order))
    return out.select(*keys, *carry, order)


def versions_per_key(facts: DataFrame, since: dt.datetime, keys: Sequence[str] = FACT_KEY) -> DataFrame:
    """Per key, the value at a past moment (``before``, from loads up to ``since``) and the latest one (``now``).

    A later null replaces an earlier number in both; ``before`` is also null for a key first loaded later.
    """
    moment = F.timestamp_seconds(F.lit(since.timestamp()))
    early = F.when(F.col("loaded_at") <= moment, F.col("loaded_at"))
    return facts.groupBy(*keys).agg(F.max_by("value", early).alias("before"), F.max_by("value", "loaded_at").alias("now"))


def quarantine_reasons(facts: DataFrame, years: DataFrame, metrics: DataFrame,
                       leaves: DataFrame) -> DataFrame:
    """Tag each distinct fact row with its first failing check (null when it passes).

    Checks, in order: unknown year, unknown metric, unknown leaf unit, null value.
    The year and metric dimensions are fixed-size and broadcast; the leaf
    dimension grows with the data, so its join strategy is left to the planner.
    """
    yr = F.broadcast(years.select(F.col("year_id").alias("_y")).distinct())
    mt = F.broadcast(metrics.select(F.col("rowid").alias("_m")).distinct())
    lf = leaves.select(F.col("atoms").alias("_a")).distinct()
    tagged = (facts.distinct()
              .join(yr, F.col("year_id") == F.col("_y"), "left")
              .join(mt, F.col("row_id") == F.col("_m"), "left")
              .join(lf, F.col("auc_id") == F.col("_a"), "left"))
    reason = (F.when(F.col("_y").isNull(), "unknown_year")
              .when(F.col("_m").isNull(), "unknown_metric")
              .when(F.col("_a").isNull(), "unknown_unit")
              .when(F.col("value").isNull(), "null_value"))
    return tagged.select(*facts.columns, reason.alias("reason"))


def restatement_audit(facts: DataFrame) -> DataFrame:
    """Per year and metric: keys present, keys loaded more than once, first and last load."""
    per_key = (facts.groupBy("year_id", "row_id", "auc_id")
               .agg(F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last")))
    return (per_key.groupBy("year_id", "row_id")
            .agg(F.count(F.lit(1)).alias("keys"),
                 F.count_if(F.col("_first") < F.col("_last")).alias("restated"),
                 F.min("_first").alias("first_load"), F.max("_last").alias("last_load")))


# Spark sorts rows in memory to write them to more partitions than this.
MOST_PARTITIONS = 200
ROWS_PER_PARTITION = 250_000


def distinct_rows(table: DataFrame, rule: Column | None = None) -> DataFrame:
    """Exact repeats once, for a table of wide rows with few repeats; ``rule`` selects the rows.

    Rows are dealt out by their hash before they are compared, over partitions by the table's
    number of rows.  ``distinct`` alone first gathers all rows of a file split in one task's
    memory, where they take many times their size on disk.
    """
    partitions = min(table.count() // ROWS_PER_PARTITION + 1, MOST_PARTITIONS)
    rows = table if rule is None else table.filter(rule)
    return rows.repartition(partitions, *rows.columns).distinct()
