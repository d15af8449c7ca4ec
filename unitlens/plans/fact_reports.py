"""Fact maintenance: the current fact table, validation, restatement audit and clean loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitlens.operators.facts import FACT_KEY, distinct_rows, latest_per_key, quarantine_reasons, restatement_audit
from unitlens.sources.tables import Warehouse
from unitlens.streaming.fact_upsert import FactStore


def current_unit_facts(wh: Warehouse) -> DataFrame:
    """Each (year, metric, leaf) fact at its latest load; a later null replaces an earlier number."""
    return wh.memo("current_unit_facts", lambda: latest_per_key(wh.unit_facts))


def fact_validation(wh: Warehouse) -> DataFrame:
    """Distinct fact rows with their first failing check (null reason when they pass)."""
    return wh.memo("fact_validation", lambda: quarantine_reasons(
        wh.unit_facts, wh.fiscal_years, wh.unit_metrics, wh.leaf_units))


def unit_facts_quarantine(wh: Warehouse) -> DataFrame:
    """Rows that cannot be reported, with the reason."""
    return fact_validation(wh).filter(F.col("reason").isNotNull())


def reportable_unit_facts(wh: Warehouse) -> DataFrame:
    """Rows that pass every check."""
    return fact_validation(wh).filter(F.col("reason").isNull()).drop("reason")


def fact_restatements(wh: Warehouse) -> DataFrame:
    """Per year and metric: keys present, keys restated after their first load, first and last load."""
    return restatement_audit(wh.unit_facts)


def load_month() -> Column:
    """The calendar month in UTC that a fact was loaded in, like ``2019-08``; a timestamp counts from its epoch."""
    days = F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM")


def fact_store_versions(wh: Warehouse, store: FactStore) -> DataFrame:
    """What each monthly load changed: rows loaded, keys added and replaced, and the rows of its version.

    Keys come from the store's loads; each key is added by its first load and replaced by later ones.
    Loaded rows are counted in the facts, exact repeats once.
    """
    first = F.min("version").over(Window.partitionBy(*FACT_KEY))
    changed = store.history(wh.spark).withColumn("_first", first).groupBy("version", "load").agg(
        F.count_if(F.col("version") == F.col("_first")).alias("added"), F.count_if(F.col("version") > F.col("_first")).alias("replaced"))
    loaded = wh.unit_facts.distinct().groupBy(load_month().alias("load")).agg(F.count(F.lit(1)).alias("rows_loaded"))
    # One row per load: the running sum is over months, not facts.
    return changed.join(loaded, "load").select(
        "version", F.col("load").alias("load_month"), "rows_loaded", "added", "replaced",
        F.sum("added").over(Window.orderBy("version")).alias("current_rows"))


def student_entries_load(wh: Warehouse) -> DataFrame:
    """Student entries with exact repeats once, columns unchanged."""
    return distinct_rows(wh.student_entries)


def positions_load(wh: Warehouse) -> DataFrame:
    """Position snapshots with exact repeats once, columns unchanged."""
    return distinct_rows(wh.positions)
