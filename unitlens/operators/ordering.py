"""Row numbering and display order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_in_group(df: DataFrame, by: Sequence[str], order: Sequence[Column | str],
                      name: str = "seq", start: int = 1) -> DataFrame:
    """A counter restarting in each group, from ``start``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) + (start - 1)).cast("int"))


def sequence_global(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Running position over the whole frame.

    A global window runs in one task, so use it only on an aggregated list
    whose size is bounded by a dimension (colleges x sections), never on facts.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def order_with_subtotals(df: DataFrame, group: str | Sequence[str], is_subtotal: Column, label: Column,
                         tiebreak: Sequence[Column | str] = (), subtotal_last: bool = True,
                         name: str = "row_order") -> DataFrame:
    """Rows in label order within a group, the subtotal last (or first).

    ``group`` is one column or several; a group is one displayed table, so the
    window holds that table's rows only.
    """
    sub = is_subtotal.cast("int")
    key = sub if subtotal_last else -sub
    by = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*by).orderBy(key, label, *tiebreak)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def section_summary(index: DataFrame, group: str = "college_code", order: str = "section_order",
                    label: str = "section") -> DataFrame:
    """Per group: number of sections and the first section present."""
    return index.groupBy(group).agg(
        F.count(F.lit(1)).cast("int").alias("sections_in_college"),
        F.min_by(label, order).alias("first_section"))
