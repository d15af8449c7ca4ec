"""Long <-> wide reshapes, report matrices, and set operations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_metrics(df: DataFrame, keys: Sequence[str], names: Sequence[str], key_col: str = "metric",
                  value: str = "value", prefix: str = "", strict: bool = True) -> DataFrame:
    """Long -> wide, one column per listed name.

    The value list is explicit, so no discovery job runs.  With ``strict`` a key
    holding two values for one name raises instead of silently picking one.
    """
    aggs = []
    for n in names:
        hit = F.col(key_col) == F.lit(n)
        v = F.max(F.when(hit, F.col(value)))
        if strict:
            dup = F.count(F.when(hit, F.lit(1))) > 1
            v = F.when(dup, F.raise_error(F.lit(f"duplicate {n} value for one key"))).otherwise(v)
        aggs.append(v.alias(f"{prefix}{n}"))
    return df.groupBy(*keys).agg(*aggs)


def unpivot_metrics(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str = "metric",
                    value: str = "value", drop_nulls: bool = False) -> DataFrame:
    """Wide -> long; nulls are kept unless asked otherwise."""
    out = df.unpivot(list(keys), list(cols), name, value)
    return out.filter(F.col(value).isNotNull()) if drop_nulls else out


def pivot_with_periods(df: DataFrame, keys: Sequence[str], names: Sequence[str],
                       value: str = "value", period: str = "year_name") -> DataFrame:
    """One row per key holding each name's value and the period it comes from."""
    aggs = []
    for n in names:
        hit = F.col("metric") == F.lit(n)
        low = n.lower()
        aggs.append(F.max(F.when(hit, F.col(value))).alias(low))
        aggs.append(F.max(F.when(hit, F.col(period))).alias(f"{low}_year"))
    return df.groupBy(*keys).agg(*aggs)


def period_matrix(df: DataFrame, rows: Sequence[str], offsets: Sequence[int] = (5, 4, 3, 2, 1, 0),
                  value: str = "value", prefix: str = "y", carry: Sequence[str] = ()) -> DataFrame:
    """Units down, offsets across (oldest first); duplicate cells are summed.

    ``carry`` columns hold one value per row key (such as a unit's changes) and
    are kept alongside the cells.
    """
    aggs = [F.sum(F.when(F.col("offset") == k, F.col(value))).alias(f"{prefix}{k}") for k in offsets]
    aggs += [F.max(c).alias(c) for c in carry]
    return df.groupBy(*rows).agg(*aggs)


def category_cells(df: DataFrame, rows: Sequence[str], category: str, fields: Sequence[str],
                   name: str = "cells", include: Column | None = None,
                   extra: Sequence[Column] = ()) -> DataFrame:
    """Categories across: per row key, one sorted array of (category, fields...) cells.

    ``df`` holds one row per row key and category (already aggregated).  The
    category set comes from the data and may include a null category, so cells
    are an array of structs rather than a map or a column per value; a null
    category sorts first.  Each array holds one element per category present for
    the key, so its size is bounded by the category list, not by the rows
    counted.  Rows where ``include`` is false stay out of the cells but still
    feed the ``extra`` aggregates (such as a total carried in the same rows).
    """
    cell = F.struct(F.col(category).alias("category"), *[F.col(f) for f in fields])
    if include is not None:
        cell = F.when(include, cell)
    return df.groupBy(*rows).agg(F.array_sort(F.collect_list(cell)).alias(name), *extra)


def crosstab_with_totals(df: DataFrame, rows: Sequence[str], col: str, value: str,
                         categories: Sequence[str], total_label: str = "Total") -> DataFrame:
    """Rows x categories with a total column; empty cells stay null."""
    aggs = [F.sum(F.when(F.col(col) == F.lit(c), F.col(value))).alias(c) for c in categories]
    aggs.append(F.sum(value).alias(total_label))
    return df.groupBy(*rows).agg(*aggs)


def stack_tables(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append by column name, keeping duplicates; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_distinct(dfs: Sequence[DataFrame]) -> DataFrame:
    """SQL UNION: by position, without duplicates."""
    return reduce(lambda a, b: a.union(b), dfs).distinct()
