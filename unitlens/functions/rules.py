"""Ordered first-match classification rules and code recodes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from unitlens import catalog


def sql_literal(value) -> str:
    """A Python value as Spark SQL literal text."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list_sql(column: str, values: Sequence) -> str:
    """``column IN (values...)`` as SQL text; the column is a name, quoted as an identifier."""
    return f"`{column}` IN ({', '.join(sql_literal(v) for v in values)})"


def in_list(column: str, values: Sequence) -> Column:
    """Membership in a fixed list, built as one SQL expression.

    Same null rules as ``Column.isin`` (a null value gives null, which filters
    out), and the same ``In`` predicate reaches the Parquet reader; one call
    into the JVM instead of one per listed value.
    """
    return F.expr(in_list_sql(column, values))


def recode(c: Column | str, mapping: Mapping[str, str], default: Column | None = None) -> Column:
    """Look a code up in a literal map; unmapped codes give ``default`` (null by default)."""
    col = F.col(c) if isinstance(c, str) else c
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    hit = F.try_element_at(F.create_map(*pairs), col)
    return hit if default is None else F.coalesce(hit, default)


def classify(rules: Sequence[tuple[Column, Column | str]], default: Column | str | None) -> Column:
    """First matching (condition, result) wins; a null condition does not match."""
    expr = None
    for cond, result in rules:
        res = F.lit(result) if isinstance(result, str) else result
        expr = F.when(cond, res) if expr is None else expr.when(cond, res)
    if default is None:
        return expr
    return expr.otherwise(F.lit(default) if isinstance(default, str) else default)


def college_code_from_abbreviation(c: Column | str = "college") -> Column:
    return recode(c, catalog.COLLEGE_ABBREVIATIONS)


def employee_group() -> Column:
    """Support staff, then other academics, then tenure system, else fixed term."""
    return classify([
        (F.col("emp_cat_cd_1") == "S", "4 Support Staff"),
        (F.col("employee_category").isin("Fix Staff", "Cont Staff"), "3 Other Academics"),
        (F.col("employee_category") == "Tenure Sys", "1 Tenure System Faculty"),
    ], "2 Fixed Term Faculty")


def race_ethnicity() -> Column:
    """Hispanic or Latino first, then two or more races, then the first race, else Unknown."""
    return classify([
        (F.col("ethnc_cd") == "E1", F.col("ethnc_nm")),
        (F.col("racial_cat_cd_2").isNotNull(), "Two or More Races"),
        (F.col("racial_cat_cd_1").isNotNull(), F.col("racial_cat_nm_1")),
    ], "Unknown")


def citizenship() -> Column:
    return classify([
        (F.col("res_status_cd").isin("C", "N", "T"), "Citizen or Permanent Resident"),
        (F.col("res_status_cd").isin("A", "S"), "Non-Resident Alien"),
    ], "Unknown")
