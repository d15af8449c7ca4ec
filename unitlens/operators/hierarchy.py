"""The leaf -> department -> college dimension and joins onto it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitlens.functions.text import clean_text


def org_hierarchy(leaves: DataFrame, departments: DataFrame, colleges: DataFrame) -> DataFrame:
    """One row per leaf whose department and managing college both resolve.

    The college is the department's *managing* college, never the leaf's own
    ``level3``.  Departments and colleges are fixed-size lookups and broadcast;
    the leaf table grows with the data and streams through.
    """
    dept = departments.select(
        F.col("level_4_code").alias("dept_code"),
        clean_text("level_4_display_name").alias("dept_name"),
        F.col("manage_level_3").alias("_college"))
    coll = colleges.select(
        F.col("level_3_code").alias("college_code"),
        clean_text("level_3_rc_administering_name").alias("college_name"))
    dept_coll = dept.join(F.broadcast(coll), F.col("_college") == F.col("college_code"), "inner")
    return (leaves.select(F.col("atoms").alias("auc_id"), F.col("level4").alias("_l4"))
            .join(F.broadcast(dept_coll), F.col("_l4") == F.col("dept_code"), "inner")
            .select("auc_id", "dept_code", "dept_name", "college_code", "college_name"))


def department_names(departments: DataFrame) -> DataFrame:
    return departments.select(F.col("level_4_code").alias("dept_code"),
                              clean_text("level_4_display_name").alias("dept_name"))


def college_names(colleges: DataFrame) -> DataFrame:
    return colleges.select(F.col("level_3_code").alias("college_code"),
                           clean_text("level_3_rc_administering_name").alias("college_name"))


def attach_hierarchy(facts: DataFrame, hierarchy: DataFrame, years: DataFrame,
                     broadcast_hierarchy: bool = False) -> DataFrame:
    """Inner-join facts to their leaf's department and college and to a known year.

    Unmatched facts drop out.  Years are fixed-size and broadcast.  The hierarchy
    has one row per leaf and grows with the data, so it is broadcast only when the
    caller knows it is small; otherwise the planner decides from its size
    statistics and adaptive execution can still switch to a broadcast at run time.
    """
    h = hierarchy.select("auc_id", "college_code", "dept_code")
    h = F.broadcast(h) if broadcast_hierarchy else h
    yr = F.broadcast(years.select("year_id").distinct())
    return facts.join(h, "auc_id", "inner").join(yr, "year_id", "inner")
