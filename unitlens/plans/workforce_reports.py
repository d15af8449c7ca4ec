"""Workforce reports: active positions, their reporting units, composition and change.

Plan shape: the position scan is filtered to active positions (pushed to the
reader) and deduplicated on (position_id, cyear) -- rows equal there are full
copies, and they collapse map-side.  Headcount reports then count positions per
HR department and class before placing those counts through the crosswalk and
leaf hierarchy, so the join input is bounded by the department dimension; the
placed counts are rolled up by grouping sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitlens import catalog
from unitlens.functions.rules import citizenship, employee_group, in_list, in_list_sql, race_ethnicity
from unitlens.functions.text import unit_label
from unitlens.operators.hierarchy import college_names, department_names
from unitlens.operators.ordering import order_with_subtotals
from unitlens.operators.peers import sign_status
from unitlens.operators.reshape import category_cells, stack_tables
from unitlens.operators.rollup import EXACT, rollup_levels
from unitlens.plans.unit_reports import hierarchy
from unitlens.sources.tables import Warehouse


def active_rule(excluded: Sequence[str] = catalog.EXCLUDED_SUBGROUPS, keep_null_subgroup: bool = True) -> Column:
    """Paid regular positions; any null fails except a null subgroup, which passes unless
    ``keep_null_subgroup`` is off."""
    subgroup = f"NOT ({in_list_sql('emp_sgrp_cd', excluded)})"
    if keep_null_subgroup:
        subgroup = f"(emp_sgrp_cd IS NULL OR {subgroup})"
    return F.expr(f"anl_sal > 0 AND facstafposflag = 1 AND temponcall = 'N' AND ltd = 'N' AND {subgroup}")


# How positions are classified, in the order of the report columns.
CLASSES = {"employee_group": employee_group, "race_ethnicity": race_ethnicity, "citizenship": citizenship}


def active_positions(wh: Warehouse, keep_null_subgroup: bool = True, classes: Sequence[str] = tuple(CLASSES),
                     measures: Sequence[str] = ()) -> DataFrame:
    """Active positions, once each, with the classes and measures asked for; the scan reads only what those need."""
    return wh.memo(("active_positions", keep_null_subgroup, tuple(classes), tuple(measures)), lambda: (
        wh.positions.filter(active_rule(keep_null_subgroup=keep_null_subgroup))
        .select("position_id", "cyear", "mau_code", "dept_code", *[CLASSES[c]().alias(c) for c in classes], *measures)
        # Rows of one position and year are full copies; equal short rows are found by hashing.
        .distinct()))


def _unit_lookup(wh: Warehouse) -> DataFrame:
    """HR detail code -> reporting college and department (crosswalk then leaf hierarchy).

    Both sides grow with the leaf dimension, so the join strategy is left to the
    planner's size estimates and adaptive execution.
    """
    h = hierarchy(wh).select(F.col("auc_id").alias("_leaf"), F.col("college_code").alias("_college"),
                             F.col("dept_code").alias("_dept"))
    return wh.unit_crosswalk.join(h, F.col("aggregated_unit_code") == F.col("_leaf"), "inner").select(
        F.col("detail_text").alias("_detail"), "_college", "_dept")


def _detail_key(college: str = "mau_code", dept: str = "dept_code") -> Column:
    return F.concat(F.col(college), F.col(dept), F.lit("00"))


def _placed_counts(wh: Warehouse, by: Sequence[str], years: Sequence[str] | None = None,
                   how: str = "inner", keep_null_subgroup: bool = True) -> DataFrame:
    """Active positions counted per snapshot year, HR department and ``by``, then placed.

    Counting (with map-side partial aggregation) before the crosswalk join means
    the join sees one row per HR department and class rather than one per
    position, so a department holding a large share of all positions is one
    row, not a hot join key.  Each detail code maps to one leaf and each leaf to
    one department, so placing counts gives the same totals as placing
    positions.  With ``how='left'`` unplaced counts keep a null ``_detail``.
    """
    act = active_positions(wh, keep_null_subgroup, by)
    if years is not None:
        act = act.filter(in_list("cyear", years))
    counts = (act.groupBy("cyear", "mau_code", F.col("dept_code").alias("_hr_dept"), *by)
              .agg(F.count(F.lit(1)).alias("_n")))
    placed = counts.join(_unit_lookup(wh), _detail_key("mau_code", "_hr_dept") == F.col("_detail"), how)
    return placed.select("cyear", F.col("_college").alias("college_code"), F.col("_dept").alias("dept_code"),
                         *by, "_detail", "_n")


def position_units(wh: Warehouse, keep_null_subgroup: bool = True) -> DataFrame:
    """Active positions placed in their reporting department and college."""
    def build():
        placed = active_positions(wh, keep_null_subgroup).join(
            _unit_lookup(wh), _detail_key() == F.col("_detail"), "inner")
        return placed.select("position_id", "cyear", F.col("_college").alias("college_code"),
                             F.col("_dept").alias("dept_code"), "employee_group", "race_ethnicity",
                             "citizenship")
    return wh.memo(("position_units", keep_null_subgroup), build)


def unmapped_positions(wh: Warehouse, keep_null_subgroup: bool = True) -> DataFrame:
    """Per year: active positions and those that cannot be placed in a reporting unit."""
    tagged = _placed_counts(wh, [], how="left", keep_null_subgroup=keep_null_subgroup)
    unplaced = F.when(F.col("_detail").isNull(), F.col("_n")).otherwise(F.lit(0))
    return tagged.groupBy("cyear").agg(F.sum("_n").cast("long").alias("active"),
                                       F.sum(unplaced).cast("long").alias("unmapped"))


def composition_key(years: Sequence[str] = catalog.DEFAULT_SNAPSHOT_YEARS, keep_null_subgroup: bool = True) -> tuple:
    """What a warehouse keeps a composition under."""
    return "workforce_composition", tuple(years), keep_null_subgroup


def workforce_composition(wh: Warehouse, years: Sequence[str] = catalog.DEFAULT_SNAPSHOT_YEARS,
                          keep_null_subgroup: bool = True) -> DataFrame:
    """Headcount per year, employee group, unit (department or college) and category (race or Total)."""
    return wh.memo(composition_key(years, keep_null_subgroup),
                   lambda: _composition(wh, years, keep_null_subgroup))


def _composition(wh: Warehouse, years: Sequence[str], keep_null_subgroup: bool) -> DataFrame:
    base = ["cyear", "employee_group"]
    fine = _placed_counts(wh, ["employee_group", "race_ethnicity"], years, keep_null_subgroup=keep_null_subgroup)
    cols = [*base, "college_code", "dept_code", "race_ethnicity"]
    sets = [cols, [*base, "college_code", "dept_code"], [*base, "college_code", "race_ethnicity"],
            [*base, "college_code"]]
    rolled = fine.groupingSets(sets, *cols).agg(F.sum("_n").alias("headcount"),
                                               F.grouping("dept_code").alias("_gd"),
                                               F.grouping("race_ethnicity").alias("_gr"))
    return rolled.select(
        "cyear", "employee_group",
        F.when(F.col("_gd") == 1, F.lit("college")).otherwise(F.lit("dept")).alias("level"),
        "college_code", "dept_code",
        F.when(F.col("_gr") == 1, F.lit("Total")).otherwise(F.col("race_ethnicity")).alias("category"),
        F.col("headcount").cast("long").alias("headcount"))


def workforce_change(wh: Warehouse, before: str = catalog.DEFAULT_SNAPSHOT_YEARS[0],
                     after: str = catalog.DEFAULT_SNAPSHOT_YEARS[1], keep_null_subgroup: bool = True) -> DataFrame:
    """Headcount change between two snapshot years, an absent side counting as 0.

    One conditional aggregate replaces a full outer join of the two snapshots;
    null keys group together, as a null-safe join would match them.
    """
    comp = workforce_composition(wh, (before, after), keep_null_subgroup)
    keys = ["employee_group", "level", "college_code", "dept_code", "category"]
    out = comp.groupBy(*keys).agg(
        F.sum(F.when(F.col("cyear") == before, F.col("headcount"))).alias("before"),
        F.sum(F.when(F.col("cyear") == after, F.col("headcount"))).alias("after"))
    change = F.coalesce(F.col("after"), F.lit(0)) - F.coalesce(F.col("before"), F.lit(0))
    return out.select(*keys, F.col("before").cast("long"), F.col("after").cast("long"),
                      change.cast("long").alias("change"), sign_status(change).alias("status"))


def workforce_citizenship(wh: Warehouse, keep_null_subgroup: bool = True) -> DataFrame:
    """Active headcount per year, college and citizenship class."""
    counts = _placed_counts(wh, ["citizenship"], keep_null_subgroup=keep_null_subgroup)
    return (counts.groupBy("cyear", "college_code", "citizenship")
            .agg(F.sum("_n").cast("long").alias("headcount")))


def workforce_turnover(wh: Warehouse, keep_null_subgroup: bool = True) -> DataFrame:
    """Positions that stayed, departed and joined between consecutive snapshots, per employee group and unit.

    A position that moves to another department has left one and joined the other, but stayed in
    the college when both belong to it; a changed employee group counts as leaving and joining
    everywhere.  Headcounts and moves are counted per HR department before they are placed, so
    every position is shuffled twice at most, by its own id, and no join sees single positions.
    """
    group = "employee_group"
    counts = _placed_counts(wh, [group], keep_null_subgroup=keep_null_subgroup)
    # The snapshots in which positions are placed: a few years, numbered in one task.
    order = Window.orderBy("cyear")
    years = F.broadcast(counts.select("cyear").distinct().select(
        "cyear", F.lag("cyear").over(order).alias("_before"), F.lead("cyear").over(order).alias("_after")))

    act = active_positions(wh, keep_null_subgroup, [group]).join(years, "cyear")
    mine = Window.partitionBy("position_id").orderBy("cyear")
    following = {f"_to_{c}": F.lead(c).over(mine) for c in ("cyear", group, "mau_code", "dept_code")}
    moves = (act.withColumns(following).filter((F.col("_to_cyear") == F.col("_after")) & (F.col(f"_to_{group}") == F.col(group)))
             .groupBy("cyear", "_after", group, "mau_code", "dept_code", "_to_mau_code", "_to_dept_code")
             .agg(F.count(F.lit(1)).alias("_n")))
    units = _unit_lookup(wh)
    origin = units.toDF("_from_detail", "college_code", "_dept_from")
    placed = (moves.join(origin, _detail_key() == F.col("_from_detail"))
              .join(units, _detail_key("_to_mau_code", "_to_dept_code") == F.col("_detail")))
    same_college, same_dept = F.col("_college") == F.col("college_code"), F.col("_dept") == F.col("_dept_from")

    keys = [group, "college_code"]
    none = F.lit(0).cast("long")
    counted = counts.join(years, "cyear")
    parts = stack_tables([
        counted.select(F.col("cyear").alias("from_year"), F.col("_after").alias("to_year"), *keys, "dept_code",
                       F.col("_n").alias("opening")),
        counted.select(F.col("_before").alias("from_year"), F.col("cyear").alias("to_year"), *keys, "dept_code",
                       F.col("_n").alias("closing")),
        placed.select(F.col("cyear").alias("from_year"), F.col("_after").alias("to_year"), *keys,
                      F.col("_dept_from").alias("dept_code"), F.col("_n").alias("total"),
                      F.when(same_college, F.col("_n")).alias("college"), F.when(same_dept, F.col("_n")).alias("dept")),
    ]).filter(F.col("from_year").isNotNull() & F.col("to_year").isNotNull())
    sums = [F.coalesce(F.sum(c), none).alias(c) for c in ("opening", "closing", "total", "college", "dept")]
    rolled = rollup_levels(parts, ["from_year", "to_year", group], sums)
    stayed = F.expr("CASE level WHEN 'dept' THEN dept WHEN 'college' THEN college ELSE total END")
    out = rolled.withColumn("stayed", stayed).withColumn("departed", F.col("opening") - F.col("stayed"))
    return out.select("from_year", "to_year", group, "level", "college_code", "dept_code", "opening", "stayed", "departed",
                      (F.col("closing") - F.col("stayed")).alias("joined"), "closing",
                      F.when(F.col("opening") > 0, F.col("departed") / F.col("opening")).alias("turnover"))


def payroll_drivers(wh: Warehouse, before: str = catalog.DEFAULT_SNAPSHOT_YEARS[0],
                    after: str = catalog.DEFAULT_SNAPSHOT_YEARS[1], keep_null_subgroup: bool = True) -> DataFrame:
    """Each unit's payroll change between two snapshots, split into headcount, mix and pay effects that add up to it.

    Headcount: the first payroll grown like the number of positions.  Mix: what the changed
    shares of the employee groups add at the first snapshot's mean salaries.  Pay: the rest,
    which is changed salaries within groups.  A group new to the unit counts at its own new
    salary, and a new unit's payroll is all headcount.  Salaries are summed per HR department
    and group before they are placed.
    """
    group = "employee_group"
    act = active_positions(wh, keep_null_subgroup, [group], ["anl_sal"]).filter(in_list("cyear", (before, after)))
    sums = {f"{name}{i}": F.sum(F.when(F.col("cyear") == year, value)).alias(f"{name}{i}")
            for i, year in enumerate((before, after)) for name, value in (("n", F.lit(1)), ("pay", F.col("anl_sal").cast(EXACT)))}
    counts = act.groupBy("mau_code", F.col("dept_code").alias("_hr_dept"), group).agg(*sums.values())
    placed = counts.join(_unit_lookup(wh), _detail_key("mau_code", "_hr_dept") == F.col("_detail")).select(
        F.col("_college").alias("college_code"), F.col("_dept").alias("dept_code"), group, *sums)
    by_group = rollup_levels(placed, [group], [F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in sums])
    # What the second snapshot's positions would cost at the first one's mean salaries.
    at_first = F.expr("CASE WHEN n0 > 0 THEN pay0 / n0 * n1 ELSE pay1 END")
    units = by_group.withColumn("at_first", at_first).groupBy("level", "college_code", "dept_code").agg(
        *[F.sum(c).alias(c) for c in (*sums, "at_first")])
    return units.selectExpr(
        "level", "college_code", "dept_code", "CAST(n0 AS BIGINT) AS headcount_before", "CAST(n1 AS BIGINT) AS headcount_after",
        "pay0 AS pay_before", "pay1 AS pay_after",
        "CASE WHEN n0 > 0 THEN pay0 * (n1 / n0 - 1) ELSE pay1 END AS headcount_effect",
        "CASE WHEN n0 > 0 THEN at_first - pay0 * n1 / n0 ELSE 0D END AS mix_effect",
        "CASE WHEN n0 > 0 THEN pay1 - at_first ELSE 0D END AS pay_effect")


def _label_units(df: DataFrame, wh: Warehouse, group: Sequence[str]) -> DataFrame:
    """Add ``unit_label`` and ``row_order``: the college subtotal first, then departments by label.

    Labels are ``code-name`` for departments and ``code-name-All`` for the college
    row.  Department and college names are fixed-size lookups and broadcast; the
    numbering window holds one college's units of one table.
    """
    named = (df.join(F.broadcast(department_names(wh.departments)), "dept_code", "left")
             .join(F.broadcast(college_names(wh.colleges)), "college_code", "left"))
    is_college = F.col("level") == "college"
    label = F.when(is_college, unit_label("college_code", "college_name", "All")).otherwise(
        unit_label("dept_code", "dept_name"))
    named = named.withColumn("unit_label", label)
    ordered = order_with_subtotals(named, group, is_college, F.col("unit_label"),
                                   tiebreak=[F.col("dept_code")], subtotal_last=False)
    return ordered.drop("dept_name", "college_name")


def workforce_breakdown(wh: Warehouse, years: Sequence[str] = catalog.DEFAULT_SNAPSHOT_YEARS,
                        keep_null_subgroup: bool = True) -> DataFrame:
    """Race or ethnicity breakdown tables: one per snapshot year, employee group and college.

    Rows are the college subtotal, then its departments by label; ``cells`` holds
    the headcount of each category present (sorted, a missing category first) and
    ``total`` the headcount over all categories.  One aggregate over the
    composition rows builds both, so no join on nullable unit codes is needed.
    """
    keys = ["cyear", "employee_group", "level", "college_code", "dept_code"]
    is_total = F.col("category").eqNullSafe(F.lit("Total"))
    table = category_cells(workforce_composition(wh, years, keep_null_subgroup), keys, "category", ["headcount"],
                           include=~is_total,
                           extra=[F.max(F.when(is_total, F.col("headcount"))).alias("total")])
    out = _label_units(table, wh, ["cyear", "employee_group", "college_code"])
    return out.select("cyear", "employee_group", "college_code", "level", "dept_code", "unit_label",
                      "row_order", "cells", "total")


def workforce_change_breakdown(wh: Warehouse, before: str = catalog.DEFAULT_SNAPSHOT_YEARS[0],
                               after: str = catalog.DEFAULT_SNAPSHOT_YEARS[1],
                               keep_null_subgroup: bool = True) -> DataFrame:
    """The five-year difference tables: one per employee group and college.

    Same rows as the breakdown; each cell holds a category's headcount change
    (an absent year counting as 0) and its sign status, and ``total_change`` /
    ``total_status`` hold the change over all categories.
    """
    keys = ["employee_group", "level", "college_code", "dept_code"]
    is_total = F.col("category").eqNullSafe(F.lit("Total"))
    table = category_cells(workforce_change(wh, before, after, keep_null_subgroup), keys, "category",
                           ["change", "status"],
                           include=~is_total,
                           extra=[F.max(F.when(is_total, F.col("change"))).alias("total_change"),
                                  F.max(F.when(is_total, F.col("status"))).alias("total_status")])
    out = _label_units(table, wh, ["employee_group", "college_code"])
    return out.select("employee_group", "college_code", "level", "dept_code", "unit_label", "row_order",
                      "cells", "total_change", "total_status")
