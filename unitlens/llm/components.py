"""Connected components of an edge table, and a join that spreads hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SALTS = 4


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``lookup`` (unique on ``key``) with the rows of one key dealt over several tasks.

    The lookup is repeated once per salt.  Both sides are shuffled, so adaptive execution
    can split what is still too large.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)))
    repeated = lookup.withColumn("_salt", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")))
    return salted.join(repeated, [key, "_salt"], how).drop("_salt")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("node").alias("u"), F.col("root").alias("v")).union(
        edges.select(F.col("root").alias("u"), F.col("node").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return spread_join(both.filter("v > u"), least, "u").select(F.col("v").alias("node"), F.col("m").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("m"))
    moved = spread_join(edges, least, "node").filter("root > m").select(F.col("root").alias("node"), F.col("m").alias("root"))
    return moved.union(least).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that is not the smallest of its component.

    ``edges`` has two columns of node ids in any direction; loops and nulls are ignored.
    Alternates linking neighbours to the smallest node around each node; the number of
    passes grows with the logarithm of the longest chain.  Every pass is checkpointed to
    the shared folder, so a lost executor repeats one pass at most.
    """
    a, b = edges.columns
    edges = (edges.filter(f"{a} <> {b}").select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .distinct().checkpoint())
    state = None
    while True:
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if new == state:
            return edges
        state = new
        edges = _small_star(_large_star(edges)).checkpoint()


def component_keys(rows: DataFrame, roots: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``component_id``, the smallest key of their component, and ``kept``, whether it is their own.

    ``rows`` hold ``key`` and ``node``; rows of one node belong together, and so do nodes with
    one root.  A null node belongs to nothing.  ``facts`` (unique on ``node``) come along.
    """
    nodes = (rows.filter("node is not null").groupBy("node").agg(F.min("key").alias("least"), F.count("*").alias("n"))
             .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    found = nodes.groupBy("root").agg(F.min("least").alias("component_id"), F.sum("n").alias("n")).filter("n > 1").drop("n")
    named = spread_join(nodes.select("node", "root"), found, "root").select("node", "component_id")
    if facts is not None:
        named = facts.join(named, "node", "left")
    return (spread_join(rows, named, "node", "left").withColumn("component_id", F.coalesce("component_id", "key"))
            .withColumn("kept", F.col("key").eqNullSafe(F.col("component_id"))))
