"""Mix sources to target weights by temperature, as whole passes over shuffled blocks.

A source with share s of all tokens gets a weight proportional to s ** a.  With a = 1
sources keep their shares; smaller exponents even them out.  ``mixing_plan`` bisects for
the smallest exponent whose weights are no more even than ``entropy`` asks (a fraction of
the entropy of equal weights) and repeat no source more than ``max_repeats`` times.

Weights become whole texts: with a budget of b tokens, a source of t tokens and weight w
is read w * b / t times: whole passes, then a part of one more pass.  Each pass visits the
source's blocks in a new order and each block's texts in a new order.  The part ends inside
one block, found from block sums, so no task ever sorts a whole source.  By default the
budget is the smallest that reads every text at least once, so mixing loses nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from unitlens.llm.components import spread_join

BLOCK_TOKENS = 1 << 20
STEPS = 16
# A plan of one row per source is sent to every task up to this many sources, some 50 MB.
BROADCAST_SOURCES = 1 << 20
WORD = r"[^ \t-\r]+"


def _fit_exponent(sources: DataFrame, total: int, entropy: float, max_repeats: float) -> float:
    """The smallest exponent in [0, 1] that keeps both limits; each job tries ``STEPS`` of them."""
    share = F.col("tokens") / F.lit(float(total))
    low, high = 0.0, 1.0
    for _ in range(6):
        tries = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        row = sources.agg(F.count("*"), *(f for a in tries for f in (
            F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.log(share)),
            F.max(F.pow(share, F.lit(a - 1))), F.min(F.pow(share, F.lit(a - 1)))))).first()
        for i, a in enumerate(tries):
            norm, logs, most, least = row[1 + 4 * i:5 + 4 * i]
            even = math.log(norm) - a * logs / norm
            if even <= entropy * math.log(row[0]) + 1e-12 and most / least <= max_repeats:
                break
        if i == 0:
            return low
        low, high = tries[i - 1], tries[i]
    return high


def mixing_plan(texts: DataFrame, entropy: float = 0.95, max_repeats: float = 4.0,
                budget_tokens: int | None = None, seed: int = 0) -> DataFrame:
    """One row per source: tokens, share, weight, whole ``passes`` and where the last part ends.

    ``texts`` holds ``source``, ``block``, ``row_hash`` and ``tokens`` per row.
    """
    blocks = texts.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")).checkpoint()
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).checkpoint()
    total = sources.agg(F.sum("tokens")).first()[0]
    if not total:
        return sources.selectExpr("source", "tokens", "0D share", "0D weight", "0L passes", "0L end_block", "0L end_row")
    exponent = _fit_exponent(sources, total, entropy, max_repeats)
    power = F.pow(F.col("tokens") / total, F.lit(exponent))
    norm, widest = sources.agg(F.sum(power), F.max(F.col("tokens") / power)).first()
    budget = float(budget_tokens or widest * norm)
    wanted = F.col("weight") * budget
    planned = (sources.withColumn("share", F.col("tokens") / total).withColumn("weight", power / norm)
               .withColumn("passes", F.floor(wanted / F.col("tokens") + 1e-9))
               .withColumn("rest", F.greatest(F.lit(0.0), wanted - F.col("passes") * F.col("tokens")).cast("bigint")))
    # The block in which the last, partial pass of each source ends.
    order = Window.partitionBy("source").orderBy("block_key", "block")
    ends = (_with_plan(blocks.withColumnRenamed("tokens", "block_tokens"), planned)
            .withColumn("block_key", _order_key(seed, "passes", "block"))
            .withColumn("before", F.sum("block_tokens").over(order) - F.col("block_tokens"))
            .filter("before < rest and rest <= before + block_tokens")
            .selectExpr("source", "block", "block_key as end_block", "rest - before as block_rest", "passes").checkpoint())
    within = Window.partitionBy("source").orderBy("row_key").rangeBetween(Window.unboundedPreceding, 0)
    last = (texts.join(_sized(ends), texts["source"].eqNullSafe(ends["source"]) & (texts["block"] == ends["block"]))
            .select(texts["source"], _order_key(seed, "passes", "row_hash").alias("row_key"), "tokens", "block_rest")
            .withColumn("upto", F.sum("tokens").over(within)).filter("upto <= block_rest")
            .groupBy("source").agg(F.max("row_key").alias("end_row")))
    found = ends.join(last, ends["source"].eqNullSafe(last["source"]), "left").select(ends["source"], "end_block", "end_row")
    return (planned.join(found, planned["source"].eqNullSafe(found["source"]), "left")
            .select(planned["source"], "tokens", "share", "weight", "passes", "end_block", "end_row").checkpoint())


def _order_key(seed: int, turn: str, value: str):
    """The place of a block or a row in one pass."""
    return F.xxhash64(F.lit(seed), F.col(turn).cast("bigint"), F.col(value))


def _sized(table: DataFrame) -> DataFrame:
    """Broadcast a table of one row per source while it is small; else leave the join to shuffles."""
    return F.broadcast(table) if table.count() <= BROADCAST_SOURCES else table


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the plan of their source; a null source is a source of its own."""
    named = plan.withColumn("_source", F.struct("source")).drop("source")
    keyed = rows.withColumn("_source", F.struct("source"))
    if plan.count() <= BROADCAST_SOURCES:
        return keyed.join(F.broadcast(named), "_source").drop("_source")
    return spread_join(keyed, named, "_source").drop("_source")


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", **options) -> DataFrame:
    """``docs`` with each row as often as the mix reads it.

    Adds ``mix_pass``, ``mix_block`` and ``mix_row``: sorted by them, every pass visits the
    blocks and the texts of each block in a new order.  Options are those of
    ``mixing_plan``.  Tokens are words; a text without words counts as one token.  Equal
    rows share their place and are read equally often.  An empty table gives an empty mix.
    The places of an earlier mix are replaced.
    """
    docs = docs.drop("mix_pass", "mix_block", "mix_row")
    seed = options.get("seed", 0)
    words = F.greatest(F.lit(1), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(1))).cast("bigint")
    hashed = docs.select(F.col(source).alias("source"), F.xxhash64(*docs.columns).alias("row_hash"), words.alias("tokens")).checkpoint()
    total = hashed.agg(F.sum("tokens")).first()[0] or 0
    block = F.pmod(F.xxhash64(F.lit("block"), F.col("row_hash")), F.lit(-(-total // BLOCK_TOKENS) or 1))
    plan = mixing_plan(hashed.withColumn("block", block), **options).select("source", "passes", "end_block", "end_row")
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"), F.xxhash64(*docs.columns).alias("row_hash"))
    placed = _with_plan(rows.withColumn("block", block), plan)
    last_block, last_row = _order_key(seed, "passes", "block"), _order_key(seed, "passes", "row_hash")
    in_part = F.coalesce((last_block < F.col("end_block")) | ((last_block == F.col("end_block")) & (last_row <= F.col("end_row"))), F.lit(False))
    times = F.col("passes").cast("int") + in_part.cast("int")
    return (placed.withColumn("times", times).filter("times > 0")
            .withColumn("mix_pass", F.explode(F.expr("sequence(0, times - 1)")))
            .select("doc.*", "mix_pass", _order_key(seed, "mix_pass", "block").alias("mix_block"),
                    _order_key(seed, "mix_pass", "row_hash").alias("mix_row")))
