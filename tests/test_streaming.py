"""The streamed current-fact table equals the batch one, across restarts and out-of-order loads."""

import os

from pyspark.sql import functions as F

from unitlens import api
from unitlens.operators.facts import latest_per_key
from unitlens.sources.tables import SCHEMAS
from unitlens.streaming.fact_upsert import FactStore, start_fact_upsert


def _rows(df):
    return sorted((r.year_id, r.row_id, r.auc_id, r.value, r.loaded_at) for r in df.collect())


def test_stream_restart_and_late_loads(spark, data_dir, scratch):
    facts = spark.read.schema(SCHEMAS["unit_facts"]).parquet(os.path.join(data_dir, "sf0.001", "unit_facts.parquet"))
    # Newest loads arrive first and the oldest last, so late rows must not win.
    loads = facts.withColumn("_b", F.ntile(4).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(F.col("loaded_at").desc())))
    landing = os.path.join(scratch, "landing")
    store = FactStore(os.path.join(scratch, "store"))
    ckpt = os.path.join(scratch, "ckpt")
    for b in (1, 2):
        loads.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{landing}/load_{b}")
    start_fact_upsert(spark, f"{landing}/*", store, ckpt).awaitTermination()
    for b in (3, 4):
        loads.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{landing}/load_{b}")
    # Repeated rows arrive again in a later load.
    facts.limit(50).coalesce(1).write.parquet(f"{landing}/load_5")
    start_fact_upsert(spark, f"{landing}/*", store, ckpt).awaitTermination()
    # A third run with nothing new changes nothing.
    start_fact_upsert(spark, f"{landing}/*", store, ckpt).awaitTermination()
    assert _rows(store.current(spark)) == _rows(latest_per_key(facts))


def test_stream_query_equals_batch(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    assert _rows(api.unit_facts_stream_upsert(spark, base)) == _rows(api.current_unit_facts(spark, base))
