"""Reruns replace whole tables, and separate streams never overwrite each other's loads."""

import datetime

from unitlens.functions.text import normalize_flag, parse_number
from unitlens.sources.sinks import write_table
from unitlens.streaming.fact_upsert import FactStore, start_fact_upsert


def test_rerun_drops_missing_partitions(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, part string")
    write_table(rows, f"{scratch}/t", ["part"])
    write_table(rows.filter("part = 'b'"), f"{scratch}/t", ["part"])
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/t").collect()] == [(2, "b")]


def test_two_streams_keep_both_loads(spark, scratch):
    when = datetime.datetime(2020, 1, 1)
    store = FactStore(f"{scratch}/store")
    for source, value in (("one", 1.0), ("two", 2.0)):
        fact = spark.createDataFrame([(7, 46, source, value, when)],
                                     "year_id int, row_id int, auc_id string, value double, loaded_at timestamp")
        fact.write.parquet(f"{scratch}/{source}")
        start_fact_upsert(spark, f"{scratch}/{source}", store, f"{scratch}/checkpoint-{source}").awaitTermination()
    assert {(r.auc_id, r.value) for r in store.current(spark).collect()} == {("one", 1.0), ("two", 2.0)}


def test_all_white_space_is_stripped(spark):
    row = spark.createDataFrame([("\t12\n", "\tY ")], "n string, flag string").select(
        parse_number("n"), normalize_flag("flag")).first()
    assert tuple(row) == (12.0, "Y")
