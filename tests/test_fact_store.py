"""The versioned fact store: merges spare later reads, versions stay readable, reruns add nothing."""

import datetime as dt

from pyspark.sql import functions as F

from unitlens.streaming.fact_upsert import FACT_SCHEMA, FactStore


def facts(spark, rows):
    """Facts of one metric: (leaf, value, month of 2020 it was loaded in); the rows are made up."""
    return spark.createDataFrame([(7, 46, leaf, value, dt.datetime(2020, month, 5)) for leaf, value, month in rows], FACT_SCHEMA)


def table(df):
    return {r.auc_id: r.value for r in df.collect()}


def folders(df):
    return {part for file in df.inputFiles() for part in file.split("/") if part.startswith("load=")}


def test_versions_merges_and_reruns(spark, scratch):
    store = FactStore(scratch)
    rows = facts(spark, [("a", 1.0, 1), ("b", 1.0, 1), ("a", 2.0, 2), ("a", 2.0, 2), ("c", 3.0, 3), ("b", None, 3)])
    store.upsert_each(rows, F.date_format("loaded_at", "yyyy-MM"))
    versions = [{"a": 1.0, "b": 1.0}, {"a": 2.0, "b": 1.0}, {"a": 2.0, "b": None, "c": 3.0}]
    assert [table(store.current(spark, v)) for v in (1, 2, 3)] == versions and table(store.current(spark)) == versions[2]
    store.merge(spark, 2)
    store.merge(spark)
    # Later reads open one merged table, also after a further load; older versions are as before.
    assert len(folders(store.current(spark))) == 1
    store.upsert(facts(spark, [("a", 9.0, 1), ("d", 4.0, 4)]), "late")
    assert folders(store.current(spark)) - {"load=late"} == folders(store.current(spark, 3))
    assert table(store.current(spark)) == versions[2] | {"d": 4.0}
    assert [table(store.current(spark, v)) for v in (1, 2, 3)] == versions
    # Loads that are in the store are not loaded again.
    store.upsert_each(rows, F.date_format("loaded_at", "yyyy-MM"))
    store.upsert(facts(spark, [("z", 1.0, 9)]), "late")
    assert store.version(spark) == 4 and table(store.current(spark)) == versions[2] | {"d": 4.0}


def test_what_a_stopped_run_left_is_never_read(spark, scratch):
    store = FactStore(scratch)
    assert store.version(spark) == 0 and store.current(spark).count() == 0
    store._write(facts(spark, [("a", 1.0, 1)]).withColumn("load", F.lit("first")))  # written, but not in the log
    assert store.current(spark).count() == 0
    store.upsert(facts(spark, [("a", 2.0, 1)]), "first")
    assert table(store.current(spark)) == {"a": 2.0}
