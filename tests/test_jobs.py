"""Writers and jobs: partitioned tables, reruns that replace, partition overwrite, staged extracts."""

import os

from pyspark.sql import functions as F

from unitlens import api
from unitlens.plans import jobs, publish
from unitlens.sources.lookups import load_lookup, resolve_parameter
from unitlens.sources.sinks import read_staged
from unitlens.sources.tables import Warehouse


def test_loads_rerun_replace(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "entries")
    jobs.load_student_entries(spark, base, out)
    jobs.load_student_entries(spark, base, out)
    back = spark.read.parquet(out)
    assert back.count() == api.student_entries_load(spark, base).count()
    assert any(d.startswith("cohort=") for d in os.listdir(out))
    pos = os.path.join(scratch, "positions")
    jobs.load_positions(spark, base, pos)
    jobs.load_positions(spark, base, pos)
    p = spark.read.parquet(pos)
    assert p.count() == p.select("position_id", "cyear").distinct().count()


def test_trend_and_scorecard_partitioned_by_college(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    for job, query in ((jobs.write_college_trend, api.college_trend),
                       (jobs.write_department_trend, api.department_trend),
                       (jobs.write_unit_scorecard, api.unit_scorecard)):
        out = os.path.join(scratch, job.__name__)
        job(spark, base, out)
        job(spark, base, out)
        assert any(d.startswith("college_code=") for d in os.listdir(out))
        assert spark.read.parquet(out).count() == query(spark, base).count()


def test_current_fact_store_upsert_is_idempotent(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    store = os.path.join(scratch, "store")
    jobs.refresh_current_facts(spark, base, store, "first")
    s = jobs.refresh_current_facts(spark, base, store, "first", compact_out=os.path.join(scratch, "current"))
    jobs.refresh_current_facts(spark, base, store, "again")
    expected = api.current_unit_facts(spark, base)
    assert s.current(spark).exceptAll(expected).count() == 0
    assert expected.exceptAll(s.current(spark)).count() == 0
    assert spark.read.parquet(os.path.join(scratch, "current")).count() == expected.count()


def test_quarantine_split(spark, data_dir, scratch):
    base = os.path.join(data_dir, "odd")
    res = jobs.quarantine_unit_facts(spark, base, os.path.join(scratch, "q"), os.path.join(scratch, "clean"))
    q, clean = spark.read.parquet(res["quarantine"]), spark.read.parquet(res["clean"])
    distinct = Warehouse(spark, base).unit_facts.distinct().count()
    assert q.count() + clean.count() == distinct
    assert clean.filter(F.col("value").isNull()).count() == 0


def test_stage_legacy_extract(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    jobs.stage_latest_metrics(spark, base, scratch)
    assert read_staged(spark, scratch, "latest_metrics_extract").count() == api.latest_metrics_extract(spark, base).count()
    assert read_staged(spark, scratch, "interpolated_cutoffs").count() == api.interpolated_cutoffs(spark, base).count()
    from unitlens.plans.legacy_extract import legacy_report_from_stage
    staged, direct = legacy_report_from_stage(spark, scratch), api.legacy_scorecard(spark, base)
    assert staged.exceptAll(direct).count() == 0 and direct.exceptAll(staged).count() == 0


def test_publish_overwrites_only_its_partitions(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "published")
    wh = Warehouse(spark, base)
    publish.publish_job(wh, out, "2020-10-01", materialize=True)
    publish.publish_job(Warehouse(spark, base), out, "2020-11-01", materialize=False, version="v2")
    publish.publish_job(Warehouse(spark, base), out, "2020-11-01", materialize=False, version="v2")
    back = spark.read.parquet(out)
    versions = {(r.run_date, r.data_version) for r in back.select("run_date", "data_version").distinct().collect()}
    assert versions == {(20201001, None), (20201101, "v2")}
    per_run = {r.run_date: r["count"] for r in back.groupBy("run_date").count().collect()}
    n = publish.publish_scorecards(Warehouse(spark, base), "2020-10-01").count()
    assert per_run == {20201001: n, 20201101: n}


def test_lookup_and_parameter(spark, scratch):
    path = os.path.join(scratch, "glossary.csv")
    with open(path, "w") as fh:
        fh.write("section,term,definition\nunits,V1,Budget per credit hour\nunits,V2,\n")
    assert load_lookup(spark, path).count() == 2
    params = spark.createDataFrame([("grad_ceiling", " 2019-2020 "), ("release", "2021.1"), ("release", "2021.1")],
                                   "parameter_name string, parameter_value_text string")
    got = spark.range(1).select(resolve_parameter(params, "grad_ceiling").alias("v"),
                                resolve_parameter(params, "release").alias("r")).first()
    assert (got.v, got.r) == ("2019-2020", "2021.1")
    bad = params.union(spark.createDataFrame([("release", "2020.1")], params.schema))
    try:
        spark.range(1).select(resolve_parameter(bad, "release")).collect()
    except Exception as exc:
        assert "exactly one" in str(exc)
    else:
        raise AssertionError("two values for one parameter must fail")


def test_partitioned_writes_split_a_hot_value_across_tasks(spark):
    from unitlens.sources.sinks import cluster_for_write
    # Made-up rows: one cohort holds most of the table.
    rows = [(2010, f"A{i:09d}") for i in range(4000)] + [(2011 + i % 5, f"B{i:09d}") for i in range(500)]
    df = spark.createDataFrame(rows, "cohort int, pid string").repartition(8)
    # Adaptive execution merges small shuffle partitions; this data is tiny, so look at the split itself.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        tagged = cluster_for_write(df, ["cohort"]).withColumn("task", F.spark_partition_id())
        got = tagged.collect()
    finally:
        spark.conf.set(key, "true")
    per_task: dict[int, set] = {}
    for r in got:
        per_task.setdefault(r.task, set()).add(r.cohort)
    hot_tasks = len({r.task for r in got if r.cohort == 2010})
    assert hot_tasks > 1
    # Contiguous key ranges: each task's cohorts touch its neighbours' at most at the edges.
    cohorts = {r.cohort for r in got}
    assert sum(len(c) for c in per_task.values()) <= len(per_task) + len(cohorts) - 1
    assert len(got) == len(rows)


def test_warehouse_passes_reader_options(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    years = Warehouse(spark, base).fiscal_years
    years.write.option("header", True).csv(os.path.join(scratch, "fiscal_years"))
    wh = Warehouse(spark, scratch, fmt="csv", table_options={"fiscal_years": {"header": "true"}})
    back = wh.fiscal_years
    assert dict(back.dtypes) == {"year_id": "int", "year_name": "string"}
    assert back.exceptAll(years).count() == 0 and years.exceptAll(back).count() == 0
