"""Keep the current unit-fact table up to date while fact loads keep arriving.

Storage is merge-on-read: each load (a batch job's load or a stream
micro-batch) is reduced to its latest row per key and written to a new folder;
the current table is the latest row per key over all loads.  Because "greatest
loaded_at wins" is order-free, loads may arrive in any order, late ones included.

A log beside the data lists the loads that count.  A load is in the table once
its log entry is written, and an id that is in the log is never loaded again, so
reruns and replayed micro-batches change nothing, and what a stopped run left
behind is never read.  ``merge`` writes the table of one version as a load of its
own: readers then open that one and the loads after it.  Nothing is deleted or
rewritten, so every version stays readable, also while a stream or a merge runs.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from unitlens.functions.rules import in_list
from unitlens.operators.facts import FACT_KEY, latest_per_key
from unitlens.sources.sinks import cluster_for_write, write_table
from unitlens.sources.tables import SCHEMAS

FACT_SCHEMA = SCHEMAS["unit_facts"]
# One entry per load: its place in the sequence, the folder of the run that wrote it, and the
# loads it replaces for readers (for a merged one).
LOG_SCHEMA = "version int, load string, run string, merged array<string>"


class FactStore:
    """The current fact table and all its earlier versions, kept as reduced loads under one folder.

    Loads are numbered from 1 in the order they are added; a version is the table
    after that load.  Two loaders at once may share a number, whose version then
    holds both loads.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def log(self, spark: SparkSession) -> DataFrame:
        """The log entries; none for a store without loads."""
        try:
            return spark.read.schema(LOG_SCHEMA).json(f"{self.path}/log")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], LOG_SCHEMA)

    def version(self, spark: SparkSession) -> int:
        """The number of the newest version, 0 without loads."""
        return self.log(spark).agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def _write(self, rows: DataFrame) -> str:
        """Write rows, divided by ``load``, to a folder that no other run uses."""
        run = uuid.uuid4().hex
        rows.write.partitionBy("load").parquet(f"{self.path}/data/run={run}")
        return run

    def _commit(self, spark: SparkSession, entries: list[tuple]) -> None:
        spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.path}/log")

    def upsert(self, loads: DataFrame, load_id: str) -> None:
        """Add one load, unless its id is in the store; older rows never replace newer ones when read."""
        spark = loads.sparkSession
        if self.log(spark).filter(F.col("load") == load_id).isEmpty():
            run = self._write(latest_per_key(loads.select(*FACT_SCHEMA.fieldNames())).withColumn("load", F.lit(load_id)))
            self._commit(spark, [(self.version(spark) + 1, load_id, run, None)])

    def upsert_each(self, facts: DataFrame, load: Column) -> None:
        """Add many loads in one pass over ``facts``: each value of ``load`` is a load, numbered in text order.

        Loads that are in the store already are left out, so a rerun after a stop adds only what is missing.
        """
        spark = facts.sparkSession
        known = F.broadcast(self.log(spark).select("load"))
        rows = facts.select(load.cast("string").alias("load"), *FACT_SCHEMA.fieldNames()).join(known, "load", "left_anti")
        run = self._write(cluster_for_write(latest_per_key(rows, ["load", *FACT_KEY]), ["load"]))
        try:
            written = spark.read.schema("load string").parquet(f"{self.path}/data/run={run}")
        except AnalysisException:  # no new load, so no file
            return
        new = [row.load for row in written.select("load").distinct().orderBy("load").collect()]
        start = self.version(spark) + 1
        if new:
            self._commit(spark, [(start + i, name, run, None) for i, name in enumerate(new)])

    def _read(self, spark: SparkSession, entries: list) -> DataFrame:
        """The rows of some loads with their load id; only their runs' folders are listed."""
        folders = [f"{self.path}/data/run={run}" for run in sorted({e.run for e in entries})]
        schema = T.StructType([*FACT_SCHEMA.fields, T.StructField("load", T.StringType()), T.StructField("run", T.StringType())])
        if not folders:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(*folders)
        return rows.filter(in_list("load", [e.load for e in entries]))

    def history(self, spark: SparkSession) -> DataFrame:
        """Every load's own rows, the latest per key, with its ``load`` id and ``version``."""
        loads = self.log(spark).filter(F.col("merged").isNull())
        return self._read(spark, loads.collect()).drop("run").join(F.broadcast(loads.select("load", "version")), "load")

    def current(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """One row per (year_id, row_id, auc_id): the greatest loaded_at over all loads up to ``version``."""
        return self._table(spark, self._loads(spark, version))

    def _loads(self, spark: SparkSession, version: int | None) -> list[str]:
        loads = self.log(spark).filter(F.col("merged").isNull())
        return [row.load for row in (loads if version is None else loads.filter(F.col("version") <= version)).collect()]

    def merge(self, spark: SparkSession, version: int | None = None) -> None:
        """Write the table of a version (the newest unless named) as one load that later reads start from."""
        version = version or self.version(spark)
        loads, name = self._loads(spark, version), f"merged-{uuid.uuid4().hex}"
        if loads:
            run = self._write(self._table(spark, loads).withColumn("load", F.lit(name)))
            self._commit(spark, [(version, name, run, loads)])

    def _table(self, spark: SparkSession, loads: list[str]) -> DataFrame:
        """The latest row per key over some loads, read from the largest merge of them and the loads it lacks."""
        entries = self.log(spark).collect()
        merges = [e for e in entries if e.merged is not None and set(e.merged) <= set(loads)]
        start = max(merges, key=lambda e: len(e.merged), default=None)
        rest = set(loads) - set(start.merged if start else ())
        return latest_per_key(self._read(spark, [e for e in entries if e is start or e.load in rest]), FACT_KEY)

    def compact(self, spark: SparkSession, out: str) -> str:
        """Write the current table for outside readers, partitioned by year and sorted by key within files."""
        return write_table(self.current(spark), out, partition_by=["year_id"],
                           sort_within=["row_id", "auc_id"])


def start_fact_upsert(spark: SparkSession, source: str, store: FactStore, checkpoint: str,
                      name: str = "facts", available_now: bool = True,
                      max_files_per_trigger: int | None = None,
                      processing_time: str = "1 minute") -> StreamingQuery:
    """Stream appended fact files from ``source`` into ``store``.

    Progress lives in ``checkpoint``; after a stop or failure the query resumes
    from the last committed batch, and a replayed batch is already in the store,
    so nothing is lost or doubled.
    """
    reader = spark.readStream.schema(FACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # The checkpoint names its stream; another stream or a new checkpoint has another id.
        metadata = batch.sparkSession.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
        store.upsert(batch, f"{name}-{json.loads(metadata)['id']}-{batch_id:012d}")

    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.queryName(f"unitlens_{name}_upsert").start()
