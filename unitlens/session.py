"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle partitions up to the advisory size rather than keeping many tiny
    # ones for parallelism: on a shared cluster each task then carries a useful amount.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Bytes one shuffle partition should hold before adaptive execution coalesces it.
TARGET_PARTITION_BYTES = 128 << 20


def shuffle_partitions_for(shuffle_bytes: int, target: int = TARGET_PARTITION_BYTES,
                           floor: int = 200) -> int:
    """Initial shuffle partitions so the largest shuffle's partitions hold about ``target`` bytes.

    Adaptive execution later merges partitions that turn out small and splits
    skewed ones, so erring high is cheap while erring low makes tasks spill.
    Example: a 2 TB fact shuffle (after column pruning and map-side reduction)
    gives 16,384 partitions of 128 MB.
    """
    return max(floor, -(-int(shuffle_bytes) // target))


def build_session(app_name: str = "unitlens", master: str | None = None,
                  conf: dict[str, str] | None = None, shuffle_bytes: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``shuffle_bytes`` (the expected size of the largest shuffle) sizes
    ``spark.sql.shuffle.partitions`` by ``shuffle_partitions_for``; settings in
    ``conf`` win over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sized = {} if shuffle_bytes is None else {
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(shuffle_bytes))}
    for key, value in {**DEFAULT_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``; the SparkContext checkpoint dir is
    pointed at it so ``DataFrame.checkpoint()`` writes to the same place.  A
    session started without that setting may name its folder with
    ``SparkContext.setCheckpointDir`` instead (the setting cannot change once
    the session runs).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
        # setCheckpointDir adds a per-application subfolder; stage beside it.
        return root.rstrip("/").rsplit("/", 1)[0]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; only when none is configured, use ``fallback``."""
    if not spark.conf.get("spark.checkpoint.dir", None) and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/unitlens/{purpose}/{uuid.uuid4().hex}"
