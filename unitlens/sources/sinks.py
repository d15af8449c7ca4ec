"""Writers: partitioned tables, staged extracts and the dated report dataset."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def cluster_for_write(df: DataFrame, partition_by: Sequence[str], sort_within: Sequence[str] = ()) -> DataFrame:
    """Range-partition rows on the partition columns, then on the sort columns or a row hash.

    Each task then holds a contiguous key range, so it writes files for only one
    or a few partition values; and because the second key splits a partition
    value's rows across tasks, a value holding a large share of the table (one
    entering cohort, one snapshot year) is written by many tasks rather than one.
    """
    spread: list[Column | str] = list(sort_within) or [F.xxhash64(*[F.col(c) for c in df.columns])]
    out = df.repartitionByRange(*partition_by, *spread)
    return out.sortWithinPartitions(*partition_by, *sort_within) if sort_within else out


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet",
                mode: str = "overwrite", sort_within: Sequence[str] = ()) -> str:
    """Write a table; a rerun replaces it whole, whatever partition overwrite mode the session has.

    With ``partition_by`` rows are first clustered by ``cluster_for_write``.
    """
    out = df
    if partition_by:
        out = cluster_for_write(out, partition_by, sort_within)
    elif sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode(mode).option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> str:
    """Replace only the partitions present in ``df``; others are left as they are."""
    (cluster_for_write(df, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").format(fmt)
     .partitionBy(*partition_by).save(path))
    return path


def stage_extract(tables: Mapping[str, DataFrame], path: str) -> dict[str, str]:
    """Save prepared tables side by side for a later job; returns name -> path."""
    written = {}
    for name, df in tables.items():
        written[name] = write_table(df, f"{path.rstrip('/')}/{name}")
    return written


def read_staged(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}")
