"""Shards of bounded size by extendible hashing.

Every row has a 64-bit hash.  A shard is a prefix of its bits; the directory is indexed by
the first bits of the hash, and only prefixes that hold more than the limit are split on
another bit.  Bytes are summed once per directory entry; entries that are still too large
are summed again on more bits, for their rows alone.

Rows that are equal in every column have one hash, so no bit can part them: they, and a
single row over the limit, make a shard of their own above the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SHARD_BYTES = 64 << 20
# Directory entries (some 40 bytes each) that are sent to every task; beyond, the join shuffles.
BROADCAST_ENTRIES = 1 << 20
SPARE_BITS = 3
MORE_BITS = 12


def _prefix(bits: str | Column, depth: int | Column) -> Column:
    """The first ``depth`` bits of a hash; a shift by 64 would be none, so depth 0 is told apart."""
    bits, depth = (F.col(x) if isinstance(x, str) else x for x in (bits, depth if isinstance(depth, Column) else F.lit(depth)))
    return F.when(depth == 0, F.lit(0).cast("bigint")).otherwise(F.call_function("shiftrightunsigned", bits, (64 - depth).cast("int")))


def _leaves(entries: DataFrame, entry_depth: int, least_depth: int, limit: int) -> DataFrame:
    """For each entry of ``entry_depth`` bits the shortest prefix whose bytes fit: ``hash``, ``depth``, ``bytes``."""
    prefixes = (entries.withColumn("depth", F.explode(F.sequence(F.lit(least_depth), F.lit(entry_depth))))
                .withColumn("prefix", _prefix("hash", F.col("depth"))))
    sums = prefixes.groupBy("depth", "prefix").agg(F.sum("bytes").alias("total"))
    fits = (F.col("total") <= limit) | (F.col("depth") == 64)
    found = prefixes.join(sums.filter(fits), ["depth", "prefix"])
    return found.groupBy("hash").agg(F.min(F.struct("depth", "total")).alias("leaf")).select("hash", "leaf.depth", F.col("leaf.total").alias("bytes"))


def shard_directory(sizes: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """The directory and the number of hash bits that index it.

    ``sizes`` holds ``hash`` and ``bytes`` per row.  The directory has one row per shard
    under each ``entry``: ``prefix``, ``depth`` and the shard's ``shard_bytes``.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    index_depth = depth = min(60, max(0, (total // limit).bit_length() + SPARE_BITS))
    rows, least, leaves = sizes, 0, None
    while True:
        # Entries keep the place of their bits in the hash.
        first = F.call_function("shiftleft", _prefix("hash", depth), F.lit((64 - depth) % 64)) if depth < 64 else F.col("hash")
        entries = rows.groupBy(first.alias("hash")).agg(F.sum("bytes").alias("bytes")).checkpoint()
        found = _leaves(entries, depth, least, limit)
        leaves = found if leaves is None else leaves.union(found)
        over = entries.filter((F.col("bytes") > limit) & F.lit(depth < 64)).select(_prefix("hash", depth).alias("over"))
        if over.isEmpty():
            break
        rows = rows.join(over, _prefix(rows["hash"], depth) == over["over"], "left_semi")
        least, depth = depth + 1, min(64, depth + MORE_BITS)
    return (leaves.select(_prefix("hash", index_depth).alias("entry"), "depth", _prefix("hash", F.col("depth")).alias("prefix"),
                          F.col("bytes").alias("shard_bytes")).distinct().checkpoint(), index_depth)


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, text: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (its hash bits, ``root`` for none), ``shard_bytes`` and ``n_bytes``.

    Bytes are those of ``text`` in UTF-8; a null text has none.  Rows are never dropped or
    repeated, and the same row always has the same hash.  Other columns may have any name;
    older ones named like the three added are replaced.  An empty table stays empty.
    """
    docs = docs.drop("n_bytes", "shard", "shard_bytes")
    named = docs.select(F.struct("*").alias("doc"), F.xxhash64(*docs.columns).alias("hash"),
                        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"))
    sizes = named.select("hash", F.col("n_bytes").alias("bytes"))
    directory, index_depth = shard_directory(sizes, limit)
    directory = F.broadcast(directory) if directory.count() <= BROADCAST_ENTRIES else directory
    bits = F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))
    return (named.withColumn("entry", _prefix("hash", index_depth)).join(directory, "entry")
            .filter(_prefix("hash", F.col("depth")) == F.col("prefix"))
            .withColumn("shard", F.when(F.col("depth") == 0, "root").otherwise(bits))
            .select("doc.*", "n_bytes", "shard", "shard_bytes"))


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES, text: str = "text") -> None:
    """Write one folder per shard, each by one task; ``path`` must not exist yet."""
    assign_shards(docs, limit, text).repartition("shard").write.partitionBy("shard").parquet(path)
