"""Near-duplicate texts by circulant MinHash, confirmed on the full shingle sets.

A text is the set of its distinct runs of ``shingle`` words.  One permutation places the
shingles on a circle, a second one, shifted by one position per coordinate, orders them;
the smallest value under each shift is one coordinate of the signature, so two
permutations give all of them.  Eight coordinates form a band.

1. Texts with equal sets become one node before anything else, however many copies.
2. Nodes that share a band are linked to one node of that band.  Bands are range-sorted
   by (band, node), so a band shared by a third of all texts spreads over many tasks.
3. The groups that these links form hold every candidate pair.  Each group is compared
   in blocks on the full sets, and each block returns a spanning forest of its true
   links, never all pairs.
4. The components of the true links are the near-duplicate classes.

With 64 bands of 7, a pair at similarity 0.8 shares no band with probability 3e-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window, functions as F, types as T

from unitlens.llm.components import component_keys, connected_components, spread_join

BANDS, BAND_WIDTH = 64, 7
BLOCK = 256


def _mix(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of the 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(first)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(second)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(text: str | None, shingle: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``shingle`` words.

    A-Z count as a-z, and only ASCII white space parts words.  Fewer words than that are one
    shingle; no words, none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = _digest(words)
    size = min(shingle, len(codes))
    total = np.full(len(codes) - size + 1, size, np.uint64)
    for i in range(size):
        total = _mix(total ^ codes[i:len(codes) - size + 1 + i], 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)
    return np.unique(total)


def _digest(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of the words of a text, the same in every process."""
    return hash_array(np.array(words, object), categorize=False)


def signature(hashes: np.ndarray, size: int) -> np.ndarray:
    """Coordinate k: the least value of the second permutation, its circle turned by k."""
    places = _mix(hashes, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F).astype(np.uint32)
    turns = np.arange(size, dtype=np.uint32)[:, None]
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(places), 256):
        x = places[start:start + 256] + turns
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        np.minimum(least, x.min(axis=1), out=least)
    return least


def _band_keys(hashes: np.ndarray) -> np.ndarray:
    rows = signature(hashes, BANDS * BAND_WIDTH).reshape(BANDS, BAND_WIDTH).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        keys = _mix(keys ^ column, 0x9E3779B97F4A7C15, 0xE7037ED1A0B428DB)
    return keys.view(np.int64)


def _describe(shingle: int):
    @F.arrow_udf(T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("node", T.LongType()),
                               T.StructField("bands", T.ArrayType(T.LongType()))]))
    def describe(texts: pa.Array) -> pa.Array:
        sizes, nodes, bands = [], [], []
        for text in texts:
            hashes = shingle_hashes(text.as_py(), shingle)
            sizes.append(len(hashes))
            nodes.append(int.from_bytes(_set_digest(hashes), "little", signed=True) if len(hashes) else None)
            bands.append(_band_keys(hashes) if len(hashes) else None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            names=["n_shingles", "node", "bands"])
    return describe


def _set_digest(hashes: np.ndarray) -> bytes:
    from hashlib import blake2b
    return blake2b(hashes.tobytes(), digest_size=8).digest()


def _link_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (band, node): link each node to the first one of its band in this partition.

    The first node of the partition's first and last band is also given with its band
    (``band`` not null), so that a band over several partitions can be joined up.
    """
    last_band = last_first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        band, node = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        starts = np.r_[True, band[1:] != band[:-1]]
        first = node[np.maximum.accumulate(np.where(starts, np.arange(len(band)), 0))]
        if last_band == band[0]:
            first = np.where(band == band[0], last_first, first)
        elif last_band is None:
            yield pa.RecordBatch.from_arrays([pa.array([band[0]]), node[:1], node[:1]], names=["band", "a", "b"])
        linked = first != node
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(int(linked.sum()), pa.int64()), node[linked], first[linked]], names=["band", "a", "b"])
        last_band, last_first = band[-1], first[-1]
    if last_band is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([last_band]), pa.array([last_first]), pa.array([last_first])], names=["band", "a", "b"])


def _candidate_links(nodes: DataFrame) -> DataFrame:
    keyed = nodes.select(F.explode("bands").alias("band"), "node")
    partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (keyed.repartitionByRange(partitions, "band", "node").sortWithinPartitions("band", "node")
             .mapInArrow(_link_sorted, "band bigint, a bigint, b bigint").checkpoint())
    seams = links.filter("band is not null").groupBy("band").agg(F.min("a").alias("least"), F.collect_set("a").alias("a"))
    return links.filter("band is null").select("a", "b").union(seams.select(F.explode("a"), "least"))


def _true_links(shingle: int, percent: int):
    def compare(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        sets = [shingle_hashes(text.as_py(), shingle) for text in group.column("text")]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = found[column] > 1
        owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
        common = np.zeros((len(sets), len(sets)), np.float32)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        width = 4096
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            lo, hi = np.searchsorted(column, [start, start + width])
            held = np.zeros((len(sets), width), np.float32)
            held[owner[lo:hi], column[lo:hi] - start] = 1
            common += held @ held.T
        common = common.astype(np.int64)
        linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
        np.fill_diagonal(linked, True)
        root = np.arange(len(sets))
        while True:
            least = np.where(linked, root, len(sets)).min(axis=1)
            if (least == root).all():
                break
            root = least
        moved = root != np.arange(len(sets))
        return pa.table({"a": nodes[moved], "b": nodes[root[moved]]})
    return compare


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked when 100 * |intersection| >= ``percent`` * |union| of their shingle
    sets.  ``component_id`` is the smallest key reachable over links; ``kept`` marks the
    row that stays for its component.  A text without words has no shingles and links to
    nothing.  A null key never names a component while another key is there.  Rows that
    repeat a key stay and are judged by their own texts.
    """
    rows, roots = _classes(docs, key, text, shingle, percent)
    return component_keys(rows.select("key", "n_shingles", "node"), roots).drop("node")


def _classes(docs: DataFrame, key: str, text: str, shingle: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """``key``, ``text_key``, ``n_shingles`` and ``node`` of every row, and the root of every node that is not its own."""
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = (docs.withColumn("text_key", F.xxhash64("text")).withColumn("d", _describe(shingle)("text"))
            .select("key", "text_key", "d.*").checkpoint())
    nodes = rows.filter("node is not null").groupBy("node").agg(
        F.min("text_key").alias("text_key"), F.min("bands").alias("bands"))
    groups = connected_components(_candidate_links(nodes))
    members = groups.union(groups.select("root", "root").distinct()).toDF("node", "family")
    sized = spread_join(members, members.groupBy("family").agg(
        F.ceil(F.count("*") / BLOCK).alias("blocks")), "family")
    texts = docs.groupBy(F.xxhash64("text").alias("text_key")).agg(F.first("text").alias("text"))
    placed = (sized.join(nodes.select("node", "text_key"), "node").join(texts, "text_key")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
              .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
              .select("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "text"))
    links = placed.groupBy("family", "i", "j").applyInArrow(_true_links(shingle, percent), "a bigint, b bigint")
    return rows, connected_components(links)


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate class: one with the smallest key.

    Rows are told apart by key and text, so repeated rows and shared or null keys leave one
    row a class too.  Texts without words belong to no class and all stay.
    """
    rows, roots = _classes(docs, key, text, shingle=5, percent=80)
    rows = rows.withColumn("pick", F.xxhash64("key", "text_key"))
    least = F.min(F.struct(F.col("key").isNull().alias("last"), "key", "pick"))
    nodes = rows.filter("node is not null").groupBy("node").agg(least.alias("least")).join(roots, "node", "left")
    picked = nodes.groupBy(F.coalesce("root", "node")).agg(F.min("least").alias("least")).select("least.pick", F.lit(False))
    kept = picked.union(rows.filter("node is null").select("pick", F.lit(True)).distinct()).toDF("_pick", "_wordless")
    place = F.row_number().over(Window.partitionBy("_pick").orderBy("_pick"))
    return (docs.withColumn("_pick", F.xxhash64(F.col(key), F.xxhash64(text))).join(kept, "_pick").withColumn("_place", place)
            .filter("_place = 1 or _wordless").select(*docs.columns))
