"""Near-duplicate vectors by cross-polytope hashing, confirmed by exact cosines.

The name of the random direction that a vector lies along most closely, out of ``DIRECTIONS``
and their opposites, is a part of a key; ``WIDTH`` parts make a key, and vectors that share a
key in any of ``TABLES`` tables are compared.  A pair at cosine 0.95 shares none with
probability 1e-6.  A 128-bit sketch of projection signs drops chance meetings before the
vectors themselves are fetched, and cosines are computed in double precision.

Equal vectors are one node from the start, so copies are counted, never paired.  Each vector is
first tried against one other of its keys, which gathers vectors that are all alike into
families.  Families are then compared whole, with themselves and with those they met, as
products of matrices of ``BLOCK`` vectors: only counts of links leave a comparison, so near
copies need no row per link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from unitlens.llm.components import component_keys, connected_components

TABLES, WIDTH, DIRECTIONS = 58, 3, 64
FAMILY_TABLES = 8  # near copies share a key in some of these; what they miss is found by all tables
SKETCH_BITS, SKETCH_APART = 128, 40
BLOCK = 2048


def _hashes(tables: int):
    @F.arrow_udf(T.StructType([T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("low", T.LongType()), T.StructField("high", T.LongType())]))
    def hashes(vectors: pa.Array) -> pa.Array:
        """Table keys and sketch of usable vectors; vectors of one length are hashed together."""
        sizes = vectors.value_lengths().to_numpy()
        keys, sketches = np.zeros((len(sizes), tables), np.int64), np.zeros((len(sizes), 2), np.int64)
        for size in np.unique(sizes):
            which = np.flatnonzero(sizes == size)
            random = np.random.default_rng(size)
            signs = random.standard_normal((size, SKETCH_BITS))
            directions = random.standard_normal((size, tables * WIDTH * DIRECTIONS), np.float32)
            for some in np.array_split(which, -(-len(which) // 512)):
                x = _scaled(vectors.take(pa.array(some)))
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                sketches[some] = np.packbits(x @ signs > 0, axis=1).view(np.int64)
                along = (x.astype(np.float32) @ directions).reshape(-1, DIRECTIONS)
                most, least = along.argmax(axis=1), along.argmin(axis=1)
                each = np.arange(len(along))
                part = np.where(along[each, most] >= -along[each, least], most, DIRECTIONS + least)
                part = part.astype(np.uint64).reshape(len(some), tables, WIDTH)
                key = np.broadcast_to(np.arange(tables, dtype=np.uint64) + (np.uint64(size) << np.uint64(16)), part.shape[:2]).copy()
                for i in range(WIDTH):
                    key = (key ^ part[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(29)
                keys[some] = key.view(np.int64)
        offsets = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * tables)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(keys.ravel())), pa.array(sketches[:, 0]), pa.array(sketches[:, 1])],
                                          names=["keys", "low", "high"])
    return hashes


def _scaled(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows, each scaled by a power of two so that no square overflows or vanishes."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1])


def _count_links(cosine: float):
    def count(group: pa.Table) -> pa.Table:
        """Links between the group's own family and others: their number for each node, and the linked families (``near``)."""
        own = group.column("own").to_numpy()
        sides = []
        for part in (group.filter(pa.array(own)), group.filter(pa.array(~own))):
            x = _scaled(part.column("v").combine_chunks())
            sides += [x, np.sqrt((x * x).sum(axis=1)), part.column("node").to_numpy(), part.column("copies").to_numpy().astype(np.float64)]
        x, x_long, x_node, x_copies, y, y_long, y_node, y_copies = sides
        if x.shape[1] != y.shape[1]:
            return pa.table({name: pa.array([], pa.int64()) for name in ("node", "n", "near")})
        linked = (x @ y.T / x_long[:, None] / y_long >= cosine) & (x_node[:, None] != y_node)
        family, other = group.column("family")[0].as_py(), group.column("other").to_numpy()[~own]
        # A family meets itself from both sides, but each other family only here.
        back = (x_copies @ linked) * (other != family)
        near = np.setdiff1d(other[linked.any(axis=0)], [family])
        nodes, counts = np.concatenate([x_node, y_node]), np.concatenate([linked @ y_copies, back]).astype(np.int64)
        nodes, counts = nodes[counts > 0], counts[counts > 0]
        return pa.table({"node": np.concatenate([nodes, np.full(len(near), family)]), "n": np.concatenate([counts, np.zeros(len(near), np.int64)]),
                         "near": pa.concat_arrays([pa.nulls(len(nodes), pa.int64()), pa.array(near, pa.int64())])})
    return count


def _keyed(nodes: DataFrame, column: str, tables: int) -> DataFrame:
    return nodes.select(column, _hashes(tables)("v").alias("h")).select(column, F.explode("h.keys").alias("k"), "h.low", "h.high")


def _families(nodes: DataFrame, cosine: float) -> DataFrame:
    """``(node, root)`` of nodes found alike by trying each against one node that shares a key."""
    first = F.first(F.struct("node", "low", "high")).over(Window.partitionBy("k").orderBy("node"))
    tried = (_keyed(nodes, "node", FAMILY_TABLES).withColumn("first", first)
             .filter((F.col("node") != F.col("first.node")) & (F.expr("bit_count(low ^ first.low) + bit_count(high ^ first.high)") <= SKETCH_APART))
             .groupBy("node").agg(F.min("first.node").alias("root")))
    scaled = (nodes.select("node", "v", F.array_max(F.transform("v", F.abs)).alias("most"))
              .select("node", F.expr("transform(v, x -> x / most)").alias("v")))
    both = tried.join(scaled, "node").join(scaled.toDF("root", "w"), "root").filter(F.size("v") == F.size("w"))
    # Scaling rounds: a family needs a little more than a link does.
    alike = _dot("v", "w") / F.sqrt(_dot("v", "v")) / F.sqrt(_dot("w", "w")) >= cosine + 1e-9
    return connected_components(both.filter(alike).select("node", "root"))


def _met(members: DataFrame) -> DataFrame:
    """``(family, other)``: families with vectors that share a key and may have like sketches.

    Of a family's vectors with one key, only the bits that all have and those that any has are
    kept: two such groups are at least as far apart as the bits in which all of them differ.
    """
    seen = _keyed(members, "family", TABLES).repartition("k").groupBy("k", "family").agg(
        *[F.expr(f"bit_{kind}({half}) as {half}_{kind}") for half in ("low", "high") for kind in ("and", "or")])
    apart = " + ".join(f"bit_count((a.{half}_and & ~b.{half}_or) | (b.{half}_and & ~a.{half}_or))" for half in ("low", "high"))
    return (seen.alias("a").join(seen.alias("b"), F.expr(f"a.k = b.k and a.family < b.family and {apart} <= {SKETCH_APART}"))
            .select(F.col("a.family").alias("family"), F.col("b.family").alias("other")).distinct())


def _dot(a: str, b: str) -> Column:
    return F.expr(f"aggregate(zip_with({a}, {b}, (x, y) -> x * y), 0D, (t, x) -> t + x)")


def linked_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """One row per row of ``vectors``: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Null, empty and all-zero vectors and those with a null or non-finite component link with
    nothing; so do vectors of different lengths.  ``component_id`` is the smallest key
    reachable over links of at least ``cosine`` (0.95 or more); ``kept`` marks its row.
    """
    values = F.col(vector).cast("array<double>")
    usable = F.coalesce(F.expr("forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x <> 0)"), F.lit(False))
    rows = (vectors.select(F.col(key).alias("key"), values.alias("v"))
            .withColumn("v", F.when(usable, F.transform("v", lambda x: x + F.lit(0.0))))
            .withColumn("node", F.when(F.col("v").isNotNull(), F.xxhash64("v"))))
    nodes = rows.filter("node is not null").groupBy("node").agg(F.first("v").alias("v"), F.count("*").alias("copies")).checkpoint()
    families = _families(nodes, cosine)
    members = nodes.join(families, "node", "left").select("node", "v", "copies", F.coalesce("root", "node").alias("family")).checkpoint()
    sizes = members.groupBy("family").agg(F.count("*").alias("n"))
    met = (_met(members).join(sizes, "family").join(sizes.select(F.col("family").alias("other"), F.col("n").alias("m")), "other")
           # The smaller family goes to the larger one.
           .select(F.expr("if(n < m, other, family)").alias("family"), F.expr("if(n < m, family, other)").alias("other")))
    pairs = met.union(sizes.filter("n > 1").select("family", "family")).checkpoint()
    slices = (pairs.join(sizes.withColumnRenamed("family", "other"), "other").groupBy("family").agg(F.ceil(F.sum("n") / BLOCK).alias("slices"))
              .join(sizes.select("family", F.ceil(F.col("n") / BLOCK).alias("blocks")), "family"))
    place = F.xxhash64("node")
    own = members.join(slices, "family").select(
        "family", F.pmod(place, "blocks").alias("block"), F.explode(F.expr("sequence(0L, slices - 1)")).alias("slice"),
        F.lit(True).alias("own"), "node", "copies", "v", F.col("family").alias("other"))
    others = pairs.join(slices, "family").join(members.withColumnRenamed("family", "other"), "other").select(
        "family", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"), F.pmod(place, "slices").alias("slice"),
        F.lit(False).alias("own"), "node", "copies", "v", "other")
    counted = own.union(others).groupBy("family", "block", "slice").applyInArrow(_count_links(cosine), "node bigint, n bigint, near bigint").checkpoint()
    links = counted.select("node", "n").union(nodes.select("node", F.col("copies") - 1)).groupBy("node").agg(F.sum("n").alias("n_links"))
    roots = connected_components(families.union(counted.filter("near is not null").select("node", "near")))
    named = component_keys(rows.select("key", "node"), roots, links)
    return named.select("key", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "component_id", "kept")
