"""Hard negatives: rows of other labels that come close to an anchor's positives, but not too close.

Components are cut to whole numbers, so scores are exact inner products.  They are computed for
many candidates at once by Kronecker packing: one component of every candidate of a block, made
positive by a bias, fills its own field of one wide integer.  A single multiplication by the
anchor's component then serves the whole block, and the sum over all components holds every
candidate's score in its field.

Anchors meet all rows in blocks.  Each pair of blocks is one group of bounded size, and only its
few best candidates leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

BLOCK_ROWS = 4096
# Squared lengths below this keep every inner product within a long (Cauchy-Schwarz).
LARGEST_SQUARE = float(1 << 62)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector; shorter ones are filled with zeros."""
    rows = vectors.combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy()
    return out


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> Iterator[np.ndarray]:
    """For each anchor, its inner products with all candidates; both hold whole numbers below 2**31."""
    bias = int(np.abs(candidates).max(initial=0))
    middle = int(np.abs(anchors).max(initial=0)) * 2 * bias * candidates.shape[1] + 1
    # A field holds 0 to 2 * middle.  Of wide fields only the low half is read: scores fit in it.
    kind, cells = ("<u4", 1) if 2 * middle < 1 << 32 else ("<u8", 2)
    fields = np.zeros((candidates.shape[1], len(candidates), cells), kind)
    fields[:, :, 0] = candidates.T + bias
    packed = [int.from_bytes(column.tobytes(), "little") for column in fields]
    size = len(candidates) * cells * fields.itemsize
    start = middle * int.from_bytes(np.tile(np.array([1] + [0] * (cells - 1), kind), len(candidates)).tobytes(), "little")
    for anchor in anchors.tolist():
        total = start
        for component, column in zip(anchor, packed):
            if component:
                total += component * column
        low = np.frombuffer(total.to_bytes(size, "little"), kind)[::cells].astype(np.uint64)
        yield (low - np.uint64((middle + bias * sum(anchor)) % (1 << 64))).view(np.int64)


def _blocks(left: pa.Table, right: pa.Table):
    """Anchors with their scores; candidates come in order of their keys, so that ties do too."""
    right = right.sort_by("key")
    width = max((int(np.diff(t["v"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in (left, right)), default=0)
    keys, labels = right["key"].to_numpy(), right["label"].to_numpy()
    scores = packed_scores(_matrix(left["v"], width), _matrix(right["v"], width))
    return zip(left.select(["key", "label"] + [c for c in left.column_names if c == "positives"]).to_pylist(), scores), keys, labels


def _best_positives(wanted: int):
    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        anchors, keys, labels = _blocks(left, right)
        found = [(np.empty(0, np.int64),) * 3]
        for anchor, scores in anchors:
            same = np.flatnonzero((labels == anchor["label"]) & (keys != anchor["key"]))
            same = same[np.argsort(-scores[same], kind="stable")[:wanted]]
            found.append((np.full(len(same), anchor["key"]), keys[same], scores[same]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*found)))))
    return best


def _best_negatives(wanted: int, low: int, high: int):
    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        anchors, keys, labels = _blocks(left, right)
        found = []
        for anchor, scores in anchors:
            others = np.flatnonzero(labels != anchor["label"])
            others = others[np.argsort(-scores[others], kind="stable")]
            falling = -scores[others]
            for positive in anchor["positives"]:
                # Whole numbers s with low * p <= 100 * s <= high * p.
                score = positive["positive_score"]
                top, bottom = high * score // 100, -(-low * score // 100)
                if bottom <= top:
                    start, end = np.searchsorted(falling, -top), np.searchsorted(falling, -bottom, side="right")
                    found += [(anchor["key"], positive["positive_id"], score, int(keys[i]), int(scores[i]))
                              for i in others[start:min(end, start + wanted)]]
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        columns = zip(*found) if found else [()] * len(names)
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})
    return best


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its ``positives`` closest rows of its label, the ``negatives`` closest rows of
    other labels whose score is ``low`` to ``high`` percent of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    Scores are inner products of the components times ``scale``, rounded down; of equal scores the smaller key
    comes first.  ``is_anchor`` is a condition on the columns of ``rows``.

    Rows with a null key, label or vector take no part, nor do those with a null or non-finite component or one too
    large for a score to fit in a long.  Of several rows with one key, the one with the smallest label and vector
    counts.  Vectors of different lengths are compared as if the shorter ended in zeros.  Other columns are ignored,
    and an empty table gives no rows.
    """
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale))
    finite = F.expr("forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = (rows.select(F.col(key).cast("bigint").alias("key"), F.col(label).cast("bigint").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
                          F.col(vector).cast("array<double>").alias("v"), whole.alias("w"))
              .filter(F.col("key").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & finite)
              .filter(F.aggregate("w", F.lit(0.0), lambda total, x: total + x.cast("double") * x) < LARGEST_SQUARE))
    once = (usable.groupBy("key").agg(F.min(F.struct("label", "w", "anchor")).alias("row"))
            .select("key", "row.label", "row.anchor", F.col("row.w").alias("v")).checkpoint())
    total, anchors = once.agg(F.count("*"), F.count_if("anchor")).first()
    down, across = (max(1, -(-n // BLOCK_ROWS)) for n in (anchors, total))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = once.select("key", "label", "v", block(across).alias("j"), every(down).alias("i"))
    chosen = once.filter("anchor").select("key", "label", "v", block(down).alias("i"))

    def over_blocks(queries: DataFrame, best, schema: str) -> DataFrame:
        # New columns, as both sides come from one table.
        queries = queries.select("*", every(across).alias("j")).toDF(*queries.columns, "j")
        return queries.groupBy("i", "j").cogroup(candidates.groupBy("i", "j")).applyInArrow(best, schema)

    def first(found: DataFrame, by: list[str], score: str, other: str, wanted: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.col(score).desc(), other)
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted)

    links = first(over_blocks(chosen, _best_positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint"),
                  ["anchor_id"], "positive_score", "positive_id", positives)
    own = links.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    ready = chosen.join(own, F.col("key") == F.col("anchor_id")).drop("anchor_id")
    found = over_blocks(ready, _best_negatives(negatives, low, high),
                        "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
