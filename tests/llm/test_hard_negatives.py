"""Hard negatives against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from unitlens.llm.hard_negatives import mine_hard_negatives, packed_scores

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, v int"


def brute_force(rows, positives=5, negatives=3, low=50, high=95):
    """The same rule, one pair at a time."""
    whole = {key: (label, [int(np.floor(256 * x)) for x in vector]) for key, vector, label, *_ in rows}
    out = set()
    for anchor in (k for k in whole if k % 10 == 0):
        label, a = whole[anchor]
        scored = sorted((-sum(x * y for x, y in zip(a, v)), k, own) for k, (own, v) in whole.items() if k != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p][:negatives]
            out |= {(anchor, positive, i + 1, k, -p, -s) for i, (s, k, _) in enumerate(fit)}
    return out


@pytest.mark.parametrize("scale", [1, 2000, 100_000_000])
def test_packed_scores_are_exact(scale):
    random = np.random.default_rng(1)
    anchors, candidates = random.integers(-scale, scale + 1, (5, 7)), random.integers(-scale, scale + 1, (30, 7))
    assert np.array_equal(np.array(list(packed_scores(anchors, candidates))), anchors @ candidates.T)


def test_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("unitlens.llm.hard_negatives.BLOCK_ROWS", 16)
    random = np.random.default_rng(4)
    centres = random.standard_normal((6, 8))
    x = centres[random.integers(0, 6, 150)] + random.standard_normal((150, 8)) * 0.4
    x[60:90] = x[60]  # equal vectors: ties go by key
    rows = [(i, v, int(random.integers(0, 4)), "r", i) for i, v in enumerate(x.tolist())]
    nan, inf = float("nan"), float("inf")
    odd = [(500, None, 1, "r", 0), (510, [1.0] * 8, None, "r", 0), (520, [nan] * 8, 1, "r", 0), (530, [inf] * 8, 1, "r", 0),
           (540, [None] * 8, 1, "r", 0), (550, [1e300] * 8, 1, "r", 0), (None, [1.0] * 8, 1, "r", 0)]
    table = spark.createDataFrame(rows + odd + rows[:20], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) > 50
    assert {tuple(r) for r in found} == brute_force(rows)


def test_tables_without_pairs(spark):
    table = spark.createDataFrame([(0, [1.0], 1, "r", 0), (10, [], 1, "r", 0)], SCHEMA)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
