"""Vector links against all pairs."""

import numpy as np

from unitlens.llm import vector_links
from unitlens.llm.vector_links import linked_vectors


def test_links_match_all_pairs(spark):
    random = np.random.default_rng(2)
    x = random.standard_normal((120, 16))
    x = np.vstack([x, x[:60] + random.standard_normal((60, 16)) * 0.15, x[:20]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16)]
    rows = [(i, v) for i, v in enumerate(x.tolist())] + odd
    found = {r.key: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[k].n_links == 0 and found[k].kept for k, _ in odd)


def test_near_copies_are_counted_without_a_row_per_link(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 100)
    random = np.random.default_rng(3)
    base = random.standard_normal((3, 24))
    x = np.vstack([b + random.standard_normal((250, 24)) * noise for b, noise in zip(base, (0.05, 0.1, 0.15))])
    x = np.vstack([x, x[:5], x[300:305] * 1e-200, x[600:605] * 1e200])
    unit = x / np.abs(x).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    least = np.arange(len(x))
    while (least != (new := np.where(linked, least, len(x)).min(axis=1))).any():
        least = new
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    sizes, checkpoint = [], type(frame).checkpoint

    def counted(rows, *args, **kwargs):
        kept = checkpoint(rows, *args, **kwargs)
        sizes.append(kept.count())
        return kept
    monkeypatch.setattr(type(frame), "checkpoint", counted)
    found = {r.key: r for r in vector_links.linked_vectors(frame).collect()}
    assert [found[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(x))] == least.tolist()
    assert max(sizes) < 10 * len(x) < linked.sum() / 4


def test_vectors_of_other_lengths_are_not_linked(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0, 0.0]), (2, [1.0, 2.1]), (3, [1.0, 2.1, 0.0])]
    found = {r.key: r for r in vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [(found[i].n_links, found[i].component_id) for i in range(4)] == [(1, 0), (1, 1), (1, 0), (1, 1)]
