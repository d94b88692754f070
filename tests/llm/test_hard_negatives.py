"""Hard negatives against a plain computation over all pairs."""

import numpy as np
import pytest

from shoppulse.llm import hard_negatives as hard

SCHEMA = "vec_id bigint, label int, embedding array<float>, score string"


def expected_rows(ids, labels, points, every):
    out = []
    for anchor in np.flatnonzero(ids % every == 0):
        scores = points @ points[anchor]
        order = np.lexsort((ids, -scores))
        others = order[labels[order] != labels[anchor]]
        for positive in [k for k in order if labels[k] == labels[anchor] and k != anchor][:5]:
            inside = (30 * scores[positive] <= 100 * scores[others]) & (100 * scores[others] <= 90 * scores[positive])
            out += [(ids[anchor], ids[positive], rank, ids[k], scores[positive], scores[k]) for rank, k in enumerate(others[inside][:10], 1)]
    return sorted(tuple(map(int, row)) for row in out)


def test_agrees_with_all_pairs_also_over_several_blocks(spark, monkeypatch):
    pick = np.random.default_rng(3)
    vectors = pick.normal(size=(900, 6)).round(1).astype(np.float32)
    vectors[200:500] = vectors[0]  # ties
    vectors[500:700] += vectors[499] * 3  # of other lengths
    ids, labels = np.arange(900), pick.integers(0, 4, 900)
    rows = [(int(k), int(label), row.tolist(), "kept") for k, label, row in zip(ids, labels, vectors)]
    rows += [rows[7], (None, 1, [1.0] * 6, ""), (901, None, [1.0] * 6, ""), (902, 1, None, ""), (1000, 1, [float("nan")] * 6, ""), (1100, 2, [None, 1.0], "")]
    monkeypatch.setattr(hard, "BLOCK_VECTORS", 400)
    monkeypatch.setattr(hard, "BLOCK_ANCHORS", 40)
    found = hard.hard_negatives(spark.createDataFrame(rows, SCHEMA), every=10)
    assert sorted(map(tuple, found.collect())) == expected_rows(ids, labels, np.floor(256 * vectors.astype(float)).astype(int), 10)
    assert hard.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", [1, 10**6])
def test_trees_cover_all_vectors_and_bound_their_scores(scale):
    pick = np.random.default_rng(6)
    vectors = (pick.normal(size=(3000, 5)) * 50).astype(np.int64) * scale
    vectors[:1000] = vectors[0]
    tree = hard.CoverTree(vectors)
    assert sorted(tree.order) == list(range(3000))
    anchor = vectors[2000]
    least, most = tree.bounds(np.arange(len(tree.nodes)), anchor)
    for node, low, high in zip(tree.nodes, least, most):
        scores = vectors[tree.order[node.start : node.end]] @ anchor
        assert low <= scores.min() and scores.max() <= high
        if node.children:
            assert sum(tree.nodes[k].end - tree.nodes[k].start for k in node.children) == node.end - node.start
