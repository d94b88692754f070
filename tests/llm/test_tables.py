"""Mixing and vector search against plain computations."""

from collections import Counter

import numpy as np

from shoppulse.llm import mixing, vector_search


def test_targets_follow_the_weights_up_to_the_caps(documents):
    pick = np.random.default_rng(1)
    rows = [(k, "w " * int(pick.integers(0, 60)), "en", [None, "a", "b", "c", "d"][int(pick.integers(5))]) for k in range(800)]
    rows += [(None, None, "en", "a"), (1, rows[1][1], "en", rows[1][3])]
    found = mixing.mixed(documents(rows)).collect()
    size = Counter()
    for _, text, _, source in rows:
        size[source] += len((text or "").split())
    order, capped = ["a", "b", "c", "d", None], set()
    weight = dict(zip(order, (5, 2, 1, 5, 2)))
    while True:
        level = (1.5 * sum(size.values()) - sum(2 * size[s] for s in capped)) / sum(weight[s] for s in order if s not in capped)
        above = {s for s in order if s not in capped and level * weight[s] > 2 * size[s]}
        if not above:
            break
        capped |= above
    taken = Counter()
    for row in found:
        source = row.document.source
        assert row.source_size == size[source] and 0 <= row.copies <= 2
        assert abs(row.target - (2 * size[source] if source in capped else level * weight[source])) < 1e-6
        taken[source] += row["size"] * row.copies
    assert all(abs(taken[s] - (2 * size[s] if s in capped else level * weight[s])) < 60 for s in order)
    again = mixing.mixed(documents(rows)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert mixing.repeated(documents(rows)).count() == sum(row.copies for row in found)
    assert mixing.repeated(documents([])).count() == 0


def test_search_finds_the_best_products(spark):
    pick = np.random.default_rng(2)
    vectors = pick.normal(size=(700, 8)).round(1)
    vectors[300:340] = vectors[0]  # ties
    rows = [(k, row.tolist()) for k, row in enumerate(vectors)] + [(900, None), (1000, [float("nan")] * 8), (None, [1.0] * 8), (5, vectors[5].tolist())]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"))
    points = np.floor(1024 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = []
    for query in range(0, 700, 100):
        scores = points @ points[query]
        best = [k for k in np.lexsort((np.arange(700), -scores)) if k != query][:10]
        expected += [(query, rank, int(k), int(scores[k])) for rank, k in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected
    assert vector_search.nearest(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
