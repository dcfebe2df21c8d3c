"""Vector search and vector links against comparisons of every pair."""

import math
import random

import numpy as np
import pytest

from tillroll.llm import vector_links as links
from tillroll.llm.top_matches import top_matches

ODD = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [math.nan] * 8, [math.inf] * 8]


def made_up_vectors(seed, n=400):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n // 8, 8))
    rows = base[rng.integers(0, len(base), n)] + rng.normal(size=(n, 8)) * rng.choice([0, 0.05, 0.3], (n, 1))
    rows = [[float(np.float32(x)) for x in r] for r in rows] + ODD + [[1.0, 2.0]]
    return [(i * 5, v, None if i % 50 == 7 else i % 2) for i, v in enumerate(rows)]


def usable(v):
    return v and all(x is not None and math.isfinite(x) for x in v)


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_top_matches_equal_a_full_scan(spark):
    rows = made_up_vectors(1)
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if usable(v)}
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)
        expected |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:5], 1)}
    vectors = frame(spark, rows)
    assert {tuple(r) for r in top_matches(vectors, vectors.where("vec_id % 50 = 0"), candidates=100).collect()} == expected
    assert top_matches(vectors.limit(0), vectors).count() == 0


@pytest.mark.parametrize(("block", "tile"), [(4096, 256), (32, 8)])
def test_vector_links_equal_all_pairs(spark, monkeypatch, block, tile):
    monkeypatch.setattr(links, "BLOCK_ROWS", block)
    monkeypatch.setattr(links, "TILE_ROWS", tile)
    rows = made_up_vectors(2)
    root, count = {i: i for i, _, _ in rows}, dict.fromkeys((i for i, _, _ in rows), 0)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    valid = [(i, np.array(v, float), label) for i, v, label in rows if usable(v) and any(v) and label is not None]
    for k, (i, v, label) in enumerate(valid):
        for j, w, other in valid[:k]:
            if label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                count[i], count[j] = count[i] + 1, count[j] + 1
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in links.vector_links(frame(spark, rows)).collect()}
    assert got == {i: (count[i], find(i), find(i) == i) for i in root}
    assert links.vector_links(frame(spark, rows).limit(0)).count() == 0


def test_very_large_components_are_scored_exactly(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([1.0, -3.0, 0.5, 2.0**19 + 1, -(2.0**30), 1e9]) for _ in range(12)]) for i in range(120)] + [(200, [3e38] * 12)]
    whole = {i: [math.floor(256 * x) for x in np.array(v, np.float32).astype(float)] for i, v in rows}
    limit = lambda x: max(1 - 2**63, min(2**63 - 1, x))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for q in (0, 200):
        scores = sorted((-limit(sum(a * b for a, b in zip(whole[q], v, strict=True))), i) for i, v in whole.items() if i != q)
        found = top_matches(vectors, vectors.where(f"vec_id = {q}"), candidates=30).orderBy("rank").collect()
        assert [(-r.score, r.vec_id) for r in found] == scores[:5]


def test_vectors_of_doubles_link_in_double_precision(spark):
    near = [1.0, math.tan(math.acos(0.98)) * (1 - 1e-10)]
    far = [1.0, math.tan(math.acos(0.98)) * (1 + 1e-10)]
    rows = [(1, [1.0, 0.0], 0), (2, near, 0), (3, [1.0, 0.0], 1), (4, far, 1)]
    got = links.vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: r.n_links for r in got.collect()} == {1: 1, 2: 1, 3: 0, 4: 0}
