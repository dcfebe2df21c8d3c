"""Nearest vectors by rotated codes against a full scan."""

import math

import numpy as np

from tillroll.llm.nearest_vectors import Codes, nearest_vectors

ODD = [None, [], [0.0] * 32, [1.0, None] + [0.0] * 30, [math.nan] * 32, [math.inf] * 32]


def made_up_vectors(seed, n=1500, width=32):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, width))
    return (centres[draw.integers(0, 12, n)] + draw.normal(size=(n, width)) * 0.4).astype(np.float32)


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 0.5) for i, v in rows], "vec_id long, embedding array<float>, score double")


def test_finds_the_nearest_with_their_exact_scores(spark):
    rows = made_up_vectors(1)
    rows[700:720] = rows[3]  # equal scores
    listed = [(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(10_000 + 20 * i, v) for i, v in enumerate(ODD)]
    vectors = frame(spark, listed)
    found = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=10, candidates=400).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, len(rows), 20))
    exact, right = rows.astype(float), 0
    for query, got in found.items():
        scores = exact @ exact[query]
        best = sorted((i for i in range(len(rows)) if i != query), key=lambda i: (-round(scores[i], 9), i))[:10]
        got.sort()
        assert [r for r, _, _ in got] == list(range(1, 11))
        assert np.allclose([s for _, _, s in got], scores[[i for _, i, _ in got]], rtol=1e-12)
        assert [(-round(s, 9), i) for _, i, s in got] == sorted((-round(s, 9), i) for _, i, s in got)
        right += len({i for _, i, _ in got} & set(best))
    assert right >= 0.99 * 10 * len(found)


def test_bounds_hold_for_nearly_all_vectors():
    rows = made_up_vectors(2).astype(float)
    codes = Codes(rows)
    for query, (about, error) in zip(rows[:50], codes.estimate(rows[:50]), strict=True):
        assert (np.abs(about - rows @ query) <= error).mean() > 0.98


def test_few_equal_or_no_vectors(spark):
    same = frame(spark, [(i, [1.0, 2.0]) for i in range(4)] + [(None, [1.0, 2.0])])
    rows = nearest_vectors(same, same.where("vec_id = 0")).collect()
    assert [tuple(r) for r in rows] == [(0, 1, 1, 5.0), (0, 2, 2, 5.0), (0, 3, 3, 5.0)]
    assert nearest_vectors(same.limit(0), same).count() == 0
    assert nearest_vectors(same, same.limit(0)).count() == 0
    one = frame(spark, [(0, [1.0])])
    assert nearest_vectors(one, one).count() == 0
