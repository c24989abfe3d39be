"""Graph search against exact search."""

from __future__ import annotations

import numpy as np

from aerosift.llm.neighbours import nearest_neighbours


def _exact(vectors, query, k):
    q = np.array(vectors[query], dtype=np.float64)
    scores = []
    for i, v in vectors.items():
        if i != query and len(v) == len(q):
            w = np.array(v, dtype=np.float64)
            scores.append((-(q @ w) / np.linalg.norm(q) / np.linalg.norm(w), i))
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_recall_and_scores(spark):
    rnd = np.random.default_rng(1)
    centres = rnd.normal(size=(30, 24))
    vectors = {i: (centres[i % 30] + 0.6 * rnd.normal(size=24)).astype(np.float32).tolist() for i in range(3000)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<float>")
    rows = nearest_neighbours(df, df.where("vec_id % 50 = 0"), 5, shard_rows=700).collect()
    hits = 0
    for query in range(0, 3000, 50):
        got = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query)
        want = dict(_exact(vectors, query, 5))
        assert [g[0] for g in got] == [1, 2, 3, 4, 5]
        assert [g[2] for g in got] == sorted((g[2] for g in got), reverse=True)
        for _, i, score in got:
            hits += i in want
            assert i not in want or abs(score - want[i]) < 1e-12
    assert hits >= 0.95 * 300


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0], "x") for i in range(0, 40)] + [
        (100, [2.0, 4.1], "x"), (101, None, "x"), (102, [0.0, 0.0], "x"), (103, [nan, 1.0], "x"), (104, [inf, 1.0], "x"),
        (105, [None, 1.0], "x"), (106, [], "x"), (107, [1.0, 2.0, 3.0], None), (150, [-1.0, -2.0], "x")]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, rank string")
    got = {}
    for r in nearest_neighbours(df, df.where("vec_id % 50 = 0"), 5).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    assert sorted(got[0]) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]
    assert sorted(got[100]) == [(1, 0), (2, 1), (3, 2), (4, 3), (5, 4)]
    assert sorted(got[150])[0] == (1, 100) and set(got) == {0, 100, 150}
    few = df.where("vec_id in (0, 1, 107)")
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(few, few.where("vec_id = 0"), 5).collect()] == [(0, 1)]
    assert nearest_neighbours(df.where("false"), df, 5).count() == 0
