"""The blocked vector kernels against NumPy brute force, with tiny blocks and chunks so
that every path (several blocks, several chunks, ties, seen pairs, zero vectors) is taken."""

import numpy as np
import pandas as pd
import pytest

from reelrank.operators import vectors


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(vectors, "CHUNK_ROWS", 7)
    monkeypatch.setattr(vectors, "MIN_BLOCK_ROWS", 16)


def _frame(spark, ids, mat):
    return spark.createDataFrame([(int(i), [float(x) for x in row]) for i, row in zip(ids, mat)], "id long, vec array<double>")


def _r6(x):
    return float(np.sign(x) * np.floor(abs(x) * 1e6 + 0.5) / 1e6)


def test_similarity_edges_brute_force(spark, tiny_blocks):
    rng = np.random.default_rng(3)
    mat = rng.normal(size=(60, 4))
    mat[5] = mat[9]  # identical vectors tie at 1.0
    ids = np.arange(100, 160)
    got = {(r.mid, r.other_mid): r.score for r in vectors.similarity_edges(_frame(spark, ids, mat), 0.6).collect()}
    unit = mat / np.linalg.norm(mat, axis=1)[:, None]
    want = {}
    for a in range(60):
        for b in range(60):
            if a != b:
                s = _r6(unit[a] @ unit[b])
                if s > 0.6:
                    want[(int(ids[a]), int(ids[b]))] = s
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-6 for k in want)


def test_top_k_and_predictions_brute_force(spark, tiny_blocks):
    rng = np.random.default_rng(4)
    U, I = rng.normal(size=(40, 3)), rng.normal(size=(33, 3))
    I[7] = I[8]  # a tie between two items
    users, items = _frame(spark, range(40), U), _frame(spark, range(1000, 1033), I)
    seen_pairs = [(u, 1000 + (u * 7) % 33) for u in range(40)]
    seen = spark.createDataFrame(seen_pairs, "uid long, mid long")
    got = {}
    for r in vectors.top_k_items(users, items, 5, seen).collect():
        got.setdefault(r.uid, []).append((r.rank, r.mid, r.score))
    for u in range(40):
        cands = [(_r6(U[u] @ I[i]), 1000 + i) for i in range(33) if (u, 1000 + i) not in set(seen_pairs)]
        best = sorted([c for c in cands if c[0] > 0], key=lambda t: (-t[0], t[1]))[:5]
        assert [(m, s) for _, m, s in sorted(got.get(u, []))] == [(m, s) for s, m in best]
    preds = {(r.uid, r.mid): r.prediction for r in vectors.predict_all_pairs(users, items).collect()}
    assert len(preds) == 40 * 33
    assert all(abs(preds[(u, 1000 + i)] - _r6(U[u] @ I[i])) <= 1e-6 for u in range(40) for i in range(33))


def test_nearest_items_are_the_first_edges(spark, tiny_blocks):
    rng = np.random.default_rng(6)
    mat = rng.normal(size=(70, 3))
    mat[5] = mat[9] = mat[30]  # ties at 1.0
    vecs = _frame(spark, range(70), mat)
    every = vectors.similarity_edges(vecs, 0.6).filter("rank <= 3").select("mid", "rank", "other_mid", "score")
    assert sorted(map(tuple, vectors.nearest_items(vecs, 3, 0.6).collect())) == sorted(map(tuple, every.collect()))


def test_kernel_returns_only_what_a_list_can_hold():
    rng = np.random.default_rng(7)
    near = rng.normal(size=(500, 3)) + 9  # all alike, so that every pair is above the threshold
    side = lambda name: pd.DataFrame({f"{name}id": np.arange(500), f"{name}vec": list(near)})
    assert len(vectors._nearest_kernel(6, 0.6)(side("l"), side("r"))) < 500 * 12


def test_predictions_come_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CHUNK_ROWS", 50)
    vecs = _frame(spark, range(1000), np.ones((1000, 2)))
    left, right = vectors._bipartite(vecs, vecs, most_rows=vectors.CHUNK_ROWS)
    assert max(r["count"] for r in left.groupBy("bi", "bj").count().collect()) < 100
    assert vectors.predict_all_pairs(vecs, vecs).count() == 1_000_000


def test_pairs_of_an_earlier_band_are_not_repeated():
    codes = [np.array(c, np.uint16).tobytes() for c in ([1, 5], [1, 6], [2, 7])]
    side = lambda name: {f"{name}id": [1, 2, 3], f"{name}vec": [np.ones(2)] * 3, f"{name}_extra": codes}
    found = vectors._threshold_kernel("cosine", 0.6, np.dtype(np.uint16))(pd.DataFrame({"bi": 0, "bj": 0, **side("l")}), pd.DataFrame(side("r")))
    assert sorted(zip(found["a"], found["b"])) == [(1, 3), (2, 3), (3, 1), (3, 2)]


def test_sparse_similarity_equals_the_dense_one(spark, tiny_blocks):
    rng = np.random.default_rng(8)
    mat = np.where(rng.random((50, 20)) < 0.15, rng.random((50, 20)) + 0.5, 0)
    mat[:, 0] += 0.1
    terms = [f"t{i}" for i in range(20)]
    rows = [(i, [float(x) for x in row if x], [t for t, x in zip(terms, row) if x]) for i, row in enumerate(mat)]
    got = {(r.mid, r.other_mid): r.score for r in vectors.sparse_similarity(spark.createDataFrame(rows, "id long, vec array<double>, terms array<string>")).collect()}
    dense = {(r.mid, r.other_mid): r.score for r in vectors.similarity_edges(_frame(spark, range(50), mat), ranked=False).collect()}
    assert got.keys() == dense.keys() | {(i, i) for i in range(50)}
    assert all(abs(got[pair] - score) <= 1e-6 for pair, score in dense.items())


def test_top_lists_are_exact_where_single_precision_is_not():
    # Scores differ in the eighth digit only, which single precision does not hold.
    worth = 1000 + np.random.default_rng(9).permutation(5000) * 1e-5
    users = pd.DataFrame({"lid": [1], "lvec": [[1.0, 0.0]], "seen": [None]})
    items = pd.DataFrame({"rid": np.arange(5000), "rvec": [[x, 1.0] for x in worth]})
    found = vectors._dot_kernel("topk", 20)(users, items).sort_values("score", ascending=False)
    assert found["b"].tolist()[:20] == np.argsort(-worth)[:20].tolist()
    assert len(found) < 100
