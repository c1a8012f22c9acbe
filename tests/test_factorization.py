"""Matrix factorisation: planted low-rank data, laws of the offline lists, splits and RMSE."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.operators import factorization as fz


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up ratings: seeded rank-3 factors for 200 users and 100 items, 30% observed, small noise."""
    rng = np.random.default_rng(5)
    U, V = rng.normal(size=(200, 3)), rng.normal(size=(100, 3))
    rows = []
    for u in range(200):
        for i in range(100):
            if rng.random() < 0.3:
                rows.append((u - 100, i, float(U[u] @ V[i] + rng.normal(scale=0.05)), 0))
    return spark.createDataFrame(rows, "uid long, mid long, score double, ts long")


def test_als_beats_mean_on_planted_data(planted):
    row = fz.evaluate_als(planted, rank=3, iterations=15, reg=0.05).first()
    assert row.train_rows + row.test_rows == planted.count()
    assert row.covered > 0.9 * row.test_rows
    assert row.rmse < 0.5 * row.baseline_rmse


def test_user_lists_follow_laws(spark, planted):
    model = fz.train_als(planted, rank=3, iterations=10, reg=0.05)
    recs = fz.user_recommendations(model, 5).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.uid, []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert all(r.score > 0 for r in rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    unseen = fz.user_recommendations(model, 5, seen=planted)
    assert unseen.join(planted, ["uid", "mid"], "left_semi").count() == 0
    # Brute force for one user: best unseen items by the model's own factors.
    uf = {r.id: np.array(r.features, dtype=float) for r in model.userFactors.collect()}
    itf = {r.id: np.array(r.features, dtype=float) for r in model.itemFactors.collect()}
    user = sorted(uf)[0]
    rated = {r.mid for r in planted.filter(F.col("uid") == user).collect()}
    scores = sorted(((round(float(uf[user] @ v), 6), m) for m, v in itf.items() if m not in rated), key=lambda t: (-t[0], t[1]))
    expected = [m for s, m in scores if s > 0][:5]
    got = [r.mid for r in sorted(unseen.filter(F.col("uid") == user).collect(), key=lambda r: r.rank)]
    assert got == expected


def test_lists_of_some_users_only(spark, planted):
    model = fz.train_als(planted, rank=3, iterations=3, reg=0.05)
    wanted = spark.createDataFrame([(-100,), (7,), (7,), (10**6,)], "uid long")  # one twice, one unknown
    every = fz.user_recommendations(model, 5, seen=planted).filter("uid in (-100, 7)")
    some = fz.user_recommendations(model, 5, seen=planted, wanted=wanted)
    assert sorted(map(tuple, some.select("uid", "rank", "mid").collect())) == sorted(map(tuple, every.select("uid", "rank", "mid").collect()))


def test_split_is_stable_and_keeps_pairs(spark, planted):
    a = fz.split_ratings(planted.repartition(7)).collect()
    b = fz.split_ratings(planted.coalesce(1)).collect()
    side_a = {(r.uid, r.mid): r.side for r in a}
    side_b = {(r.uid, r.mid): r.side for r in b}
    assert side_a == side_b
    share = sum(1 for s in side_a.values() if s == "test") / len(side_a)
    assert 0.17 < share < 0.23


def test_rmse_hand_case(spark):
    # Film 1 rated 4 and 2 by two users, film 2 rated 5 by one user only.
    df = spark.createDataFrame([(1, 1, 4.0, 0), (2, 1, 2.0, 0), (1, 2, 5.0, 0)], "uid long, mid long, score double, ts long")
    row = fz.leave_one_user_out_rmse(df).first()
    assert (row.covered, row.total) == (2, 3)
    assert abs(row.rmse - 2.0) < 1e-12
    assert abs(row.coverage - 2 / 3) < 1e-12


def test_tune_grid_shape(planted):
    grid, best = fz.tune_als(planted, ranks=(2, 3), regs=(0.1, 0.01), iterations=3)
    assert [(g["rank"], g["reg"]) for g in grid] == [(2, 0.01), (2, 0.1), (3, 0.01), (3, 0.1)]
    assert sum(g["best"] for g in grid) == 1
    chosen = next(g for g in grid if g["best"])
    assert best == {"rank": chosen["rank"], "reg": chosen["reg"]}
    assert chosen["rmse"] == min(g["rmse"] for g in grid)
