"""Hard negatives against all inner products, on vectors made up for the test."""

import collections
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelrank.llm import hard_negatives
from reelrank.llm.hard_negatives import HIGHEST, LOWEST, Windows, search_block

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def made_up_rows(n=600, size=6, seed=3):
    rng = np.random.default_rng(seed)
    middle = rng.normal(size=(4, size))
    rows = [(i, int(rng.integers(4)), (middle[rng.integers(4)] + rng.normal(size=size) * 0.4).round(1).tolist()) for i in range(n)]
    rows += [(n + i, i % 3, rows[0][2]) for i in range(200)]  # one vector that very many rows share
    rows += [(2000, None, rows[0][2]), (2001, 1, None), (2002, 1, [1.0, None]), (2010, 1, [float("nan")] * size), (2020, 1, [float("inf")]), (None, 1, rows[0][2])]
    rows += [(2030, 1, []), (2040, 2, [3.0]), (2050, 9, rows[0][2]), (10, 0, rows[10][2]), (10, 3, rows[10][2])]
    return [(*r, "clash") for r in rows]


def expected(rows, anchors):
    used = {}
    for vec_id, label, vector, _ in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            used[vec_id] = min(used.get(vec_id, row), row)
    for a in filter(anchors, used):
        label, vector = used[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, own) for i, (own, other) in used.items())
        for best, p, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fit = [s for s in scored if s[2] != label and -50 * best <= -100 * s[0] <= -95 * best]
            yield from ((a, p, k + 1, i, -best, -score) for k, (score, i, _) in enumerate(fit[:3]))


@pytest.mark.parametrize("at_once", [20_000, 25])
def test_as_by_all_products(spark, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    rows = made_up_rows()
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    wanted = collections.Counter(expected(rows, lambda i: i % 10 == 0))
    assert len(wanted) > 500 and collections.Counter(map(tuple, found.collect())) == wanted


def test_search_stops_before_the_end_of_the_lists():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 10, (5000, 3)) + np.array([900, -900, 0]) * (np.arange(5000) % 50 == 0)[:, None]
    asked = pd.DataFrame({"vec_id": [0], "label": [0], "vector": [np.array([5, -5, 1])], "low": [LOWEST], "high": [HIGHEST]})
    windows = Windows(asked, 3, 3, same_label=True)
    scored = search_block(windows, np.arange(5000), np.zeros(5000, int), vectors)
    scores = vectors @ np.array([5, -5, 1])
    assert windows.rows[0].tolist() == sorted(range(1, 5000), key=lambda i: (-scores[i], i))[:3]
    assert scored < 500


def test_no_rows_and_no_anchors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(spark.createDataFrame(made_up_rows(20), SCHEMA), F.lit(False)).count() == 0
