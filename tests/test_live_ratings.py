"""The live loop against reference SQL, for requests that arrive split, late, twice and after a restart."""

import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import Row

from reelrank.plans import live
from reelrank.plans.members import UPSERT_RATINGS_SQL
from reelrank.sources.published import Publication, stream_folder
from reelrank.streaming import live_ratings
from tests.oracle import assert_same, duck_connection

JOBS = [(live.live_rating_loop, live.LIVE_RATING_LOOP_SQL), (live.live_statistics, live.LIVE_STATISTICS_SQL)]


def service(source, tmp_path):
    """The tables of ``source``, with a folder that rating requests arrive in, and all requests of ``source``."""
    folder = str(tmp_path / "tables")
    shutil.copytree(os.path.join(os.environ["TEST_DATA_DIR"], source), folder, ignore=shutil.ignore_patterns("rating_requests.parquet"), copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)  # the source may be read-only
    arriving = os.path.join(folder, "rating_requests.parquet")
    os.makedirs(arriving)
    requests = pd.read_parquet(os.path.join(os.environ["TEST_DATA_DIR"], source, "rating_requests.parquet"))
    return folder, arriving, requests.astype({"stars10": "Int32"})


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_any_arrival_gives_the_same(spark, tmp_path, source):
    folder, arriving, requests = service(source, tmp_path)
    late_first = requests.sort_values("ts_ms", ascending=False).reset_index(drop=True)
    parts = [late_first.iloc[i::3] for i in range(3)]
    parts[0].to_parquet(os.path.join(arriving, "a.parquet"), index=False)
    parts[1].to_parquet(os.path.join(arriving, "b.parquet"), index=False)
    for job, _ in JOBS:
        job(spark, folder)
    # The rest arrives after a restart, with a part that was delivered before.
    pd.concat([parts[2], parts[0]]).to_parquet(os.path.join(arriving, "c.parquet"), index=False)
    duck = duck_connection(os.path.join(os.environ["TEST_DATA_DIR"], source))
    for job, sql in JOBS:
        assert_same(job(spark, folder), duck, sql)
    assert_same(Publication(spark, folder, "live_ratings", ["film_ratings"]).current().read("ratings"), duck, UPSERT_RATINGS_SQL)

    out = stream_folder(spark, folder, "live", "rating_requests", ["film_ratings"])
    applied = live_ratings.applied_requests(spark, out).toPandas()
    assert applied["request_id"].is_unique
    assert all(r.value == f"{r.uid}|{r.mid}|{r.score}|{r.ts}" for r in applied.itertuples())
    # Nothing new: no line is read again, and no batch is written.
    batches = [sorted(os.listdir(os.path.join(out, name))) for name in ("lists", "corrections", "applied")]
    for job, _ in JOBS:
        job(spark, folder)
    assert [sorted(os.listdir(os.path.join(out, name))) for name in ("lists", "corrections", "applied")] == batches


def test_no_requests(spark, tmp_path):
    folder, arriving, requests = service("sf0.001", tmp_path)
    requests.head(0).to_parquet(os.path.join(arriving, "none.parquet"), index=False)
    assert live.live_rating_loop(spark, folder).count() == 0
    duck = duck_connection(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    before = live.LIVE_STATISTICS_SQL.replace(UPSERT_RATINGS_SQL, "SELECT * FROM film_ratings")
    assert_same(live.live_statistics(spark, folder), duck, before)


class _Stored(dict):
    """Stands in for a member's stored state and counts how often it is asked or changed."""

    calls = 0

    def exists(self):
        return "value" in self

    def get(self):
        return self["value"]

    def update(self, value):
        self["value"] = value

    def containsKey(self, key):
        self.calls += 1
        return key in self

    def getValue(self, key):
        self.calls += 1
        return self[key]

    def updateValue(self, key, value):
        self.calls += 1
        self[key] = value


def test_a_film_is_read_and_written_once_a_batch():
    state = live_ratings.RequestState()
    state.applied, state.films, state.queue = _Stored(), _Stored(), _Stored()
    request = Row("request_id", "uid", "mid", "score", "ts_ms")
    first = [request(i, 7, 1, float(i), 1000 * i) for i in (2, 1, 3, 3)]
    rows = list(state.handleInputRows((7,), iter(first), None))
    assert [(r.request_id, r.old_score, r.new_score, r.new_ts) for r in rows] == [(2, None, 2.0, 2), (1, 2.0, 2.0, 1), (3, 2.0, 3.0, 1)]
    assert (state.films.calls, state.applied.calls) == (1, 3)
    again = list(state.handleInputRows((7,), iter([first[0], request(4, 7, 1, 4.0, 500)]), None))
    assert [(r.request_id, r.old_score, r.new_score, r.new_ts, r.turn) for r in again] == [(4, 3.0, 3.0, 0, 4)]
