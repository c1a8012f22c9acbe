"""Feeds: cold start and home page against reference SQL; blending rules on hand cases."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from reelrank.plans import feeds
from tests.oracle import assert_same, duck_connection

CASES = [
    (feeds.with_cold_start, feeds.WITH_COLD_START_SQL),
    (feeds.home_page_lists, feeds.HOME_PAGE_LISTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, duck, job, sql):
    assert_same(job(spark, folder), duck, sql)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_member_pages(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    pages = feeds.member_pages(spark, folder)
    assert_same(pages.drop("wish"), duck_connection(folder), feeds.MEMBER_PAGES_SQL)
    feed = defaultdict(list)
    for r in feeds.wish_feed(spark, folder).orderBy("rank").collect():
        feed[r.username].append((r.mid, r.name, r.score))
    assert {r.username: list(map(tuple, r.wish)) for r in pages.collect() if r.wish} == feed


def test_wish_feed_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    feed = feeds.wish_feed(spark, folder)
    assert feed.columns == ["username", "rank", "mid", "score", "source", "name", "avg_score"]
    assert feed.groupBy("username", "rank").count().filter("count > 1").count() == 0
    cold = feeds.with_cold_start(spark, folder).select("username", "rank", "mid").collect()
    genre_rows = feed.filter(F.col("source") == "genre").select("username", "rank", "mid").collect()
    assert set(map(tuple, genre_rows)) <= set(map(tuple, cold))


def test_guess_feed_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    feed = feeds.guess_feed(spark, folder)
    assert feed.groupBy("username", "rank").count().filter("count > 1").count() == 0
    assert feed.filter(F.col("rank") > 20).count() == 0


def test_personal_lists_need_no_item_lists(spark, tmp_path, monkeypatch):
    from reelrank.operators import factorization

    folder = str(tmp_path / "tables")  # a path for which nothing is published yet
    os.symlink(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), folder)
    monkeypatch.setattr(factorization, "item_similarity", None)
    assert feeds.wish_feed(spark, folder).filter("source = 'cf'").count() > 0
