"""Feed jobs: cold-start lists, personal feeds, blended feeds and the home page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ranking import unpack_lists
from reelrank.operators import feeds
from reelrank.operators import search as search_ops
from reelrank.operators import statistics as stats
from reelrank.operators.catalog import user_rated_items
from reelrank.operators.content import genre_groups
from reelrank.operators.stream_scoring import user_stream_lists
from reelrank.plans import statistics as stat_plans
from reelrank.plans._io import load
from reelrank.plans.catalog import USER_RATED_ITEMS_SQL
from reelrank.plans.offline import stored_item_lists, stored_user_lists
from reelrank.plans.rating_log import rating_events
from reelrank.plans.search import built_index
from reelrank.session import materialize
from reelrank.sources.published import Publication, Version

HYBRID_LIST_SIZE = 20


def with_cold_start(spark: SparkSession, folder: str, version: Version | None = None) -> DataFrame:
    """Genre fallback lists of members without ratings.

    Reads the top lists of ``version``, one of the nightly batch, or those the statistics job stored.
    """
    top = version or Publication(spark, folder, "statistics", ["film_ratings", "films", "genre_list"]).current()
    ratings = version.read("ratings") if version else load(spark, folder, "film_ratings")
    best = top.read("genre_top_items") if top else stat_plans.genre_top_items(spark, folder)
    return feeds.with_cold_start(load(spark, folder, "members"), ratings, best)


def home_page_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Recently popular, most rated and newest films, with names and mean scores."""
    films, ratings = load(spark, folder, "films"), load(spark, folder, "film_ratings")
    lists = {
        "hot": stats.hot_items(stats.monthly_rating_counts(ratings)),
        "rate": stats.most_rated_items(stats.rating_counts(ratings)),
        "new": stats.newest_items(films),
    }
    return feeds.public_lists(lists, films, stats.average_scores(ratings))


def wish_feed(spark: SparkSession, folder: str, version: Version | None = None) -> DataFrame:
    """Every member's stored factorisation list, else the genre fallback, with details.

    The lists are those of ``version``, one of the nightly batch, or of the offline job.
    """
    lists = unpack_lists((version or stored_user_lists(spark, folder)).read("user_recs"), "uid")
    means = version.read("average_scores") if version else stats.average_scores(load(spark, folder, "film_ratings"))
    return feeds.personal_feed(load(spark, folder, "members"), lists, with_cold_start(spark, folder, version), "cf", load(spark, folder, "films"), means)


def hybrid_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Blended list per user from item-factor neighbours, text neighbours and the stream list.

    Each user's seed is the film they rated last (history or log).  Item neighbours come
    from the fitted factorisation's cosine edges, text neighbours from more-like-this over
    the search index, and the stream list from re-ranking on the log.  Their scores have
    different scales, so the lists are blended by rank.
    """
    films, ratings = load(spark, folder, "films"), load(spark, folder, "film_ratings")
    # Events and groups of similar films feed several branches below: each is computed and stored once.
    events = materialize(rating_events(spark, folder))
    groups = genre_groups(films).stored()
    seeds = feeds.latest_seeds(ratings, events)
    item_edges = unpack_lists(stored_item_lists(spark, folder).read("item_recs"), "mid", n=HYBRID_LIST_SIZE, item="other_mid")
    n_docs = films.select("mid").distinct().count()
    seed_films = seeds.select(F.col("seed_mid").alias("mid")).distinct().join(films.select("mid"), "mid", "left_semi")
    text = search_ops.more_like_this(built_index(spark, folder), seed_films, n_docs, n=HYBRID_LIST_SIZE)
    live = unpack_lists(user_stream_lists(events, ratings, groups), "uid")
    return feeds.hybrid_recommendations(seeds, item_edges, text, live.select("uid", "mid", "score"), HYBRID_LIST_SIZE, merge="rank")


def guess_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every member's blended list, else the genre fallback, with details."""
    films, ratings = load(spark, folder, "films"), load(spark, folder, "film_ratings")
    # Read twice: for the feed, and to see who needs the fallback.
    blended = materialize(hybrid_recommendations(spark, folder))
    return feeds.personal_feed(load(spark, folder, "members"), blended, with_cold_start(spark, folder), "hybrid", films, stats.average_scores(ratings))


def member_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes and returns the page table: preferences, rating chart, ratings, tags and personal list of every member.

    Personal lists come from those that the offline job stored.
    """
    members, ratings, films = (load(spark, folder, name) for name in ("members", "film_ratings", "films"))
    rated = user_rated_items(ratings, films, members)
    pages = feeds.member_pages(members, stats.rating_histogram(ratings), rated, load(spark, folder, "film_tags"), wish_feed(spark, folder))
    with Publication(spark, folder, "member_pages", ["members", "film_ratings", "film_tags", "films", "genre_list"]).new_version() as stored:
        return stored.write("member_pages", pages, ["username"])


# Reference SQL (DuckDB).

# Without the personal list, which follows from the fit.
MEMBER_PAGES_SQL = f"""
WITH s AS (SELECT uid, [{", ".join(f"count(*) FILTER (floor(score / 0.5 + 0.5) = {i})" for i in range(1, 11))}] AS stat FROM film_ratings GROUP BY uid),
r AS (SELECT uid, list(struct_pack(mid, name, score) ORDER BY ts DESC, mid) AS rated FROM ({USER_RATED_ITEMS_SQL}) GROUP BY uid),
t AS (SELECT uid, list(struct_pack(mid, tag) ORDER BY ts, mid, tag) AS tags FROM film_tags GROUP BY uid)
SELECT username, m.uid, is_new, pref_genres, coalesce(stat, [0, 0, 0, 0, 0, 0, 0, 0, 0, 0]) AS stat, coalesce(rated, []) AS rated, coalesce(tags, []) AS tags
FROM members m LEFT JOIN s ON s.uid = m.uid LEFT JOIN r ON r.uid = m.uid LEFT JOIN t ON t.uid = m.uid
"""

WITH_COLD_START_SQL = f"""
WITH gt AS ({stat_plans.GENRE_TOP_ITEMS_SQL}),
cold AS (SELECT * FROM members WHERE uid NOT IN (SELECT uid FROM film_ratings) AND len(pref_genres) > 0),
pick AS (SELECT username, uid, split_part(pref_genres[(((uid % len(pref_genres)) + len(pref_genres)) % len(pref_genres)) + 1], ' ', 1) AS genre FROM cold)
SELECT pick.username, pick.uid, gt.genre, gt.rank, gt.mid, gt.avg_score FROM pick JOIN gt ON gt.genre = pick.genre
"""

HOME_PAGE_LISTS_SQL = f"""
WITH l AS (
  SELECT 'hot' AS list, rank, mid FROM ({stat_plans.HOT_ITEMS_SQL})
  UNION ALL SELECT 'rate', rank, mid FROM ({stat_plans.MOST_RATED_ITEMS_SQL})
  UNION ALL SELECT 'new', rank, mid FROM ({stat_plans.NEWEST_ITEMS_SQL})),
nm AS (SELECT mid, min(name) AS name FROM films GROUP BY mid),
a AS (SELECT mid, avg(score) AS avg_score FROM film_ratings GROUP BY mid)
SELECT l.list, l.rank, l.mid, nm.name, coalesce(a.avg_score, 0.0) AS avg_score
FROM l JOIN nm ON nm.mid = l.mid LEFT JOIN a ON a.mid = l.mid
"""
