"""Live jobs: rating requests read as a stream, with lists and statistics kept current from them.

Both jobs follow one table of applied requests, so a request is applied once for both.  A further
call goes on where the last one stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.content import FilmGroups, genre_groups
from reelrank.operators.members import upsert_ratings
from reelrank.operators.statistics import film_months
from reelrank.plans._io import load
from reelrank.plans.content import CONTENT_SIMILARITY_SQL
from reelrank.plans.members import NORMALIZE_RATING_REQUESTS_SQL, RATING_QUEUE_STATE_SQL, UPSERT_RATINGS_SQL
from reelrank.plans.statistics import publish_months
from reelrank.sources.published import Publication, stream_folder
from reelrank.sources.tables import table_path
from reelrank.streaming import live_ratings
from reelrank.streaming.rating_stream import read_stream


def _apply_requests(spark: SparkSession, folder: str) -> str:
    """Apply all requests that have arrived; returns the folder of the loop's state."""
    out = stream_folder(spark, folder, "live", "rating_requests", ["film_ratings"])
    requests = read_stream(spark, table_path(folder, "rating_requests"), live_ratings.REQUESTS)
    live_ratings.apply_requests(requests, load(spark, folder, "members"), out).awaitTermination()
    return out


def live_rating_loop(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the rating requests, publish a message for each and refresh the lists of the members these name.

    Publishes the updated rating table as well.  Returns the current list of every member with a request.
    """
    out = _apply_requests(spark, folder)
    ratings = load(spark, folder, "film_ratings")
    similar = Publication(spark, folder, "film_groups", ["films"])
    stored = similar.current()
    if stored is None:
        with similar.new_version() as stored:
            groups = genre_groups(load(spark, folder, "films"))
            stored.write("films", groups.films, ["mid"])
            stored.write("pairs", groups.pairs, ["gid"])
    groups = FilmGroups(stored.read("films"), stored.read("pairs"))
    live_ratings.refresh_lists(spark, ratings, groups, out).awaitTermination()
    with Publication(spark, folder, "live_ratings", ["film_ratings"]).new_version() as version:
        version.write("ratings", upsert_ratings(ratings, live_ratings.applied_requests(spark, out)), ["uid", "mid"])
    return live_ratings.current_lists(spark, out)


def live_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the rating requests and carry their changes into the stored film statistics.

    Publishes rating counts, monthly counts and means; returns count and mean of every month and film.
    """
    out = _apply_requests(spark, folder)
    ratings = load(spark, folder, "film_ratings")
    live_ratings.carry_into_statistics(spark, ratings, out).awaitTermination()
    stored = Publication(spark, folder, "statistics", ["film_ratings", "films", "genre_list"]).current()
    months = stored.read("film_months") if stored else film_months(ratings)
    with Publication(spark, folder, "live_statistics", ["film_ratings"]).new_version() as version:
        publish_months(version, live_ratings.corrected_months(months, out))
    return version.read("film_months").select("yearmonth", "mid", "rating_count", (F.col("score_sum") / F.col("rating_count")).alias("avg_score"))


# Reference SQL (DuckDB).

LIVE_RATING_LOOP_SQL = f"""
WITH c AS ({NORMALIZE_RATING_REQUESTS_SQL}), q AS ({RATING_QUEUE_STATE_SQL}), edges AS ({CONTENT_SIMILARITY_SQL}),
t AS (SELECT uid, mid AS trigger_mid FROM q WHERE pos = 1),
u AS (SELECT t.uid, e.other_mid AS mid, e.score AS sim FROM t JOIN edges e ON e.mid = t.trigger_mid
      WHERE NOT EXISTS (SELECT 1 FROM film_ratings f WHERE f.uid = t.uid AND f.mid = e.other_mid)
        AND NOT EXISTS (SELECT 1 FROM c WHERE c.uid = t.uid AND c.mid = e.other_mid)),
k AS (SELECT uid, mid FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY sim DESC, mid) AS k FROM u) WHERE k <= 20),
p AS (SELECT k.uid, k.mid, q.score AS rscore, e.score AS sim FROM k JOIN q ON q.uid = k.uid AND q.pos <= 20
      JOIN edges e ON e.mid = k.mid AND e.other_mid = q.mid WHERE e.score > 0.7),
s AS (SELECT uid, mid, round(avg(sim * rscore) + log10(greatest(1, count_if(rscore > 3))) - log10(greatest(1, count_if(rscore <= 3))), 6) AS score
      FROM p GROUP BY uid, mid),
l AS (SELECT uid, list(struct_pack(mid := mid, score := score) ORDER BY score DESC, mid) AS recs FROM s GROUP BY uid)
SELECT t.uid, t.trigger_mid, coalesce(l.recs, []) AS recs FROM t LEFT JOIN l ON l.uid = t.uid
"""

LIVE_STATISTICS_SQL = f"""
SELECT strftime(make_timestamp(ts * 1000000), '%Y%m')::INTEGER AS yearmonth, mid, count(*)::BIGINT AS rating_count, avg(score) AS avg_score
FROM ({UPSERT_RATINGS_SQL}) GROUP BY 1, 2
"""
