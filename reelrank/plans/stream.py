"""Streaming-side jobs: recent ratings, candidates and scores in batch form, and the two
Structured Streaming jobs (log ingestion and live per-user lists) run to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import stream_scoring as ss
from reelrank.operators.content import genre_groups
from reelrank.plans import content as content_plans
from reelrank.plans import rating_log as log_plans
from reelrank.plans._io import load
from reelrank.session import materialize
from reelrank.sources.published import stream_folder
from reelrank.sources.tables import table_path
from reelrank.streaming import rating_stream


def _inputs(spark: SparkSession, folder: str):
    """Parsed events and groups of similar films, each computed once and stored for the job's branches."""
    events = materialize(log_plans.rating_events(spark, folder))
    groups = genre_groups(load(spark, folder, "films")).stored()
    return events, groups


def recent_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's newest 40 distinct rating events."""
    return ss.recent_ratings(log_plans.rating_events(spark, folder))


def stream_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 20 unseen genre neighbours of each user's latest rated film."""
    events, groups = _inputs(spark, folder)
    return ss.stream_candidates(ss.recent_ratings(events), load(spark, folder, "film_ratings"), events, groups)


def stream_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Priority scores of the stream candidates."""
    events, groups = _inputs(spark, folder)
    recent = ss.recent_ratings(events)
    cand = ss.stream_candidates(recent, load(spark, folder, "film_ratings"), events, groups)
    return ss.stream_scores(cand, recent, groups)


def ingest_rating_log(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the log-ingestion stream over what is new in the log and returns all stored events."""
    out = stream_folder(spark, folder, "ingest_rating_log", "rating_log", [])
    query = rating_stream.ingest_rating_log(rating_stream.read_rating_stream(spark, table_path(folder, "rating_log")), out)
    query.awaitTermination()
    return rating_stream.read_events(spark, out)


def stream_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the live-list stream over what is new in the log and returns the current lists.

    The groups of similar films are computed once for the run and stored apart, so every
    micro-batch reads the same snapshot.
    """
    out = stream_folder(spark, folder, "stream_recommendations", "rating_log", ["film_ratings", "films"])
    groups = genre_groups(load(spark, folder, "films")).stored()
    lines = rating_stream.read_rating_stream(spark, table_path(folder, "rating_log"))
    query = rating_stream.stream_recommendations(lines, load(spark, folder, "film_ratings"), groups, out)
    query.awaitTermination()
    return rating_stream.latest_lists(spark, out)


def stream_lists_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The lists the streaming job converges to, computed in one batch over the whole log.

    Used to backfill or audit the live list table: both depend only on the set of events.
    """
    events, groups = _inputs(spark, folder)
    return ss.user_stream_lists(events, load(spark, folder, "film_ratings"), groups)


# Reference SQL (DuckDB).

RECENT_RATINGS_SQL = f"""
WITH e AS ({log_plans.PARSE_RATING_EVENTS_SQL}),
d AS (SELECT uid, mid, score, ts, min(seq) AS seq FROM e GROUP BY uid, mid, score, ts),
r AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts DESC, seq DESC) AS pos FROM d)
SELECT uid, pos::INTEGER AS pos, mid, score, ts, seq FROM r WHERE pos <= 40
"""

STREAM_CANDIDATES_SQL = f"""
WITH e AS ({log_plans.PARSE_RATING_EVENTS_SQL}),
rr AS ({RECENT_RATINGS_SQL}),
edges AS ({content_plans.CONTENT_SIMILARITY_SQL}),
t AS (SELECT uid, mid AS trigger_mid FROM rr WHERE pos = 1),
c AS (SELECT t.uid, t.trigger_mid, edges.other_mid AS mid, edges.score AS sim FROM t JOIN edges ON edges.mid = t.trigger_mid),
u AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM film_ratings f WHERE f.uid = c.uid AND f.mid = c.mid)
                        AND NOT EXISTS (SELECT 1 FROM e WHERE e.uid = c.uid AND e.mid = c.mid)),
r AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY sim DESC, mid) AS k FROM u)
SELECT uid, trigger_mid, k::INTEGER AS rank, mid, sim FROM r WHERE k <= 20
"""

STREAM_SCORES_SQL = f"""
WITH rr AS ({RECENT_RATINGS_SQL}),
edges AS ({content_plans.CONTENT_SIMILARITY_SQL}),
c AS ({STREAM_CANDIDATES_SQL}),
p AS (SELECT c.uid, c.mid, rr.mid AS rmid, rr.score AS rscore, coalesce(edges.score, 0.0) AS sim
      FROM c JOIN rr ON rr.uid = c.uid AND rr.pos <= 20
      LEFT JOIN edges ON edges.mid = c.mid AND edges.other_mid = rr.mid)
SELECT uid, mid, round(avg(sim * rscore) + log10(greatest(1, count_if(rscore > 3))) - log10(greatest(1, count_if(rscore <= 3))), 6) AS score
FROM p WHERE sim > 0.7 GROUP BY uid, mid
"""

STREAM_RECOMMENDATIONS_SQL = f"""
WITH e AS ({log_plans.PARSE_RATING_EVENTS_SQL}),
s AS ({STREAM_SCORES_SQL}),
l AS (SELECT uid, list(struct_pack(mid := mid, score := score) ORDER BY score DESC, mid) AS recs FROM s GROUP BY uid)
SELECT u.uid, coalesce(l.recs, []) AS recs FROM (SELECT DISTINCT uid FROM e) u LEFT JOIN l ON l.uid = u.uid
"""

INGEST_RATING_LOG_SQL = log_plans.PARSE_RATING_EVENTS_SQL
