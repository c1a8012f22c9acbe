"""Member and write-path jobs: sign-ups, preferences, rating and tag writes, uid collisions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import members as ops
from reelrank.operators.catalog import tag_sets
from reelrank.plans._io import load
from reelrank.plans.rating_log import PARSE_RATING_EVENTS_SQL, rating_events
from reelrank.session import materialize, new_run_dir
from reelrank.sources.tables import write_table


def _requests(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def member_uid_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """User ids shared by several usernames."""
    return ops.uid_collisions(load(spark, folder, "members"))


def add_users(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-up batch: writes the new member table version and a collision report; returns the added rows."""
    members = load(spark, folder, "members")
    added = ops.add_users(members, _requests(spark, folder, "member_requests"))
    out = new_run_dir(spark, "add_users")
    write_table(added, os.path.join(out, "added"), cluster_by=["uid"])
    added = spark.read.parquet(os.path.join(out, "added"))
    write_table(members.unionByName(added), os.path.join(out, "members"), cluster_by=["uid"])
    write_table(ops.added_uid_collisions(members, added), os.path.join(out, "uid_collisions"))
    return added


def add_genre_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Preference batch over members plus this batch's sign-ups: writes and returns the member table."""
    members = load(spark, folder, "members")
    requests = _requests(spark, folder, "member_requests")
    everyone = members.unionByName(ops.add_users(members, requests))
    out = new_run_dir(spark, "add_genre_preferences")
    write_table(ops.add_genre_preferences(everyone, requests), os.path.join(out, "members"), cluster_by=["uid"])
    return spark.read.parquet(os.path.join(out, "members"))


def normalize_rating_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Rating requests in stars and seconds with member ids."""
    return ops.normalize_rating_requests(_requests(spark, folder, "rating_requests"), load(spark, folder, "members")).drop("ts_ms")


def upsert_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating write batch: new rating table version, log payloads and the recent-rating queues."""
    changes = ops.normalize_rating_requests(_requests(spark, folder, "rating_requests"), load(spark, folder, "members"))
    table = ops.upsert_ratings(load(spark, folder, "film_ratings"), changes)
    out = new_run_dir(spark, "upsert_ratings")
    write_table(table, os.path.join(out, "film_ratings"), cluster_by=["uid", "mid"])
    write_table(ops.rating_log_payloads(changes), os.path.join(out, "rating_payloads"), cluster_by=["request_id"])
    write_table(ops.rating_queues(changes), os.path.join(out, "rating_queues"), cluster_by=["uid", "pos"])
    return spark.read.parquet(os.path.join(out, "film_ratings"))


def rating_queue_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's queue of recent ratings after the batch of rating requests."""
    return ops.rating_queues(ops.normalize_rating_requests(_requests(spark, folder, "rating_requests"), load(spark, folder, "members")))


def restore_live_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """After a reload of the rating table: bring back what only the service log still holds.

    Writes the rating table with the restored rows added and returns those rows.
    """
    ratings = load(spark, folder, "film_ratings")
    restored = materialize(ops.lost_ratings(ratings, rating_events(spark, folder)))
    out = new_run_dir(spark, "restore_live_ratings")
    write_table(ratings.unionByName(restored), os.path.join(out, "film_ratings"), cluster_by=["uid", "mid"])
    return restored


def append_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tag write batch: new tag table version and the extended search-index tag text."""
    additions = ops.tag_additions(_requests(spark, folder, "tag_requests"), load(spark, folder, "members"))
    tags = load(spark, folder, "film_tags")
    out = new_run_dir(spark, "append_tags")
    write_table(ops.append_tags(tags, additions), os.path.join(out, "film_tags"), cluster_by=["mid", "uid"])
    write_table(ops.extend_item_tag_text(tag_sets(tags), additions, load(spark, folder, "films")), os.path.join(out, "index_tags"), cluster_by=["mid"])
    return spark.read.parquet(os.path.join(out, "film_tags"))


def extend_item_tag_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per film gaining tags, its stored tag text followed by the new tags."""
    additions = ops.tag_additions(_requests(spark, folder, "tag_requests"), load(spark, folder, "members"))
    return ops.extend_item_tag_text(tag_sets(load(spark, folder, "film_tags")), additions, load(spark, folder, "films"))


# Reference SQL (DuckDB).



def java_hash_sql(x: str) -> str:
    """DuckDB expression for the signed 32-bit Java string hash of ``x``."""
    units = (
        f"flatten(list_transform(string_split({x}, ''), lambda ch: CASE WHEN unicode(ch) > 65535 "
        "THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)] ELSE [unicode(ch)] END))"
    )
    h = f"list_reduce({units}, lambda h, c: (h * 31 + c) % 4294967296, 0::BIGINT)"
    return f"(CASE WHEN {x} = '' THEN 0::BIGINT WHEN {h} >= 2147483648 THEN {h} - 4294967296 ELSE {h} END)"


MEMBER_UID_COLLISIONS_SQL = f"""
WITH h AS (SELECT username, uid, {java_hash_sql('username')} AS h FROM members)
SELECT h AS uid, list_sort(list(username)) AS usernames, count(*)::INTEGER AS name_count, bool_or(uid <> h) AS stored_mismatch
FROM h GROUP BY h HAVING count(*) >= 2
"""

ADD_USERS_SQL = f"""
WITH r AS (
  SELECT username, ts_ms, row_number() OVER (PARTITION BY username ORDER BY ts_ms, request_id) AS k
  FROM member_requests WHERE kind = 'register')
SELECT username, {java_hash_sql('username')} AS uid, true AS is_new, (ts_ms // 1000)::BIGINT AS ts, []::VARCHAR[] AS pref_genres
FROM r WHERE k = 1 AND username NOT IN (SELECT username FROM members)
"""

NORMALIZE_RATING_REQUESTS_SQL = """
SELECT r.request_id, m.uid, r.mid, round(r.stars10 / 2, 2)::DOUBLE AS score, (r.ts_ms // 1000)::BIGINT AS ts
FROM rating_requests r JOIN members m ON m.username = r.username WHERE r.stars10 IS NOT NULL
"""

UPSERT_RATINGS_SQL = f"""
WITH c AS (
  SELECT r.uid, r.mid, r.score, r.ts, q.ts_ms, q.request_id
  FROM ({NORMALIZE_RATING_REQUESTS_SQL}) r JOIN rating_requests q ON q.request_id = r.request_id),
p AS (SELECT uid, mid, arg_max(score, (ts_ms, request_id)) AS new_score, arg_min(ts, (ts_ms, request_id)) AS first_ts FROM c GROUP BY uid, mid)
SELECT f.uid, f.mid, coalesce(p.new_score, f.score) AS score, f.ts FROM film_ratings f LEFT JOIN p ON p.uid = f.uid AND p.mid = f.mid
UNION ALL
SELECT p.uid, p.mid, p.new_score, p.first_ts FROM p
WHERE NOT EXISTS (SELECT 1 FROM film_ratings f WHERE f.uid = p.uid AND f.mid = p.mid)
"""

RATING_QUEUE_STATE_SQL = f"""
WITH c AS (
  SELECT r.uid, r.mid, r.score, row_number() OVER (PARTITION BY r.uid ORDER BY q.ts_ms DESC, q.request_id DESC) AS pos
  FROM ({NORMALIZE_RATING_REQUESTS_SQL}) r JOIN rating_requests q ON q.request_id = r.request_id)
SELECT uid, pos::INTEGER AS pos, mid, score FROM c WHERE pos <= 40
"""

RESTORE_LIVE_RATINGS_SQL = f"""
WITH e AS (SELECT uid, mid, score, ts, min(seq) AS seq FROM ({PARSE_RATING_EVENTS_SQL}) GROUP BY uid, mid, score, ts)
SELECT uid, mid, arg_max(score, (ts, seq)) AS score, min(ts) AS ts FROM e
WHERE NOT EXISTS (SELECT 1 FROM film_ratings f WHERE f.uid = e.uid AND f.mid = e.mid)
GROUP BY uid, mid
"""

APPEND_TAGS_SQL = """
SELECT uid, mid, tag, ts FROM film_tags
UNION ALL
SELECT m.uid, t.mid, t.tag, (t.ts_ms // 1000)::BIGINT FROM tag_requests t JOIN members m ON m.username = t.username
"""

EXTEND_ITEM_TAG_TEXT_SQL = """
WITH a AS (
  SELECT t.mid, array_to_string(list(t.tag ORDER BY t.ts_ms, t.request_id), '|') AS added
  FROM tag_requests t JOIN members m ON m.username = t.username
  WHERE t.mid IN (SELECT mid FROM films) GROUP BY t.mid),
s AS (SELECT mid, array_to_string(list_sort(list(DISTINCT tag)), '|') AS stored FROM film_tags GROUP BY mid)
SELECT a.mid, CASE WHEN coalesce(s.stored, '') = '' THEN a.added ELSE s.stored || '|' || a.added END AS tags
FROM a LEFT JOIN s ON s.mid = a.mid
"""


def delete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A clean-up batch of deletions by key, with no cascade to other tables.

    Keys are derived from the tables themselves: members who signed up but never set
    preferences, rated or tagged (by username); ratings of films missing from the
    catalogue (by ``(uid, mid)``); tags whose text is blank (by ``(uid, mid, tag)``); and
    catalogue rows never rated, tagged or named in a genre (by ``mid``).  Each table gets a
    new version; the result reports rows before and after per table.
    """
    films, ratings = load(spark, folder, "films"), load(spark, folder, "film_ratings")
    tags, people = load(spark, folder, "film_tags"), load(spark, folder, "members")
    active = ratings.select("uid").unionByName(tags.select("uid")).distinct()
    keys = {
        "members": (people.filter(F.col("is_new")).join(active, "uid", "left_anti").select("username"), ["username"]),
        "film_ratings": (ratings.join(films.select("mid"), "mid", "left_anti").select("uid", "mid"), ["uid", "mid"]),
        "film_tags": (tags.filter(F.trim(F.col("tag")) == "").select("uid", "mid", "tag"), ["uid", "mid", "tag"]),
        "films": (
            films.filter(F.coalesce(F.col("genres"), F.lit("")) == "")
            .join(ratings.select("mid"), "mid", "left_anti")
            .join(tags.select("mid"), "mid", "left_anti")
            .select("mid"),
            ["mid"],
        ),
    }
    tables = {"members": people, "film_ratings": ratings, "film_tags": tags, "films": films}
    out = new_run_dir(spark, "delete_rows")
    rows = []
    for name, table in tables.items():
        key_df, cols = keys[name]
        path = os.path.join(out, name)
        write_table(ops.delete_rows(table, key_df, cols), path, cluster_by=[cols[0]])
        rows.append((name, table.count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")

ADD_GENRE_PREFERENCES_SQL = f"""
WITH added AS ({ADD_USERS_SQL}),
everyone AS (SELECT username, uid, is_new, ts, pref_genres FROM members UNION ALL SELECT * FROM added),
req AS (
  SELECT username, ts_ms, request_id,
    CASE WHEN NOT contains(genres, ',') THEN [genres]
         WHEN regexp_replace(genres, ',+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(genres, ',+$', ''), ',') END AS pieces
  FROM member_requests WHERE kind = 'prefs' AND genres IS NOT NULL),
agg AS (SELECT username, flatten(list(pieces ORDER BY ts_ms, request_id)) AS added FROM req GROUP BY username)
SELECT e.username, e.uid, CASE WHEN a.added IS NOT NULL THEN false ELSE e.is_new END AS is_new, e.ts,
       CASE WHEN a.added IS NOT NULL THEN list_concat(e.pref_genres, a.added) ELSE e.pref_genres END AS pref_genres
FROM everyone e LEFT JOIN agg a ON a.username = e.username
"""

DELETE_ROWS_SQL = """
WITH active AS (SELECT uid FROM film_ratings UNION SELECT uid FROM film_tags),
gone_members AS (SELECT username FROM members WHERE is_new AND uid NOT IN (SELECT uid FROM active)),
gone_films AS (
  SELECT DISTINCT mid FROM films
  WHERE coalesce(genres, '') = '' AND mid NOT IN (SELECT mid FROM film_ratings) AND mid NOT IN (SELECT mid FROM film_tags))
SELECT 'members' AS table_name, (SELECT count(*) FROM members)::BIGINT AS rows_before,
       (SELECT count(*) FROM members WHERE username NOT IN (SELECT username FROM gone_members))::BIGINT AS rows_after
UNION ALL SELECT 'film_ratings', (SELECT count(*) FROM film_ratings)::BIGINT,
       (SELECT count(*) FROM film_ratings WHERE mid IN (SELECT mid FROM films))::BIGINT
UNION ALL SELECT 'film_tags', (SELECT count(*) FROM film_tags)::BIGINT,
       (SELECT count(*) FROM film_tags WHERE trim(tag) <> '')::BIGINT
UNION ALL SELECT 'films', (SELECT count(*) FROM films)::BIGINT,
       (SELECT count(*) FROM films WHERE mid NOT IN (SELECT mid FROM gone_films))::BIGINT
"""
