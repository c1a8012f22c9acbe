"""Loader jobs: parse raw movie, rating and tag files into typed tables with a quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.catalog import items_with_tags, tag_sets
from reelrank.session import new_run_dir
from reelrank.sources import loader
from reelrank.sources.tables import write_table

FILE_NAMES = ["movies", "ratings", "tags"]


def _lines(spark: SparkSession, folder: str, file: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "loader_lines.parquet")).filter(F.col("file") == file)


def read_movie_file(spark: SparkSession, folder: str) -> DataFrame:
    """Typed film rows from the raw movie lines."""
    return loader.read_movie_file(_lines(spark, folder, "movies"))[0]


def read_rating_file(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rating rows from the raw rating lines."""
    return loader.read_rating_file(_lines(spark, folder, "ratings"))[0]


def read_tag_file(spark: SparkSession, folder: str) -> DataFrame:
    """Typed tag rows from the raw tag lines."""
    return loader.read_tag_file(_lines(spark, folder, "tags"))[0]


def loader_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The loader quarantine: every raw line of the three files that failed parsing, with the reason."""
    rejected = [
        loader.read_movie_file(_lines(spark, folder, "movies"))[1],
        loader.read_rating_file(_lines(spark, folder, "ratings"))[1],
        loader.read_tag_file(_lines(spark, folder, "tags"))[1],
    ]
    return rejected[0].unionByName(rejected[1]).unionByName(rejected[2])


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The loader job: typed films, ratings and tags, a quarantine, and films with tag sets.

    Every table goes to a fresh run folder, clustered by its lookup keys; counts are read
    back from what was written, so they describe the stored tables.
    """
    out = new_run_dir(spark, "load_catalog")
    parsed = {
        "movies": loader.read_movie_file(_lines(spark, folder, "movies")),
        "ratings": loader.read_rating_file(_lines(spark, folder, "ratings")),
        "tags": loader.read_tag_file(_lines(spark, folder, "tags")),
    }
    write_table(parsed["movies"][0], os.path.join(out, "films"), cluster_by=["mid"])
    write_table(parsed["ratings"][0], os.path.join(out, "ratings"), cluster_by=["uid", "mid"])
    write_table(parsed["tags"][0], os.path.join(out, "tags"), cluster_by=["mid", "uid"])
    quarantine = parsed["movies"][1].unionByName(parsed["ratings"][1]).unionByName(parsed["tags"][1])
    write_table(quarantine, os.path.join(out, "quarantine"), cluster_by=["file", "line_id"])
    films = spark.read.parquet(os.path.join(out, "films"))
    tags = spark.read.parquet(os.path.join(out, "tags"))
    write_table(items_with_tags(films, tag_sets(tags)), os.path.join(out, "items_with_tags"), cluster_by=["mid"])

    stored = {"movies": "films", "ratings": "ratings", "tags": "tags"}
    accepted = None
    for file, table in stored.items():
        part = spark.read.parquet(os.path.join(out, table)).agg(F.count(F.lit(1)).alias("accepted")).select(F.lit(file).alias("file"), "accepted")
        accepted = part if accepted is None else accepted.unionByName(part)
    rejected = spark.read.parquet(os.path.join(out, "quarantine")).groupBy("file").agg(F.count(F.lit(1)).alias("rejected"))
    files = spark.createDataFrame([(f,) for f in FILE_NAMES], "file string")
    return (
        files.join(accepted, "file", "left")
        .join(rejected, "file", "left")
        .select(
            "file",
            (F.coalesce("accepted", F.lit(0)) + F.coalesce("rejected", F.lit(0))).cast("long").alias("lines"),
            F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
            F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        )
    )


# Reference SQL (DuckDB) for the parsers.

_TRIM = r"regexp_replace({x}, '^[\s\p{{Cc}}]+|[\s\p{{Cc}}]+$', '', 'g')"
_INT = "(regexp_full_match({x}, '-?[0-9]+') AND try_cast({x} AS INTEGER) IS NOT NULL)"
_DEC = r"(regexp_full_match({x}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND try_cast({x} AS DOUBLE) IS NOT NULL)"


def _t(x: str) -> str:
    return _TRIM.format(x=x)


def _shape(n: int) -> str:
    return f"(len(f) = {n} OR (len(f) > {n} AND len(list_filter(f[{n + 1}:], lambda x: x <> '')) = 0))"


READ_MOVIE_FILE_SQL = f"""
WITH s AS (SELECT line_id, string_split(value, '^') AS f FROM loader_lines WHERE file = 'movies')
SELECT line_id, {_t('f[1]')}::BIGINT AS mid,
  {_t('f[2]')} AS name, {_t('f[3]')} AS descri, {_t('f[4]')} AS timelong, {_t('f[5]')} AS issue,
  {_t('f[6]')} AS shoot, {_t('f[7]')} AS language, {_t('f[8]')} AS genres, {_t('f[9]')} AS actors,
  {_t('f[10]')} AS directors
FROM s WHERE {_shape(10)} AND {_INT.format(x=_t('f[1]'))}
"""

READ_RATING_FILE_SQL = f"""
WITH s AS (SELECT line_id, string_split(value, '^') AS f FROM loader_lines WHERE file = 'ratings')
SELECT line_id, {_t('f[1]')}::BIGINT AS uid, {_t('f[2]')}::BIGINT AS mid, {_t('f[3]')}::DOUBLE AS score, {_t('f[4]')}::BIGINT AS ts
FROM s WHERE {_shape(4)} AND {_INT.format(x=_t('f[1]'))} AND {_INT.format(x=_t('f[2]'))}
  AND {_DEC.format(x=_t('f[3]'))} AND {_INT.format(x=_t('f[4]'))}
"""

READ_TAG_FILE_SQL = f"""
WITH s AS (SELECT line_id, string_split(regexp_replace(value, '\\r$', ''), ',') AS f FROM loader_lines WHERE file = 'tags')
SELECT line_id, {_t('f[1]')}::BIGINT AS uid, {_t('f[2]')}::BIGINT AS mid, {_t('f[3]')} AS tag, {_t('f[4]')}::BIGINT AS ts
FROM s WHERE {_shape(4)} AND {_INT.format(x=_t('f[1]'))} AND {_INT.format(x=_t('f[2]'))} AND {_INT.format(x=_t('f[4]'))}
"""

LOAD_CATALOG_SQL = f"""
WITH acc AS (
  SELECT 'movies' AS file, count(*) AS accepted FROM ({READ_MOVIE_FILE_SQL})
  UNION ALL SELECT 'ratings', count(*) FROM ({READ_RATING_FILE_SQL})
  UNION ALL SELECT 'tags', count(*) FROM ({READ_TAG_FILE_SQL})),
l AS (SELECT file, count(*) AS lines FROM loader_lines GROUP BY file)
SELECT f.file, coalesce(l.lines, 0)::BIGINT AS lines, acc.accepted::BIGINT AS accepted, (coalesce(l.lines, 0) - acc.accepted)::BIGINT AS rejected
FROM (VALUES ('movies'), ('ratings'), ('tags')) f(file) LEFT JOIN l ON l.file = f.file JOIN acc ON acc.file = f.file
"""
