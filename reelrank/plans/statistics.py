"""Statistics jobs: counts, monthly counts, means, genre top lists, home-page lists and histograms."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ranking import pack_lists
from reelrank.operators import statistics as stats
from reelrank.plans._io import load
from reelrank.sources.published import Publication, Version


def rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows per film over the whole history."""
    return stats.rating_counts(load(spark, folder, "film_ratings"))


def monthly_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows per UTC month and film."""
    return stats.monthly_rating_counts(load(spark, folder, "film_ratings"))


def average_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score and rating rows per film."""
    return stats.average_scores(load(spark, folder, "film_ratings"))


def genre_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Listed genres of each film by case-insensitive substring match."""
    return stats.genre_membership(load(spark, folder, "films"), spark.read.parquet(os.path.join(folder, "genre_list.parquet")))


def genre_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best-rated films per listed genre."""
    genres = spark.read.parquet(os.path.join(folder, "genre_list.parquet"))
    return stats.genre_top_items(load(spark, folder, "films"), load(spark, folder, "film_ratings"), genres)


def hot_items(spark: SparkSession, folder: str) -> DataFrame:
    """Recently popular list: latest months first, then by count."""
    return stats.hot_items(stats.monthly_rating_counts(load(spark, folder, "film_ratings")))


def most_rated_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most rated films of all time."""
    return stats.most_rated_items(stats.rating_counts(load(spark, folder, "film_ratings")))


def newest_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 newest films by release date."""
    return stats.newest_items(load(spark, folder, "films"))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten half-star counters per user."""
    return stats.rating_histogram(load(spark, folder, "film_ratings"))


def genre_top_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One ordered list ``array<struct<mid, score>>`` of the ten best films per genre, as the
    cold-start fallback reads it (score is the mean rating)."""
    top = genre_top_items(spark, folder).withColumnRenamed("avg_score", "score")
    return pack_lists(top, "genre")


def publish_months(version: Version, months: DataFrame) -> DataFrame:
    """Write the film ``months`` and the counts and means that follow from them to ``version``; returns the means."""
    months = version.write("film_months", months, ["mid", "yearmonth"])
    version.write("monthly_rating_counts", months.drop("score_sum"), ["mid", "yearmonth"])
    averages = version.write("average_scores", stats.averages_of_months(months), ["mid"])
    version.write("rating_counts", averages.select("mid", "rating_count"), ["mid"])
    return averages


def publish_statistics(version: Version, films: DataFrame, ratings: DataFrame, genres: DataFrame) -> None:
    """Write all film statistics of ``ratings``, which are read once, to ``version``."""
    averages = publish_months(version, stats.film_months(ratings))
    top = version.write("genre_top_items", stats.best_of_genres(films, averages, genres), ["genre"])
    version.write("genre_top_lists", pack_lists(top.withColumnRenamed("avg_score", "score"), "genre"), ["genre"])


def table_sizes(version: Version, names: Sequence[str]) -> DataFrame:
    """``table_name`` and ``row_count`` of published tables."""
    counts = [version.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name in names]
    return reduce(DataFrame.unionByName, counts)


def compute_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics job: publishes rating counts, monthly counts, means and genre top lists in one version.

    Returns one row per table with its row count.
    """
    genres = spark.read.parquet(os.path.join(folder, "genre_list.parquet"))
    with Publication(spark, folder, "statistics", ["film_ratings", "films", "genre_list"]).new_version() as version:
        publish_statistics(version, load(spark, folder, "films"), load(spark, folder, "film_ratings"), genres)
    return table_sizes(version, ["rating_counts", "monthly_rating_counts", "average_scores", "genre_top_items"])


# Reference SQL (DuckDB) for the results above, over the stored tables as views.

RATING_COUNTS_SQL = """
SELECT mid, count(*)::BIGINT AS rating_count FROM film_ratings GROUP BY mid
"""

MONTHLY_RATING_COUNTS_SQL = """
SELECT strftime(make_timestamp(ts * 1000000), '%Y%m')::INTEGER AS yearmonth, mid, count(*)::BIGINT AS rating_count
FROM film_ratings GROUP BY 1, 2
"""

AVERAGE_SCORES_SQL = """
SELECT mid, avg(score) AS avg_score, count(*)::BIGINT AS rating_count FROM film_ratings GROUP BY mid
"""

GENRE_MEMBERSHIP_SQL = """
SELECT DISTINCT f.mid, g.genre
FROM films f JOIN genre_list g ON contains(lower(f.genres), lower(g.genre))
WHERE f.genres IS NOT NULL AND f.genres <> ''
"""

GENRE_TOP_ITEMS_SQL = """
WITH mem AS (""" + GENRE_MEMBERSHIP_SQL + """),
a AS (SELECT mid, avg(score) AS avg_score FROM film_ratings GROUP BY mid),
r AS (
  SELECT mem.genre, mem.mid, a.avg_score,
         row_number() OVER (PARTITION BY mem.genre ORDER BY round(a.avg_score, 6) DESC, mem.mid) AS rk
  FROM mem JOIN a ON a.mid = mem.mid)
SELECT genre, rk::INTEGER AS rank, mid, avg_score FROM r WHERE rk <= 10
"""

HOT_ITEMS_SQL = """
WITH m AS (""" + MONTHLY_RATING_COUNTS_SQL + """),
r AS (SELECT *, row_number() OVER (ORDER BY yearmonth DESC, rating_count DESC, mid) AS rk FROM m)
SELECT rk::INTEGER AS rank, yearmonth, mid, rating_count FROM r WHERE rk <= 100
"""

MOST_RATED_ITEMS_SQL = """
WITH c AS (""" + RATING_COUNTS_SQL + """),
r AS (SELECT *, row_number() OVER (ORDER BY rating_count DESC, mid) AS rk FROM c)
SELECT rk::INTEGER AS rank, mid, rating_count FROM r WHERE rk <= 100
"""

NEWEST_ITEMS_SQL = r"""
WITH p AS (
  SELECT mid, name, issue,
    CASE WHEN regexp_full_match(coalesce(issue, ''), '(January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{1,2}), ([0-9]{4})')
      THEN try_cast(printf('%s-%02d-%02d',
             regexp_extract(issue, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 3),
             list_position(['January','February','March','April','May','June','July','August','September','October','November','December'],
                           regexp_extract(issue, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 1)),
             regexp_extract(issue, '^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$', 2)::INTEGER) AS DATE)
    END AS issue_date
  FROM films),
one AS (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY issue_date DESC NULLS LAST, name) AS k FROM p),
r AS (SELECT mid, name, issue, issue_date, row_number() OVER (ORDER BY issue_date DESC NULLS LAST, mid) AS rk FROM one WHERE k = 1)
SELECT rk::INTEGER AS rank, mid, name, issue, issue_date FROM r WHERE rk <= 100
"""

GENRE_TOP_LISTS_SQL = f"""
WITH t AS ({GENRE_TOP_ITEMS_SQL})
SELECT genre, list(struct_pack(mid := mid, score := avg_score) ORDER BY rank) AS recs FROM t GROUP BY genre
"""

RATING_HISTOGRAM_SQL = """
WITH b AS (SELECT uid, floor(score / 0.5 + 0.5) AS b FROM film_ratings)
SELECT uid, list_value(""" + ", ".join(f"sum(CASE WHEN b = {i} THEN 1 ELSE 0 END)::BIGINT" for i in range(1, 11)) + """) AS counts
FROM b GROUP BY uid
"""

COMPUTE_STATISTICS_SQL = f"""
SELECT 'rating_counts' AS table_name, count(*)::BIGINT AS row_count FROM ({RATING_COUNTS_SQL})
UNION ALL SELECT 'monthly_rating_counts', count(*)::BIGINT FROM ({MONTHLY_RATING_COUNTS_SQL})
UNION ALL SELECT 'average_scores', count(*)::BIGINT FROM ({AVERAGE_SCORES_SQL})
UNION ALL SELECT 'genre_top_items', count(*)::BIGINT FROM ({GENRE_TOP_ITEMS_SQL})
"""
