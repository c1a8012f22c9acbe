"""Popularity and quality statistics over the rating history.

All aggregates run as partial + final hash aggregates, so a film holding a large share of
the ratings is pre-counted on every map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numeric import round6
from reelrank.functions.ranking import rank_within, top_n
from reelrank.functions.time import year_month

# English month names, in calendar order, as release dates spell them.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]
_RELEASE_DATE = r"^(" + "|".join(MONTH_NAMES) + r") ([0-9]{1,2}), ([0-9]{4})\z"


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows per film (rows, not distinct users)."""
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("rating_count"))


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows per UTC calendar month ``yyyyMM`` and film."""
    return ratings.groupBy(year_month(F.col("ts")).alias("yearmonth"), "mid").agg(F.count(F.lit(1)).alias("rating_count"))


def average_scores(ratings: DataFrame) -> DataFrame:
    """Mean score and number of rating rows per film, with no minimum count."""
    return ratings.groupBy("mid").agg(F.avg("score").alias("avg_score"), F.count(F.lit(1)).alias("rating_count"))


def film_months(ratings: DataFrame) -> DataFrame:
    """Rating rows and the sum of their scores per UTC month and film: all statistics of films follow from these."""
    month = year_month(F.col("ts")).alias("yearmonth")
    return ratings.groupBy(month, "mid").agg(F.count(F.lit(1)).alias("rating_count"), F.sum("score").alias("score_sum"))


def averages_of_months(months: DataFrame) -> DataFrame:
    """As :func:`average_scores`, from the film months."""
    n, total = F.sum("rating_count"), F.sum("score_sum")
    return months.groupBy("mid").agg((total / n).alias("avg_score"), n.alias("rating_count"))


def distinct_ids(ratings: DataFrame, column: str) -> DataFrame:
    """The distinct users (``"uid"``) or films (``"mid"``) that occur in the ratings."""
    return ratings.select(column).distinct()


def genre_membership(films: DataFrame, genres: DataFrame, match: str = "contains") -> DataFrame:
    """``(mid, genre)`` where the film's lower-cased genre text contains the lower-cased genre.

    ``match="exact"`` instead requires one of the film's pipe-separated genres to equal the
    genre, ignoring case (so Music no longer matches Musical).

    An empty genre is contained in every non-empty text.  Every substring of each distinct
    genre text with a length that some genre has is generated and equi-joined, so no film is
    paired with every genre, however long the list.
    """
    texts = films.select("mid", F.lower("genres").alias("g")).filter(F.col("g").isNotNull() & (F.col("g") != "")).distinct()
    names = genres.select("genre", F.lower("genre").alias("needle")).filter(F.col("needle").isNotNull())
    if match == "exact":
        parts = texts.select("mid", F.explode(F.split("g", r"\|")).alias("needle"))
        return parts.join(names, "needle").select("mid", "genre").distinct()
    lengths = sorted(row.n for row in names.select(F.length("needle").alias("n")).distinct().collect())
    starts = F.sequence(F.lit(1), F.length("g") - F.col("n") + 1)
    subs = (
        texts.select("g").distinct()
        .select("g", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("n"))
        .filter(F.col("n") <= F.length("g"))
        .select("g", "n", F.explode(starts).alias("start"))
        .select("g", F.expr("substring(g, start, n)").alias("needle"))
        .distinct()
    )
    return texts.join(subs.join(names, "needle").select("g", "genre").distinct(), "g").select("mid", "genre").distinct()


def genre_top_items(films: DataFrame, ratings: DataFrame, genres: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rated films with the highest mean score in each genre (substring match)."""
    return best_of_genres(films, average_scores(ratings), genres, k)


def best_of_genres(films: DataFrame, averages: DataFrame, genres: DataFrame, k: int = 10) -> DataFrame:
    """As :func:`genre_top_items`, from mean scores that are known already."""
    members = genre_membership(films, genres)
    scored = members.join(averages.select("mid", "avg_score"), "mid")
    ranked = rank_within(scored, ["genre"], [round6(F.col("avg_score")).desc(), F.col("mid").asc()], k)
    return ranked.select("genre", "rank", "mid", "avg_score")


def hot_items(monthly: DataFrame, n: int = 100) -> DataFrame:
    """First ``n`` month-and-film counts, latest month first, then by count; may repeat a film."""
    order = [F.col("yearmonth").desc(), F.col("rating_count").desc(), F.col("mid").asc()]
    return top_n(monthly, order, n).select("rank", "yearmonth", "mid", "rating_count")


def most_rated_items(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` films with the most rating rows."""
    return top_n(counts, [F.col("rating_count").desc(), F.col("mid").asc()], n).select("rank", "mid", "rating_count")


def release_date(issue: Column) -> Column:
    """Parse release text such as ``April 1, 2010``; any other text, empty or null gives null."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.regexp_extract(issue, _RELEASE_DATE, 1))
    day = F.regexp_extract(issue, _RELEASE_DATE, 2).cast("int")
    year = F.regexp_extract(issue, _RELEASE_DATE, 3)
    text = F.format_string("%s-%02d-%02d", year, month.cast("int"), day)
    parsed = F.call_function("try_to_date", text, F.lit("yyyy-MM-dd"))
    return F.when(F.coalesce(issue.rlike(_RELEASE_DATE), F.lit(False)), parsed).otherwise(F.lit(None).cast("date"))


def newest_items(films: DataFrame, n: int = 100, order: str = "date") -> DataFrame:
    """The ``n`` newest films by parsed release date, undated films last.

    A film with several catalogue rows counts with its latest date, ties by least name.
    ``order="text"`` sorts the release text itself, descending, as a plain string sort does.
    """
    dated = films.select("mid", "name", "issue", release_date(F.col("issue")).alias("issue_date"))
    key = F.col("issue_date") if order == "date" else F.col("issue")
    one = rank_within(dated, ["mid"], [key.desc_nulls_last(), F.col("name").asc()], 1).drop("rank")
    order = [key.desc_nulls_last(), F.col("mid").asc()]
    return top_n(one, order, n).select("rank", "mid", "name", "issue", "issue_date")


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Per user, ten counters of ratings by half-star value 0.5..5.0; other values are ignored."""
    bucket = F.floor(F.col("score") / 0.5 + 0.5)
    counters = [F.sum(F.when(bucket == i, 1).otherwise(0)).cast("long") for i in range(1, 11)]
    return ratings.groupBy("uid").agg(F.array(*counters).alias("counts"))
