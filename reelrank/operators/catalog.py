"""Catalogue operators: tag sets, film details, and per-film / per-member lookups.

Per-request lookups of the service (one film, one member) are answered here for a whole
table of keys at once, as joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.schemas import FILM_COLUMNS
from reelrank.session import materialize


def distinct_films(films: DataFrame) -> DataFrame:
    """Catalogue rows with exact repeats collapsed (distinct rows sharing a mid all stay)."""
    return films.select(*FILM_COLUMNS).distinct()


def one_per_film(films: DataFrame) -> DataFrame:
    """One catalogue row per mid: the least in column order, nulls first."""
    text_columns = FILM_COLUMNS[1:]
    return films.groupBy("mid").agg(F.min(F.struct(*text_columns)).alias("row")).select("mid", *[F.col("row")[c].alias(c) for c in text_columns])


def film_names(films: DataFrame) -> DataFrame:
    """One ``(mid, name)`` per film; a mid with several names keeps the least by code point."""
    return films.groupBy("mid").agg(F.min("name").alias("name"))


def tag_sets(tags: DataFrame) -> DataFrame:
    """Per film, its distinct tags (exact comparison) sorted by code point and joined with ``|``.

    Tags are de-duplicated per ``(mid, tag)`` first, so a heavily tagged film spreads over
    the shuffle and only its distinct tags are gathered into its one output row.
    """
    distinct = tags.select("mid", "tag").distinct()
    return distinct.groupBy("mid").agg(
        F.array_join(F.array_sort(F.collect_list("tag")), "|").alias("tags"),
        F.count("tag").cast("int").alias("tag_count"),
    )


def items_with_tags(films: DataFrame, tag_text: DataFrame) -> DataFrame:
    """Catalogue rows with the film's pipe-joined tag set attached; untagged films get null."""
    return distinct_films(films).join(tag_text.select("mid", "tags"), "mid", "left").select(*FILM_COLUMNS, "tags")


def item_details(films: DataFrame, averages: DataFrame) -> DataFrame:
    """Catalogue rows with the film's mean score, 0.0 when it has no ratings."""
    return (
        distinct_films(films)
        .join(averages.select("mid", "avg_score"), "mid", "left")
        .select(*FILM_COLUMNS, F.coalesce(F.col("avg_score"), F.lit(0.0)).alias("avg_score"))
    )


def film_pages(films: DataFrame, averages: DataFrame, tags: DataFrame, similar: DataFrame, shown: int = 6) -> DataFrame:
    """Everything a film's page shows, one row per film.

    ``similar`` holds ranked lists ``(mid, rank, other_mid)``.  The first ``shown`` films of a
    list appear with their names and mean scores; those missing from ``films`` are left out and
    not replaced.  Tags keep their repeats, oldest first.
    """
    scored = one_per_film(films).join(averages.select("mid", "avg_score"), "mid", "left")
    details = materialize(scored.select(*FILM_COLUMNS, F.coalesce("avg_score", F.lit(0.0)).alias("avg_score")))

    of_film = F.array_sort(F.collect_list(F.struct("ts", "uid", "tag")))
    texts = tags.groupBy("mid").agg(F.transform(of_film, lambda t: t["tag"]).alias("tags"))

    shown_films = details.select(F.col("mid").alias("other_mid"), "name", "avg_score")
    entries = similar.where(F.col("rank") <= shown).select("mid", "rank", "other_mid").join(shown_films, "other_mid")
    entry = F.struct(F.col("other_mid").alias("mid"), "name", "avg_score")
    in_order = F.array_sort(F.collect_list(F.struct("rank", entry.alias("film"))))
    lists = entries.groupBy("mid").agg(F.transform(in_order, lambda e: e["film"]).alias("similar"))

    pages = details.join(texts, "mid", "left").join(lists, "mid", "left")
    or_empty = lambda name: F.coalesce(name, F.array().cast(pages.schema[name].dataType)).alias(name)
    return pages.select(*FILM_COLUMNS, "avg_score", or_empty("tags"), or_empty("similar"))


def item_tags(tags: DataFrame, films: DataFrame) -> DataFrame:
    """Every tag row whose film is in the catalogue, repeats kept (a semi join never duplicates)."""
    return tags.join(films.select("mid"), "mid", "left_semi").select("uid", "mid", "tag", "ts")


def lookup(table: DataFrame, keys: DataFrame, key_columns: list[str]) -> DataFrame:
    """Rows of ``table`` whose key occurs in ``keys``: one lookup per key, answered for a
    whole table of keys by a semi join (a repeated key never repeats rows)."""
    return table.join(keys.select(*key_columns), key_columns, "left_semi")


def key_exists(keys: DataFrame, table: DataFrame, key_columns: list[str], flag: str = "exists") -> DataFrame:
    """``keys`` with a boolean ``flag``: whether ``table`` holds a row with that key."""
    present = table.select(*key_columns).distinct().withColumn(flag, F.lit(True))
    return keys.join(present, key_columns, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def resolve_members(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Attach the ``uid`` of the member whose username equals the request's exactly."""
    return requests.join(members.select("username", "uid"), "username", "inner")


def user_item_tags(requests: DataFrame, members: DataFrame, tags: DataFrame) -> DataFrame:
    """For each request, the requesting member's own tags on the requested film."""
    keyed = resolve_members(requests.select("request_id", "username", "mid"), members)
    return keyed.join(tags, ["uid", "mid"], "inner").select("request_id", "uid", "mid", "tag", "ts")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per ``(uid, mid)``: the latest rating by ``ts``, ties by the greater score."""
    latest = F.max(F.struct("ts", "score"))
    return ratings.groupBy("uid", "mid").agg(latest.alias("_l")).select("uid", "mid", "_l.score", "_l.ts")


def user_rated_items(ratings: DataFrame, films: DataFrame, members: DataFrame) -> DataFrame:
    """Films each member rated, with the member's own latest score and the film's name."""
    known = members.select("uid").distinct()
    return (
        latest_ratings(ratings.join(known, "uid", "left_semi"))
        .join(film_names(films), "mid", "inner")
        .select("uid", "mid", "name", "score", "ts")
    )
