"""Schemas of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

FILM_COLUMNS = ["mid", "name", "descri", "timelong", "issue", "shoot", "language", "genres", "actors", "directors"]

FILMS = T.StructType([T.StructField("mid", T.LongType())] + [T.StructField(c, T.StringType()) for c in FILM_COLUMNS[1:]])
MEMBERS = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("uid", T.LongType()),
    T.StructField("is_new", T.BooleanType()),
    T.StructField("ts", T.LongType()),
    T.StructField("pref_genres", T.ArrayType(T.StringType())),
])
RATINGS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])
TAGS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("ts", T.LongType()),
])
RATING_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])
RATING_LOG = T.StructType([T.StructField("log_offset", T.LongType()), T.StructField("value", T.StringType())])
RECS = T.ArrayType(T.StructType([T.StructField("mid", T.LongType()), T.StructField("score", T.DoubleType())]))

SCHEMAS = {
    "films": FILMS,
    "members": MEMBERS,
    "film_ratings": RATINGS,
    "film_tags": TAGS,
    "rating_log": RATING_LOG,
}
