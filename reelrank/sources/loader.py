"""Parsers for the raw loader files: movies (``^``), ratings (``^``) and tags (``,``).

Each parser takes lines as ``(line_id, value)`` and returns ``(accepted, rejected)``:
typed rows, and the lines that failed with a reason, for a quarantine table.  A bad line
never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import is_decimal_text, is_int32_text, strip_ws, strip_ws_ctrl
from reelrank.schemas import FILM_COLUMNS


def read_text_lines(spark: SparkSession, path: str, file: str) -> DataFrame:
    """Lines of the text file(s) at ``path`` as ``(line_id, file, value)``.

    ``line_id`` increases with position in each file split (it is unique, not dense).
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.lit(file).alias("file"), F.col("value")
    )


def _field_count_ok(fields: Column, n: int) -> Column:
    """Exactly ``n`` fields, or more where every field after the n-th is empty."""
    extra = F.slice(fields, n + 1, F.greatest(F.size(fields) - n, F.lit(1)))
    return (F.size(fields) == n) | ((F.size(fields) > n) & F.forall(extra, lambda x: x == ""))


def _split_checked(lines: DataFrame, sep_regex: str, n: int, white_space_only: tuple[int, ...] = ()) -> DataFrame:
    """Split into fields, check the field count, and trim each of the first ``n`` fields once.

    Fields in ``white_space_only`` keep control characters, so that numbers with any are rejected.
    """
    trimmed = lambda i, field: (strip_ws if i in white_space_only else strip_ws_ctrl)(field)
    df = lines.withColumn("_raw", F.split(F.col("value"), sep_regex, -1)).withColumn("_shape_ok", _field_count_ok(F.col("_raw"), n))
    return df.select("*", *[trimmed(i, F.when(F.col("_shape_ok"), F.col("_raw")[i])).alias(f"_t{i}") for i in range(n)])


def _finish(df: DataFrame, reason: Column, columns: list[Column]) -> tuple[DataFrame, DataFrame]:
    df = df.withColumn("_reason", reason)
    accepted = df.filter(F.col("_reason").isNull()).select(*columns)
    rejected = df.filter(F.col("_reason").isNotNull()).select("line_id", "file", "value", F.col("_reason").alias("reason"))
    return accepted, rejected


def read_movie_file(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ten ``^``-separated fields; the id must be a 32-bit integer, text is trimmed and kept."""
    df = _split_checked(lines, r"\^", 10, white_space_only=(0,))
    mid_text = F.col("_t0")
    reason = F.when(~F.col("_shape_ok"), F.lit("field count")).when(~is_int32_text(mid_text), F.lit("bad mid"))
    cols = [F.col("line_id"), mid_text.cast("long").alias("mid")] + [
        F.col(f"_t{i}").alias(name) for i, name in enumerate(FILM_COLUMNS) if i > 0
    ]
    return _finish(df, reason, cols)


def read_rating_file(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Four ``^``-separated fields ``uid^mid^score^ts``; ids and time are 32-bit integers."""
    df = _split_checked(lines, r"\^", 4)
    uid, mid, score, ts = (F.col(f"_t{i}") for i in range(4))
    reason = (
        F.when(~F.col("_shape_ok"), F.lit("field count"))
        .when(~is_int32_text(uid), F.lit("bad uid"))
        .when(~is_int32_text(mid), F.lit("bad mid"))
        .when(~is_decimal_text(score), F.lit("bad score"))
        .when(~is_int32_text(ts), F.lit("bad ts"))
    )
    cols = [
        F.col("line_id"),
        uid.cast("long").alias("uid"),
        mid.cast("long").alias("mid"),
        score.cast("double").alias("score"),
        ts.cast("long").alias("ts"),
    ]
    return _finish(df, reason, cols)


def read_tag_file(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Four ``,``-separated fields ``uid,mid,tag,ts``; a trailing carriage return is the line end."""
    unterminated = lines.withColumn("value", F.regexp_replace("value", "\r$", ""))
    df = _split_checked(unterminated, ",", 4, white_space_only=(0, 1, 3))
    uid, mid, ts = (F.col(f"_t{i}") for i in (0, 1, 3))
    tag = F.col("_t2")
    reason = (
        F.when(~F.col("_shape_ok"), F.lit("field count"))
        .when(~is_int32_text(uid), F.lit("bad uid"))
        .when(~is_int32_text(mid), F.lit("bad mid"))
        .when(~is_int32_text(ts), F.lit("bad ts"))
    )
    cols = [F.col("line_id"), uid.cast("long").alias("uid"), mid.cast("long").alias("mid"), tag.alias("tag"), ts.cast("long").alias("ts")]
    accepted, rejected = _finish(df, reason, cols)
    # The quarantine keeps the line as it arrived.
    rejected = rejected.drop("value").join(lines.select("line_id", "value"), "line_id").select("line_id", "file", "value", "reason")
    return accepted, rejected
