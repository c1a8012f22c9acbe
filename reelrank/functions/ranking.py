"""Ranking and list packing: per-group top-k, global top-n, and ordered recommendation lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int | None = None, name: str = "rank") -> DataFrame:
    """Number rows 1.. within each key group by ``order``; keep ranks up to ``k`` when given.

    A ``row_number() <= k`` filter lets Spark cut each group to ``k`` rows before the shuffle
    (a window group limit), so a hot key never ships more than ``k`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    if k is not None:
        out = out.filter(F.col(name) <= k)
    return out


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order``, numbered 1..n.

    The cut happens as a distributed take-ordered; only ``n`` rows reach the numbering step.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def pack_lists(df: DataFrame, key: str, item: str = "mid", score: str = "score", rank: str = "rank", out: str = "recs") -> DataFrame:
    """Long ranked rows ``(key, rank, item, score)`` to one ordered ``array<struct<mid, score>>`` per key."""
    collected = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(item).alias("i"), F.col(score).alias("s"))))
    return df.groupBy(key).agg(
        F.transform(collected, lambda x: F.struct(x["i"].alias("mid"), x["s"].alias("score"))).alias(out)
    )


def pack_by_score(df: DataFrame, key: str, item: str = "mid", score: str = "score", out: str = "recs") -> DataFrame:
    """Unranked rows ``(key, item, score)`` to one list per key ordered by score descending,
    then item: the order is made by sorting each gathered list, with no window pass."""
    collected = F.array_sort(F.collect_list(F.struct((-F.col(score)).alias("neg"), F.col(item).alias("i"), F.col(score).alias("s"))))
    return df.groupBy(key).agg(F.transform(collected, lambda x: F.struct(x["i"].alias("mid"), x["s"].alias("score"))).alias(out))


def top_of_lists(lists: DataFrame, keys: DataFrame, key: str, n: int) -> DataFrame:
    """The best ``n`` entries of the stored ranked lists ``(key, rank, ...)`` of each requested key.

    A key without a list gives no rows.
    """
    return lists.join(keys.select(key), key, "left_semi").filter(F.col("rank") <= n)


def unpack_lists(df: DataFrame, key: str, recs: str = "recs", n: int | None = None, item: str = "mid") -> DataFrame:
    """One ordered list per key back to long rows ``(key, rank, item, score)``: the first ``n``, or all."""
    entries = F.col(recs) if n is None else F.slice(recs, 1, n)
    return df.select(key, F.posexplode(entries).alias("pos", "rec")).select(
        key, (F.col("pos") + 1).cast("int").alias("rank"), F.col("rec.mid").alias(item), F.col("rec.score").alias("score")
    )
