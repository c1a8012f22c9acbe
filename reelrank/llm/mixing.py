"""Mixing sources to target weights by balanced sampling with the cube method.

Every document starts with the share of a copy that its source's target asks for.  The flight
moves the shares of three documents at a time so that neither the number of words nor the
number of documents changes, until one of the three is taken or left.  Blocks of documents
fly side by side; what each leaves undecided, two documents at most, flies again together
with that of other blocks, until a last landing decides the few that remain of a source.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.joins import small
from reelrank.session import materialize
from reelrank.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK = 2_000
LANDING = 12
SEED = 20_260_102
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame) -> DataFrame:
    """One row per ``source`` of ``sized`` (``source``, ``size``): its rank, size and target.

    The sources in code point order, null last, weigh 5, 2, 1 and so on and share the total
    size.  No target exceeds three times its source; the excess goes to the others by weight.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("rank") % len(WEIGHTS) + 1).cast("int"))
    most = MOST_COPIES * F.col("source_size")
    sources = sources.withColumn("rank", rank).withColumn("weight", weight).withColumn("most", most)
    # With the sources that reach their limit first in front, the level that uses up the total
    # is the highest that remains for any source and all behind it.
    order = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    every = Window.partitionBy()
    spent = F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most")
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.max((F.sum("source_size").over(every) - F.col("spent")) / F.col("weights")).over(every)
    levelled = sources.withColumn("spent", spent).withColumn("weights", weights).withColumn("level", level)
    return levelled.select("source", "rank", "source_size", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def fly(size: list[float], share: list[float], draws: np.ndarray) -> list[float]:
    """Shares after the flight: all but two at most are 0 or 1, and both totals are unchanged."""
    share, open_, draw = list(share), [], iter(draws.tolist())
    for i in range(len(size)):
        if 0 < share[i] < 1:
            open_.append(i)
        while len(open_) == 3:
            a, b, c = open_
            move = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
            if move == (0, 0, 0):
                move = (1.0, -1.0, 0.0)
            up = min((1 - share[k]) / m if m > 0 else share[k] / -m for k, m in zip(open_, move) if m)
            down = min(share[k] / m if m > 0 else (1 - share[k]) / -m for k, m in zip(open_, move) if m)
            step = up if next(draw) * (up + down) < down else -down
            for k, m in zip(open_, move):
                share[k] += step * m
                if share[k] < 1e-9 or share[k] > 1 - 1e-9:
                    share[k] = float(round(share[k]))
            open_ = [k for k in open_ if 0 < share[k] < 1]
    return share


def land(size: np.ndarray, share: np.ndarray) -> np.ndarray:
    """0 or 1 for each of a few shares: of all choices whose number is right to within one, that nearest in total size."""
    choices = (np.arange(1 << len(size))[:, None] >> np.arange(len(size))) & 1
    miscounted = np.abs(choices.sum(axis=1) - share.sum()) > 1
    return choices[np.lexsort((np.abs(choices @ size - size @ share), miscounted))[0]].astype(float)


def _flight(seed: list[int], last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def flown(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="block").sort_values(["size", "draw", "doc_id"], ascending=[False, True, True])
        size, share = group["size"].to_numpy(float), group["share"].to_numpy(float)
        # Some documents of all sizes wait for the landing, to make up for what stays open.
        wait = np.zeros(len(group), bool)
        wait[np.linspace(0, len(group) - 1, LANDING if last else 0).astype(int)] = True
        start = [*seed, *(int(x) & 0xFFFFFFFF for x in group[["rank", "draw"]].iloc[0])]
        draws = np.random.default_rng(start).random(2 * len(group))
        share[~wait] = fly(size[~wait].tolist(), share[~wait].tolist(), draws)
        if last:
            left = (share > 0) & (share < 1)
            share[left] = land(size[left], share[left])
        return group.assign(share=share)

    return flown


def copies(sized: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """How many ``copies`` of each document (``rank`` of its source, ``doc_id``) the mix takes.

    Rows of a source that share an id are one document, taken together.
    """
    facts = sized.join(F.broadcast(targets), sized["source"].eqNullSafe(targets["source"]))
    units = facts.groupBy("rank", "doc_id").agg(F.sum("size").alias("size"), F.first("source_size").alias("all"), F.first("target").alias("target"))
    wanted = F.when(F.col("all") > 0, F.least(F.lit(float(MOST_COPIES)), F.col("target") / F.col("all"))).otherwise(0.0)
    units = units.select("rank", "doc_id", "size", F.floor(wanted).alias("whole"), (wanted - F.floor(wanted)).alias("share"))
    units = materialize(units.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")))
    most = units.groupBy("rank").count().agg(F.max("count")).first()[0] or 0
    columns = "rank int, doc_id long, size long, whole long, share double, draw long"
    decided, level = None, 0
    while True:
        blocks = max(1, -(-most // BLOCK))
        dealt = units.withColumn("block", F.pmod(F.xxhash64(F.lit(level), "draw"), F.lit(blocks)))
        out = materialize(dealt.groupBy("rank", "block").applyInPandas(_flight([seed, level], last=blocks == 1), columns))
        done = out.where("share in (0, 1)").select("rank", "doc_id", (F.col("whole") + F.col("share")).cast("long").alias("copies"))
        decided = done if decided is None else decided.unionByName(done)
        if blocks == 1:
            return decided
        units, most, level = out.where("share not in (0, 1)"), 2 * blocks, level + 1


def _sized(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *columns)


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them (up to three times), columns unchanged."""
    sized = materialize(_sized(docs))
    targets = materialize(source_targets(sized))
    ranked = copies(sized, targets).where("copies > 0").join(F.broadcast(targets.select("rank", F.col("source").alias("of_source"))), "rank")
    taken = small(ranked.select("of_source", F.col("doc_id").alias("of_doc"), "copies"))
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("of_doc")) & F.col("row.source").eqNullSafe(F.col("of_source"))
    return rows.join(taken, same).select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every row of ``documents`` the words that the mix takes from it, repeats counted."""
    sized = materialize(_sized(read_table(spark, folder, "documents")))
    targets = materialize(source_targets(sized))
    chosen = copies(sized, targets).withColumnRenamed("doc_id", "of_doc")
    facts = sized.join(F.broadcast(targets.withColumnRenamed("source", "of_source")), F.col("source").eqNullSafe(F.col("of_source")))
    facts = facts.withColumnRenamed("rank", "of_rank")
    joined = facts.join(chosen, (F.col("of_rank") == F.col("rank")) & F.col("doc_id").eqNullSafe(F.col("of_doc")))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
