"""Mines hard negatives: rows of other labels that score just below an anchor's positives.

The search is Fagin's threshold algorithm.  Each block of rows keeps one list per dimension, sorted
by that component.  An anchor reads every list from its better end, as the sign of its own component
says; rows that turn up are scored exactly, whatever list they were found in.  No row further
down can score more than the components reached so far would give together, so the search of
a block ends once that threshold is strictly below the k-th best score of every window.

Many anchors read a block at once, and each carries its best rows on to the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ranking import rank_within
from reelrank.session import materialize

POSITIVES = 5
NEGATIVES = 3
LEAST_PERCENT, MOST_PERCENT = 50, 95  # of the positive's score
SCALE = 256
ANCHORS_AT_ONCE = 20_000  # sent to every executor together
WINDOW_GROUP = 256  # windows that read a block together
FIRST_DEPTH = 16
EXACT = 1 << 52  # whole numbers below this are exact as doubles
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def usable_rows(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` in whole numbers, of the rows with a label and finite components only."""
    spark = rows.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    usable = usable.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector")).alias("row"))
    # Searching takes far longer than reading, so even a small table is spread over all cores.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return materialize(usable.repartition(parts, "vec_id").groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix, missing components being zero."""
    lengths = np.fromiter(map(len, vectors), np.int64, len(vectors))
    found = np.zeros((len(vectors), width), np.int64)
    found[np.arange(width) < lengths[:, None]] = np.concatenate([np.empty(0, np.int64), *vectors])
    return found


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if largest < EXACT else a @ b.T


class Windows:
    """The ``k`` best rows found so far for each window: a range of scores that an anchor accepts.

    ``asked`` has a row per window: the anchor's ``vec_id``, ``label`` and ``vector``, and ``low`` and ``high``.
    """

    def __init__(self, asked: pd.DataFrame, k: int, width: int, same_label: bool):
        self.ids, self.labels, self.low, self.high = (asked[c].to_numpy() for c in ("vec_id", "label", "low", "high"))
        self.vectors = _matrix(asked["vector"], width)
        self.k, self.same_label = k, same_label
        self.scores = np.full((len(asked), k), LOWEST)
        self.rows = np.full((len(asked), k), HIGHEST)

    def least(self, at: np.ndarray) -> np.ndarray:
        """The lowest scores that the windows ``at`` still take."""
        return np.maximum(self.scores[at, -1], self.low[at])

    def offer(self, at: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Let the windows ``at`` take the best of some rows, the smaller id first among equal scores."""
        scores = _products(self.vectors[at], vectors)
        same = self.labels[at][:, None] == labels
        wanted = same & (self.ids[at][:, None] != ids) if self.same_label else ~same
        window, row = np.nonzero(wanted & (scores >= self.least(at)[:, None]) & (scores <= self.high[at][:, None]))
        score = np.concatenate([self.scores[at].ravel(), scores[window, row]])
        found = np.concatenate([self.rows[at].ravel(), ids[row]])
        window = np.concatenate([np.repeat(np.arange(len(at)), self.k), window])
        order = np.lexsort((found, ~score, window))  # ~ turns the order round without overflow
        window, score, found = window[order], score[order], found[order]
        place = np.arange(len(window)) - np.searchsorted(window, window)
        best = place < self.k
        self.scores[at] = score[best].reshape(-1, self.k)
        self.rows[at] = found[best].reshape(-1, self.k)


def search_block(windows: Windows, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> int:
    """Take the best rows of a block into all ``windows``; returns how many rows had to be scored."""
    order = np.argsort(vectors, axis=0, kind="stable")
    components = np.take_along_axis(vectors, order, axis=0)
    scored = 0
    for start in range(0, len(windows.ids), WINDOW_GROUP):
        active = np.arange(start, min(start + WINDOW_GROUP, len(windows.ids)))
        unseen = np.ones(len(ids), bool)
        reached, depth = 0, min(FIRST_DEPTH, len(ids))
        while reached < len(ids):
            # Rows not seen yet have at best the next component of every list.
            signed = windows.vectors[active]
            threshold = _products(np.maximum(signed, 0), components[[-1 - reached]]) + _products(np.minimum(signed, 0), components[[reached]])
            active = active[threshold[:, 0] >= windows.least(active)]
            if not len(active):
                break
            signed = windows.vectors[active]
            new = np.full(len(ids), depth == len(ids))
            new[order[len(ids) - depth : len(ids) - reached, (signed > 0).any(axis=0)]] = True
            new[order[reached:depth, (signed < 0).any(axis=0)]] = True
            new = np.flatnonzero(new & unseen)
            unseen[new] = False
            scored += len(new)
            windows.offer(active, ids[new], labels[new], vectors[new])
            reached, depth = depth, min(4 * depth, len(ids))
    return scored


def _best_rows(rows: DataFrame, asked: pd.DataFrame, k: int, width: int, same_label: bool) -> DataFrame:
    """``window`` (its place in ``asked``), ``rank``, ``row`` and ``score`` of the best ``k`` rows of each window."""
    sent = rows.sparkSession.sparkContext.broadcast(asked)

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = Windows(sent.value, k, width, same_label)
        for block in batches:
            if len(block):
                search_block(windows, block["vec_id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"], width))
        window, place = np.nonzero(windows.rows < HIGHEST)
        yield pd.DataFrame({"window": window, "row": windows.rows[window, place], "score": windows.scores[window, place]})

    found = rows.mapInPandas(searched, "window long, row long, score long")
    return rank_within(found, ["window"], [F.col("score").desc(), F.col("row").asc()], k)


def hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives, up to NEGATIVES rows of other labels that score almost as high.

    ``rows`` have ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks the anchors among
    them by ``vec_id``.  A score is the inner product of components times SCALE, rounded
    down.  The positives are an anchor's POSITIVES best other rows of its label; its negatives
    score LEAST_PERCENT to MOST_PERCENT of the positive's score.  Ties go to the smaller id.

    Rows without an id, a label or a vector, or with a component that is null or not finite,
    take no part.  Of rows that share an id the one with the smallest label, then vector,
    counts.  Shorter vectors end in zeros.  Scores must fit into 64 bits.
    """
    spark = rows.sparkSession
    rows = usable_rows(rows)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    anchors = rows.where(is_anchor)
    parts = -(-anchors.count() // ANCHORS_AT_ONCE)
    found = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for part in range(parts):
        asked = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toPandas().assign(low=LOWEST, high=HIGHEST)
        positives = _best_rows(rows, asked, POSITIVES, width, same_label=True).toPandas().sort_values(["window", "rank"])
        pairs = asked.iloc[positives["window"]].reset_index(drop=True)
        scores = positives["score"].to_numpy()
        pairs = pairs.assign(positive_id=positives["row"].to_numpy(), score=scores, low=-(-LEAST_PERCENT * scores // 100), high=MOST_PERCENT * scores // 100)
        pairs = pairs[pairs["low"] <= pairs["high"]].reset_index(drop=True)
        if pairs.empty:
            continue
        negatives = _best_rows(rows, pairs, NEGATIVES, width, same_label=False)
        names = pairs[["vec_id", "positive_id", "score"]].set_axis(["anchor_id", "positive_id", "positive_score"], axis=1)
        names = spark.createDataFrame(names.assign(of_window=names.index))
        named = negatives.join(F.broadcast(names), F.col("window") == F.col("of_window"))
        named = named.select("anchor_id", "positive_id", "rank", F.col("row").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        found = found.unionByName(materialize(named))
    return found
