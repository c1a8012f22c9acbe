"""Explicit-feedback matrix factorisation (ALS) and its evaluation.

Fitting uses Spark ML's blocked ALS; scoring every user against every item uses the
blocked kernel of :mod:`reelrank.operators.vectors` instead of materialising the
user x item product.  Ids must fit 32 bits, as member ids (Java string hashes) do.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators import vectors
from reelrank.operators.vectors import similarity_edges, top_k_items, usable_vectors

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def rating_triples(ratings: DataFrame) -> DataFrame:
    """``(uid, mid, score)`` for training; repeated rows are kept."""
    return ratings.select("uid", "mid", "score")


def _checked_int(col: str) -> F.Column:
    c = F.col(col)
    return F.when((c < INT_MIN) | (c > INT_MAX), F.raise_error(F.lit(f"{col} does not fit 32 bits"))).otherwise(c).cast("int")


def train_als(
    ratings: DataFrame,
    rank: int = 50,
    iterations: int = 5,
    reg: float = 0.01,
    seed: int = 42,
    blocks: int | None = None,
    checkpoint_interval: int = 10,
) -> ALSModel:
    """Fit explicit ALS on ``(uid, mid, score)``.

    Long fits checkpoint the factor RDDs every ``checkpoint_interval`` iterations to the
    session's checkpoint folder, which bounds lineage and lets lost executors recompute
    from the last checkpoint.  ``blocks`` sets the user and item block counts (defaults to
    the session's shuffle partitions).
    """
    spark = ratings.sparkSession
    from reelrank.session import checkpoint_root

    checkpoint_root(spark)
    n_blocks = blocks or spark.sparkContext.defaultParallelism
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        userCol="user",
        itemCol="item",
        ratingCol="rating",
        coldStartStrategy="drop",
        seed=seed,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        checkpointInterval=checkpoint_interval,
    )
    data = rating_triples(ratings).select(
        _checked_int("uid").alias("user"), _checked_int("mid").alias("item"), F.col("score").cast("float").alias("rating")
    )
    return als.fit(data)


def factor_table(model: ALSModel) -> DataFrame:
    """``(kind, id, features)`` for every user (``'user'``) and item (``'item'``) of the fit."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("long").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), F.col("id").cast("long").alias("id"), "features")
    return users.unionByName(items)


def item_factors(model: ALSModel) -> DataFrame:
    """``(mid, features)``: the latent vector of every rated item."""
    return model.itemFactors.select(F.col("id").cast("long").alias("mid"), "features")


def _factor_vectors(factors: DataFrame, rank: int) -> DataFrame:
    return usable_vectors(factors, "id", F.col("features"), rank)


def user_recommendations(model: ALSModel, k: int = 20, seen: DataFrame | None = None, wanted: DataFrame | None = None) -> DataFrame:
    """Each user's ``k`` best items by predicted score (rounded, above zero).

    With ``seen`` (the rating table) the items a user rated are removed before the cut.
    With ``wanted`` ``(uid)`` only these users get lists.
    """
    rank = model.rank
    users = _factor_vectors(model.userFactors, rank)
    if wanted is not None:
        users = users.join(wanted.select(F.col("uid").alias("id")), "id", "left_semi")
    items = _factor_vectors(model.itemFactors, rank)
    seen_pairs = seen.select("uid", "mid").distinct() if seen is not None else None
    return top_k_items(users, items, k, seen_pairs)


def _item_vectors(model: ALSModel) -> DataFrame:
    return usable_vectors(model.itemFactors, "id", F.col("features"), model.rank, nonzero=True)


def item_similarity(model: ALSModel, threshold: float = 0.6, ranked: bool = True) -> DataFrame:
    """Cosine edges between the items' latent vectors, above ``threshold`` (ranked per item
    unless ``ranked=False``)."""
    return similarity_edges(_item_vectors(model), threshold, ranked=ranked)


def nearest_items(model: ALSModel, k: int, threshold: float = 0.6) -> DataFrame:
    """The first ``k`` edges of each item in :func:`item_similarity`, without making the others."""
    return vectors.nearest_items(_item_vectors(model), k, threshold)


def split_ratings(ratings: DataFrame, test_share: float = 0.2, seed: int = 7) -> DataFrame:
    """Tag every row ``'train'`` or ``'test'`` by a seeded hash of its ``(uid, mid)`` pair.

    The side depends only on the pair and the seed, so repeats of a pair stay together and
    the split does not change with row order or partitioning.
    """
    bucket = F.pmod(F.xxhash64(F.col("uid"), F.col("mid"), F.lit(seed)), F.lit(1_000_000))
    return ratings.withColumn("side", F.when(bucket < int(round(test_share * 1_000_000)), F.lit("test")).otherwise(F.lit("train")))


def predictions(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Rows of ``pairs`` with a ``prediction``; pairs with an unknown user or item drop out."""
    data = pairs.withColumn("user", F.col("uid").cast("int")).withColumn("item", F.col("mid").cast("int"))
    return model.transform(data).drop("user", "item")


def rmse_report(predicted: DataFrame, baseline: float | None = None) -> DataFrame:
    """One row: covered rows, RMSE of ``prediction`` against ``score`` and, given a constant
    ``baseline`` prediction, its RMSE over the same rows."""
    aggs = [F.count(F.lit(1)).alias("covered"), F.sqrt(F.avg(F.pow(F.col("score") - F.col("prediction"), 2))).alias("rmse")]
    if baseline is not None:
        aggs.append(F.sqrt(F.avg(F.pow(F.col("score") - F.lit(baseline), 2))).alias("baseline_rmse"))
    return predicted.agg(*aggs)


def leave_one_user_out_rmse(ratings: DataFrame) -> DataFrame:
    """RMSE and coverage of predicting each rating by its film's mean over other users.

    Rows are folded to ``(uid, mid)`` sums and per-film sums before any join, so a film
    with a third of all ratings is one row on each side of the join.  The squared error of
    a pair's ``c`` rows with sum ``s`` and variance ``v`` against prediction ``p`` is
    ``c (v + (s/c - p)^2)``, which rounding cannot make negative.
    """
    pairs = ratings.groupBy("uid", "mid").agg(
        F.count(F.lit(1)).alias("c"), F.sum("score").alias("s"), F.var_pop("score").alias("v")
    )
    films = pairs.groupBy("mid").agg(F.sum("c").alias("film_c"), F.sum("s").alias("film_s"))
    joined = pairs.join(films, "mid").withColumn("others", F.col("film_c") - F.col("c"))
    p = (F.col("film_s") - F.col("s")) / F.col("others")
    err = F.col("c") * (F.col("v") + F.pow(F.col("s") / F.col("c") - p, 2))
    covered = F.col("others") > 0
    return joined.agg(
        F.sqrt(F.sum(F.when(covered, err)) / F.sum(F.when(covered, F.col("c")))).alias("rmse"),
        F.coalesce(F.sum(F.when(covered, F.col("c"))), F.lit(0)).cast("long").alias("covered"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("total"),
    ).select("rmse", "covered", "total", F.when(F.col("total") > 0, F.col("covered") / F.col("total")).alias("coverage"))


def evaluate_als(ratings: DataFrame, rank: int = 50, iterations: int = 5, reg: float = 0.01, seed: int = 42, split_seed: int = 7) -> DataFrame:
    """Hold-out evaluation: split 80/20, fit on train, RMSE on covered test rows and a mean baseline."""
    split = split_ratings(ratings, seed=split_seed)
    train = split.filter(F.col("side") == "train")
    test = split.filter(F.col("side") == "test")
    model = train_als(train, rank, iterations, reg, seed)
    mean = train.agg(F.avg("score")).first()[0]
    report = rmse_report(predictions(model, test), baseline=mean).first()
    counts = split.agg(
        F.sum((F.col("side") == "train").cast("long")).alias("train_rows"), F.sum((F.col("side") == "test").cast("long")).alias("test_rows")
    ).first()
    row = (counts["train_rows"] or 0, counts["test_rows"] or 0, report["covered"], report["rmse"], report["baseline_rmse"])
    return ratings.sparkSession.createDataFrame(
        [row], "train_rows long, test_rows long, covered long, rmse double, baseline_rmse double"
    )


def tune_als(
    ratings: DataFrame,
    ranks: Sequence[int] = (50, 100, 200),
    regs: Sequence[float] = (0.001, 0.01, 0.1),
    iterations: int = 50,
    seed: int = 42,
    split_seed: int = 7,
    parallelism: int = 3,
) -> tuple[list[dict], dict]:
    """Grid search by hold-out RMSE over one split; returns the grid rows and the best setting.

    The best setting is ``{"rank", "reg"}`` and can be passed to :func:`train_als`.
    """
    split = split_ratings(ratings, seed=split_seed)
    train = split.filter(F.col("side") == "train")
    test = split.filter(F.col("side") == "test")
    n_test = test.count()

    def fit_one(setting: tuple[int, float]) -> dict:
        rank, reg = setting
        model = train_als(train, rank, iterations, reg, seed)
        row = rmse_report(predictions(model, test)).first()
        return {"rank": int(rank), "reg": float(reg), "rmse": row["rmse"], "coverage": (row["covered"] / n_test) if n_test else None}

    # Fits are independent Spark jobs; a few run at once so small fits share the cluster,
    # the largest ranks first so that no big fit is left running alone at the end.
    settings = sorted(((rank, reg) for rank in ranks for reg in regs), key=lambda t: (-t[0], t[1]))
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        grid = sorted(pool.map(fit_one, settings), key=lambda g: (g["rank"], g["reg"]))
    usable = [g for g in grid if g["rmse"] is not None]
    best = min(usable, key=lambda g: (g["rmse"], g["rank"], g["reg"])) if usable else None
    for g in grid:
        g["best"] = best is not None and g is best
    return grid, ({"rank": best["rank"], "reg": best["reg"]} if best else {})
