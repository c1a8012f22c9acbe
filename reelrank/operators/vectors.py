"""Dense-vector pair operators: similarity edges, all-pair predictions and per-user top-k.

All of them share one blocked plan.  Vectors are hashed into blocks; every row is sent to
the block pairs it takes part in, and each pair of blocks is handled by one
``cogroup().applyInPandas`` call that multiplies the two block matrices with NumPy, chunk
by chunk, and emits only the rows that survive (a threshold, or a per-user top-k).  The
number of blocks follows the data size and the cluster's parallelism; a group never
holds more than two blocks and a kernel never more than two chunks' product, whatever the
data size or skew, and no Cartesian product is planned.  Final rounding, thresholds and
ranks are applied in Spark.

Inputs are ``(id long, vec array<double>)``; rows with null or non-finite values must be
removed by the caller (see :func:`usable_vectors`).
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numeric import round6
from reelrank.functions.ranking import rank_within
from reelrank.session import materialize

# The block kernels below run in Python workers.  Shipping this module by value with them
# means executors need NumPy and pandas, but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows per side of one NumPy product inside a kernel (2048 x 2048 doubles = 32 MB).
CHUNK_ROWS = 2048
# Bounds on block size, and block pairs wanted per core.
MIN_BLOCK_ROWS = 2048
MAX_BLOCK_ROWS = 65536
TASKS_PER_CORE = 4
# Block size inside one LSH bucket.
BUCKET_BLOCK_ROWS = 8192
# Slack kept by the kernels around thresholds and top-k cuts; Spark re-applies them exactly.
_SLACK = 1e-6

_EDGE_SCHEMA = "a long, b long, score double"


def usable_vectors(df: DataFrame, id_col: str, vec: Column, dim: int, nonzero: bool = False) -> DataFrame:
    """``(id, vec)`` for rows whose vector has ``dim`` finite values (and, optionally, is not all zero)."""
    v = vec.cast("array<double>")
    ok = v.isNotNull() & (F.size(v) == dim) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    out = df.select(F.col(id_col).cast("long").alias("id"), v.alias("vec")).filter(ok)
    if nonzero:
        out = out.filter(F.exists("vec", lambda x: x != 0))
    return out
# ---------------------------------------------------------------------------------------
# Block sizing


def _blocks_for(spark, n_rows: int, self_pairs: bool) -> int:
    """How many blocks to cut ``n_rows`` vectors into.

    Enough block pairs to give every core a few tasks, but blocks of at least
    ``MIN_BLOCK_ROWS`` rows, since each row is copied to one group per block of the other
    side, and at most ``MAX_BLOCK_ROWS`` rows.  Kernels multiply in chunks of
    ``CHUNK_ROWS``, so memory per task does not depend on the block size.
    """
    target = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    wanted = math.ceil(math.sqrt(2 * target)) if self_pairs else math.ceil(math.sqrt(target))
    most = max(1, math.ceil(n_rows / MIN_BLOCK_ROWS))
    least = max(1, math.ceil(n_rows / MAX_BLOCK_ROWS))
    return max(least, min(wanted, most))


def _chunks(n: int):
    return range(0, n, CHUNK_ROWS)


def _stack(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in series.to_numpy()])


def _empty_edges() -> pd.DataFrame:
    return pd.DataFrame({"a": np.array([], dtype=np.int64), "b": np.array([], dtype=np.int64), "score": np.array([], dtype=np.float64)})


# ---------------------------------------------------------------------------------------
# Symmetric pairs within groups (exact similarity, and LSH buckets)


def _self_pairs(vecs: DataFrame, group_cols: list[str], block_rows: int | None, extra: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Left and right sides keyed by ``group_cols + [bi, bj]`` with ``bi <= bj``.

    Without groups the block count follows the data size and the cluster; within groups
    each group is cut into ``ceil(size / block_rows)`` hash blocks, its size coming from a
    pre-aggregated count, so a hot group is split, never gathered.  Both sides carry column
    ``extra`` when given.
    """
    if group_cols:
        sizes = vecs.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
        keyed = vecs.join(sizes, group_cols).withColumn("_nb", F.greatest(F.lit(1), F.ceil(F.col("_n") / block_rows)).cast("int"))
    else:
        n_rows = vecs.count()
        nb = max(1, math.ceil(n_rows / block_rows)) if block_rows else _blocks_for(vecs.sparkSession, n_rows, True)
        keyed = vecs.withColumn("_nb", F.lit(nb))
    keyed = keyed.withColumn("_blk", F.pmod(F.xxhash64("id"), F.col("_nb")).cast("int"))
    # The two sides get distinct column names: both come from one plan, and a cogroup of
    # two sides sharing attributes would lose one side's columns.
    left = keyed.withColumn("bj", F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1))).select(
        *group_cols, F.col("_blk").alias("bi"), "bj", F.col("id").alias("lid"), F.col("vec").alias("lvec"), *([F.col(extra).alias("l_extra")] if extra else [])
    )
    right = keyed.withColumn("bi", F.explode(F.sequence(F.lit(0), F.col("_blk")))).select(
        *[F.col(c).alias(f"r_{c}") for c in group_cols], F.col("bi").alias("r_bi"), F.col("_blk").alias("r_bj"),
        F.col("id").alias("rid"), F.col("vec").alias("rvec"), *([F.col(extra).alias("r_extra")] if extra else [])
    )
    return left, right


def _threshold_kernel(metric: str, threshold: float, code_type: np.dtype | None = None):
    """Pairs of two blocks above ``threshold``; with ``code_type``, only those that share none of the codes in the extra columns."""

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return _empty_edges()
        same = int(left["bi"].iloc[0]) == int(left["bj"].iloc[0])
        la, ra = left["lid"].to_numpy(np.int64), right["rid"].to_numpy(np.int64)
        L, R = _stack(left["lvec"]), _stack(right["rvec"])
        nl, nr = np.linalg.norm(L, axis=1), np.linalg.norm(R, axis=1)
        if code_type is not None:
            lc, rc = (np.stack([np.frombuffer(x, code_type) for x in side]) for side in (left["l_extra"], right["r_extra"]))
        out = []
        for i0 in _chunks(len(la)):
            li, Li, nli = la[i0 : i0 + CHUNK_ROWS], L[i0 : i0 + CHUNK_ROWS], nl[i0 : i0 + CHUNK_ROWS]
            for j0 in _chunks(len(ra)):
                rj, Rj, nrj = ra[j0 : j0 + CHUNK_ROWS], R[j0 : j0 + CHUNK_ROWS], nr[j0 : j0 + CHUNK_ROWS]
                dot = Li @ Rj.T
                with np.errstate(divide="ignore", invalid="ignore"):
                    if metric == "cosine":
                        fwd = dot / np.outer(nli, nrj)
                        bwd = fwd.T
                    else:  # dot over the first norm, times the second, left to right
                        fwd = dot / nli[:, None] * nrj[None, :]
                        bwd = dot.T / nrj[:, None] * nli[None, :]
                keep = fwd > threshold - _SLACK
                if same:
                    keep &= li[:, None] != rj[None, :]
                if code_type is not None:
                    for band in range(lc.shape[1]):
                        keep &= lc[i0 : i0 + CHUNK_ROWS, band, None] != rc[None, j0 : j0 + CHUNK_ROWS, band]
                i, j = np.nonzero(keep)
                out.append(pd.DataFrame({"a": li[i], "b": rj[j], "score": fwd[i, j]}))
                if not same:
                    # The cosine is the same both ways, and so are shared codes.
                    i, j = (j, i) if code_type is not None else np.nonzero(bwd > threshold - _SLACK)
                    out.append(pd.DataFrame({"a": rj[i], "b": li[j], "score": bwd[i, j]}))
        return pd.concat(out, ignore_index=True) if out else _empty_edges()

    return run


def _grouped_threshold_pairs(
    vecs: DataFrame, group_cols: list[str], metric: str, threshold: float, block_rows: int | None, codes: str | None = None, code_type: np.dtype | None = None
) -> DataFrame:
    left, right = _self_pairs(vecs, group_cols, block_rows, codes)
    lkeys = [*group_cols, "bi", "bj"]
    rkeys = [f"r_{c}" for c in lkeys]
    return left.groupBy(*lkeys).cogroup(right.groupBy(*rkeys)).applyInPandas(_threshold_kernel(metric, threshold, code_type), _EDGE_SCHEMA)


def _finish_edges(raw: DataFrame, threshold: float, ranked: bool) -> DataFrame:
    edges = raw.select(F.col("a").alias("mid"), F.col("b").alias("other_mid"), round6(F.col("score")).alias("score")).filter(
        F.col("score") > threshold
    )
    if ranked:
        edges = rank_within(edges, ["mid"], [F.col("score").desc(), F.col("other_mid").asc()]).select("mid", "other_mid", "score", "rank")
    return edges


def similarity_edges(vecs: DataFrame, threshold: float = 0.6, metric: str = "cosine", ranked: bool = True, block_rows: int | None = None) -> DataFrame:
    """All ordered pairs of different ids scoring above ``threshold``, exact and uncapped.

    ``metric="cosine"`` is the true cosine, so both directions carry equal scores.
    ``metric="norm_scaled"`` is ``a.b / |a| * |b|`` evaluated left to right (cosine times
    ``|b|`` squared), judged separately in each direction.  Scores are rounded to six
    decimals before the threshold and the per-id rank (score descending, then id).
    """
    raw = _grouped_threshold_pairs(vecs, [], metric, threshold, block_rows)
    return _finish_edges(raw, threshold, ranked)


def similarity_edges_lsh(
    vecs: DataFrame, threshold: float = 0.6, bits: int = 10, bands: int = 96, seed: int = 17, block_rows: int = BUCKET_BLOCK_ROWS
) -> DataFrame:
    """Approximate cosine edges: exact scores for the pairs that share a random-hyperplane band.

    Each vector gets ``bands`` codes of ``bits`` hyperplane signs.  Pairs are only compared
    inside a ``(band, code)`` bucket, with the same blocked kernel, so the work is about
    ``bands / 2**bits`` of the exact job.  A pair at cosine ``c`` is found with probability
    ``1 - (1 - p**bits)**bands``, ``p = 1 - acos(c) / pi``: about 0.95 at 0.6 and above
    0.9999 at 0.9 with the defaults.  No pair is reported twice or in one direction only.
    """
    first = vecs.select("vec").first()
    dim = len(first[0]) if first is not None else 1
    planes = np.random.default_rng(seed).standard_normal((bands * bits, max(dim, 1)))
    weights = (1 << np.arange(bits)).astype(np.int64)
    code_type = np.min_scalar_type(1 << bits)

    def codes(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            V = _stack(pdf["vec"])
            signs = (V @ planes.T > 0).reshape(len(pdf), bands, bits).astype(np.int64)
            code = signs @ weights
            yield pd.DataFrame(
                {
                    "id": np.repeat(pdf["id"].to_numpy(np.int64), bands),
                    "vec": np.repeat(pdf["vec"].to_numpy(), bands),
                    "band": np.tile(np.arange(bands, dtype=np.int32), len(pdf)),
                    "code": code.reshape(-1),
                    "earlier": [row[:band].tobytes() for row in code.astype(code_type) for band in range(bands)],
                }
            )

    # Pairs that share several bands are reported by the first of them, which needs no shuffle of pairs.
    # The codes are stored, as a repeated computation may see a vector on the other side of a plane.
    bucketed = materialize(vecs.dropDuplicates(["id"]).mapInPandas(codes, "id long, vec array<double>, band int, code long, earlier binary"))
    raw = _grouped_threshold_pairs(bucketed, ["band", "code"], "cosine", threshold, block_rows, "earlier", code_type)
    return _finish_edges(raw, threshold, ranked=False)


def _sparse_kernel(threshold: float):
    """As the cosine kernel, for vectors given by their terms (extra columns) and the weights of these."""

    def entries(side: pd.DataFrame, terms: str, weights: str):
        sizes = side[terms].map(len).to_numpy()
        return np.repeat(np.arange(len(side)), sizes), np.concatenate(side[terms].to_numpy()), np.concatenate(side[weights].to_numpy())

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return _empty_edges()
        same = int(left["bi"].iloc[0]) == int(left["bj"].iloc[0])
        la, ra = left["lid"].to_numpy(np.int64), right["rid"].to_numpy(np.int64)
        (lrow, lterm, lw), (rrow, rterm, rw) = entries(left, "l_extra", "lvec"), entries(right, "r_extra", "rvec")
        numbers, terms = pd.factorize(np.concatenate([lterm, rterm]))
        lnum, rnum = numbers[: len(lterm)], numbers[len(lterm) :]
        nl, nr = np.sqrt(np.bincount(lrow, lw * lw, len(la))), np.sqrt(np.bincount(rrow, rw * rw, len(ra)))

        def dense(row, num, weight, row0, num0, n_rows):
            out = np.zeros((n_rows, min(CHUNK_ROWS, len(terms) - num0)))
            own = (row >= row0) & (row < row0 + n_rows) & (num >= num0) & (num < num0 + CHUNK_ROWS)
            out[row[own] - row0, num[own] - num0] = weight[own]
            return out

        out = []
        for i0 in _chunks(len(la)):
            for j0 in _chunks(len(ra)):
                li, rj = la[i0 : i0 + CHUNK_ROWS], ra[j0 : j0 + CHUNK_ROWS]
                dot = sum(dense(lrow, lnum, lw, i0, t0, len(li)) @ dense(rrow, rnum, rw, j0, t0, len(rj)).T for t0 in _chunks(len(terms)))
                cosine = dot / np.outer(nl[i0 : i0 + CHUNK_ROWS], nr[j0 : j0 + CHUNK_ROWS])
                i, j = np.nonzero(cosine > threshold - _SLACK)
                out.append(pd.DataFrame({"a": li[i], "b": rj[j], "score": cosine[i, j]}))
                if not same:
                    out.append(pd.DataFrame({"a": rj[j], "b": li[i], "score": cosine[i, j]}))
        return pd.concat(out, ignore_index=True)

    return run


def sparse_similarity(vecs: DataFrame, threshold: float = 0.6) -> DataFrame:
    """``(mid, other_mid, score)``: cosines above ``threshold`` of sparse vectors, each also with itself.

    ``vecs`` is ``(id, vec, terms)``: the terms of a vector, none twice, and their weights, none zero.
    """
    left, right = _self_pairs(vecs, [], None, "terms")
    raw = left.groupBy("bi", "bj").cogroup(right.groupBy("r_bi", "r_bj")).applyInPandas(_sparse_kernel(threshold), _EDGE_SCHEMA)
    return _finish_edges(raw, threshold, ranked=False)


# ---------------------------------------------------------------------------------------
# Bipartite pairs: users x items


def _bipartite(users: DataFrame, items: DataFrame, seen: DataFrame | None = None, most_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Both sides keyed by block pair; blocks hold about ``most_rows`` rows at most when given."""
    spark = users.sparkSession
    n_users, n_items = users.count(), items.count()
    nu, ni = _blocks_for(spark, n_users, False), _blocks_for(spark, n_items, False)
    if most_rows:
        nu, ni = max(nu, math.ceil(n_users / most_rows)), max(ni, math.ceil(n_items / most_rows))
    ublk = F.pmod(F.xxhash64("id"), F.lit(nu)).cast("int")
    iblk = F.pmod(F.xxhash64("id"), F.lit(ni)).cast("int")
    left = users.withColumn("bi", ublk).withColumn("bj", F.explode(F.sequence(F.lit(0), F.lit(ni - 1)))).select(
        "bi", "bj", F.col("id").alias("lid"), F.col("vec").alias("lvec"), F.lit(None).cast("long").alias("seen")
    )
    if seen is not None:
        marks = seen.select(
            F.pmod(F.xxhash64(F.col("uid")), F.lit(nu)).cast("int").alias("bi"),
            F.pmod(F.xxhash64(F.col("mid")), F.lit(ni)).cast("int").alias("bj"),
            F.col("uid").alias("lid"),
            F.lit(None).cast("array<double>").alias("lvec"),
            F.col("mid").alias("seen"),
        ).distinct()
        left = left.unionByName(marks)
    right = items.withColumn("r_bj", iblk).withColumn("r_bi", F.explode(F.sequence(F.lit(0), F.lit(nu - 1)))).select(
        "r_bi", "r_bj", F.col("id").alias("rid"), F.col("vec").alias("rvec")
    )
    return left, right


def _row_top_k(r: np.ndarray, c: np.ndarray, v: np.ndarray, k: int):
    """Keep, per row, the entries at least as good as its k-th best (minus the slack)."""
    if len(r) == 0:
        return r, c, v
    order = np.lexsort((-v, r))
    r, c, v = r[order], c[order], v[order]
    starts = np.r_[0, np.flatnonzero(np.diff(r)) + 1]
    counts = np.diff(np.r_[starts, len(r)])
    kth = np.full(len(starts), -np.inf)
    full = counts >= k
    kth[full] = v[(starts + k - 1)[full]]
    keep = v >= np.repeat(kth, counts) - _SLACK
    return r[keep], c[keep], v[keep]


class _Best:
    """The ``k`` best columns (and ties) of each row of ``left @ right.T`` above ``least``, found chunk by chunk of columns.

    Products are made in single precision.  Only entries that may reach the list by these are
    computed again in double precision, so the result is that of double precision.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, k: int, least: float):
        self.left, self.right, self.k, self.bar = left, right, k, np.full(len(left), least)
        lengths, longest = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1).max(initial=0.0)
        single = lengths.max(initial=0.0) * longest < 1e30
        self.type = np.float32 if single else np.float64
        # Bound on what single precision changes in a row's scores.
        self.blur = lengths * longest * (left.shape[1] + 4) * 2.0**-23
        self.rows_of = left.astype(self.type)
        self.rows = self.cols = np.array([], dtype=np.int64)
        self.vals = np.array([])
        self.new: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, first_col: int, without: tuple[np.ndarray, np.ndarray]) -> None:
        """Take in the chunk of columns from ``first_col``, except the entries ``without`` (rows and columns of the chunk)."""
        chunk = self.right[first_col : first_col + CHUNK_ROWS]
        scores = self.rows_of @ chunk.astype(self.type).T
        scores[without] = -np.inf
        if not self.new and not len(self.rows) and scores.shape[1] > self.k:
            self.bar = np.maximum(self.bar, np.partition(scores, scores.shape[1] - self.k, axis=1)[:, scores.shape[1] - self.k] - self.blur)
        near = (self.bar - self.blur - _SLACK).astype(self.type)
        i, j = np.divmod(np.flatnonzero(scores > near[:, None]), max(1, scores.shape[1]))  # faster than nonzero in two dimensions
        exact = np.einsum("ij,ij->i", self.left[i], chunk[j])
        keep = exact > self.bar[i] - _SLACK
        self.new.append((i[keep], j[keep] + first_col, exact[keep]))
        # Cutting the lists takes a sort, so it waits until they have doubled.
        if sum(len(rows) for rows, _, _ in self.new) > len(self.rows):
            self.cut()

    def cut(self) -> None:
        """Bring ``rows``, ``cols`` and ``vals`` up to date with all chunks taken in."""
        r, c, v = (np.concatenate(parts) for parts in zip((self.rows, self.cols, self.vals), *self.new))
        self.new = []
        if len(r) == 0:
            return
        self.rows, self.cols, self.vals = r, c, v = _row_top_k(r, c, v, self.k)
        starts = np.r_[0, np.flatnonzero(np.diff(r)) + 1]
        full = starts[np.diff(np.r_[starts, len(r)]) >= self.k]
        self.bar[r[full]] = np.maximum(self.bar[r[full]], v[full + self.k - 1])


def _nearest_kernel(k: int, threshold: float):
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return _empty_edges()
        la, ra = left["lid"].to_numpy(np.int64), right["rid"].to_numpy(np.int64)
        L, R = (side / np.linalg.norm(side, axis=1, keepdims=True) for side in (_stack(left["lvec"]), _stack(right["rvec"])))
        out = []
        for i0 in _chunks(len(la)):
            li = la[i0 : i0 + CHUNK_ROWS]
            best = _Best(L[i0 : i0 + CHUNK_ROWS], R, k, threshold)
            for j0 in _chunks(len(ra)):
                best.add(j0, np.nonzero(li[:, None] == ra[None, j0 : j0 + CHUNK_ROWS]))
            best.cut()
            out.append(pd.DataFrame({"a": li[best.rows], "b": ra[best.cols], "score": best.vals}))
        return pd.concat(out, ignore_index=True)

    return run


def nearest_items(vecs: DataFrame, k: int, threshold: float = 0.6) -> DataFrame:
    """The first ``k`` edges of each id in :func:`similarity_edges`: ``(mid, rank, other_mid, score)``.

    Every pair of blocks returns at most ``k`` (plus ties) candidates per id, so the number
    of edges above ``threshold`` does not matter.
    """
    left, right = _bipartite(vecs, vecs)
    raw = left.groupBy("bi", "bj").cogroup(right.groupBy("r_bi", "r_bj")).applyInPandas(_nearest_kernel(k, threshold), _EDGE_SCHEMA)
    edges = _finish_edges(raw, threshold, ranked=False)
    return rank_within(edges, ["mid"], [F.col("score").desc(), F.col("other_mid").asc()], k).select("mid", "rank", "other_mid", "score")


def _dot_kernel(mode: str, k: int):
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return _empty_edges()
        vec_rows = left[left["seen"].isna()]
        if vec_rows.empty:
            return _empty_edges()
        ua, ia = vec_rows["lid"].to_numpy(np.int64), right["rid"].to_numpy(np.int64)
        U, I = _stack(vec_rows["lvec"]), _stack(right["rvec"])
        marks = left[left["seen"].notna()]
        mr = mc = np.array([], dtype=np.int64)
        if not marks.empty:
            urow = pd.Series(np.arange(len(ua)), index=ua)
            icol = pd.Series(np.arange(len(ia)), index=ia)
            m = marks[marks["lid"].isin(urow.index) & marks["seen"].isin(icol.index)]
            mr = urow[m["lid"].to_numpy()].to_numpy()
            mc = icol[m["seen"].astype(np.int64).to_numpy()].to_numpy()
        out = []
        for i0 in _chunks(len(ua)):
            Ui = U[i0 : i0 + CHUNK_ROWS]
            if mode == "all":
                for j0 in _chunks(len(ia)):
                    S = Ui @ I[j0 : j0 + CHUNK_ROWS].T
                    here, there = ua[i0 : i0 + CHUNK_ROWS], ia[j0 : j0 + CHUNK_ROWS]
                    out.append(pd.DataFrame({"a": np.repeat(here, len(there)), "b": np.tile(there, len(here)), "score": S.ravel()}))
                continue
            best = _Best(Ui, I, k, 0.0)  # only positive (after rounding) predictions count
            for j0 in _chunks(len(ia)):
                sel = (mr >= i0) & (mr < i0 + CHUNK_ROWS) & (mc >= j0) & (mc < j0 + CHUNK_ROWS)
                best.add(j0, (mr[sel] - i0, mc[sel] - j0))
            best.cut()
            out.append(pd.DataFrame({"a": ua[i0 + best.rows], "b": ia[best.cols], "score": best.vals}))
        return pd.concat(out, ignore_index=True) if out else _empty_edges()

    return run


def predict_all_pairs(users: DataFrame, items: DataFrame) -> DataFrame:
    """``(uid, mid, prediction)`` for every user and item: the dot product, rounded to six decimals."""
    # A group returns a row for each of its pairs, so its blocks are no larger than one product.
    left, right = _bipartite(users, items, most_rows=CHUNK_ROWS)
    raw = left.groupBy("bi", "bj").cogroup(right.groupBy("r_bi", "r_bj")).applyInPandas(_dot_kernel("all", 0), _EDGE_SCHEMA)
    return raw.select(F.col("a").alias("uid"), F.col("b").alias("mid"), round6(F.col("score")).alias("prediction"))


def top_k_items(users: DataFrame, items: DataFrame, k: int = 20, seen: DataFrame | None = None) -> DataFrame:
    """Each user's ``k`` best items by dot product, keeping rounded scores above zero.

    When ``seen`` ``(uid, mid)`` is given those pairs are removed inside the kernel, before
    the cut to ``k``.  Every block pair returns at most ``k`` (plus ties) candidates per
    user; a per-user window then takes the final ``k`` (score descending, then mid).
    """
    left, right = _bipartite(users, items, seen)
    raw = left.groupBy("bi", "bj").cogroup(right.groupBy("r_bi", "r_bj")).applyInPandas(_dot_kernel("topk", k), _EDGE_SCHEMA)
    scored = raw.select(F.col("a").alias("uid"), F.col("b").alias("mid"), round6(F.col("score")).alias("score")).filter(F.col("score") > 0)
    return rank_within(scored, ["uid"], [F.col("score").desc(), F.col("mid").asc()], k).select("uid", "rank", "mid", "score")
