"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang the larger (or else the smaller) neighbours of each node on its smallest neighbour."""
    links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    # A stored table, so that the join can split a node with very many links.
    least = materialize(links.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("least")))
    joined = links.join(least, F.col("a") == F.col("node"))
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node in ``a`` or ``b``.

    Rows with a null end or two equal ends link nothing.  Every round stores its links, which
    never outnumber those of the round before by more than the nodes.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state, links = None, materialize(ordered.distinct())
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, links = now, materialize(_star(_star(links, large=True), large=False))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
