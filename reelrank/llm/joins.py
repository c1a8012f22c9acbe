"""Joins of whole texts with small facts about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import materialize

BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 64 << 20  # as stored, which is a fraction of their size in memory


def small(facts: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``facts`` (a few numbers a row) stored, and sent to every executor if they are few enough.

    Texts then need no shuffle; beyond ``most_rows`` or BROADCAST_BYTES the join is an ordinary one.
    """
    stored = materialize(facts)
    size = stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(stored) if size <= BROADCAST_BYTES and stored.count() <= most_rows else stored
