"""Table access for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.tables import read_table


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Typed scan of the stored table ``name`` in ``folder``."""
    return read_table(spark, folder, name)
