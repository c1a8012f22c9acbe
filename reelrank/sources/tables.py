"""The table store: typed scans of stored tables and clustered, versioned writes."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (one Parquet file or folder per table)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Full typed scan of a stored table.  Parquet keeps filters and column pruning at the scan.

    ``schema`` defaults to the known schema of ``name``; other formats (``json``, ``orc``,
    or a connector format) are passed through with their ``options``.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    schema = schema or schemas.SCHEMAS.get(name)
    if schema is not None and fmt != "parquet":
        reader = reader.schema(schema)
    df = reader.load(table_path(folder, name) if fmt == "parquet" else os.path.join(folder, name))
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def write_table(df: DataFrame, path: str, cluster_by: Sequence[str] = (), fmt: str = "parquet", partitions: int | None = None) -> str:
    """Replace the table at ``path`` with ``df``, clustered on ``cluster_by``.

    Range-partitioning on the cluster keys and sorting within files gives each file a narrow
    min/max range, so key lookups skip most files.  Writers use a fresh ``path`` per run
    and commit with Spark's success marker, so a rerun never mixes versions.
    """
    out = df
    if cluster_by:
        out = out.repartitionByRange(partitions, *cluster_by) if partitions else out.repartitionByRange(*cluster_by)
        out = out.sortWithinPartitions(*cluster_by)
    out.write.mode("overwrite").format(fmt).save(path)
    return path
