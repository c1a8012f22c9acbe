"""Tables stored in hash buckets, so that joins and aggregates by their key need no shuffle of them.

Do not aggregate a union of such tables by their key: Spark 4.1 takes the union for bucketed as
well, but reads the buckets of its tables in separate tasks.  Read their folders as plain Parquet
instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_bucketed(df: DataFrame, path: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Store ``df`` at the new folder ``path`` in ``buckets`` sorted buckets of ``keys``, and read it back."""
    name = f"bucketed_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, *keys).write.format("parquet").option("path", path)
    writer.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name)
    return _released(df.sparkSession, name)


def read_bucketed(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], buckets: int) -> DataFrame:
    """The table that ``write_bucketed`` stored at ``path``, in any later session."""
    name = f"bucketed_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    by = ", ".join(f"`{k}`" for k in keys)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{location}'")
    return _released(spark, name)


def _released(spark: SparkSession, name: str) -> DataFrame:
    """The table as a DataFrame, with its catalog entry dropped: the files stay, and the plan knows their buckets."""
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table
