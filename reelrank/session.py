"""Session helpers: where jobs keep their stored tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; it is read from the session.
    Only a local session without the setting gets a private folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running reelrank jobs")
    root = tempfile.mkdtemp(prefix="reelrank-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "reelrank", job, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint root and continue from it.

    Used for intermediate tables read by several branches of a plan: the branches then
    read one stored copy instead of each recomputing it, and the lineage is cut, so a lost
    executor does not send the job back to the start.  The table is computed once and
    written columnar, which is cheaper than an RDD checkpoint (that computes it twice).
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "reelrank", "stored", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)
