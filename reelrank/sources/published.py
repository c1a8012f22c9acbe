"""Tables that one job stores and others read, replaced together.

A job writes its tables into a folder of their own.  Only then does one small file, moved into
place in a single step, name that folder as the current version.  Readers see all tables of the
old version or all of the new one, and a job that stops half-way changes nothing for them.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.session import checkpoint_root
from reelrank.sources.bucketed import read_bucketed, write_bucketed
from reelrank.sources.tables import table_path

MAX_BUCKETS = 64


class Version:
    """The tables of one version, by name."""

    def __init__(self, spark: SparkSession, folder: str, inputs: str, tables: dict[str, dict]):
        self.spark, self.folder, self.inputs, self.tables = spark, folder, inputs, tables

    def write(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Store ``df`` as table ``name``, ready to be joined by ``keys`` without a shuffle, and read it back."""
        buckets = min(MAX_BUCKETS, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        table = write_bucketed(df, os.path.join(self.folder, name), keys, buckets)
        self.tables[name] = {"schema": table.schema.json(), "keys": list(keys), "buckets": buckets}
        return table

    def read(self, name: str) -> DataFrame:
        table = self.tables[name]
        schema = StructType.fromJson(json.loads(table["schema"]))
        return read_bucketed(self.spark, os.path.join(self.folder, name), schema, table["keys"], table["buckets"])


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, which may be one that only Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def _written(spark: SparkSession, table: str) -> str:
    """Changes whenever the table at this path is written anew."""
    path, files = _hadoop_path(spark, table)
    return f"{files.getFileStatus(path).getModificationTime()}-{files.getContentSummary(path).getLength()}"


def _root(spark: SparkSession, folder: str) -> str:
    return os.path.join(checkpoint_root(spark), "reelrank", "published", hashlib.sha256(folder.encode()).hexdigest()[:16])


def stream_folder(spark: SparkSession, folder: str, job: str, source: str, inputs: Sequence[str]) -> str:
    """Where a streaming ``job`` over table ``source`` in ``folder`` keeps its state, the same on every call.

    Once one of ``inputs`` is loaded anew, the job starts afresh; also when ``source`` is a single
    file and is replaced, as a stream takes a file for read by its name.
    """
    path, files = _hadoop_path(spark, table_path(folder, source))
    states = [_written(spark, table_path(folder, name)) for name in [*inputs, *([source] if files.getFileStatus(path).isFile() else [])]]
    return os.path.join(_root(spark, folder), job, hashlib.sha256(" ".join(states).encode()).hexdigest()[:16])


class Publication:
    """The versions that ``job`` publishes for the service whose loaded tables are in ``folder``.

    ``inputs`` names those of the loaded tables that the job's own tables follow from: once one
    of them is replaced, the published version no longer counts as current.
    """

    def __init__(self, spark: SparkSession, folder: str, job: str, inputs: Sequence[str]):
        self.spark = spark
        self.root = os.path.join(_root(spark, folder), job)
        self.pointer = os.path.join(self.root, "current")
        self.input_paths = [table_path(folder, name) for name in inputs]

    def _input_state(self) -> str:
        return " ".join(_written(self.spark, path) for path in self.input_paths)

    def current(self) -> Version | None:
        """The version to read, if there is one that follows from the loaded tables as they are now."""
        path, files = _hadoop_path(self.spark, self.pointer)
        if not files.exists(path):
            return None
        version = json.loads(self.spark.read.text(self.pointer, wholetext=True).first()[0])
        return Version(self.spark, **version) if version["inputs"] == self._input_state() else None

    @contextmanager
    def new_version(self) -> Iterator[Version]:
        """A version to write tables to, which becomes the current one if the block ends without an error."""
        version = Version(self.spark, os.path.join(self.root, uuid.uuid4().hex), self._input_state(), {})
        yield version
        path, files = _hadoop_path(self.spark, f"{version.folder}.json")
        out = files.create(path)
        out.write(bytearray(json.dumps({"folder": version.folder, "inputs": version.inputs, "tables": version.tables}).encode()))
        out.close()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        replace = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
        replace[0] = getattr(hadoop, "Options$Rename").OVERWRITE
        hadoop.FileContext.getFileContext(path.toUri(), self.spark._jsc.hadoopConfiguration()).rename(path, _hadoop_path(self.spark, self.pointer)[0], replace)
