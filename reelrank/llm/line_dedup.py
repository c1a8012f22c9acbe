"""Drops lines that many documents repeat, with an index of line hashes that grows batch by batch.

The index is a few sorted runs, each holding the lines of one or more batches with the number of
documents they stand in.  A new batch is merged against the runs: a line whose outcome they
already settle is left out, and the rest becomes a run of its own.  Once a level holds FANOUT
runs they are merged into one of the next level, so a line is rewritten few times and looked
up in few runs.  All runs lie in the same hash buckets, so none of them is shuffled for a lookup.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.joins import small
from reelrank.llm.words import encoded
from reelrank.session import materialize, new_run_dir
from reelrank.sources.bucketed import write_bucketed
from reelrank.sources.tables import read_table

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5
FANOUT = 3
BATCHES = 6
WHITE_SPACE = b" \t\n\v\f\r"


def _line_key(line: bytes) -> bytes | None:
    """128-bit hash of a line without outer white space, A-Z as a-z; null for a short line."""
    key = line.strip(WHITE_SPACE)
    if len(key) < MIN_CHARACTERS or not key.isascii() and len(key.decode()) < MIN_CHARACTERS:
        return None
    return xxhash.xxh3_128_digest(key.lower())


def _row_key() -> Column:
    """Tells rows apart that share an id or have none; rows equal in id and text are treated alike anyway."""
    return F.xxhash64("doc_id", "text")


def long_lines(docs: DataFrame) -> DataFrame:
    """``key`` of the row, ``doc_id`` and ``line`` (a hash) of each distinct long line of each row of ``docs``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for where, data in encoded(batch.column("text").to_pylist()):
                found = [set(map(_line_key, text.split(b"\n"))) - {None} for text in data]
                owner = np.repeat(np.arange(where.start, where.stop), [len(x) for x in found])
                lines = pa.array([line for own in found for line in own], pa.binary())
                keys, ids = (batch.column(name).take(pa.array(owner)) for name in ("key", "doc_id"))
                yield pa.RecordBatch.from_arrays([keys, ids, lines], names=["key", "doc_id", "line"])

    return docs.select(_row_key().alias("key"), F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "key long, doc_id long, line binary")


class LineIndex:
    """For each long line, in how many documents it stands (``n``) and the largest of their ids (``last``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []  # the runs' folders, by level
        self.runs: dict[str, DataFrame] = {}

    def add(self, lines: DataFrame) -> None:
        """Count the ``lines`` of a batch of documents that are not in the index yet."""
        new = lines.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))
        for run in self._current():
            # Often enough already, and kept in a later document: this batch changes nothing.
            settled = self.runs[run].where(F.col("n") >= MIN_DOCUMENTS).select(F.col("line").alias("known"), F.col("last").alias("kept_in"))
            new = new.join(settled, (F.col("line") == F.col("known")) & (F.col("kept_in") >= F.coalesce("last", "kept_in")), "left_anti")
        self._store(new, 0)

    def _current(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _store(self, lines: DataFrame, level: int) -> None:
        path = os.path.join(self.path, f"run-{len(self.runs)}")
        self.runs[path] = write_bucketed(lines, path, ["line"], self.buckets)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._store(self._merged(full), level + 1)

    def _merged(self, runs: list[str]) -> DataFrame:
        together = self.spark.read.schema("line binary, n long, last long").parquet(*runs)
        return together.groupBy("line").agg(F.sum("n").alias("n"), F.max("last").alias("last"))

    def repeated(self) -> DataFrame:
        """``line`` and ``last`` of the lines that enough documents hold."""
        return self._merged(self._current()).where(F.col("n") >= MIN_DOCUMENTS).select("line", "last")


def _without(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    """The texts without the lines whose hashes are ``dropped``; null texts are left alone."""
    rows = []
    for text, gone in zip(texts, dropped):
        if text is None:
            rows.append((None, 0))
            continue
        gone = set(gone)
        lines = text.encode().split(b"\n")
        kept = [line for line in lines if _line_key(line) not in gone]
        rows.append((b"\n".join(kept).decode(), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_dropped"])


def without_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``, any others) with its repeated lines dropped.

    A line of MIN_CHARACTERS or more, white space at its ends and the case of A-Z apart, that
    stands in MIN_DOCUMENTS or more rows stays in the row of the largest ``doc_id`` only; all
    its places there stay.  Rows that share an id count one by one and are treated alike; rows
    without an id come before all others, and if only such rows hold a line, they all keep it.
    A null text is an empty one.

    Returns ``row`` (the row as it was), ``text`` (what is left), ``n_lines`` (before) and
    ``n_dropped``.  The index takes the rows in ``batches``, largest ids first, so that later
    ones find most of their repeated lines settled.
    """
    spark = docs.sparkSession
    lines = materialize(long_lines(docs))
    index = LineIndex(spark, new_run_dir(spark, "line_runs"))
    cuts = docs.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    for low, high in zip([*reversed(sorted(set(cuts))), None], [None, *reversed(sorted(set(cuts)))]):
        above = F.lit(True) if low is None else F.col("doc_id") > low
        below = F.lit(True) if high is None else F.coalesce(F.col("doc_id") <= high, F.lit(True))
        index.add(lines.where(above & below))

    repeated = small(index.repeated().where("last is not null").withColumnRenamed("line", "repeated"))
    gone = lines.join(repeated, F.col("line") == F.col("repeated")).where(F.coalesce(F.col("doc_id") < F.col("last"), F.lit(True)))
    gone = small(gone.groupBy(F.col("key").alias("of_row")).agg(F.collect_set("line").alias("dropped")))
    keyed = docs.select(F.struct("*").alias("row"), _row_key().alias("key"))
    rows = keyed.join(gone, F.col("key") == F.col("of_row"), "left")
    # Only texts that lose lines are sent to Python.
    text = F.coalesce("row.text", F.lit(""))
    without = F.pandas_udf(_without, "text string, n_dropped long")
    rows = rows.select("row", text.alias("text"), without(F.when(F.col("dropped").isNotNull(), text), "dropped").alias("left"))
    n_lines = F.length("text") - F.length(F.translate("text", "\n", "")) + 1
    return rows.select("row", F.coalesce("left.text", "text").alias("text"), n_lines.cast("long").alias("n_lines"), "left.n_dropped")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every row of ``documents`` without lines that five or more of them repeat."""
    left = without_repeated_lines(read_table(spark, folder, "documents"))
    return left.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
