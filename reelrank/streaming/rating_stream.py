"""Streaming jobs over the service log: event ingestion and live per-user lists.

Both jobs run ``foreachBatch`` with a checkpoint.  Every micro-batch writes its output
under its own ``batch_id`` folder with overwrite, and a commit marker is written last, so a
batch replayed after a failure rewrites the same files and a restart resumes from the
checkpointed offsets: nothing is written twice and nothing is lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelrank.operators.content import FilmGroups
from reelrank.operators.stream_scoring import user_stream_lists
from reelrank.schemas import RATING_LOG, RECS
from reelrank.sources.rating_log import extract_rating_events, parse_rating_events

# Events are stored in this many uid buckets, so a batch reads back only its users' buckets.
EVENT_BUCKETS = 64


def read_stream(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet", options: dict | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a stream of its files: a folder, or a single file."""
    reader = spark.readStream.format(fmt).options(**(options or {})).schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A file source watches a folder: a single file is read as its folder, filtered to its name.
    status = spark._jvm.org.apache.hadoop.fs.Path(path)
    if status.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(status).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))
    return reader.load(path)


def read_rating_stream(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """The service log as a stream of ``(log_offset, value)`` lines.

    A file source by default; a message-bus format (such as ``kafka``) can be passed with
    its ``options``, after which ``log_offset`` and ``value`` must be projected by the caller.
    """
    if fmt in ("parquet", "json", "csv", "orc"):
        return read_stream(spark, path, RATING_LOG, fmt, options, files_per_trigger)
    return spark.readStream.format(fmt).options(**(options or {})).load(path)


def _write_events(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Store the batch's accepted events (bucketed by uid) and its rejected payloads.

    Returns the accepted events with their ``bucket``; the caller unpersists it.
    """
    accepted, rejected = parse_rating_events(extract_rating_events(batch))
    accepted = accepted.withColumn("bucket", F.pmod(F.xxhash64("uid"), F.lit(EVENT_BUCKETS)).cast("int")).persist()
    accepted.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(out, "events", f"batch_id={batch_id}"))
    rejected.write.mode("overwrite").parquet(os.path.join(out, "quarantine", f"batch_id={batch_id}"))
    return accepted


def _mark(out: str, batch_id: int) -> str:
    return os.path.join(out, "commits", f"batch_id={batch_id}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def _committed(spark: SparkSession, out: str, batch_id: int) -> bool:
    return _exists(spark, _mark(out, batch_id))


def _commit(spark: SparkSession, out: str, batch_id: int) -> None:
    spark.createDataFrame([(True,)], "committed boolean").write.mode("overwrite").parquet(_mark(out, batch_id))


def _committed_batches(spark: SparkSession, out: str) -> list[int]:
    path = os.path.join(out, "commits")
    if not _exists(spark, path):
        return []
    return [int(r.batch_id) for r in spark.read.parquet(path).select("batch_id").distinct().collect()]


REJECTS = "log_offset long, payload string, reason string"
_EVENT_COLUMNS = "seq long, uid long, mid long, score double, ts long"


def _snapshot_dir(out: str, upto: int) -> str:
    return os.path.join(out, "snapshots", f"upto={upto}")


def _latest_snapshot(spark: SparkSession, out: str, upto: int | None = None) -> int | None:
    path = os.path.join(out, "snapshot_commits")
    if not _exists(spark, path):
        return None
    done = [int(r.upto) for r in spark.read.parquet(path).select("upto").distinct().collect()]
    done = [d for d in done if upto is None or d <= upto]
    return max(done) if done else None


def _stored_events(spark: SparkSession, out: str, upto: int | None = None) -> DataFrame:
    """Stored events ``(seq, uid, mid, score, ts, bucket)``: the newest compacted snapshot,
    plus the batches committed after it (and batch ``upto`` itself, being written)."""
    snap = _latest_snapshot(spark, out, upto)
    path = os.path.join(out, "events")
    done = [b for b in _committed_batches(spark, out) if (upto is None or b <= upto) and (snap is None or b > snap)]
    if upto is not None:
        done.append(upto)
    frames = [os.path.join(path, f"batch_id={b}") for b in sorted(set(done)) if _exists(spark, os.path.join(path, f"batch_id={b}"))]
    parts = []
    if frames:
        schema = f"{_EVENT_COLUMNS}, batch_id int, bucket int"
        parts.append(spark.read.schema(schema).option("basePath", path).parquet(*frames).drop("batch_id"))
    if snap is not None:
        snap_events = os.path.join(_snapshot_dir(out, snap), "events")
        parts.append(spark.read.schema(f"{_EVENT_COLUMNS}, bucket int").option("basePath", snap_events).parquet(snap_events))
    if not parts:
        return spark.createDataFrame([], f"{_EVENT_COLUMNS}, bucket int")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def compact(spark: SparkSession, out: str) -> int | None:
    """Fold every committed batch into one snapshot of events and current lists.

    Later reads start from the snapshot and only list the batches committed after it, so
    their cost no longer grows with the number of past micro-batches.  The snapshot is
    written to its own folder and committed by a marker written last; a compaction that
    stops half-way leaves the previous state in use.  Batch folders are left in place for
    the storage's retention rules.  Returns the last batch folded in.
    """
    batches = _committed_batches(spark, out)
    if not batches:
        return None
    upto = max(batches)
    newest = _latest_snapshot(spark, out)
    if newest is not None and newest >= upto:
        return newest  # nothing new; a committed snapshot is never written again
    target = _snapshot_dir(out, upto)
    events = _stored_events(spark, out, upto=None).dropDuplicates(["seq"])
    events.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(target, "events"))
    if _exists(spark, os.path.join(out, "lists")):
        latest_lists(spark, out).write.mode("overwrite").parquet(os.path.join(target, "lists"))
    spark.createDataFrame([(True,)], "committed boolean").write.mode("overwrite").parquet(
        os.path.join(out, "snapshot_commits", f"upto={upto}")
    )
    return upto


def read_events(spark: SparkSession, out: str) -> DataFrame:
    """All accepted events of committed batches, each ``seq`` once."""
    return _stored_events(spark, out).select("seq", "uid", "mid", "score", "ts").dropDuplicates(["seq"])


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The rejected payloads of committed batches, each line once however often it was delivered."""
    path = os.path.join(out, "quarantine")
    folders = [os.path.join(path, f"batch_id={b}") for b in _committed_batches(spark, out)]
    if not folders:
        return spark.createDataFrame([], REJECTS)
    return spark.read.schema(REJECTS).parquet(*folders).dropDuplicates(["log_offset"])


def ingest_rating_log(lines: DataFrame, out: str, available_now: bool = True, interval: str = "2 seconds") -> StreamingQuery:
    """Parse the log stream into an events table under ``out`` with a quarantine of bad payloads."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _committed(spark, out, batch_id):
            return
        _write_events(batch, batch_id, out).unpersist()
        _commit(spark, out, batch_id)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(out, "_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _lists_dir(out: str, batch_id: int) -> str:
    return os.path.join(out, "lists", f"batch_id={batch_id}")


def latest_lists(spark: SparkSession, out: str) -> DataFrame:
    """The current per-user lists: for each user, the list of the newest committed batch
    that touched the user (batches write only the lists they change), over the newest
    compacted snapshot."""
    schema = f"uid long, recs {RECS.simpleString()}"
    snap = _latest_snapshot(spark, out)
    versions = sorted(b for b in _committed_batches(spark, out) if snap is None or b > snap)
    paths = [_lists_dir(out, b) for b in versions if _exists(spark, _lists_dir(out, b))]
    parts = []
    if paths:
        parts.append(spark.read.schema(f"{schema}, batch_id long").option("basePath", os.path.join(out, "lists")).parquet(*paths))
    if snap is not None and _exists(spark, os.path.join(_snapshot_dir(out, snap), "lists")):
        parts.append(spark.read.schema(schema).parquet(os.path.join(_snapshot_dir(out, snap), "lists")).withColumn("batch_id", F.lit(snap).cast("long")))
    if not parts:
        return spark.createDataFrame([], schema)
    deltas = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return deltas.groupBy("uid").agg(F.max_by("recs", "batch_id").alias("recs"))


def stream_recommendations(
    lines: DataFrame, history: DataFrame, groups: FilmGroups, out: str, available_now: bool = True, interval: str = "2 seconds"
) -> StreamingQuery:
    """Keep every user's re-ranked list current from the log stream.

    The rating ``history``'s seen pairs are stored once, bucketed by uid.  Per micro-batch:
    store the batch's events, find the users it touches, recompute those users' lists from
    all their stored events and seen pairs (reading only their uid buckets) and the
    stored ``groups`` of similar films (the same for the whole run), and write the new
    lists of those users only.  Readers take each user's list
    from the newest committed batch that touched the user (:func:`latest_lists`), so a
    batch costs in proportion to its users, not to the whole list table.
    """

    spark = lines.sparkSession
    seen_path = os.path.join(out, "seen_history")
    if not _exists(spark, os.path.join(seen_path, "_SUCCESS")):
        # The history's seen pairs, bucketed by uid like the events, stored once per state
        # folder: a micro-batch then reads only its users' buckets, never the whole history.
        (
            history.select("uid", "mid").distinct()
            .withColumn("bucket", F.pmod(F.xxhash64("uid"), F.lit(EVENT_BUCKETS)).cast("int"))
            .write.mode("overwrite").partitionBy("bucket").parquet(seen_path)
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _committed(spark, out, batch_id):
            return
        new_events = _write_events(batch, batch_id, out)
        touched = new_events.select("uid", "bucket").distinct()
        buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
        if buckets:
            stored = _stored_events(spark, out, upto=batch_id)
            mine = (
                stored.filter(F.col("bucket").isin(buckets))
                .join(touched.select("uid"), "uid", "left_semi")
                .select("seq", "uid", "mid", "score", "ts")
                .dropDuplicates(["seq"])
            )
            users = touched.select("uid").distinct()
            seen = (
                spark.read.schema("uid long, mid long, bucket int").option("basePath", seen_path).parquet(seen_path)
                .filter(F.col("bucket").isin(buckets))
                .join(users, "uid", "left_semi")
            )
            fresh = user_stream_lists(mine, seen, groups)
            # Only the touched users' lists are written; each replaces that user's list whole.
            fresh.write.mode("overwrite").parquet(_lists_dir(out, batch_id))
        new_events.unpersist()
        _commit(spark, out, batch_id)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", os.path.join(out, "_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
