"""The live loop: rating requests applied as they arrive, and lists and statistics kept current from them.

One stream applies the requests.  Spark keeps per member which requests were applied, the queue of
recent ratings, and each rated film's first and last request, so that a request delivered twice
counts once and late ones find their place.  Every applied request becomes one row of the
``applied`` table, which Spark's file sink writes exactly once.  Further streams read that table:
one refreshes the lists of the members it names, one carries the changes into the film statistics.
Their batches write a folder each, and write the same folder again when they are repeated.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from reelrank.functions.ranking import pack_lists, rank_within
from reelrank.functions.time import year_month
from reelrank.operators.content import FilmGroups
from reelrank.operators.members import RATING_QUEUE_LENGTH, normalize_rating_requests
from reelrank.operators.stream_scoring import stream_candidates, stream_scores
from reelrank.schemas import RECS
from reelrank.sources.rating_log import parse_rating_events

# The processor travels with its tasks, so executors need no install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
REQUESTS = "request_id long, username string, mid long, stars10 int, ts_ms long"
# ``old_`` and ``new_``: what the member's live rating of the film was before the request and is after it.
# ``queue`` stands in a member's last row of a batch only; ``turn`` counts the member's requests.
APPLIED = (
    "request_id long, uid long, mid long, score double, ts long, ts_ms long, old_score double, old_ts long, "
    f"new_score double, new_ts long, turn long, queue {RECS.simpleString()}"
)
APPLIED_ROW = Row(*[part.split()[0] for part in APPLIED.split(", ")])
LISTS = f"uid long, trigger_mid long, turn long, recs {RECS.simpleString()}"
CORRECTIONS = "yearmonth int, mid long, rating_count long, score_sum double"


class RequestState(StatefulProcessor):
    """Applies a member's requests, in whatever order and however often they arrive."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.applied = handle.getMapState("applied", "request_id long", "turn long")
        self.films = handle.getMapState("films", "mid long", "first_ms long, first_id long, last_ms long, last_id long, score double")
        self.queue = handle.getValueState("queue", "ts_ms array<long>, request_ids array<long>, mids array<long>, scores array<double>, turn long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        # Every look into the state is a call to the JVM: a member without a queue has nothing else stored,
        # and each film is read and written once for all requests of a batch.
        known = self.queue.exists()
        *held, turn = self.queue.get() if known else ([], [], [], [], 0)
        queue, out, taken, films = list(zip(*held)), [], set(), {}
        for r in rows:
            if r.request_id in taken or (known and self.applied.containsKey((r.request_id,))):
                continue
            turn += 1
            taken.add(r.request_id)
            self.applied.updateValue((r.request_id,), (turn,))
            this = (int(r.ts_ms), int(r.request_id))
            if r.mid in films:
                old = films[r.mid]
            else:
                old = self.films.getValue((r.mid,)) if known and self.films.containsKey((r.mid,)) else None
            first, last, score = (tuple(old[0:2]), tuple(old[2:4]), old[4]) if old else (this, this, r.score)
            first = min(first, this)
            last, score = max((last, score), (this, r.score))
            films[r.mid] = (*first, *last, score)
            queue.append((*this, int(r.mid), float(r.score)))
            before = (old[4], old[0] // 1000) if old else (None, None)
            out.append((r.request_id, key[0], r.mid, r.score, r.ts_ms // 1000, r.ts_ms, *before, score, first[0] // 1000, turn, None))
        for mid, film in films.items():
            self.films.updateValue((mid,), film)
        if out:
            queue = sorted(queue, reverse=True)[:RATING_QUEUE_LENGTH]
            self.queue.update((*map(list, zip(*queue)), turn))
            out[-1] = (*out[-1][:-1], [Row(mid=mid, score=score) for _, _, mid, score in queue])
            yield from (APPLIED_ROW(*values) for values in out)

    def close(self) -> None:
        pass


@contextmanager
def _state_in_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which spills to disk."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def apply_requests(requests: DataFrame, members: DataFrame, out: str) -> StreamingQuery:
    """Apply the stream ``requests`` of known ``members`` and add a row for each to the ``applied`` table in ``out``."""
    changes = normalize_rating_requests(requests, members)
    applied = changes.groupBy("uid").transformWithState(RequestState(), APPLIED, "append", "none")
    message = F.concat_ws("|", "uid", "mid", "score", "ts").alias("value")
    sink = applied.select("*", message).writeStream.format("parquet").option("path", os.path.join(out, "applied"))
    with _state_in_rocksdb(requests.sparkSession):
        return sink.option("checkpointLocation", os.path.join(out, "checkpoints", "applied")).trigger(availableNow=True).start()


def applied_requests(spark: SparkSession, out: str) -> DataFrame:
    """Every applied request, with the message ``uid|mid|score|ts`` published for it as ``value``."""
    return spark.read.schema(f"{APPLIED}, value string").parquet(os.path.join(out, "applied"))


def _follow(spark: SparkSession, out: str, job: str, handle, files_per_trigger: int | None) -> StreamingQuery:
    """Hand each batch of new applied requests to ``handle(batch, folder)``, which writes that folder."""
    reader = spark.readStream.schema(f"{APPLIED}, value string")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        handle(batch, os.path.join(out, job, f"batch_id={batch_id}"))
        batch.unpersist()

    # There may be no batch at all, but there is always a folder to read.
    target = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(out, job))
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)
    writer = reader.parquet(os.path.join(out, "applied")).writeStream.foreachBatch(write)
    return writer.option("checkpointLocation", os.path.join(out, "checkpoints", job)).trigger(availableNow=True).start()


def refresh_lists(spark: SparkSession, ratings: DataFrame, groups: FilmGroups, out: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Read the published messages and rank anew the list of every member they name.

    Candidates are similar to the film rated last and not rated before, in ``ratings`` or by any request.
    """

    def handle(batch: DataFrame, folder: str) -> None:
        messages, _ = parse_rating_events(batch.select(F.col("request_id").alias("log_offset"), F.col("value").alias("payload")))
        queues = batch.where("queue IS NOT NULL").groupBy("uid").agg(F.max_by("queue", "turn").alias("queue"), F.max("turn").alias("turn"))
        queues = queues.join(messages.select("uid"), "uid", "left_semi").persist()
        recent = queues.select("uid", F.posexplode("queue").alias("place", "rated")).select("uid", (F.col("place") + 1).alias("pos"), "rated.*")
        scores = stream_scores(stream_candidates(recent, ratings, applied_requests(batch.sparkSession, out), groups), recent, groups)
        lists = pack_lists(rank_within(scores, ["uid"], [F.col("score").desc(), F.col("mid").asc()]), "uid")
        whole = queues.join(lists, "uid", "left").select("uid", F.col("queue")[0]["mid"].alias("trigger_mid"), "turn", F.coalesce("recs", F.array().cast(RECS)).alias("recs"))
        whole.write.mode("overwrite").parquet(folder)
        queues.unpersist()

    return _follow(spark, out, "lists", handle, files_per_trigger)


def current_lists(spark: SparkSession, out: str) -> DataFrame:
    """``uid``, ``trigger_mid`` and ``recs``: the list made from each member's latest request."""
    lists = spark.read.schema(f"{LISTS}, batch_id long").parquet(os.path.join(out, "lists"))
    # A list made later in the same turn has seen at least as many rated films.
    newest = F.max_by(F.struct("trigger_mid", "recs"), F.struct("turn", "batch_id")).alias("newest")
    return lists.groupBy("uid").agg(newest).select("uid", "newest.*")


def carry_into_statistics(spark: SparkSession, ratings: DataFrame, out: str, files_per_trigger: int | None = None) -> StreamingQuery:
    """Turn applied requests into corrections of the film months of ``ratings``.

    A request for a stored pair changes the score of all its rows, each in its own month; a new
    pair is one row, in the month of its first request.  Corrections are differences, so
    they add up to the same in any order.
    """

    def handle(batch: DataFrame, folder: str) -> None:
        pairs = ["uid", "mid"]
        touched = ratings.join(batch.select(*pairs), pairs, "left_semi")
        stored = touched.groupBy(*pairs, year_month(F.col("ts")).alias("yearmonth")).agg(F.count("*").alias("n"), F.sum("score").alias("total"))
        changes = batch.select(*pairs, "old_score", "old_ts", "new_score", "new_ts").join(stored, pairs, "left").persist()
        zero = F.lit(0).cast("long")
        rescored = changes.where("n IS NOT NULL").select(
            "yearmonth", "mid", zero.alias("rating_count"), (F.col("n") * F.col("new_score") - F.coalesce(F.col("n") * F.col("old_score"), "total")).alias("score_sum")
        )
        fresh = changes.where("n IS NULL")
        added = fresh.select(year_month(F.col("new_ts")), "mid", zero + 1, "new_score")
        replaced = fresh.where("old_ts IS NOT NULL").select(year_month(F.col("old_ts")), "mid", zero - 1, -F.col("old_score"))
        corrections = rescored.union(added).union(replaced).groupBy("yearmonth", "mid").agg(F.sum("rating_count").alias("rating_count"), F.sum("score_sum").alias("score_sum"))
        corrections.write.mode("overwrite").parquet(folder)
        changes.unpersist()

    return _follow(spark, out, "corrections", handle, files_per_trigger)


def corrected_months(months: DataFrame, out: str) -> DataFrame:
    """The film ``months`` of the ratings, with all changes carried in."""
    corrections = months.sparkSession.read.schema(f"{CORRECTIONS}, batch_id long").parquet(os.path.join(out, "corrections")).drop("batch_id")
    both = months.unionByName(corrections).groupBy("yearmonth", "mid")
    return both.agg(F.sum("rating_count").alias("rating_count"), F.sum("score_sum").alias("score_sum")).where("rating_count > 0")
