"""Shards in random order by a two-pass external shuffle.

The first pass scatters records uniformly into buckets small enough for a task's memory; the
second shuffles each bucket there and writes it.  The buckets one after the other are then a
random order of all records, and shards are equal ranges of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.session import new_run_dir
from reelrank.sources.tables import read_table

BUCKET_BYTES = 32 * 1024 * 1024
SEED = 20_260_101


def text_bytes() -> F.Column:
    """UTF-8 bytes of ``text`` (null: none) plus one."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def write_shuffled(docs: DataFrame, path: str, bucket_bytes: int = BUCKET_BYTES, seed: int = SEED) -> None:
    """Write ``docs`` bucket by bucket in random order, as ``bucket``, ``place`` and ``record``.

    A record's bucket is drawn from its position in the stored table, never from its values,
    so repeated rows and repeated ids scatter like all others.  ``docs`` should be a scan of a
    stored table: the same files and settings then give the same order, also in a repeated task.
    """
    size = docs.select(F.sum(text_bytes())).first()[0] or 0
    buckets = max(1, -(-size // bucket_bytes))
    position = F.monotonically_increasing_id()
    scattered = docs.select(position.alias("position"), F.struct("*").alias("record"))
    draw = F.xxhash64(F.lit(seed), F.col("position"))
    scattered = scattered.select("*", F.pmod(draw, F.lit(buckets)).cast("int").alias("bucket"))
    # One partition for each bucket, so that a task holds one at a time.
    dealt = scattered.repartitionById(buckets, F.col("bucket"))
    gathered = dealt.groupBy("bucket").agg(F.sort_array(F.collect_list(F.struct("position", "record"))).alias("records"))
    mixed = gathered.select("bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "one"))
    mixed.select("bucket", "place", "one.record").write.parquet(path)


def read_shards(spark: SparkSession, path: str, shards: int) -> DataFrame:
    """The records written by ``write_shuffled`` with their ``shard`` and gapless ``slot`` in it.

    Shards are ranges of the shuffled order, so their record counts differ by one at most.
    """
    stored = spark.read.parquet(path)
    every = Window.orderBy("of_bucket")
    counts = stored.groupBy(F.col("bucket").alias("of_bucket")).agg(F.count("*").alias("records"))
    before = F.coalesce(F.sum("records").over(every.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    all_records = F.sum("records").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    # One row for each bucket: a hundred terabytes make about three million.
    offsets = F.broadcast(counts.select("of_bucket", before.alias("offset"), all_records.alias("total")))
    placed = stored.join(offsets, F.col("bucket") == F.col("of_bucket")).withColumn("at", F.col("offset") + F.col("place"))
    shard = F.expr(f"(at * {shards}) div total")
    begin = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(F.col("shard").cast("int"), (F.col("at") - begin).alias("slot"), "record")


def shuffled_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shuffle ``docs``, store them, and return them with ``shard`` and ``slot`` (replacing columns of these names)."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "shards")
    write_shuffled(docs, path)
    others = [F.col("record")[name].alias(name) for name in docs.columns if name.lower() not in ("shard", "slot")]
    return read_shards(spark, path, shards).select(*others, "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of ``documents`` in 16 shards whose row counts differ by one at most."""
    shuffled = shuffled_shards(read_table(spark, folder, "documents").select("doc_id", "text"))
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return shuffled.select("doc_id", text_bytes().alias("size"), crc.alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
