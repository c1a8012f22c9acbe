"""Benchmark decontamination as a prefix-filtered join of documents with benchmark windows.

A benchmark item counts as copied where 13 of its words in a row stand in a document.  All
shingles of such a window then stand there too, so it is enough to look for one of them, and
the rarest finds the fewest places.  The place fixes where the window must begin; its words
are compared there one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.joins import small
from reelrank.llm.words import ALPHANUMERIC, encoded, flat_words, shingle_hashes, word_hashes
from reelrank.session import materialize
from reelrank.sources.tables import read_table

WINDOW = 13
SHINGLE = 3
SLOTS = 1 << 24  # two megabytes as bits, whatever the size of the benchmark
CONTAMINATED_SHARE = 20  # contaminated: at least one word in so many is hit
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _shingles(data: list[bytes], lengths: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, the hashes of all shingles with their texts and the words they begin at."""
    flat, text_of = flat_words([x.translate(ALPHANUMERIC).split() for x in data])
    hashes = word_hashes(flat)
    for n in lengths:
        grams, owner = shingle_hashes(hashes, text_of, n)
        counts = np.bincount(owner, minlength=len(data))
        yield grams, owner, np.arange(len(grams)) - (np.cumsum(counts) - counts)[owner]


def benchmark_windows(items: DataFrame) -> DataFrame:
    """``item_id``, ``window`` (its words) and the shingles of each distinct window of ``items``.

    An item of fewer words than a window is one window; one without words has none.
    """
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0))
    split = items.select("item_id", words.alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - WINDOW + 1))
    windows = split.select("item_id", "words", F.explode(starts).alias("start"))
    windows = windows.select("item_id", F.slice("words", F.col("start"), WINDOW).alias("window")).distinct()

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for where, data in encoded([" ".join(w) for w in batch["window"]]):
                ((grams, owner, offset),) = _shingles(data, [SHINGLE])
                part = batch.iloc[where].iloc[owner]
                yield part.assign(gram=grams.astype(np.int64), offset=offset)

    return materialize(windows.mapInPandas(shingled, "item_id long, window array<string>, gram long, offset long"))


def _looked_up(grams: DataFrame, spark: SparkSession):
    """Which slots the hashes ``gram`` fall into, as bits on every executor."""
    slots = grams.select(F.pmod("gram", F.lit(SLOTS)).cast("int").alias("slot")).distinct().toPandas()["slot"]
    held = np.zeros(SLOTS, bool)
    held[slots] = True
    return spark.sparkContext.broadcast(np.packbits(held))


def _held(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    slot = (grams % np.uint64(SLOTS)).astype(np.int64)
    return (bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 > 0


def rarest_shingles(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """Each window with the one of its shingles that is rarest in ``docs``."""
    bits = _looked_up(windows, docs.sparkSession)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for _, data in encoded(batch["text"]):
                found += [grams[_held(bits.value, grams)] for grams, _, _ in _shingles(data, lengths)]
            grams, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, np.uint64), [])
            yield pd.DataFrame({"found": grams.astype(np.int64), "n": counts})

    counts = docs.select("text").mapInPandas(counted, "found long, n long").groupBy("found").agg(F.sum("n").alias("n"))
    ranked = windows.join(counts, F.col("gram") == F.col("found"), "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram", "offset")).alias("rarest")
    return materialize(ranked.groupBy("item_id", "window").agg(rarest).where("rarest.n > 0").select("item_id", "window", "rarest.gram", "rarest.offset"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``), how many words it has and how many stand in item windows.

    ``items`` are the ids of the items concerned, as sorted strings.  Null texts have no words;
    rows that share an id are judged one by one; items of equal text all count.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(items)
    # A window of fewer words than a shingle has is a shingle of its own length.
    lengths = [r[0] for r in windows.select(F.least(F.size("window"), F.lit(SHINGLE))).distinct().collect()]
    chosen = rarest_shingles(docs, windows, lengths)
    bits = _looked_up(chosen, spark)

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for where, data in encoded(batch["text"]):
                words = [x.translate(ALPHANUMERIC).split() for x in data]
                places = [[] for _ in data]
                for grams, owner, at in _shingles(data, lengths):
                    held = np.flatnonzero(_held(bits.value, grams))
                    for gram, text, i in zip(grams[held].astype(np.int64).tolist(), owner[held].tolist(), at[held].tolist()):
                        first = max(0, i - WINDOW + 1)
                        around = b" ".join(words[text][first : i + WINDOW]).decode()
                        places[text].append({"gram": gram, "at": i, "first": first, "around": around})
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[where].to_numpy(), "n_words": list(map(len, words)), "places": places})

    schema = "doc_id long, n_words long, places array<struct<gram: long, at: long, first: long, around: string>>"
    found = docs.select("doc_id", "text").mapInPandas(searched, schema).withColumn("row", F.monotonically_increasing_id())
    found = materialize(found)

    place = found.select("row", F.explode("places").alias("place")).select("row", "place.*")
    meet = place.join(small(chosen), "gram").withColumn("start", F.col("at") - F.col("offset")).where("start >= first")
    there = F.slice(F.split("around", " "), (F.col("start") - F.col("first") + 1).cast("int"), F.size("window"))
    hits = meet.where(there == F.col("window")).select("row", "item_id", "start", (F.col("start") + F.size("window")).alias("stop"))
    spans = F.array_sort(F.collect_set(F.struct("start", "stop")))
    per_row = hits.groupBy(F.col("row").alias("hit_row")).agg(spans.alias("spans"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    per_row = materialize(per_row.select("hit_row", "items", _covered(F.col("spans")).alias("n_hit")))
    joined = found.select("row", "doc_id", "n_words").join(per_row, F.col("row") == F.col("hit_row"), "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    contaminated = (n_hit > 0) & (CONTAMINATED_SHARE * n_hit >= F.col("n_words"))
    return joined.select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"), contaminated.alias("contaminated"))


def _covered(spans: Column) -> Column:
    """Places covered by sorted, perhaps overlapping spans."""
    zero = F.struct(F.lit(0).cast("long").alias("sum"), F.lit(0).cast("long").alias("end"))

    def add(state: Column, span: Column) -> Column:
        more = F.greatest(F.lit(0).cast("long"), span["stop"] - F.greatest(span["start"], state["end"]))
        return F.struct((state["sum"] + more).alias("sum"), F.greatest(state["end"], span["stop"]).alias("end"))

    return F.aggregate(spans, zero, add, lambda state: state["sum"])


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns unchanged."""
    # The text's own hash tells rows apart that share an id, or have none.
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    drop = small(contamination(keyed, items).where("contaminated").select(F.col("doc_id").alias("contaminated_key")).distinct())
    return docs.join(drop, F.xxhash64("doc_id", "text") == F.col("contaminated_key"), "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every row of ``documents`` by the items of ``benchmark``."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "items"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")
