"""Draws documents that resemble a target corpus, by importance weights over hashed runs of words.

A feature's bucket is the CRC-32 of its text.  CRCs of joined strings follow from those of their
parts, so each word's CRC is found once: distinct words stand between spaces in an Aho-Corasick
automaton with their CRC and length, one scan of a text reports these in order, and joining
neighbours gives the buckets of all runs of words without building their texts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.words import ALPHANUMERIC, encoded
from reelrank.session import materialize
from reelrank.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42
DICTIONARY_WORDS = 100_000  # words in the automaton of a worker; others are looked at one by one
CRC_POLYNOMIAL = 0xEDB88320
SPACE = np.uint32(zlib.crc32(b" "))


@lru_cache(maxsize=1)
def _shifts() -> np.ndarray:
    """For each k, tables by byte that carry a CRC past 2**k further bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(CRC_POLYNOMIAL), table >> 1).astype(np.uint32)
    crcs = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    tables = [table[crcs & 255] ^ (crcs >> 8)]
    while len(tables) < 32:
        tables.append(_carried(tables[-1], tables[-1]))
    return np.stack(tables)


def _carried(crc: np.ndarray, tables: np.ndarray) -> np.ndarray:
    return tables[0][crc & 255] ^ tables[1][(crc >> 8) & 255] ^ tables[2][(crc >> 16) & 255] ^ tables[3][crc >> 24]


def joined_crc(left: np.ndarray, right: np.ndarray, right_length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts joined by a space, from those of the two parts and the bytes of the second."""
    shifts = _shifts()
    crc = _carried(left, shifts[0]) ^ SPACE
    for k in range(int(right_length.max(initial=0)).bit_length()):
        at = np.flatnonzero((right_length >> k) & 1)
        crc[at] = _carried(crc[at], shifts[k])
    return crc ^ right


class WordScanner:
    """CRC and length of every word of a text, by an automaton that learns the words it meets."""

    def __init__(self, size: int = DICTIONARY_WORDS):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        self.size = size
        self.waiting: dict[bytes, int] = {}

    def _learn(self) -> None:
        for word, payload in list(self.waiting.items())[: self.size - len(self.automaton)]:
            self.automaton.add_word(f" {word.decode('latin-1')} ", payload)
        self.automaton.make_automaton()
        self.waiting = {}

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The place each word ends at, and its payload: its length times 2**32, plus its CRC.

        ``text`` has words of letters and digits between spaces, one at either end.
        """
        known = len(self.automaton)
        # As Latin-1, so that a character is a byte.
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text.decode("latin-1"))) if known else (), np.int64).reshape(-1, 2)
        ends, payloads = found[:, 0], found[:, 1]
        after = np.append(0, ends)  # the space after each known word
        before = np.append(ends - (payloads >> 32) - 1, len(text) - 1)
        gaps = np.flatnonzero(before > after)
        if not len(gaps):
            return ends, payloads
        more_ends, more = [], []
        for start, stop in zip(after[gaps].tolist(), before[gaps].tolist()):
            at = start
            for word in text[start:stop].split():
                at = text.index(word, at, stop) + len(word)
                payload = self.waiting.get(word)
                if payload is None:
                    payload = len(word) << 32 | zlib.crc32(word)
                    if known + len(self.waiting) < self.size:
                        self.waiting[word] = payload
                more_ends.append(at)
                more.append(payload)
        if len(self.waiting) > max(1000, known // 2) or self.waiting and known + len(self.waiting) == self.size:
            self._learn()
        ends = np.append(ends, np.array(more_ends, np.int64))
        order = np.argsort(ends, kind="stable")
        return ends[order], np.append(payloads, np.array(more, np.int64))[order]


@lru_cache(maxsize=1)
def _scanner() -> WordScanner:
    """One for all tasks that Spark runs in this worker."""
    return WordScanner()


def feature_buckets(data: list[bytes], scan: WordScanner) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all runs of words of each text, text by text, their number and that of its words."""
    text = b" " + b"  ".join(x.translate(ALPHANUMERIC) for x in data) + b" "
    ends, payloads = scan(text)
    limits = np.cumsum([len(x) + 2 for x in data])
    owner = np.searchsorted(limits, ends, side="left")
    crc, length = (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32
    runs, owners = [crc], [owner]
    for n in range(1, LONGEST_RUN):
        crc = joined_crc(crc[:-1], runs[0][n:], length[n:])
        runs.append(crc)
        owners.append(np.where(owner[n:] == owner[: len(crc)], owner[n:], -1))
    crc, owner_of = np.concatenate(runs), np.concatenate(owners)
    order = np.argsort(owner_of, kind="stable")[np.count_nonzero(owner_of < 0) :]
    return (crc[order] % BUCKETS).astype("<u2"), np.bincount(owner_of[order], minlength=len(data)), np.bincount(owner, minlength=len(data))


def features(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words`` and ``buckets`` (one 16-bit number a feature) of each row of ``docs``, stored."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for where, data in encoded(batch.column("text").to_pylist()):
                buckets, n_features, n_words = feature_buckets(data, _scanner())
                stops = 2 * np.cumsum(n_features)
                held = buckets.tobytes()
                parts = [held[a:b] for a, b in zip([0, *stops.tolist()], stops.tolist())]
                ids = batch.column("doc_id").slice(where.start, len(data))
                yield pa.RecordBatch.from_arrays([ids, pa.array(n_words, pa.int64()), pa.array(parts, pa.binary())], names=["doc_id", "n_words", "buckets"])

    return materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scanned, "doc_id long, n_words long, buckets binary"))


def bucket_counts(found: DataFrame) -> np.ndarray:
    """How many features of all rows fall into each bucket."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch["buckets"]:
                counts += np.bincount(np.frombuffer(buckets, "<u2"), minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": counts})

    sums = found.select("buckets").mapInPandas(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BUCKETS, np.int64)
    counts[sums["bucket"]] = sums["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds to a weight: a thousand times the log of how much likelier the target has it."""
    s, t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def with_rank(rows: DataFrame, order: list, name: str) -> DataFrame:
    """``rows`` numbered from 1 in the given ``order``, without bringing them all into one task."""
    spread = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # This id is the partition's number times 2**33, plus the row's place in it.
    placed = materialize(spread.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select(F.col("part").alias("of_part"), earlier.alias("earlier"))
    number = F.col("earlier") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(starts), part == F.col("of_part")).select(*rows.columns, number.alias(name))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Importance weights of all rows of ``docs`` (``doc_id``, ``text``) and the ranks of those drawn.

    Features are runs of one to LONGEST_RUN words with repeats.  ``weight`` adds up how much
    likelier the texts of ``target`` have each of them than all of ``docs``; ``score`` adds noise
    that depends on ``seed`` and ``doc_id`` alone (Gumbel noise: drawing the highest scores is
    drawing by weight without replacement).  Of the rows with ``min_words`` or more words,
    ``percent`` of a hundred, rounded down, get a ``rank``.

    Null and empty texts have no features and weight 0.  Rows that share an id get the same
    noise, and are drawn one by one; ties go to the smaller id, rows without one first.
    """
    found = features(docs)
    gain = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(found), bucket_counts(features(target.select(F.lit(0).alias("doc_id"), "text")))))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = [np.frombuffer(x, "<u2") for x in batch.column("buckets").to_pylist()]
            weights = pa.array([int(gain.value[x].sum()) for x in buckets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(list(map(len, buckets)), pa.int64()), weights],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    rows = found.mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    rows = materialize(rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    fit = F.coalesce(F.col("n_words") >= min_words, F.lit(False))
    drawn = percent * rows.where(fit).count() // 100
    rank = F.when(F.col("fit") & (F.col("place_by_score") <= drawn), F.col("place_by_score"))
    order = [F.col("fit").desc(), F.col("score").desc(), F.col("doc_id").asc()]
    ranked = with_rank(rows.withColumn("fit", fit), order, "place_by_score")
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weights of every row of ``documents`` towards the texts of ``benchmark``, and the ranks of those drawn."""
    return resampled(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
