"""Toxicity scores by logistic regression over hashed word n-grams.

The model is trained with the FTRL-proximal rule: every weight has a learning rate of its own
and stays at exactly zero until the evidence for it outweighs an L1 penalty, so that a few
thousand weights remain and every executor can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.words import ALPHANUMERIC, encoded, flat_words, word_hashes
from reelrank.sources.tables import read_table

FEATURES = 1 << 22
STEMS = (3, 4, 5, 6, 7)  # bytes of a word's beginning, which its inflected and compound forms share
TRAINING_ROWS = 12_000  # labelled documents used for training, drawn by a hash of their id
# Chosen by three-fold cross-validation within the training rows.
EPOCHS = 5
ALPHA, BETA, L1, L2 = 0.5, 1.0, 12.0, 0.0
TOXIC_FROM = 0.3


def _features(data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, stems, word pairs and pairs that skip a word, with the text of each."""
    flat, text_of = flat_words([x.translate(ALPHANUMERIC).split() for x in data])
    words = word_hashes(flat)
    codes, distinct = pd.factorize(flat)
    found, owners = [words], [text_of]
    for n in STEMS:
        stems = np.empty(len(distinct), object)
        stems[:] = [w[:n] for w in distinct]
        found.append(word_hashes(stems)[codes] * np.uint64(2 * n + 1))
        owners.append(text_of)
    for gap in (1, 2):
        same = text_of[gap:] == text_of[:-gap]
        pair = (words[:-gap] * np.uint64(0x9E3779B97F4A7C15 + 2 * gap)) ^ words[gap:]
        found.append(pair[same])
        owners.append(text_of[gap:][same])
    mixed = np.concatenate(found) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(42)).astype(np.int64), np.concatenate(owners)


def train(features: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Places and values of the weights that are not zero, and the bias."""
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    penalty = np.full(FEATURES + 1, L1)
    penalty[FEATURES] = 0  # the bias is a feature of every document

    def weights(at: np.ndarray | slice) -> np.ndarray:
        beyond = np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -np.sign(z[at]) * beyond / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for own, label in zip(features, toxic):
            at = np.append(own, FEATURES)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            more = np.sqrt(n[at] + gradient * gradient) - np.sqrt(n[at])
            z[at] += gradient - more / ALPHA * w
            n[at] += gradient * gradient
    every = weights(slice(None))
    places = np.flatnonzero(every[:FEATURES])
    return places, every[places], float(every[FEATURES])


def fit(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Train on ``examples`` (``doc_id``, ``text``, ``toxic``), which must be few enough for one task."""

    def prepared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for where, data in encoded(batch["text"]):
                at, owner = _features(data)
                each = np.unique(owner * FEATURES + at)
                ends = np.cumsum(np.bincount(each // FEATURES, minlength=len(data)))
                own = [x.astype(np.int32).tobytes() for x in np.split(each % FEATURES, ends[:-1])]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[where].to_numpy(), "toxic": batch["toxic"].iloc[where].to_numpy(), "features": own})

    def trained(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", key=lambda ids: pd.util.hash_array(ids.to_numpy()))
        places, values, bias = train([np.frombuffer(x, np.int32) for x in group["features"]], group["toxic"].to_numpy(float))
        return pd.DataFrame({"places": [places.astype(np.int64)], "weights": [values], "bias": [bias]})

    sets = examples.mapInPandas(prepared, "doc_id long, toxic int, features binary")
    model = sets.withColumn("one", F.lit(1)).groupBy("one").applyInPandas(trained, "places array<long>, weights array<double>, bias double").first()
    return (np.array(model["places"], np.int64), np.array(model["weights"]), model["bias"]) if model else (np.empty(0, np.int64), np.empty(0), 0.0)


def toxicity(spark: SparkSession, text: Column, model: tuple[np.ndarray, np.ndarray, float]) -> Column:
    """Probability from 0 to 1 that whole texts are toxic; null and empty texts get the bias alone."""
    sent = spark.sparkContext.broadcast(model)

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        places, values, bias = sent.value
        weights = np.zeros(FEATURES, np.float32)
        weights[places] = values
        for batch in batches:
            sums = []
            for _, data in encoded(batch):
                at, owner = _features(data)
                weighty = weights[at] != 0
                each = np.unique(owner[weighty] * FEATURES + at[weighty])
                sums.append(np.bincount(each // FEATURES, weights=weights[each % FEATURES], minlength=len(data)))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate([*sums, []]) + bias, -30, 30))))

    scored.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(scored, "double")(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from the rows of ``labels`` that are not held out.

    A quarter of all ids, by the CRC-32 of the id as text, is held out to measure the model.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = read_table(spark, folder, "labels").where("toxic is not null").where(~held_out)
    chosen = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS)
    model = fit(docs.join(F.broadcast(chosen), "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
