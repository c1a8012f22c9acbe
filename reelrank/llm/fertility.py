"""Quality rules by tokeniser fertility.

A public vocabulary breaks ordinary prose of a language into tokens of a typical length.
Text that it breaks into much shorter tokens, mostly into single bytes, or into few distinct
tokens is shouting, symbols, tables or garbage.  What is typical is measured over all
documents of each language, so no band is tuned to one corpus.  Only letters count as
characters of a token: symbols cost tokens, so words strewn with them come out short.  Words with
digits (numbers, keys, hashes) say nothing about the language, so they have a measure of their own:
the share of all tokens that they take.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.words import WordEncoder, encoded, flat_words
from reelrank.session import materialize
from reelrank.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
DIGITS = b"0123456789"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# A document is rejected when a measure lies further outside the middle half of its language
# than this many times the width of that half.
FENCE = 3
MORE_FALLBACK = 0.05  # single-byte tokens allowed beyond that, since most texts have none
MORE_DIGITS = 0.5  # likewise for tokens of words with digits

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "chars_per_token double, fallback_share double, token_entropy double, digit_share double"
)


def _letters(word: str) -> int:
    return len(word) if word.isalpha() else sum(map(str.isalpha, word))


def _repeated(codes: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """Per text, the words inside runs of three words that occur in it twice or more."""
    if len(codes) < 3:
        return np.zeros(texts, np.int64)
    span = int(codes.max()) + 1
    pairs, _ = pd.factorize(codes[:-1] * span + codes[1:])
    runs, _ = pd.factorize(pairs[:-1] * span + codes[2:])
    runs, _ = pd.factorize(runs * texts + text_of[2:])
    whole = text_of[:-2] == text_of[2:]
    twice = whole & (np.bincount(runs[whole], minlength=runs.max() + 1)[runs] > 1)
    covered = np.zeros(len(codes), bool)
    for k in range(3):
        covered[k : k + len(twice)] |= twice
    return np.bincount(text_of[covered], minlength=texts)


def _token_measures(ids: list[bytes], codes: np.ndarray, text_of: np.ndarray, texts: int, is_byte: np.ndarray) -> tuple[np.ndarray, ...]:
    """Tokens, byte tokens and token entropy in bits per text; ``ids`` are those of each distinct word."""
    pool = np.frombuffer(b"".join(ids), "<u4").astype(np.int64)
    length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    begin = np.cumsum(length) - length
    each = length[codes]
    tokens = pool[np.arange(each.sum()) + np.repeat(begin[codes] - (np.cumsum(each) - each), each)]
    owner = np.repeat(text_of, each)
    total = np.bincount(owner, minlength=texts)
    kinds, pairs = pd.factorize(owner * len(is_byte) + tokens)
    count = np.bincount(kinds, minlength=len(pairs))
    bits = np.bincount(pairs // len(is_byte), weights=count * np.log2(np.maximum(count, 1)), minlength=texts)
    some = np.maximum(total, 1)
    return total, np.bincount(owner[is_byte[tokens]], minlength=texts), np.maximum(0, np.log2(some) - bits / some)


def measures(spark: SparkSession, text: Column, model_path: str) -> Column:
    """All measures of whole texts as one struct; null texts count as empty.

    ``model_path`` is a SentencePiece model with byte fallback.  Only the driver reads it.
    """
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model.value)
        is_byte = np.array([pieces.is_byte(i) for i in range(pieces.vocab_size())])
        encoder = WordEncoder(lambda words: pieces.encode(words, num_threads=1))
        for batch in batches:
            parts = []
            for where, data in encoded(batch):
                flat, text_of = flat_words([x.split() for x in data])
                codes, distinct = pd.factorize(flat)
                lines = [[line for line in x.split(b"\n") if line.strip()] for x in data]
                plain = np.fromiter((len(w) == len(w.translate(None, DIGITS)) for w in distinct), bool, len(distinct))
                ids = np.empty(len(distinct), object)
                ids[:] = encoder(distinct.tolist())
                digit_tokens = np.fromiter(map(len, ids), np.int64, len(ids)) // 4 * ~plain
                in_digits = np.bincount(text_of, weights=digit_tokens[codes], minlength=len(data))
                ids[~plain] = b""
                tokens, fallback, entropy = _token_measures(ids.tolist(), codes, text_of, len(data), is_byte)
                distinct = [w.decode() for w in distinct]
                chars = np.fromiter(map(len, distinct), np.int64, len(distinct))
                letters = np.fromiter(map(_letters, distinct), np.int64, len(distinct))
                plain_letters = np.bincount(text_of, weights=(letters * plain)[codes], minlength=len(data))
                parts.append(
                    pd.DataFrame(
                        {
                            "n_words": np.bincount(text_of, minlength=len(data)),
                            "word_chars": np.bincount(text_of, weights=chars[codes], minlength=len(data)).astype(np.int64),
                            "n_symbols": [len(x) - len(x.translate(None, SYMBOLS)) for x in data],
                            "n_dup_lines": [len(x) - len(set(x)) for x in lines],
                            "n_repeat_words": _repeated(codes, text_of, len(data)),
                            "chars_per_token": plain_letters / np.maximum(tokens, 1),
                            "fallback_share": fallback / np.maximum(tokens, 1),
                            "token_entropy": entropy,
                            "digit_share": in_digits / np.maximum(tokens + in_digits, 1),
                        }
                    )
                )
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=[m.split()[0] for m in MEASURES.split(", ")])

    measured.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    # So marked, the optimiser does not measure again for a filter on what was measured.
    return F.pandas_udf(measured, MEASURES).asNondeterministic()(text)


def base_failed(m: Column) -> Column:
    """Too few words, or more than half of them in repeated runs."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def language_bands(measured: DataFrame) -> DataFrame:
    """Per ``lang``, what the measures ``m`` of all documents that pass the base rules span, outliers apart."""
    quarters = lambda name: F.percentile_approx(F.col("m")[name], [0.25, 0.75], 1000).alias(name)
    names = ("chars_per_token", "fallback_share", "token_entropy", "digit_share")
    found = measured.where(~base_failed(F.col("m"))).groupBy(F.col("lang").alias("band_lang")).agg(*map(quarters, names))
    width = lambda name: FENCE * (F.col(name)[1] - F.col(name)[0])
    low = [(F.col(name)[0] - width(name)).alias(f"least_{name}") for name in ("chars_per_token", "token_entropy")]
    more = {"fallback_share": MORE_FALLBACK, "digit_share": MORE_DIGITS}
    most = [(F.col(name)[1] + width(name) + extra).alias(f"most_{name}") for name, extra in more.items()]
    return materialize(found.select("band_lang", *low, *most))


def with_verdict(measured: DataFrame, bands: DataFrame, into: str) -> DataFrame:
    """``measured`` (with ``lang`` and the measures ``m``) with the verdict as column ``into``."""
    m = F.col("m")
    inside = (
        (m["chars_per_token"] >= F.col("least_chars_per_token"))
        & (m["token_entropy"] >= F.col("least_token_entropy"))
        & (m["fallback_share"] <= F.col("most_fallback_share"))
        & (m["digit_share"] <= F.col("most_digit_share"))
    )
    joined = measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
    return joined.withColumn(into, ~base_failed(m) & F.coalesce(inside, F.lit(True))).drop(*bands.columns)


def keep_good(docs: DataFrame, model_path: str) -> DataFrame:
    """The rows of ``docs`` (``text``, ``lang`` and any others) that pass, with their columns unchanged.

    Repeated rows are judged one by one and alike; an empty table stays empty.  Measuring takes far
    longer than writing, so rows are stored with their measures for the second look.
    """
    measured = materialize(docs.select(F.struct("*").alias("row"), "lang", measures(docs.sparkSession, F.col("text"), model_path).alias("m")))
    return with_verdict(measured, language_bands(measured), "kept").where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Counts, base rules and verdict for every row of ``documents``.

    Null and empty texts have no words and fail the base rules.  Rows with a null ``lang``
    form a language of their own.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents")
    measured = materialize(docs.select("doc_id", "lang", measures(spark, F.col("text"), path).alias("m")))
    m = F.col("m")
    counts = [m[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    tokens = [m[name].alias(name) for name in ("chars_per_token", "fallback_share", "token_entropy", "digit_share")]
    return with_verdict(measured, language_bands(measured), "kept").select("doc_id", *counts, base_failed(m).alias("base_failed"), "kept", *tokens, "lang")
