"""Tokenised corpora as compact files of token ids.

A corpus is a Parquet table whose rows are chunks of whole documents in ascending id order,
each with its token ids packed as in ``simple8b``.  Spark's writer commits the files, so a
lost executor or a repeated task leaves no partial or doubled chunk.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.llm.simple8b import Packed, pack, unpack
from reelrank.llm.words import encoded
from reelrank.session import new_run_dir
from reelrank.sources.tables import read_table

if TYPE_CHECKING:
    from tokenizers import Tokenizer

CHUNK_IDS = 500_000
CHUNK = pa.schema(
    {
        "part": pa.int32(),  # parts follow one another by ascending id
        "part_start": pa.int64(),  # ids before this chunk in its part
        "doc_ids": pa.list_(pa.int64()),
        "n_tokens": pa.list_(pa.int64()),
        "size": pa.int64(),
        "words": pa.binary(),
        "block_words": pa.binary(),
        "escapes": pa.binary(),
    }
)

KNOWN_WORDS = 500_000  # of each of two generations: words that come again move to the new one

# ASCII punctuation other than an apostrophe, right after a letter or digit of ASCII or a letter of
# Latin-1: the vocabulary's split pattern always separates the two, so a space between changes no token.
JOINT = re.compile(rb"[!-&(-/:-@\[-`{-~](?:(?<=[a-z0-9].)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf].))")


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers; a word not met lately is encoded when it is looked up."""

    def __init__(self, tokenizer: Tokenizer):
        self.encode, self.tokenize = tokenizer.encode, tokenizer.model.tokenize
        self.older: dict[bytes, bytes] = {}
        self.packed = [np.array(i, "<u4").tobytes() for i in range(tokenizer.get_vocab_size())]
        # Words are split between letters and other characters only, so a word of letters is one piece,
        # of what each letter becomes by itself: these the model can encode at once.
        normalized = ((c, tokenizer.normalizer.normalize_str(chr(c))) for c in range(0x530) if chr(c).isalpha())
        pieces = {c: tokenizer.pre_tokenizer.pre_tokenize_str(form) for c, form in normalized}
        self.forms = {c: found[0][0] for c, found in pieces.items() if len(found) == 1}
        self.all_letters = re.compile(f"[{''.join(map(chr, self.forms))}]+").fullmatch

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            text = word.decode()
            if word.isalpha() or self.all_letters(text):
                found = [token.id for token in self.tokenize(text.translate(self.forms))]
            else:
                found = self.encode(text, add_special_tokens=False).ids
            ids = b"".join([self.packed[i] for i in found])
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """An encoder of whole texts.  Spark runs many tasks in one Python worker; those after the first find it ready."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    special = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
    ids_of = WordIds(tokenizer).__getitem__

    def encode(text: bytes) -> bytes:
        if any(s in text for s in special):  # such a text goes to the library as it is
            return np.array(tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(ids_of, JOINT.sub(rb" \g<0>", text.lower()).split()))

    return encode


def write_token_file(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode whole ``text``s (null: empty), append ``end_id`` to each, and store them by ascending ``doc_id``.

    The vocabulary must ignore white space and letter case, as word-end BPE vocabularies do.
    Rows that share an id are kept, ordered by text; rows without one come first.
    Only the driver reads ``tokenizer_path``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = _encoder(tokenizer_json.value)
        end = np.array([end_id], "<u4").tobytes()
        start, size, held, held_ids = 0, 0, [], []

        def chunk() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(held), "<u4"))
            coded = (packed.words.tobytes(), packed.block_words.tobytes(), packed.escapes.tobytes())
            row = (TaskContext.get().partitionId(), start, held_ids, [len(x) // 4 for x in held], size, *coded)
            return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, CHUNK)], schema=CHUNK)

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for where, texts in encoded(batch.column("text").to_pylist()):
                for doc_id, text in zip(doc_ids[where], texts):
                    held.append(encode(text) + end)
                    held_ids.append(doc_id)
                    size += len(held[-1]) // 4
                    if size >= CHUNK_IDS:
                        yield chunk()
                        start, size, held, held_ids = start + size, 0, [], []
        if held:
            yield chunk()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(chunks, from_arrow_schema(CHUNK)).write.option("compression", "zstd").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Stored chunks with ``start``, the number of ids before each in the whole corpus."""
    chunks = spark.read.parquet(path)
    parts = chunks.groupBy(F.col("part").alias("of_part")).agg(F.sum("size").alias("part_size"))
    earlier = Window.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("of_part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("offset"))
    return chunks.join(F.broadcast(offsets), F.col("part") == F.col("of_part")).withColumn("start", F.col("offset") + F.col("part_start"))


def token_digests(chunks: DataFrame) -> DataFrame:
    """Per document of a stored corpus, its place, its number of ids and their CRC-32."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                packed = Packed(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["block_words"], np.uint8), np.frombuffer(row["escapes"], "<u8"), row["size"])
                ids = unpack(packed).astype("<u4")
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                columns = [pa.array(x, pa.int64()) for x in (row["doc_ids"], row["start"] + starts, row["n_tokens"], sums)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    columns = ("start", "doc_ids", "n_tokens", "size", "words", "block_words", "escapes")
    return chunks.select(*columns).mapInArrow(digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Store every row of ``documents`` as token ids, id 1 ending each, and describe what was stored."""
    path = new_run_dir(spark, "tokens")
    vocabulary = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_file(read_table(spark, folder, "documents"), path, vocabulary, end_id=1)
    return token_digests(read_token_file(spark, path))
