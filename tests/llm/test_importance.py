"""Importance resampling against features spelt out one by one, on rows made up for the test."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np

from reelrank.llm.importance import WordScanner, feature_buckets, joined_crc, resampled

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def runs_of(text):
    words = WORD.findall((text or "").translate(LOWER))
    return words, [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def made_up_texts(n, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdéß中xyz019", k=rng.randint(1, 9))) for _ in range(300)] + ["w" * 300]
    return [rng.choice([" ", "\n", "--", ""]) + rng.choice([" ", ", ", "\x85 ", "  "]).join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(n)]


def test_joined_checksums():
    pairs = [(b"a", b"b"), (b"", b"xyz"), (b"long" * 99, b"q" * 5000), ("é中".encode(), b"0")]
    left, right = (np.array([zlib.crc32(p[i]) for p in pairs], np.uint32) for i in (0, 1))
    assert joined_crc(left, right, np.array([len(b) for _, b in pairs])).tolist() == [zlib.crc32(a + b" " + b) for a, b in pairs]


def test_scanner_finds_every_word_however_few_it_knows():
    for size in (0, 50, 100_000):
        scan = WordScanner(size)
        for seed in range(8):
            texts = made_up_texts(40, seed)
            buckets, n_features, n_words = feature_buckets([t.encode() for t in texts], scan)
            parts = np.split(buckets, np.cumsum(n_features)[:-1])
            for text, part, n in zip(texts, parts, n_words):
                words, expected = runs_of(text)
                assert (sorted(part.tolist()), n) == (sorted(expected), len(words))


def expected(rows, target):
    s, t = (np.bincount([b for x in texts for b in runs_of(x)[1]], minlength=10_000).tolist() for texts in ([r[1] for r in rows], target))
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    scored = []
    for doc_id, text in rows:
        words, found = runs_of(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words) >= 20))
    fit = sorted((r for r in scored if r[4]), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(fit[: len(fit) * 5 // 100])}
    return collections.Counter((*r[:4], ranks.get(id(r))) for r in scored)


def test_resampling_as_spelt_out(spark):
    rows = list(enumerate(made_up_texts(400, 9))) + [(500, None), (501, ""), (502, "one"), (None, "no id " * 30), (503, "word " * 60_000)]
    rows += [rows[5]] * 3
    target = made_up_texts(5, 10) + [None]
    found = resampled(spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, score string"), spark.createDataFrame([(x,) for x in target], "text string"))
    assert collections.Counter(tuple(r) for r in found.collect()) == expected(rows, target)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampled(empty, empty).count() == 0
    assert resampled(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), empty).first().n_features == 3
