"""Splitting many texts into words at once, and encoding each distinct word only once.

Words are handled as UTF-8 bytes: ``bytes.split`` and ``bytes.lower`` know ASCII only, so
they split on exactly space, tab, line feed, vertical tab, form feed and carriage return,
and lower-case exactly A-Z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd

SLICE_BYTES = 500_000  # text turned into word objects at once, so that workers stay small
CACHE_WORDS = 50_000  # of each of two generations: words that come again move to the new one

# Maps A-Z to a-z and every ASCII character that is neither a letter nor a digit to a space.
ALPHANUMERIC = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def encoded(texts: Sequence[str | None]) -> Iterator[tuple[slice, list[bytes]]]:
    """Consecutive slices of ``texts`` as UTF-8 (null: empty), each of about SLICE_BYTES or one text."""
    start, size, held = 0, 0, []
    for i, text in enumerate(texts):
        data = b"" if text is None else text.encode()
        if held and size + len(data) > SLICE_BYTES:
            yield slice(start, i), held
            start, size, held = i, 0, []
        held.append(data)
        size += len(data)
    if held:
        yield slice(start, start + len(held)), held


def flat_words(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All words in one array, and the number of the text that each belongs to."""
    counts = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.empty(int(counts.sum()), object)
    flat[:] = list(chain.from_iterable(words))
    return flat, np.repeat(np.arange(len(words)), counts)


def word_hashes(flat: np.ndarray) -> np.ndarray:
    """Seeded 64-bit hashes, the same in every process."""
    codes, distinct = pd.factorize(flat)
    return pd.util.hash_array(np.asarray(distinct, object), categorize=False)[codes] if len(flat) else np.empty(0, np.uint64)


def shingle_hashes(words: np.ndarray, text_of: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and the text of each; a text of fewer words is one run.

    A run hashes alike whatever ``n`` it was found with.
    """
    mixed = np.zeros(len(words), np.uint64)
    last = np.full(len(words), True)
    for k in range(n):
        inside = np.zeros(len(words), bool)
        inside[: len(words) - k] = text_of[k:] == text_of[: len(words) - k]
        longer = (mixed ^ np.roll(words, -k)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = np.where(inside, longer ^ (longer >> np.uint64(32)), mixed)
        last = inside
    first = np.ones(len(words), bool)
    first[1:] = text_of[1:] != text_of[:-1]
    short = first & ~last
    keep = last | short
    return mixed[keep], text_of[keep]


class WordEncoder:
    """Token ids of words as little-endian 32-bit integers, keeping those of recent and frequent words.

    Text repeats few distinct words, so encoding each once costs a fraction of encoding all.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]]):
        self.encode = encode
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def __call__(self, words: Sequence[bytes]) -> list[bytes]:
        if len(self.known) > CACHE_WORDS:
            self.known, self.older = {}, self.known
        missing = set(words).difference(self.known)
        again = missing.intersection(self.older)
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        new = list(missing.difference(again))
        for i in range(0, len(new), 20_000):
            part = new[i : i + 20_000]
            ids = self.encode(b"\n".join(part).decode().split("\n"))
            ends = (4 * np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))).tolist()
            flat = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
            self.known.update(zip(part, map(flat.__getitem__, map(slice, [0, *ends], ends))))
        return list(map(self.known.__getitem__, words))
