"""Simple-8b word-aligned coding of integer ids, encoded and decoded with whole-array operations.

Each 64-bit word holds a selector in its top four bits and up to 60 equally wide ids below.
Ids are packed in blocks of 128 that start on a word of their own; the number of words of
each block is kept, so any range of ids can be read without decoding what lies before it.
Ids that need more than 60 bits are escaped: their word holds a place in a list of raw ids.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 128

# Ids per word and bits per id of selectors 0 to 13.
PER_WORD = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ESCAPE = 14


class Packed(NamedTuple):
    words: np.ndarray  # uint64
    block_words: np.ndarray  # uint8, words of each block
    escapes: np.ndarray  # uint64
    size: int


def pack(ids: np.ndarray) -> Packed:
    """Greedy packing; all blocks advance side by side."""
    size, blocks = len(ids), -(-len(ids) // BLOCK)
    if not size:
        return Packed(np.empty(0, np.uint64), np.empty(0, np.uint8), np.empty(0, np.uint64), 0)
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[:size] = ids
    table = padded.reshape(blocks, BLOCK)
    large = padded >> np.uint64(60) > 0

    place = np.broadcast_to(np.arange(BLOCK, dtype=np.uint8), table.shape)
    selector = np.where(large, ESCAPE, ESCAPE - 1).astype(np.uint8).reshape(table.shape)
    for s in range(ESCAPE - 2, -1, -1):
        wider = np.where(table >> np.uint64(BITS[s]), place, np.uint8(BLOCK))
        stop = np.minimum.accumulate(wider[:, ::-1], axis=1)[:, ::-1]
        fits = stop >= np.minimum(place + np.uint8(PER_WORD[s]), BLOCK)
        if not fits.any():
            break
        selector[fits] = s
    escapes = padded[large]
    padded[large] = np.arange(len(escapes), dtype=np.uint64)

    used = np.minimum(BLOCK, size - BLOCK * np.arange(blocks))
    begins = np.zeros(table.shape, bool)
    rows, at = np.arange(blocks), np.zeros(blocks, np.int64)
    while len(rows):
        begins[rows, at] = True
        at = at + PER_WORD[selector[rows, at]]
        more = at < used[rows]
        rows, at = rows[more], at[more]
    starts = np.flatnonzero(begins)
    chosen = selector.ravel()[starts]
    length = np.diff(np.append(starts, len(padded)))
    within = np.arange(len(padded)) - np.repeat(starts, length)
    within = np.minimum(within, np.repeat(PER_WORD[chosen] - 1, length))  # padding after the last id is zero
    shifted = padded << (within * np.repeat(BITS[chosen], length)).astype(np.uint64)
    words = np.bitwise_or.reduceat(shifted, starts) | (chosen.astype(np.uint64) << np.uint64(60))
    return Packed(words, begins.sum(axis=1).astype(np.uint8), escapes, size)


def unpack(packed: Packed, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop``; only the blocks that hold them are decoded."""
    stop = packed.size if stop is None else min(stop, packed.size)
    if start >= stop:
        return np.empty(0, np.uint64)
    first, last = start // BLOCK, -(-stop // BLOCK)
    ends = np.append(0, np.cumsum(packed.block_words, dtype=np.int64))
    words = packed.words[ends[first] : ends[last]]
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = PER_WORD[selector]
    before = np.cumsum(count) - count
    word = np.repeat(np.arange(len(words)), count)
    within = np.arange(len(word)) - before[word]
    bits = BITS[selector]
    mask = (np.uint64(1) << bits.astype(np.uint64)) - np.uint64(1)
    ids = (words[word] >> (within * bits[word]).astype(np.uint64)) & mask[word]
    escaped = selector[word] == ESCAPE
    ids[escaped] = packed.escapes[ids[escaped].astype(np.int64)]
    block_start = before[ends[first:last] - ends[first]]
    in_block = np.arange(len(ids)) - np.repeat(block_start, np.diff(np.append(block_start, len(ids))))
    return ids[in_block < BLOCK][start - first * BLOCK : stop - first * BLOCK]
