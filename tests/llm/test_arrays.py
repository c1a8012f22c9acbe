"""Kernels on arrays against plain versions."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.chat import ChatTemplate
from reelrank.llm.mixing import fly, land
from reelrank.llm.ngram_join import part_keys, tree_links
from reelrank.llm.simple8b import pack, unpack


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=400), st.integers(0, 400), st.integers(0, 400))
def test_packed_ids_come_back(ids, a, b):
    packed = pack(np.array(ids, np.uint64))
    assert unpack(packed).tolist() == ids
    assert unpack(packed, min(a, b), max(a, b)).tolist() == ids[min(a, b) : max(a, b)]


def test_small_ids_share_words():
    assert len(pack(np.zeros(128, np.uint32)).words) == 3
    assert len(pack(np.full(128, 30_000, np.uint32)).words) == 32


@given(st.text(alphabet="<|\\a", max_size=12))
def test_escaping_is_reversible(text):
    template = ChatTemplate()
    assert template.unescaped(template.escaped(text)) == text
    assert "<|" not in template.escaped(text)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 500), min_size=1, max_size=60), st.floats(0.01, 0.99), st.integers(0, 9))
def test_flight_keeps_both_totals(sizes, share, seed):
    size, start = [float(s) for s in sizes], [share] * len(sizes)
    end = fly(size, start, np.random.default_rng(seed).random(2 * len(size)))
    assert sum(0 < s < 1 for s in end) <= 2
    assert math.isclose(sum(end), sum(start), abs_tol=1e-5)
    assert math.isclose(np.dot(size, end), np.dot(size, start), abs_tol=1e-2)


def test_landing_is_nearest_in_size():
    assert land(np.array([10.0, 4.0, 3.0]), np.array([0.5, 0.5, 0.5])).tolist() == [1.0, 0.0, 0.0] or land(np.array([10.0, 4.0, 3.0]), np.array([0.5, 0.5, 0.5])).tolist() == [0.0, 1.0, 1.0]
    assert land(np.array([]), np.array([])).tolist() == []


@pytest.mark.parametrize("percent", [80, 90])
def test_tree_links_connect_what_is_similar(percent):
    random = np.random.default_rng(percent)
    base = [random.choice(5_000, n, replace=False) for n in (12, 40, 90)]
    sets = []
    for i in range(60):
        own = base[i % 3].copy()
        changed = random.integers(0, len(own) // 6 + 1)
        own[:changed] = random.integers(5_000, 9_000, changed)
        sets.append(np.unique(random.permutation(own)).astype(np.uint64))
    found = tree_links(np.array([len(s) for s in sets]), sets, percent)
    groups = lambda links: _groups(len(sets), links)
    pairs = [(a, b) for a in range(60) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))]
    assert set(found) <= set(pairs)
    assert groups(found) == groups(pairs)


def _groups(n, links):
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_agree_in_a_part(percent):
    random = np.random.default_rng(percent)
    sets = [random.integers(0, 2**63, size, dtype=np.uint64) for size in [*range(2, 60), 200, 500] for _ in range(4)]
    changed = []
    for own in sets:
        other, n = own.copy(), len(own) * (100 - percent) // (100 + percent)
        other[:n] = random.integers(0, 2**63, n, dtype=np.uint64)
        changed.append(other)
    place, key = part_keys(sets + changed, np.array([int(len(x) * 1.2) for x in sets + changed]), percent)
    keys = [set() for _ in sets + changed]
    for where, value in zip(place.tolist(), key.tolist()):
        keys[where].add(value)
    assert all(keys[i] & keys[i + len(sets)] for i in range(len(sets)))
    # Sets without a common n-gram stay apart, apart from the few with too many empty parts.
    assert sum(bool(keys[i] & keys[i + 1]) for i in range(200, len(sets) - 1)) < 5
