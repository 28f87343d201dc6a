"""Exact, near and passage duplicates against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.conftest import SCHEMA, odd_rows, prose, row
from verdelake.llm.components import connected_components
from verdelake.llm.exact_dedup import exact_groups
from verdelake.llm.simhash_dedup import fingerprint, links, near_duplicates
from verdelake.llm.substring_dedup import deep_nodes, least_positions, remove_repeats


@pytest.mark.parametrize("digit", [2, 64])
def test_exact_groups(odd_docs, digit):
    sizes = Counter(r[1] or "" for r in odd_rows())
    largest: dict[str, int] = {}
    for r in odd_rows():
        largest[r[1] or ""] = max(largest.get(r[1] or "", -1), -1 if r[0] is None else r[0])
    found = exact_groups(odd_docs, carry=odd_docs.columns, first_digit=digit).collect()
    assert len(found) == len(odd_rows())
    for r in found:
        text = r.document.text or ""
        assert r.group_size == sizes[text]
        assert (-1 if r.keep_id is None else r.keep_id) == largest[text]
        assert not r.kept or r.document.doc_id == r.keep_id
    kept = Counter(r.document.text or "" for r in found if r.kept)
    assert kept == Counter(dict.fromkeys(sizes, 1))


def test_empty_tables(no_docs):
    for found in (exact_groups(no_docs), near_duplicates(no_docs), remove_repeats(no_docs)):
        assert found.count() == 0


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(odd_docs):
    rows = odd_rows()
    prints = [slow_fingerprint(r[1]) for r in rows]
    assert prints == [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(len(rows)):
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    least: dict[int, int] = {}
    for at, r in zip(group, rows, strict=True):
        if r[0] is not None:
            least[at] = min(least.get(at, r[0]), r[0])
    expected = Counter((r[0], f"{p:016x}", least.get(at)) for r, p, at in zip(rows, prints, group, strict=True))
    found = near_duplicates(odd_docs).collect()
    assert Counter((r.document.doc_id, r.fingerprint, r.component_id) for r in found) == expected
    assert sum(r.kept for r in found) == len(set(group))


def test_tree_search_finds_every_close_pair():
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 2**63, 3000, np.uint64)
    flips = (np.uint64(1) << draw.integers(0, 64, 3000, np.uint64)) ^ (np.uint64(1) << draw.integers(0, 64, 3000, np.uint64))
    prints = np.concatenate([centres, centres[:1500] ^ flips[:1500]])
    parent = {int(p): int(p) for p in prints}

    def root(p: int) -> int:
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in links(prints, 2).tolist():
        assert (a in parent) and (b in parent)
        parent[root(a)] = root(b)
    for a, b in zip(centres[:1500].tolist(), prints[3000:].tolist(), strict=True):
        assert root(a) == root(b)
    assert len({root(int(p)) for p in prints}) == 3000


def test_components_of_a_long_chain(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == {(i, 0) for i in range(41)} | {(i, 100) for i in (100, 101, 102)}
    assert len(found) == 44


@pytest.mark.parametrize("subtree", [1, 1000])
@pytest.mark.parametrize("length", [12, 35])
def test_remove_repeats(odd_docs, length, subtree):
    rows = odd_rows()
    words = [(r[1] or "").encode().split() for r in rows]
    seen = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    expected = Counter()
    for r, w in zip(rows, words, strict=True):
        gone = {j for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] > 1 for j in range(i, i + length)}
        expected[r[0], len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()] += 1
    found = remove_repeats(odd_docs, length=length, anchor=5, subtree=subtree).collect()
    assert Counter((r.document.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found) == expected


def test_repeats_within_one_document(spark):
    part = prose(12, 40)
    docs = spark.createDataFrame([row(1, f"{part} x {part}"), row(2, "same " * 100)], SCHEMA)
    found = {r.document.doc_id: r.kept_text for r in remove_repeats(docs).collect()}
    assert found == {1: "x", 2: ""}


def test_least_positions_and_deep_nodes():
    values = np.array([5, 3, 3, 9, 1, 1, 7])
    assert least_positions(values, 3).tolist() == [1, 1, 4, 4, 4]
    words = np.array([1, 2, 3, 1, 2, 3, 9])
    ends = np.full(7, 7)
    assert (deep_nodes(words, ends, 3) >= 0).tolist() == [True, False, False, True, False, False, False]
