"""Acyclic automata that give each phrase of a fixed number of words its count.

Words are 64-bit labels. The automaton has a level for each word of a phrase. A
level holds, for its states one after the other, how many arcs leave each, and
their labels; an arc leads to a state of the next level, or on the last level
carries the count. States with the same arcs are stored once, so phrases share
their ends as well as their beginnings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from verdelake.llm.words import mix

#: Local word numbers have at most this many bits, so that three of them fit one 63-bit key.
NUMBER_BITS = 21


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def sorted_counts(words: Sequence[np.ndarray], counts: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Each distinct phrase once, in the order of its labels, with the sum of its counts (1 each by default).

    Phrase i is words[0][i], words[1][i], ...
    """
    known, number = np.unique(np.concatenate(words), return_inverse=True)
    if len(known) <= 1 << NUMBER_BITS and len(words) <= 3:
        key = np.zeros(len(words[0]), np.int64)
        for part in np.split(number, len(words)):
            key = (key << NUMBER_BITS) | part
        order = np.argsort(key) if counts is not None else None
        key = key[order] if order is not None else np.sort(key)
        new = np.flatnonzero(np.diff(key, prepend=-1))
        key = key[new]
        shifts = range((len(words) - 1) * NUMBER_BITS, -1, -NUMBER_BITS)
        distinct = [known[(key >> s) & ((1 << NUMBER_BITS) - 1)] for s in shifts]
    else:
        order = np.lexsort(words[::-1])
        columns = [w[order] for w in words]
        change = np.ones(len(order), bool)
        change[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
        new = np.flatnonzero(change)
        distinct = [c[new] for c in columns]
    if counts is None:
        return distinct, np.diff(new, append=len(words[0]))
    return distinct, np.add.reduceat(counts[order], new) if len(new) else counts[:0]


def _shared(first: np.ndarray, sizes: np.ndarray, labels: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which states to store, and for every state the stored one with the same arcs."""
    marks = mix(labels + mix(values.astype(np.uint64) + np.uint64(1)))
    _, keep, state = np.unique(np.add.reduceat(marks, first), return_index=True, return_inverse=True)
    same = ranges(first[keep[state]], sizes) if (sizes == sizes[keep[state]]).all() else None
    if same is None or (labels != labels[same]).any() or (values != values[same]).any():
        return np.arange(len(first)), np.arange(len(first))  # two unlike states have one mark
    return keep, state


@dataclass
class Transducer:
    #: For each level the arcs of each state, and the labels and targets (at last the counts) of all arcs.
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, words: Sequence[np.ndarray], counts: np.ndarray) -> Transducer:
        """From distinct phrases in the order of their labels."""
        levels = []
        values, arcs = counts, np.arange(len(counts))  # the first phrase through each arc
        for depth in range(len(words) - 1, -1, -1):
            new = np.zeros(len(arcs), bool)
            new[:1] = True
            for above in words[:depth]:
                new[1:] |= above[arcs[1:]] != above[arcs[:-1]]
            first = np.flatnonzero(new)
            sizes = np.diff(first, append=len(arcs))
            labels = words[depth][arcs]
            keep, state = _shared(first, sizes, labels, values) if len(first) else (first, first)
            rows = ranges(first[keep], sizes[keep])
            levels.append((sizes[keep], labels[rows], values[rows]))
            values, arcs = state, arcs[first]
        return cls(levels[::-1])

    def phrases(self) -> tuple[list[np.ndarray], np.ndarray]:
        """All phrases in the order of their labels, and their counts."""
        words: list[np.ndarray] = []
        state = np.zeros(min(1, len(self.levels[0][0])), np.int64)
        for sizes, labels, values in self.levels:
            leaving = sizes[state]
            rows = ranges((np.cumsum(sizes) - sizes)[state], leaving)
            words = [np.repeat(w, leaving) for w in words] + [labels[rows]]
            state = values[rows]
        return words, state

    @classmethod
    def union(cls, parts: Sequence[Transducer]) -> Transducer:
        """The phrases of all parts, with the sums of their counts."""
        found = [p.phrases() for p in parts]
        words = [np.concatenate(level) for level in zip(*(w for w, _ in found), strict=True)]
        return cls.build(*sorted_counts(words, np.concatenate([c for _, c in found]).astype(np.int64)))

    def to_bytes(self) -> bytes:
        """Counts below 2**32 only, which those of one shard are."""
        head = [len(self.levels), *(len(a) for sizes, labels, _ in self.levels for a in (sizes, labels))]
        body = [a for sizes, labels, values in self.levels for a in (sizes, labels.view(np.uint32), values)]
        return np.concatenate([np.array(head), *body]).astype("<u4").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Transducer:
        numbers = np.frombuffer(data, "<u4")
        depth = int(numbers[0])
        at, levels = 1 + 2 * depth, []
        for states, arcs in numbers[1:at].reshape(-1, 2).tolist():
            ends = np.cumsum([at, states, 2 * arcs, arcs])
            sizes, labels, values = (numbers[a:b] for a, b in zip(ends, ends[1:], strict=False))
            levels.append((sizes.astype(np.int64), np.ascontiguousarray(labels).view(np.uint64), values.astype(np.int64)))
            at = int(ends[-1])
        return cls(levels)
