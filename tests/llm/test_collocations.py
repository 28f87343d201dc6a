"""Phrase mining against counting with plain loops, and the count transducers by themselves."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.conftest import SCHEMA, odd_rows, row
from verdelake.llm import collocations, transducer
from verdelake.llm.collocations import mine_phrases
from verdelake.llm.transducer import Transducer, sorted_counts


@pytest.mark.parametrize("length", [1, 2, 3])
@pytest.mark.parametrize("bits", [2, 21])
def test_union_of_shards(length, bits, monkeypatch):
    monkeypatch.setattr(transducer, "NUMBER_BITS", bits)
    draw = np.random.default_rng(length)
    parts, expected = [], Counter()
    for size in (0, 1, 700, 900):
        words = [(draw.zipf(1.5, size) % 40).astype(np.uint64) * np.uint64(2**58 + 12345) for _ in range(length)]
        expected.update(zip(*(w.tolist() for w in words), strict=True))
        parts.append(Transducer.from_bytes(Transducer.build(*sorted_counts(words)).to_bytes()))
    words, counts = Transducer.union(parts).phrases()
    found = list(zip(*(w.tolist() for w in words), strict=True))
    assert found == sorted(expected)
    assert counts.tolist() == [expected[p] for p in found]


def brute(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = [p for p in f if len(p) > 1 and f[p] >= least]
        longer = Counter()
        for p in often:
            for part in (p[:2], p[1:]):
                longer[part] = max(longer[part], f[p] if len(p) == 3 else 0)
        scored = []
        for p in often:
            if len(p) == 2 and 100 * longer[p] >= 50 * f[p]:
                continue
            score, _, l, r = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def made_up(seed: int, many: int) -> list[tuple]:
    """Made-up documents in which some words often follow each other."""
    draw = random.Random(seed)
    words = ["the", "The", "of", "é", "tea", "pot", "new york", "new york city", "a b a b", "x,", "y.", "z\n", "\t", "ß  ß", "in"]
    return [row(i, " ".join(draw.choices(words, k=draw.randint(0, 60))), None, draw.choice(["en", "en", "de", None, "und"])) for i in range(many)]


@pytest.mark.parametrize("small", [False, True])
def test_phrases(spark, small, monkeypatch):
    if small:  # many shards and ranges, and words and pairs that begin too many phrases for one
        monkeypatch.setattr(collocations, "SHARD", 300)
        monkeypatch.setattr(collocations, "RANGE", 500)
    rows = made_up(1, 300) + odd_rows()
    for least, top in ((10, 2000), (3, 7)):
        found = mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), least, top).collect()
        assert sorted(map(tuple, found)) == brute(rows, least, top)


def test_nothing_to_mine(spark, no_docs):
    assert mine_phrases(no_docs).count() == 0
    assert mine_phrases(spark.createDataFrame([row(1, None), row(2, " . "), row(3, "one")], SCHEMA)).count() == 0


def test_scores_beyond_64_bits(spark):
    rows = spark.createDataFrame([(3 * 10**12, 4 * 10**12, 5 * 10**12)], "a long, l long, r long")
    score = rows.select(collocations._score(*(rows[c] for c in "alr"))).first()[0]
    assert score == 10**6 * 9 // 20
