"""Shards, source mixes and packed sequences keep their promises."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import SCHEMA, odd_rows, prose, row
from verdelake.llm import packing
from verdelake.llm.packing import pack_documents, plan
from verdelake.llm.sharding import cuts, shard_documents, smallest_capacity
from verdelake.llm.source_mixing import mix_sources

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_smallest_capacity_is_minimal():
    draw = random.Random(5)
    for _ in range(200):
        sizes = [draw.randint(0, 30) for _ in range(draw.randint(0, 12))]
        shards = draw.randint(1, 5)
        best = [0, *[float("inf")] * len(sizes)]  # least capacity for the first i sizes
        for _ in range(shards):
            best = [min(max(best[j], sum(sizes[j:i])) for j in range(i + 1)) for i in range(len(sizes) + 1)]
        assert smallest_capacity(sizes, shards) == best[-1]
        ends = cuts(sizes, shards)
        assert len(ends) == shards and ends == sorted(ends) and ends[-1] == len(sizes)
        assert max(sum(sizes[a:b]) for a, b in zip([0, *ends], ends, strict=False)) <= best[-1]


def test_shards(spark, odd_docs, no_docs):
    found = shard_documents(odd_docs, 4).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in odd_rows())
    sizes = Counter((r[0], len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in odd_rows())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == sizes
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in found if r.doc_id in (0, 1)}) == 1
    assert shard_documents(no_docs, 4).count() == 0
    docs = spark.createDataFrame([row(i, prose(i, 40)) for i in range(900)] + [row(1000 + i, "x" * 900) for i in range(200)], SCHEMA)
    loads = Counter()
    for r in shard_documents(docs, 8).collect():
        loads[r.shard] += r["size"]
    rest = sorted(loads.values())[:-1]  # the hot text fills a shard of its own
    assert len(loads) == 8 and max(rest) < 1.1 * min(rest)


def test_source_mix(spark, odd_docs, no_docs):
    docs = spark.createDataFrame(
        [row(i, prose(i, 20 + i % 50), "abcd"[min(3, i % 7)]) for i in range(600)] + [row(900, prose(1, 30), "tiny"), row(901, None, None)], SCHEMA
    )
    found = mix_sources(docs, carry=["doc_id", "source"]).collect()
    assert len(found) == 602
    total, taken, sizes, target = sum(r["size"] for r in found), Counter(), Counter(), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.document.source] += r.taken
        sizes[r.document.source] += r["size"]
        target[r.document.source] = r.target
    assert target["tiny"] == 90 and abs(sum(target.values()) - total) < 1e-6
    assert all(abs(taken[s] - t) <= max(3, 0.01 * t) for s, t in target.items())
    free = [target[s] / w for s, w in (("a", 1), ("b", 2), ("c", 3)) if target[s] < 3 * sizes[s]]
    assert max(free) - min(free) < 1e-6
    again = mix_sources(docs.repartition(5)).collect()
    assert {(r.document.doc_id, r.taken) for r in again} == {(r.document.doc_id, r.taken) for r in found}
    assert mix_sources(odd_docs).count() == len(odd_rows())
    assert mix_sources(no_docs).count() == 0


def test_every_part_of_the_mix_is_near_the_targets(spark):
    docs = spark.createDataFrame([row(i, prose(i, 40), "abcd"[min(3, i % 7)]) for i in range(2000)], SCHEMA)
    slots = defaultdict(list)
    for r in mix_sources(docs, carry=["source"]).collect():
        slots[r.document.source] += r.slots
    last = max(map(max, slots.values()))
    for own in slots.values():
        for i, slot in enumerate(sorted(own)):
            assert abs(i / len(own) - slot / last) < 0.03


def test_small_sources_meet_their_targets_beside_large_ones(spark):
    docs = [row(i, prose(i, 3000), "a") for i in range(40)] + [row(100 + i, prose(i, 500), "small") for i in range(4)]
    docs += [row(200, prose(1, 7), "tiny"), row(201, prose(2, 60), None)]
    found = mix_sources(spark.createDataFrame(docs, SCHEMA), carry=["source"], slots=64).collect()
    taken, target = Counter(), {}
    for r in found:
        taken[r.document.source] += r.taken
        target[r.document.source] = r.target
        assert r.document.source == "a" or r.taken == len(r.slots) * r["size"] == 3 * r["size"]
    assert target["small"] == 6000 and target["tiny"] == 21 and target[None] == 180
    assert abs(taken["a"] - target["a"]) <= 120  # a block


def test_null_and_empty_texts_share_a_shard(spark):
    docs = spark.createDataFrame([row(i, [None, "", prose(i, 9)][i % 3]) for i in range(300)], SCHEMA)
    found = {r.doc_id: r.shard for r in shard_documents(docs, 7).collect()}
    assert len({found[i] for i in found if i % 3 < 2}) == 1


def test_best_fit_over_counts():
    draw = random.Random(6)
    for _ in range(50):
        counts = {draw.randint(1, 100): draw.randint(1, 40) for _ in range(draw.randint(0, 20))}
        slots, places = plan(counts, 100), defaultdict(list)
        for length, count in counts.items():
            own = slots[slots[:, 0] == length]
            for rank in range(count):
                _, first, sequence, offset = own[np.searchsorted(own[:, 1], rank, "right") - 1]
                places[sequence + rank - first].append((offset, length))
        for spans in places.values():
            at = 0
            for offset, length in sorted(spans):
                assert offset == at
                at += length
            assert at <= 100
        assert len(places) <= 1 + 1.25 * sum(k * v for k, v in counts.items()) / 100 + sum(v for k, v in counts.items() if k > 50)


@pytest.mark.parametrize("sequence", [64, 4096])
def test_packing_restores_every_document(odd_docs, no_docs, sequence):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = Counter()
    for r in odd_rows():
        ids = [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), sequence)):
            part = np.array(ids[at : at + sequence], "<u4")
            expected[r[0], piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    found = pack_documents(odd_docs, TOKENIZER, sequence=sequence).collect()
    assert Counter((r.document.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    spans = defaultdict(list)
    for r in found:
        spans[r.sequence_id].append((r.offset, r.length))
    for own in spans.values():
        ends = np.cumsum([0, *(length for _, length in sorted(own))])
        assert [offset for offset, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= sequence
    assert pack_documents(no_docs, TOKENIZER).count() == 0


def test_ids_of_words(monkeypatch):
    """Ids put together from remembered parts equal those of whole texts, whatever the memory holds."""
    monkeypatch.setattr(packing, "REMEMBERED", 300)
    tokenizer, known, draw = Tokenizer.from_file(TOKENIZER), packing.WordIds(TOKENIZER), random.Random(4)
    signs = "aaabcdeXYZ019.,-'\"'s'll#$éÉßñĀŸſª²½\x1c\x1f\x7f\x85\xa0·İıΣσΩ漢字é 😀<|>"
    common = ["the", "The", "it's", "x<|endoftext|>y", "<|ENDOFTEXT|>", "<|startoftext|>", "don't", "R2D2", "ﬁn"]
    for _ in range(60):
        words = [draw.choice(common) if draw.random() < 0.4 else "".join(draw.choices(signs, k=draw.randint(1, 9))) for _ in range(50)]
        split = " ".join(words).encode().split()
        new = known.learn(set(split))
        assert known.encode(split).tolist() == tokenizer.encode(" ".join(words), add_special_tokens=False).ids
        known.forget(new)
        assert max(len(known.words.places), len(known.parts.places)) <= 300
