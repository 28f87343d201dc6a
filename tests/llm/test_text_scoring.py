"""Language-model scores against counting with plain loops, and on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import SCHEMA, odd_rows, prose, row
from verdelake.llm import text_scoring
from verdelake.llm.bilinear import Bilinear, before
from verdelake.llm.text_scoring import score_texts


def tokens(text: str | None) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", text), " "]


@pytest.mark.parametrize("known", [1 << 20, 3, 0])
def test_base_score(spark, known, monkeypatch):
    monkeypatch.setattr(text_scoring, "KNOWN", known)  # with fewer known words, more meet their counts in the join
    rows = odd_rows()
    learned = [r for r in rows if r[0] is None or r[0] % 3]
    counts = Counter(t for r in learned for t in tokens(r[1]))
    whole = sum(counts.values()) + 0.5 * (len(counts) + 1)
    expected = sorted(
        (r[0] or -1, len(ts), sum(t in counts for t in ts), sum(math.log10((counts[t] + 0.5) / whole) for t in ts))
        for r in rows
        for ts in [tokens(r[1])]
    )
    found = score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(learned, SCHEMA)).collect()
    assert {r.train_tokens for r in found} == {sum(counts.values())}
    found = sorted((r.document.doc_id or -1, r.n_tokens, r.n_known, r.base_score, r.score) for r in found)
    for got, want in zip(found, expected, strict=True):
        assert got[:3] == want[:3] and got[3] == pytest.approx(want[3])
        assert math.isfinite(got[4]) and got[4] < 0


def test_model_learns_what_follows(spark):
    """In these made-up texts a word mostly has a follower from its own half of the vocabulary.

    Knowing the half of the word before is worth 0.1 per token at best.
    """
    draw = random.Random(2)
    halves = [f"a{i}" for i in range(12)], [f"b{i}" for i in range(12)]
    texts = [" ".join(draw.choice(halves[(i // 6) % 2]) for i in range(60)) for _ in range(6000)]
    table = spark.createDataFrame([row(i, t) for i, t in enumerate(texts)], SCHEMA)
    found = score_texts(table.where("doc_id < 300"), table.where("doc_id >= 300")).groupBy().sum("score", "base_score", "n_tokens").first()
    assert found[0] > found[1] + 0.09 * found[2]


def test_probabilities_add_up_to_one():
    noise = np.random.default_rng(1).dirichlet(np.ones(40))
    model = Bilinear.start(noise)
    stream = np.random.default_rng(2).integers(0, 40, 5000)
    model.train(stream, 39, np.zeros_like(model.parts), np.random.default_rng(3))
    first, second, whole = model.tables()
    chances = np.exp(first[:, None, :] + second[None, :, :] - whole[:, :, None])
    assert np.allclose(chances.sum(axis=2), 1, atol=1e-4)
    context = model.parts[0, 7, :-1] + model.parts[1, 9, :-1]
    direct = noise * np.exp(model.parts[2, :, :-1] @ context + model.parts[2, :, -1])
    assert np.allclose(chances[7, 9], direct / direct.sum(), atol=1e-5)


def test_contexts_end_with_the_text():
    one, two = before(np.array([4, 5, 9, 9, 6, 7, 9]), 9)
    assert one.tolist() == [9, 4, 5, 9, 9, 6, 7]
    assert two.tolist() == [9, 9, 4, 9, 9, 9, 6]


def test_nothing_to_learn_or_score(spark, odd_docs, no_docs):
    assert score_texts(no_docs, odd_docs).count() == 0
    found = score_texts(odd_docs, no_docs).collect()
    assert len(found) == len(odd_rows())
    assert all(r.n_known == 0 and abs(r.base_score) < 1e-9 and r.score < 0 for r in found)
    unseen = score_texts(spark.createDataFrame([row(1, prose(50, 40))], SCHEMA), odd_docs).first()
    assert unseen.n_known < unseen.n_tokens
