"""Score whole texts with a neural language model, beside plain word frequencies.

The corpus is counted once by word. The model knows the most frequent words as
symbols of their own, and all others by the group of their last two bytes; a
word's share of its group comes from the counts. Every training text is seen:
each task trains a copy of the model on its texts, Spark averages the copies,
and the next round goes on from the average.

Tasks hold the counts of at most `KNOWN` words. The other words of the scored
texts meet their counts in a join, and only they travel through the cluster.
Words are told apart by 64-bit hashes: among a billion distinct ones, the chance
that any two share a hash is about 3%.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdelake.llm.bilinear import Bilinear, before
from verdelake.llm.staging import staged
from verdelake.llm.words import LOWER, Block, blocks, tally

SYMBOLS = 1535
GROUPS = 512
KNOWN = 1 << 20
ROUNDS = 2


def _words(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: first row, row after the last, each word's hash and group, and the first word of each text."""
    for row, stop, block in blocks(batch.column("text")):
        block = Block(LOWER[block.data], block.bounds)
        starts, ends, first = block.words()
        last = block.data[ends - 1].astype(np.int64)
        group = (last * 31 ^ np.where(ends - starts > 1, block.data[ends - 2], 0)) % GROUPS
        yield row, stop, block.hashes(starts, ends), group, first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each block with their counts; the end of a text is a word of group -1."""
    for batch in batches:
        for row, stop, words, groups, _ in _words(batch):
            distinct, at, counts = np.unique(words, return_index=True, return_counts=True)
            columns = np.append(distinct.view(np.int64), 0), np.append(groups[at], -1), np.append(counts, stop - row)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "place", "n"])


@dataclass
class Vocabulary:
    """Counts of the training texts, as far as tasks need them."""

    tokens: int
    distinct: int
    ends: int
    #: Hashes of the most frequent words in their order, their counts, and each one's symbol or -1.
    known: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    #: For each group, the sum of count + 0.5 of its words without a symbol, with one unseen word among them.
    rest: np.ndarray
    #: Frequencies of all symbols.
    noise: np.ndarray

    @property
    def end(self) -> int:
        return len(self.noise) - 1

    def find(self, words: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each word, -1 where a task does not know it, and its symbol."""
        if not len(self.known):
            return np.full(len(words), -1), groups
        at = np.searchsorted(self.known, words).clip(max=len(self.known) - 1)
        found = self.known[at] == words
        symbols = np.where(found, self.symbols[at], -1)
        return np.where(found, self.counts[at], -1), np.where(symbols >= 0, symbols, groups)


def read_vocabulary(counted: DataFrame) -> Vocabulary:
    """From the table of words with their group (`place`) and count `n`."""
    words = counted.where("place >= 0")
    groups = np.zeros((2, GROUPS))
    for r in words.groupBy("place").agg(F.sum("n").alias("n"), F.count("n").alias("words")).collect():
        groups[:, r["place"]] = r["n"], r["words"]
    ends = int(counted.where("place < 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])

    # The least count that at most KNOWN words have or exceed. There are few distinct counts.
    least, many = None, 0
    for r in sorted(words.groupBy("n").agg(F.count("n").alias("words")).collect(), reverse=True):
        many += r["words"]
        if many > KNOWN:
            break
        least = r["n"]
    common = words.where(F.col("n") >= least if least is not None else F.lit(False)).select("word", "place", "n").toArrow()
    known, place, counts = (common.column(c).to_numpy().astype(np.int64) for c in ("word", "place", "n"))
    known = known.view(np.uint64)
    order = np.argsort(known)
    known, place, counts = known[order], place[order], counts[order]
    top = np.argsort(-counts, kind="stable")[:SYMBOLS]
    symbols = np.full(len(known), -1)
    symbols[top] = GROUPS + np.arange(len(top))
    inside = np.stack([np.bincount(place[top], w, GROUPS) for w in (counts[top], np.ones(len(top)))])
    left = groups - inside
    noise = np.concatenate([left[0], counts[top], [ends]]) + 0.5
    tokens, distinct = int(groups[0].sum()) + ends, int(groups[1].sum()) + (ends > 0)
    return Vocabulary(tokens, distinct, ends, known, counts, symbols, left[0] + 0.5 * (left[1] + 1), noise / noise.sum())


def _train(model: Bilinear, slope: np.ndarray, known: Vocabulary) -> Callable:
    """Train a copy on a task's texts. Returns the copy's numbers, each weighted by the tokens that it saw."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copy, own, draw, seen = Bilinear(known.noise, model.parts.copy()), slope.copy(), np.random.default_rng(0), 0
        for batch in batches:
            for _, _, words, groups, first in _words(batch):
                tokens = np.insert(known.find(words, groups)[1], first[1:], known.end)
                copy.train(tokens, known.end, own, draw)
                seen += len(tokens)
        if seen:
            numbers = np.concatenate([copy.parts, own], axis=2, dtype=float).reshape(-1, 2 * own.shape[2]) * seen
            columns = [np.arange(len(numbers)), np.full(len(numbers), seen), *numbers.T]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["place", "seen", *_numbers(own)])

    return run


def _numbers(slope: np.ndarray) -> list[str]:
    return [f"v{i}" for i in range(2 * slope.shape[2])]


def fit(texts: DataFrame, known: Vocabulary, rounds: int = ROUNDS) -> Bilinear:
    """Train on all texts, a share of them in each round."""
    model = Bilinear.start(known.noise)
    slope = np.zeros_like(model.parts)
    names = _numbers(slope)
    fields = "place long, seen long, " + ", ".join(f"{v} double" for v in names)
    for i in range(rounds):
        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == i)
        copies = share.mapInArrow(_train(model, slope, known), fields)
        means = copies.groupBy("place").agg(*[(F.sum(v) / F.sum("seen")).alias(v) for v in names]).toArrow()
        if not len(means):
            continue
        order = np.argsort(means.column("place").to_numpy())
        found = np.stack([means.column(v).to_numpy()[order] for v in names], axis=1).astype(np.float32)
        parts, slope = np.split(found.reshape(*slope.shape[:2], -1), 2, axis=2)
        model = Bilinear(known.noise, np.ascontiguousarray(parts))
        slope = np.ascontiguousarray(slope)
    return model


@lru_cache(maxsize=1)
def _tables(noise: bytes, parts: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A model's tables, made once for each worker process."""
    shares = np.frombuffer(noise)
    return Bilinear(shares, np.frombuffer(parts, np.float32).reshape(3, len(shares), -1)).tables()


def _score(model: Bilinear, known: Vocabulary) -> Callable:
    """Sums over each text of what a task can tell, and its other words."""
    noise, parts = known.noise.tobytes(), model.parts.tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_table, second_table, whole = _tables(noise, parts)
        for batch in batches:
            for row, stop, words, groups, first in _words(batch):
                counts, symbols = known.find(words, groups)
                tokens = np.insert(symbols, first[1:], known.end)
                one, two = before(tokens, known.end)
                chance = (first_table[one, tokens].astype(float) + second_table[two, tokens] - whole[one, two]) / np.log(10)
                bounds = first + np.arange(len(first))

                grouped = symbols < GROUPS
                count = np.where(counts >= 0, np.log10(np.maximum(counts, 0) + 0.5), 0)
                share = np.where(grouped, count - np.log10(known.rest[symbols % GROUPS]), 0)
                base = _sums(count, first) + np.log10(known.ends + 0.5)
                columns = [
                    pa.array(np.diff(bounds)),
                    pa.array(tally(counts > 0, first) + (known.ends > 0)),
                    pa.array(base),
                    pa.array(_sums(chance, bounds) + _sums(share, first)),
                    pa.ListArray.from_arrays(
                        pa.array(np.append(0, np.cumsum(tally(counts < 0, first))).astype(np.int32)),
                        pa.array(words[counts < 0].view(np.int64)),
                    ),
                ]
                kept = batch.slice(row, stop - row)
                names = ["document", "id", "n_tokens", "n_known", "base", "chance", "others"]
                yield pa.RecordBatch.from_arrays([kept.column("document"), kept.column("id"), *columns], names=names)

    return run


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values[bounds[i]:bounds[i + 1]]."""
    out = np.zeros(len(bounds) - 1)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        out[filled] = np.add.reduceat(values, bounds[filled])
    return out


def score_texts(docs: DataFrame, train: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Logarithms to base 10 of how likely each text is, after learning from the texts of `train`.

    Both tables have `text`; letters A to Z count as lower case, a null text as
    empty. A text is its words and an end. Returns a row per document:
    `document` (a struct of the `carry` columns, by default `doc_id`),
    `n_tokens`, `n_known` (tokens that `train` has), `train_tokens`,
    `base_score` (from counts alone, each with 0.5 added and one unseen word
    allowed for) and `score` (from the model, which allows for one unseen word in
    each group). Repeated rows are scored and learned from each. Without
    training texts all tokens are unseen. An empty table gives an empty result.
    Training depends on how the texts are dealt to tasks, so `score` differs
    slightly between clusters.
    """
    texts = train.select(F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(_count, "word long, place long, n long").groupBy("word", "place").agg(F.sum("n").alias("n"))
    counted = staged(counted, "word-counts")
    known = read_vocabulary(counted)
    model = fit(texts, known)

    rows = docs.select(F.struct(*(carry or ["doc_id"])).alias("document"), F.monotonically_increasing_id().alias("id"), "text")
    kind = rows.schema["document"].dataType.simpleString()
    fields = f"document {kind}, id long, n_tokens long, n_known long, base double, chance double, others array<long>"
    scored = staged(rows.mapInArrow(_score(model, known), fields), "scored-texts")

    others = scored.select("id", F.explode("others").alias("word"))
    rare = others.join(counted.where("place >= 0").select("word", "n"), "word", "left")
    rare = rare.groupBy("id").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count("n").alias("met"))
    more, met = F.coalesce("more", F.lit(0.0)), F.coalesce("met", F.lit(0))
    whole = float(np.log10(known.tokens + 0.5 * (known.distinct + 1)))
    return scored.join(rare, "id", "left").select(
        "document",
        "n_tokens",
        (F.col("n_known") + met).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("chance") + more).alias("score"),
    )
