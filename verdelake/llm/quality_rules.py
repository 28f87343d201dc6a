"""Quality rules as a short-circuit cascade, ordered by what each rejects for its cost.

Every rule measures one thing over a block of texts and rejects those outside
its limits. A document is kept if it passes all rules, so their order changes
only the work: each rule sees just what the earlier ones let through. The cost
and the share of rejections of every rule are estimated on a sample first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdelake.llm.words import Block, blocks, mix, phrases, tally

SAMPLE = 2000
WINDOW = 3
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
LETTERS = CAPITALS | np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))


def n_words(block: Block) -> np.ndarray:
    """Words of each text."""
    return np.diff(block.words()[2])


def word_chars(block: Block) -> np.ndarray:
    """Code points inside words."""
    return block.per_text(~block.space & ((block.data & 0xC0) != 0x80))


def n_symbols(block: Block) -> np.ndarray:
    """Characters that belong to markup or tables rather than prose."""
    return block.per_text(SYMBOLS[block.data])


def n_capitals(block: Block) -> np.ndarray:
    """Letters A to Z."""
    return block.per_text(CAPITALS[block.data])


def n_letters(block: Block) -> np.ndarray:
    """Letters A to Z in either case."""
    return block.per_text(LETTERS[block.data])


def _repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of keys found more than once with one owner, and of those after the first."""
    order = np.argsort(mix(keys + mix(owner.astype(np.uint64) + np.uint64(1))), kind="stable")
    same = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    again = np.zeros(len(keys), bool)
    again[order[1:]] = same
    several = again.copy()
    several[order[:-1]] |= same
    return several, again


def n_dup_lines(block: Block) -> np.ndarray:
    """Lines that hold a word and equal an earlier line of their text."""
    starts, ends, first = block.runs(block.data == 10)
    filled = tally(~block.space, np.append(starts, len(block.data)).clip(max=len(block.data))) > 0 if len(starts) else np.zeros(0, bool)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    again = np.zeros(len(starts), bool)
    again[filled] = _repeated(block.hashes(starts[filled], ends[filled]), owner[filled])[1]
    return tally(again, first)


def n_repeat_words(block: Block) -> np.ndarray:
    """Words inside three-word windows that their text holds more than once."""
    starts, ends, first = block.words()
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    windows = phrases(block.hashes(starts, ends), WINDOW)
    inside = owner[: len(windows)] == owner[WINDOW - 1 :]
    several = np.zeros(len(windows), bool)
    several[inside] = _repeated(windows[inside], owner[: len(windows)][inside])[0]
    covered = np.zeros(len(starts), bool)
    for i in range(WINDOW):
        covered[i : i + len(windows)] |= several
    return tally(covered, first)


@dataclass(frozen=True)
class Rule:
    """Rejects texts where `measure` lies outside `low` to `high` times `per` (1 if None)."""

    name: str
    measure: Callable[[Block], np.ndarray]
    per: Callable[[Block], np.ndarray] | None = None
    low: float = 0.0
    high: float = np.inf

    def rejects(self, block: Block) -> np.ndarray:
        value = self.measure(block)
        per = self.per(block) if self.per else 1
        return (value < self.low * per) | (value > self.high * per)


RULES = (
    Rule("too few words", n_words, low=50),
    Rule("repeated phrases", n_repeat_words, n_words, high=0.5),
    Rule("word length", word_chars, n_words, low=3, high=12),
    Rule("symbols", n_symbols, n_words, high=0.1),
    Rule("capitals", n_capitals, n_letters, high=0.3),
    Rule("repeated lines", n_dup_lines, n_words, high=0.03),
)
MEASURES = {f.__name__: f for f in (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)}


def _trial(rules: Sequence[Rule]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, block in blocks(batch.column(0)):
                rows = []
                for at, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected = int(rule.rejects(Block(block.data, block.bounds)).sum())
                    rows.append((at, time.perf_counter() - began, rejected))
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows, strict=True))), names=["rule", "seconds", "rejected"])

    return run


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample: int = SAMPLE) -> list[Rule]:
    """`rules` with the most rejections per second first, as measured on about `sample` documents.

    Only one row per rule reaches the driver. The order never changes which
    documents are kept.
    """
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, docs.count() // sample))) == 0
    found = docs.where(part).select("text").mapInArrow(_trial(rules), "rule long, seconds double, rejected long")
    found = {r["rule"]: r["rejected"] / r["seconds"] for r in found.groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}
    return [rules[at] for at in sorted(range(len(rules)), key=lambda at: -found.get(at, 0))]


def passes(block: Block, rules: Sequence[Rule]) -> np.ndarray:
    """Which texts pass all rules; each rule measures only what is still in."""
    kept, current = np.arange(len(block.bounds) - 1), block
    for rule in rules:
        stays = ~rule.rejects(current)
        if not stays.all():
            kept = kept[stays]
            sizes = np.diff(current.bounds)
            current = Block(current.data[np.repeat(stays, sizes)], np.append(0, sizes[stays].cumsum()))
        if not len(kept):
            break
    out = np.zeros(len(block.bounds) - 1, bool)
    out[kept] = True
    return out


def judge_documents(docs: DataFrame, carry: list[str] | None = None, measures: Sequence[str] = (), rules: Sequence[Rule] = RULES) -> DataFrame:
    """Whether each document passes all `rules`.

    `docs` has `doc_id` and `text`; a null text has no words. Returns a row per
    input row: `document` (a struct of the `carry` columns, by default `doc_id`),
    the `measures` asked for by name, and `kept`. Measures cover every text, the
    rejected ones too. An empty table gives an empty result. Nothing is
    shuffled.
    """
    ordered = order_rules(docs, rules)
    rows = docs.select(F.struct(*(carry or ["doc_id"])).alias("document"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, block in blocks(batch.column("text")):
                found = [pa.array(MEASURES[m](block).astype(np.int64)) for m in measures]
                document = batch.column("document")[start:stop]
                yield pa.RecordBatch.from_arrays([document, *found, pa.array(passes(block, ordered))], names=["document", *measures, "kept"])

    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(run, ", ".join([f"document {kind}", *(f"{m} long" for m in measures), "kept boolean"]))
