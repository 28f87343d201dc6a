"""Phrases of two and three words that come together more often than by chance.

Each task turns its part of the corpus into count transducers, one for each range
of prefixes. The transducers of a range meet in one task, which unites them and
sums their counts. A prefix that begins too many phrases for one range is
extended by another word. Only words, then pairs, that are frequent enough go
on to longer phrases, since no phrase is more frequent than its parts. The
frequent phrases are then composed with the counts of their parts, by joins on
the words that they share, and scored.

Words are told apart by 64-bit labels made from language and word. Among a
billion frequent words, the chance that any two share a label is about 3%.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdelake.llm.staging import staged
from verdelake.llm.transducer import Transducer, ranges, sorted_counts
from verdelake.llm.words import BASE, LOWER, Block, blocks, mix

BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
APART = BREAK.copy()
APART[[9, 32]] = True
UNKNOWN = "und"
#: Words of a shard, and phrases that a range of prefixes is meant for.
SHARD = 1 << 19
RANGE = 2_000_000
#: Bits of the map that tells tasks which words or pairs are frequent. A false hit costs a needless count only.
MAP_BITS = 27


def _read(batch: pa.RecordBatch) -> Iterator[tuple[Block, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block its words' starts, ends, rows and labels, and which of them the next one follows directly."""
    langs = batch.column("lang").dictionary_encode()
    seeds = np.array([xxhash.xxh64_intdigest(x) for x in langs.dictionary.to_pylist()] or [0], np.uint64)
    seeds = seeds[langs.indices.to_numpy(zero_copy_only=False)]
    for row, stop, block in blocks(batch.column("text")):
        block = Block(LOWER[block.data], block.bounds)
        starts, ends, first = block.runs(APART[block.data])
        rows = np.repeat(np.arange(row, stop), np.diff(first))
        labels = mix(block.hashes(starts, ends) ^ seeds[rows])
        piece = np.cumsum(BREAK[block.data])[starts]
        yield block, starts, ends, rows, labels, (rows[1:] == rows[:-1]) & (piece[1:] == piece[:-1])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each block's distinct words, and for each language a row without a word for all of them."""
    for batch in batches:
        langs = batch.column("lang")
        for block, starts, ends, rows, labels, _ in _read(batch):
            distinct, at, counts = np.unique(labels, return_index=True, return_counts=True)
            sizes = ends[at] - starts[at]
            places = np.zeros(len(at) + 1, np.int32)
            np.cumsum(sizes, out=places[1:])
            data = block.data[ranges(starts[at], sizes)]
            words = pa.StringArray.from_buffers(len(at), pa.py_buffer(places), pa.py_buffer(data))
            columns = [pa.array(distinct.view(np.int64)), langs.take(pa.array(rows[at])), words, pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["label", "lang", "word", "n"])
            whole = langs.take(pa.array(rows)).value_counts()
            columns = [pa.nulls(len(whole), pa.int64()), whole.field(0), pa.nulls(len(whole), pa.string()), whole.field(1)]
            yield pa.RecordBatch.from_arrays(columns, names=["label", "lang", "word", "n"])


def pair_marks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(BASE) + second)


def _map(frequent: DataFrame, words: list[str]) -> np.ndarray:
    """Bit map of frequent words or pairs, always 2**MAP_BITS bits."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = [batch.column(w).to_numpy().view(np.uint64) for w in words]
            marks = labels[0] if len(labels) == 1 else pair_marks(*labels)
            places = (marks & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(places >> 15), pa.array(places & 32767)], names=["part", "bit"])

    parts = frequent.select(*words).mapInArrow(mark, "part long, bit long").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    found = np.zeros((1 << MAP_BITS - 15, 4096), np.uint8)
    for r in parts.collect():
        found[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    return found.ravel()


def _marked(bits: np.ndarray, marks: np.ndarray) -> np.ndarray:
    places = (marks & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def _scaled(labels: np.ndarray, many: int) -> np.ndarray:
    """Range of each label, when labels in their order are dealt out to `many` ranges."""
    return ((labels >> np.uint64(32)) * np.uint64(many) >> np.uint64(32)).astype(np.int64)


def _shards(length: int, frequent: np.ndarray, long: list[np.ndarray], many: int) -> Callable:
    """Count transducers of phrases of `length` words whose parts are frequent.

    `long` has the words, and for phrases of three the pairs, that begin too many phrases for one range.
    """

    def starts(labels: np.ndarray, follows: np.ndarray) -> np.ndarray:
        if length == 2:
            known = _marked(frequent, labels)
            return np.flatnonzero(follows & known[:-1] & known[1:])
        known = follows & _marked(frequent, pair_marks(labels[:-1], labels[1:]))
        return np.flatnonzero(known[:-1] & known[1:])

    def shard(found: list[list[np.ndarray]]) -> pa.RecordBatch:
        words, counts = sorted_counts([np.concatenate(level) for level in zip(*found, strict=True)])
        place = _scaled(words[0], many)
        spread = np.isin(words[0], long[0])
        place[spread] = _scaled(words[1][spread], many)
        if length == 3:
            spread &= np.isin(pair_marks(words[0], words[1]), long[1])
            place[spread] = _scaled(words[2][spread], many)
        order = np.argsort(place, kind="stable")
        part, begin = np.unique(place[order], return_index=True)
        built = [Transducer.build([w[at] for w in words], counts[at]).to_bytes() for at in np.split(order, begin[1:])] if len(part) else []
        return pa.RecordBatch.from_arrays([pa.array(part), pa.array(built, pa.binary())], names=["range", "shard"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for *_, labels, follows in _read(batch):
                if len(labels) < length:
                    continue
                at = starts(labels, follows)
                found.append([labels[at + i] for i in range(length)])
                size += len(at)
                if size >= SHARD:
                    yield shard(found)
                    found, size = [], 0
        if found:
            yield shard(found)

    return run


def _united(length: int, least: int) -> Callable:
    def run(group: pa.Table) -> pa.Table:
        union = Transducer.union([Transducer.from_bytes(x) for x in group.column("shard").to_pylist()])
        words, counts = union.phrases()
        often = counts >= least
        columns = [pa.array(w[often].view(np.int64)) for w in words]
        return pa.table([*columns, pa.array(counts[often])], names=[*WORDS[:length], "n"])

    return run


WORDS = ["w1", "w2", "w3"]


def _marks(frequent: DataFrame, words: list[str], above: float) -> np.ndarray:
    """Labels, or marks of pairs, that occur more than `above` times."""
    rows = frequent.where(F.col("n") > above).select(*words).collect()
    labels = [np.array([r[w] for r in rows], np.int64).view(np.uint64) for w in words]
    return labels[0] if len(labels) == 1 else pair_marks(*labels)


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)), in numbers of 38 digits."""
    a, left, right = (c.cast("decimal(18,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a).cast("decimal(31,0)"), left * right)


def mine_phrases(docs: DataFrame, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The phrases of each language that hold together best.

    `docs` has `text` and `lang`; a null language counts as `und`. Texts are
    lower-cased (A to Z) and cut into pieces at `.,;:!?` and line ends; phrases
    lie within a piece. A phrase is a candidate if it occurs `least` times or
    more, overlaps included. Cut after its first k words it scores
    floor(1,000,000 * a**2 / (l * r)) with the counts a of the phrase and l, r
    of its parts; its lowest-scoring cut counts, the first of equal ones. A pair
    within a phrase of three that has `covered` percent of its count or more is
    left out. Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` (all words of
    the language) and `score`, for the `top` phrases of each language by score,
    count and text. Repeated rows count each; null and empty texts add nothing,
    and an empty table gives an empty result.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang")).where("text is not null")
    counted = texts.mapInArrow(_count_words, "label long, lang string, word string, n long")
    counted = counted.groupBy("label", "lang", "word").agg(F.sum("n").alias("n"))
    counted = staged(counted.where((F.col("n") >= least) | F.col("word").isNull()), "phrase-words")
    words, totals = counted.where("word is not null"), counted.where("word is null").select("lang", "n")
    size = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    many = -(-size // RANGE) or 1
    above = size / (4 * many)

    def phrases(length: int, frequent: np.ndarray, long: list[np.ndarray]) -> DataFrame:
        shards = texts.mapInArrow(_shards(length, frequent, long, many), "range long, shard binary")
        fields = "".join(f"{w} long, " for w in WORDS[:length]) + "n long"
        return staged(shards.groupBy("range").applyInArrow(_united(length, least), fields), "phrases")

    long = [_marks(words, ["label"], above)]
    pairs = phrases(2, _map(words, ["label"]), long)
    long.append(_marks(pairs, WORDS[:2], above))
    triples = phrases(3, _map(pairs, WORDS[:2]), long)

    def word(i: int) -> DataFrame:
        return words.select(F.col("label").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"n{i}"), *(["lang"] if i == 1 else []))

    def pair(i: int) -> DataFrame:
        return pairs.select(F.col("w1").alias(f"w{i}"), F.col("w2").alias(f"w{i + 1}"), F.col("n").alias(f"n{i}{i + 1}"))

    def cut(k: int, left: str, right: str) -> Column:
        parts = F.col(left), F.col(right)
        return F.struct(_score(F.col("n"), *parts).alias("score"), F.lit(k).alias("k"), parts[0].alias("l"), parts[1].alias("r"))

    inside = triples.select("w1", "w2", "n").union(triples.select("w2", "w3", "n")).groupBy("w1", "w2").agg(F.max("n").alias("longer"))
    alone = pairs.join(inside, ["w1", "w2"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("n"), F.lit(True)))
    twos = alone.join(word(1), "w1").join(word(2), "w2")
    twos = twos.select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "n", cut(1, "n1", "n2").alias("cut"))
    threes = triples.join(pair(1), ["w1", "w2"]).join(pair(2), ["w2", "w3"]).join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
    best = F.least(cut(1, "n1", "n23"), cut(2, "n12", "n3"))
    threes = threes.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "n", best.alias("cut"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    found = twos.union(threes).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    # The best of each of many parts of a language first, so that no task ranks a whole language.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
