"""Remove passages that occur elsewhere, with suffix trees partitioned by prefix.

A passage of `LENGTH` words occurs twice if two suffixes of the corpus share
their first `LENGTH` words, that is, if they lie below one internal node of that
depth in the suffix tree. The tree is never built whole. Its suffixes are
divided by a prefix, each part fits in memory, and each subtree is grown alone.

The prefix of a window of words is its anchor: the phrase of `ANCHOR` words in
it with the smallest hash. Equal windows have equal anchors, so they reach the
same subtree, and neighbouring windows mostly share one, so a stretch of text
travels once for all of them. Anchors that occur once cannot begin a repeat and
are dropped at once. One that is too frequent for a subtree in memory is
lengthened to the whole window. Its subtree is then a single node, so a 128-bit
digest stands for the words and counting is all that is left to do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdelake.llm.staging import staged
from verdelake.llm.words import blocks, phrases, word_hashes

LENGTH = 35
ANCHOR = 8
SUBTREE = 20_000
KEY = ["doc_id", "text_key"]


def least_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first least value in every `width` consecutive ones."""
    at, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = at[: max(0, len(at) - step)], at[step:]
        at = np.where(values[right] < values[left], right, left)
        reach += step
    return at


def _anchors(length: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, block in blocks(batch.column("text")):
                starts, ends, first = block.words()
                if len(starts) < length:
                    continue
                owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
                known = phrases(block.hashes(starts, ends), anchor)
                at = least_positions(known, length - anchor + 1)
                whole = np.flatnonzero(owner[: len(at)] == owner[length - 1 :])
                if not len(whole):
                    continue
                new = np.flatnonzero(np.append(True, at[whole[1:]] != at[whole[:-1]]))
                begin = whole[new]
                columns = [batch.column(c).take(pa.array(owner[begin] + row)) for c in KEY]
                columns += [
                    pa.array((begin - first[owner[begin]]).astype(np.int32)),
                    pa.array(np.diff(np.append(new, len(whole))).astype(np.int32)),
                    pa.array(known[at[begin]].view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[*KEY, "start", "windows", "anchor"])

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the texts, which are shuffled twice."""
    packer = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        texts = pa.array([packer.compress(t.as_py().encode()) for t in batch.column("text")], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)


def _unpack(texts: pa.Array) -> Iterator[list[bytes]]:
    """The words of each packed text."""
    unpacker = zstandard.ZstdDecompressor()
    for text in texts:
        yield unpacker.decompress(text.as_py()).split()


def _stretches(length: int):
    """The words behind every place of a document.

    A rare anchor gives one text for all its windows, a frequent one (its
    `anchor` is null from here on) a digest for each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in enumerate(_unpack(batch.column("text"))):
                out = []
                for place in batch.column("places")[row].as_py():
                    begin, windows = place["start"], place["windows"]
                    if place["frequent"]:
                        for at in range(begin, begin + windows):
                            out.append((at, 1, None, xxhash.xxh3_128_digest(b" ".join(words[at : at + length]))))
                    else:
                        out.append((begin, windows, place["anchor"], b" ".join(words[begin : begin + windows + length - 1])))
                kinds = (pa.int32(), pa.int32(), pa.int64(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)]
                keys = [batch.column(c).take(pa.array(np.full(len(out), row))) for c in KEY]
                yield pa.RecordBatch.from_arrays([*keys, *columns], names=[*KEY, "start", "windows", "anchor", "words"])

    return run


def deep_nodes(words: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix, its internal node of the given depth in the suffix tree of `words`, or -1.

    `ends` is where each suffix ends. Two suffixes share a node if their first
    `depth` words agree; a node with one suffix is a leaf. Nodes of depth 2n
    come from pairs of nodes of depth n, and only suffixes still below an
    internal node go on.
    """
    at, count = np.arange(len(words)), len(words)
    _, node, size = np.unique(words, return_inverse=True, return_counts=True)
    node = np.where(size[node] > 1, node, -1)
    reach = 1
    while reach < depth:
        step = min(reach, depth - reach)
        at = at[(node[at] >= 0) & (at + reach + step <= ends[at])]
        at = at[node[at + step] >= 0]
        _, new, size = np.unique(node[at] * count + node[at + step], return_inverse=True, return_counts=True)
        node = np.full(count, -1)
        inner = size[new] > 1
        node[at[inner]] = new[inner]
        reach += step
    return node


def _subtree(length: int):
    def run(table: pa.Table) -> pa.Table:
        words, first = word_hashes(table.column("words"))
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        found = deep_nodes(words, first[1:][owner], length) >= 0
        edge = np.diff(np.concatenate([[0], found, [0]]))
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        # A stretch ends with length - 1 words that start no window, so no run of repeats leaves it.
        own = owner[begin]
        place = table.column("start").to_numpy()[own] + begin - first[own]
        keys = [table.column(c).take(pa.array(own)) for c in KEY]
        place = place.astype(np.int32)
        until = (place + (end - begin) + length - 1).astype(np.int32)
        return pa.table([*keys, pa.array(place), pa.array(until)], names=[*KEY, "start", "end"])

    return run


def _with_places(packed: DataFrame, places: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents to what is known of them, `places` having its own names for the keys."""
    return packed.join(places, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), how)


def repeated_passages(
    docs: DataFrame, packed: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, subtree: int = SUBTREE
) -> DataFrame:
    """Stretches of words in which every window of `length` words also starts elsewhere.

    `docs` and `packed` have `doc_id`, `text_key` (a hash of the text) and `text`,
    the latter compressed. Returns `id`, `key`, `start` and `end` (in words, end
    exclusive); stretches may overlap. `subtree` bounds both how often an anchor
    may occur in a subtree and the mean number of stretches in one.

    Of documents with equal text, one enters the trees; all are repeats from
    end to end.
    """
    keys = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in KEY)
    anchors = docs.select(*KEY, "text").mapInArrow(_anchors(length, anchor), f"{keys}, start int, windows int, anchor long")
    rows = staged(anchors, "anchors")
    counts = rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counts = staged(counts, "anchors")  # joined as a table of its own, a frequent anchor can be split
    place = F.struct("start", "windows", "anchor", (F.col("n") > subtree).alias("frequent"))
    places = rows.join(counts, "anchor").groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    places = staged(places.agg(F.collect_list(place).alias("places")), "anchors")
    copies = places.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = staged(copies, "copies")
    places = places.join(copies, "key", "left")
    copied = places.where("n > 1").select("id", "key", F.lit(0).alias("start"), F.lit(2**31 - 1).alias("end"))
    places = places.where("n is null or id <=> first").select("id", "key", "places")
    named = _with_places(packed, places).select(*KEY, "text", "places")
    stretches = f"{keys}, start int, windows int, anchor long, words binary"
    stretches = staged(named.mapInArrow(_stretches(length), stretches), "stretches")
    rare, windows = stretches.where("anchor is not null"), stretches.where("anchor is null")
    rare = rare.withColumn("tree", F.pmod(F.col("anchor"), F.lit(1 + rare.count() // subtree)))
    found = rare.groupBy("tree").applyInArrow(_subtree(length), f"{keys}, start int, end int")
    several = windows.groupBy("words").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    several = staged(several, "stretches")
    again = windows.join(several, "words").select(*KEY, "start", (F.col("start") + length).alias("end"))
    return found.union(again).toDF("id", "key", "start", "end").union(copied)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for words, spans in zip(_unpack(batch.column("text")), batch.column("spans"), strict=True):
            stays = np.ones(len(words), bool)
            for span in spans.as_py() or ():
                stays[span["start"] : span["end"]] = False
            kept = words if stays.all() else [words[i] for i in np.flatnonzero(stays)]
            out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        columns = zip(*out, strict=True) if out else ([], [], [])
        arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("document"), *arrays], names=["document", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, carry: list[str] | None = None, length: int = LENGTH, anchor: int = ANCHOR, subtree: int = SUBTREE) -> DataFrame:
    """Remove every word covered by a window of `length` words that also starts elsewhere.

    `docs` has `doc_id` and `text`; elsewhere is another place of any row, the
    same one included. Returns a row per input row: `document` (a struct of the
    `carry` columns, by default `doc_id`), `n_words`, `n_removed` and `kept_text`,
    the words left, joined by one space. All copies go, since windows are judged
    on the input. Null and empty texts have no words. A repeated row counts as
    a copy of the other. An empty table gives an empty result.
    """
    rows = docs.select(
        F.struct(*(carry or ["doc_id"])).alias("document"),
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"),
    )
    packed = rows.mapInArrow(_pack, rows.withColumn("text", F.lit(b"")).schema)
    spans = repeated_passages(rows, packed, length, anchor, subtree)
    spans = spans.groupBy("id", "key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    named = _with_places(packed, spans, "left").select("document", "text", "spans")
    kind = rows.schema["document"].dataType.simpleString()
    return named.mapInArrow(_remove, f"document {kind}, n_words long, n_removed long, kept_text string")
