"""Near duplicates by SimHash fingerprints, searched with vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to a chosen
one: those within a radius go in, the others out. By the triangle inequality,
two fingerprints at most r bits apart that fall on different sides differ by at
most r in that distance, so the inner one lies within r of the boundary. A copy
of each such fingerprint follows the outer branch as well, and every close pair
then meets in at least one leaf.

The upper levels are grown on a bounded sample and divide all fingerprints into
shards; each shard grows its own lower levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdelake.llm.components import connected_components
from verdelake.llm.staging import staged

SEED = 42
SHARD = 50_000
LEAF = 1024
SAMPLE = 50_000
TRIED = 8
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
LANES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash: a bit is set if it is set in more than half of the shingles' hashes.

    A shingle is `shingle` consecutive words, A to Z in lower case, joined by one
    space; a shorter text is one shingle, and one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        parts: Iterator[bytes] = iter([b" ".join(words)])
    else:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64, count)
    seen = np.zeros(2048, np.int64)
    for start in range(0, count, 1 << 16):
        lanes = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8) + LANES
        seen += np.bincount(lanes.ravel(), minlength=2048)
    votes = np.einsum("lv,vb->lb", seen.reshape(8, 256), BYTE_BITS).ravel()
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column("text")), np.uint64, len(batch))
            columns = [batch.column("document"), batch.column("id"), pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["document", "id", "print"])

    return run


def split(prints: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """A vantage point and distance that divide `prints` with few near the boundary, or None if none does."""
    best, found = 0.95 * len(prints), None
    for place in np.linspace(0, len(prints) - 1, TRIED).astype(int):
        far = np.bincount(np.bitwise_count(prints ^ prints[place]), minlength=65).cumsum()
        for at in range(64):
            inner, outer = far[at], len(prints) - (far[at - radius] if at >= radius else 0)
            if max(inner, outer) < best:
                best, found = max(inner, outer), (prints[place], at)
    return found


def grow(sample: np.ndarray, levels: int, radius: int) -> list | None:
    """Nested [vantage, distance, inner tree, outer tree]; None is a leaf."""
    if levels <= 0 or len(sample) < 2 * LEAF // 16 or (at := split(sample, radius)) is None:
        return None
    far = np.bitwise_count(sample ^ at[0])
    return [*at, grow(sample[far <= at[1]], levels - 1, radius), grow(sample[far > at[1]], levels - 1, radius)]


def route(tree: list | None, prints: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, indices of the fingerprints that belong to it or lie near its boundary)."""
    stack, shard = [(tree, np.arange(len(prints)))], 0
    while stack:
        node, rows = stack.pop()
        if node is None:
            yield shard, rows
            shard += 1
            continue
        far = np.bitwise_count(prints[rows] ^ node[0]).astype(int)
        stack += [(node[2], rows[far <= node[1]]), (node[3], rows[far > node[1] - radius])]


def _close(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a leaf at most `radius` bits apart, in blocks of rows."""
    left, right = [], []
    for start in range(0, len(prints), LEAF):
        a, b = np.nonzero(np.bitwise_count(prints[start : start + LEAF, None] ^ prints[None, start:]) <= radius)
        left.append(a[a < b] + start)
        right.append(b[a < b] + start)
    return np.concatenate(left), np.concatenate(right)


def links(prints: np.ndarray, radius: int) -> np.ndarray:
    """Pairs (fingerprint, least of its group) that connect what lies at most `radius` bits apart.

    Within a leaf every close pair is compared, but only one link for each
    fingerprint leaves it.
    """
    out, stack = [np.zeros((0, 2), np.uint64)], [np.unique(prints)]
    while stack:
        part = stack.pop()
        at = split(part, radius) if len(part) > LEAF else None
        if at is not None:
            far = np.bitwise_count(part ^ at[0]).astype(int)
            stack += [part[far <= at[1]], part[far > at[1] - radius]]
            continue
        a, b = _close(part, radius)
        least, before = np.arange(len(part)), None
        while before is None or (before != least).any():
            before = least.copy()
            np.minimum.at(least, b, least[a])
            np.minimum.at(least, a, least[b])
            least = least[least]
        moved = np.flatnonzero(least != np.arange(len(part)))
        out.append(np.stack([part[moved], part[least[moved]]], axis=1))
    return np.unique(np.concatenate(out), axis=0)


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, carry: list[str] | None = None) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most `radius` bits.

    `docs` has `doc_id` and `text`. Returns a row per input row: `document` (a
    struct of the `carry` columns, by default `doc_id`), `fingerprint` (16 hex
    digits), `component_id` (the least doc_id of its group) and `kept`, true for
    one row of each group, the one with that doc_id. Texts that are null, empty
    or blank have fingerprint 0 and are linked like any others. Equal
    fingerprints are searched once, so copies cost nothing. An empty table gives
    an empty result.

    The upper tree is grown on at most `SAMPLE` fingerprints; the search itself
    covers all of them and is exact.
    """
    columns = F.struct(*(carry or ["doc_id"])).alias("document")
    rows = docs.select(columns, F.col("doc_id").alias("id"), "text")
    schema = rows.select("document", "id", F.lit(0).cast("long").alias("print")).schema
    rows = staged(rows.mapInArrow(_fingerprints(shingle), schema).withColumn("row", F.monotonically_increasing_id()), "simhash")
    prints = staged(
        rows.groupBy("print").agg(F.min("id").alias("first"), F.min_by("row", F.struct("id", "row")).alias("row")),
        "simhash",
    )
    count = prints.count()
    sample = prints.select("print")
    if count > SAMPLE:
        sample = sample.orderBy(F.xxhash64("print")).limit(SAMPLE)
    values = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    tree = grow(values, int(np.ceil(np.log2(max(1, count / SHARD)))), radius)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            for shard, at in route(tree, own.view(np.uint64), radius):
                if len(at):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), shard)), pa.array(own[at])], names=["shard", "print"])

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(links(shard["print"].to_numpy().view(np.uint64), radius).view(np.int64), columns=["a", "b"])

    found = prints.select("print").mapInArrow(shards, "shard long, print long")
    groups = connected_components(found.groupBy("shard").applyInPandas(search, "a long, b long"))
    member = prints.join(groups, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    member = staged(member.select("print", "root", "first", "row"), "simhash")
    named = member.groupBy("root").agg(F.min("first").alias("component_id"), F.min_by("row", F.struct("first", "row")).alias("stays"))
    named = member.select("print", "root").join(named, "root").drop("root")
    return rows.join(named, "print").select(
        "document",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
        (F.col("row") == F.col("stays")).alias("kept"),
    )
