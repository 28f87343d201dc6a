"""Shards of near-equal size that keep equal texts together, by minimax contiguous partition.

Texts are hashed into an ordered line of cells, so equal texts share a cell and
a cell is never cut. Over the ordered cell sizes, a binary search finds the
smallest capacity for which cutting greedily needs no more shards than there
are, and the line is cut there. The number of cells is fixed, so the sizes the
driver plans with do not grow with the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdelake.llm.staging import staged
from verdelake.operators.ranking import dense_index

CELLS = 1 << 16
OVERHEAD = 16


def _reach(sums: list[int], start: int, capacity: int) -> int:
    """The furthest cut such that the cells from `start` up to it fit in `capacity`."""
    return bisect_right(sums, sums[start] + capacity) - 1


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity with which at most `shards` contiguous runs cover `sizes`."""
    sums = [0, *accumulate(sizes)]
    low, high = max([-(-sums[-1] // shards), *sizes]), sums[-1]
    while low < high:
        middle, at = (low + high) // 2, 0
        for _ in range(shards):
            at = _reach(sums, at, middle)
        low, high = (low, middle) if at == len(sizes) else (middle + 1, high)
    return low


def cuts(sizes: list[int], shards: int) -> list[int]:
    """End of each of `shards` runs over `sizes`: none above the smallest capacity, all near the mean.

    Filling every run to the capacity would starve the last one. Each cut is
    therefore the one nearest an equal share of what is left, among those that
    let the remaining runs hold the rest.
    """
    capacity, sums = smallest_capacity(sizes, shards), [0, *accumulate(sizes)]
    earliest = [len(sizes)]  # by number of runs that follow
    for _ in range(shards):
        earliest.append(bisect_left(sums, sums[earliest[-1]] - capacity))
    ends, at = [], 0
    for left in range(shards - 1, -1, -1):
        share = sums[at] + (sums[-1] - sums[at]) / (left + 1)
        near = bisect_left(sums, share)
        if near > at and share - sums[near - 1] < sums[min(near, len(sizes))] - share:
            near -= 1
        at = min(max(near, earliest[left], at), _reach(sums, at, capacity))
        ends.append(at)
    return ends


def plan(sizes: dict[int, int], shards: int) -> tuple[dict[int, int], list[int]]:
    """Cells that fill a shard of their own, and the first cell of each other shard after the first of them.

    A cell above the mean of what is left, such as one text with very many
    copies, would set the capacity for all; it gets the next free shard alone.
    """
    rest, total, alone = sorted(sizes, key=lambda c: (-sizes[c], c)), sum(sizes.values()), {}
    for cell in rest:
        if len(alone) == shards - 1 or sizes[cell] * (shards - len(alone)) <= total:
            break
        total -= sizes[cell]
        alone[cell] = len(alone)
    line = sorted(c for c in sizes if c not in alone)
    ends = cuts([sizes[c] for c in line], shards - len(alone))
    return alone, [line[e] if e < len(line) else CELLS for e in ends[:-1]]


def shard_documents(docs: DataFrame, shards: int, text: Column | str = "text", cells: int = CELLS) -> DataFrame:
    """Assign every document to one of `shards` shards of near-equal bytes.

    A document's size is its UTF-8 bytes (a null text has none) plus 16 for its
    record. Returns `doc_id`, `size`, `text_crc32`, `shard` (from 0) and `slot`,
    the gapless position in the shard. Equal texts share a shard; a
    null text equals an empty one. Repeated rows keep a slot each. An empty table gives an empty result.
    Only the ids and sizes are shuffled, never the texts.
    """
    text = F.col(text) if isinstance(text, str) else text
    rows = staged(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long").alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(cells)).alias("cell"),
        ),
        "shard-sizes",
    )
    # One row for each cell at most.
    sizes = {r["cell"]: r["size"] for r in rows.groupBy("cell").agg(F.sum("size").alias("size")).collect()}
    alone, starts = plan(sizes, shards)
    shard = F.lit(len(alone)) + F.size(F.filter(F.array(*map(F.lit, starts)), lambda c: c <= F.col("cell")))
    for cell, own in alone.items():
        shard = F.when(F.col("cell") == cell, own).otherwise(shard)
    placed = rows.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"))
    order = placed.withColumn("at", F.xxhash64("doc_id"))
    return dense_index(order, ["shard"], ["at", "doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")
    )
