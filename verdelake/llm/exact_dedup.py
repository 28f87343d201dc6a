"""Exact duplicates by distributed most-significant-digit radix partitioning.

Documents are split by their leading bytes, then each group of more than one
document by the bytes that follow, until a group has one member or its texts
have ended. Two documents of one ended group agree in every byte, so no digest
decides equality. A digit is a block of bytes that grows from round to round:
most documents part in the first, and a text of n bytes takes log(n) rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdelake.llm.staging import staged

FIRST_DIGIT = 64
GROWTH = 16


def exact_groups(docs: DataFrame, carry: list[str] | None = None, first_digit: int = FIRST_DIGIT) -> DataFrame:
    """Group documents whose texts are identical, and choose the one that stays.

    `docs` has `doc_id` and `text`; a null text counts as empty. Returns a row
    per input row: `document` (a struct of the `carry` columns, by default
    `doc_id`), `keep_id`, `group_size`, `kept` and `text_sha256`. The row with
    the largest doc_id of a group stays, a null doc_id being below all others;
    of rows that repeat that doc_id, exactly one. An empty table gives an empty
    result. Further columns of `docs` may have any name, as only the struct
    holds them.

    Groups are counted with partial sums before the shuffle and joined to the
    rows afterwards, so a group with a large share of all rows never has to
    meet in one task. Only documents that still share all bytes so far travel
    to the next round.
    """
    whole = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        F.struct(*(carry or ["doc_id"])).alias("document"),
        F.col("doc_id").alias("id"),
        F.sha2(whole, 256).alias("text_sha256"),
        whole.alias("rest"),
    ).withColumn("head", F.substring("rest", 1, first_digit))
    sizes = docs.groupBy(F.substring(whole, 1, first_digit).alias("head")).agg(F.count(F.lit(1)).alias("group_size"))
    alone = F.col("group_size") == 1
    current = staged(
        rows.join(sizes, "head").select(
            "document",
            "id",
            "text_sha256",
            "group_size",
            F.col("id").alias("keep_id"),
            F.lit(True).alias("kept"),
            alone.alias("done"),
            F.monotonically_increasing_id().alias("row"),
            F.when(~alone, F.col("head")).alias("path"),
            F.when(~alone, F.expr(f"substring(rest, {first_digit + 1})")).alias("rest"),
        ),
        "exact-groups",
    )
    rounds, digit = [current], first_digit
    while not (active := current.where(~F.col("done"))).isEmpty():
        digit *= GROWTH
        current = staged(_split(active, digit), "exact-groups")
        rounds.append(current)
    out = ["document", "keep_id", "group_size", "kept", "text_sha256"]
    return reduce(DataFrame.unionAll, [r.where("done").select(*out) for r in rounds])


def _split(active: DataFrame, digit: int) -> DataFrame:
    """Divide each group by its next `digit` bytes; groups of one and ended groups are done."""
    rows = active.select(
        "document", "id", "text_sha256", "row", "path", "rest", F.substring("rest", 1, digit).alias("head")
    )
    groups = rows.groupBy("path", "head").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.max(F.struct("id", "row")).alias("last"),
        F.min("row").alias("first"),
    )
    done = (F.col("group_size") == 1) | (F.octet_length("head") < digit)
    return rows.join(groups, ["path", "head"]).select(
        "document",
        "id",
        "text_sha256",
        "group_size",
        F.col("last.id").alias("keep_id"),
        (F.col("row") == F.col("last.row")).alias("kept"),
        done.alias("done"),
        "row",
        F.when(~done, F.col("first").cast("string").cast("binary")).alias("path"),
        F.when(~done, F.expr(f"substring(rest, {digit + 1})")).alias("rest"),
    )
