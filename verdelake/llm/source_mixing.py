"""Mix sources to target weights with a low-discrepancy schedule.

Every source is shuffled and laid end to end in words, then cut into blocks of
equal length, which follows its own size: a small source has small blocks and
meets its target as closely as a large one. The schedule is a sequence of slots; slot n lies at the
fractional part of n times the golden ratio, and the source whose stretch holds
that point fills it. Stretches are as long as the blocks a source is to give. The k-th slot of a source
takes its k-th block, starting over when the source is used up. At any point of
the schedule each source has had its share to within a few blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdelake.llm.staging import staged
from verdelake.operators.ranking import prefix_sums

SLOTS = 1 << 18
LEAST_BLOCKS = 1 << 10
GRID = 4096
GOLDEN = 0.6180339887498949
EPOCHS = 3
SPACES = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and U+0009 to U+000D; 0 for a null text."""
    inner = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, "[ \\t-\\r]+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, epochs: int = EPOCHS) -> DataFrame:
    """Words each source should give: shares by weight, none above `epochs` times what it has.

    `sizes` has `source` and `source_size`. Sources weigh 1, 2, 3, 1, 2, ... in
    code point order, a null source last, and share the sum of all sizes. What
    a capped source cannot give goes to the others by weight. That settles at
    one level for which target = min(cap, level * weight): with sources ordered
    by cap over weight, the first that stays below its cap shows the level.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.select(
        "source",
        "source_size",
        ((F.row_number().over(place) - 1) % 3 + 1).alias("weight"),
        (F.col("source_size") * epochs).cast("double").alias("cap"),
    ).withColumn("fill", F.col("cap") / F.col("weight"))
    order = Window.orderBy("fill", F.col("source").asc_nulls_last())
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    rows = rows.withColumns(
        {
            "level": (F.sum("source_size").over(everything) - F.sum("cap").over(upto) + F.col("cap"))
            / (F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight")),
            "order": F.row_number().over(order),
        }
    )
    free = F.when(F.col("fill") >= F.col("level"), F.col("order"))
    level = F.min_by("level", free).over(everything)
    target = F.least("cap", F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def schedule(targets: DataFrame) -> DataFrame:
    """`slot`, `source` and `block` (its number within the source) for every slot that a source fills.

    `targets` has `source`, its number of `blocks`, and `picks`, how many it is
    to give. A stretch is as long as its source's share of all picks. Among any
    N slots in a row the largest gap between points is below 2 / N, so twice as
    many slots as picks give every source all of its own; then it stops.
    """
    spark = targets.sparkSession
    upto = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    wanted = targets.where("picks > 0")
    picks, sources = wanted.agg(F.coalesce(F.sum("picks"), F.lit(0)), F.count(F.lit(1))).first()
    cells = max(GRID, sources)
    stretch = (
        wanted.withColumn("upto", F.sum("picks").over(upto))
        .withColumn("high", F.col("upto") / picks)
        .withColumn("low", (F.col("upto") - F.col("picks")) / picks)
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))))
    )
    point = (F.col("slot") * F.lit(GOLDEN)) % 1
    points = spark.range(2 * picks).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * cells))
    rank = F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1
    return (
        points.join(stretch, "cell")
        .where((F.col("low") <= F.col("point")) & (F.col("point") < F.col("high")))
        .withColumn("rank", rank)
        .where(F.col("rank") < F.col("picks"))
        .select("slot", "source", (F.col("rank") % F.col("blocks")).cast("long").alias("block"))
    )


def mix_sources(docs: DataFrame, carry: list[str] | None = None, slots: int = SLOTS, epochs: int = EPOCHS) -> DataFrame:
    """How many words of each document a mix to target weights takes.

    `docs` has `doc_id`, `source` and `text`. Returns a row per input row:
    `document` (a struct of the `carry` columns, by default `doc_id`), `size`
    (its words), `source_size`, `target` (of its source), `taken` (words the
    mix takes, repeats counted, at most `epochs` times `size`) and `slots`, the
    places in the schedule where the mix takes its first word. In their order,
    the mix is near its targets at every length, not only as a whole. Null and blank texts have no words and
    give none. A null source is a source like others. The order in a source
    depends on `doc_id` alone, so reruns agree. An empty table gives an empty
    result.

    Word offsets in a source come from range-partitioned prefix sums, so no
    source has to fit one task. The sources share `slots` blocks evenly, but each
    has at least `LEAST_BLOCKS`, or one for each of its words if those are fewer.
    """
    rows = staged(
        docs.select(
            F.struct(*(carry or ["doc_id"])).alias("document"),
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "mix-words",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    blocks = F.least("source_size", F.greatest(F.floor(F.lit(slots) / F.count(F.lit(1)).over(Window.partitionBy())), F.lit(LEAST_BLOCKS)))
    targets = source_targets(sizes, epochs).withColumn("blocks", blocks)
    picks = F.round(F.col("target") * F.col("blocks") / F.greatest("source_size", F.lit(1))).cast("long")
    targets = staged(targets.withColumn("picks", picks), "mix-targets")
    # A block is used `epochs` times at most, give or take one.
    uses = schedule(targets).groupBy("source", "block").agg(F.array_sort(F.collect_list("slot")).alias("slots"))
    keyed = rows.where("size > 0").select("source", "row", "size", "doc_id", F.xxhash64("doc_id").alias("at"))
    laid = prefix_sums(keyed, ["source"], ["at", "doc_id", "row"], F.col("size"))
    low, high = F.col("cum_lo"), F.col("cum_lo") + F.col("size")
    # Of n blocks in a source of s words, word w is in block w * n div s, and block b starts at word b * s / n, rounded up.
    number = targets.select(F.col("source").alias("from"), "blocks", F.col("source_size").alias("words"))
    laid = laid.join(number, F.col("source").eqNullSafe(F.col("from"))).drop("from")

    def holding(word: Column) -> Column:
        return F.call_function("div", word * F.col("blocks"), F.col("words"))

    def first_word(block: Column) -> Column:
        return F.call_function("div", block * F.col("words") + F.col("blocks") - 1, F.col("blocks"))

    cut = laid.withColumn("block", F.explode(F.sequence(holding(low), holding(high - 1))))
    start = first_word(F.col("block"))
    inside = F.least(high, first_word(F.col("block") + 1)) - F.greatest(low, start)
    taken = (
        cut.join(uses.withColumnsRenamed({"source": "from", "block": "number"}), F.col("source").eqNullSafe(F.col("from")) & (F.col("block") == F.col("number")))
        .groupBy("row")
        .agg(
            F.sum(inside * F.size("slots")).alias("taken"),
            F.max(F.when(start <= low, F.col("slots"))).alias("slots"),
        )
    )
    named = targets.select(F.col("source").alias("from"), "source_size", "target")
    return (
        rows.join(taken, "row", "left")
        .join(named, F.col("source").eqNullSafe(F.col("from")))
        .select(
            "document",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
            F.coalesce("slots", F.array().cast("array<long>")).alias("slots"),
        )
    )
