"""Connected components of a large graph, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdelake.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each linked node reaches.

    `links` has two non-null `long` columns `a` and `b`. Returns `node` and `root`
    for every node that appears in a link to another. Each round points all
    greater neighbours of a node, then all smaller ones, at the least of them,
    until every component is a star around its least node; the number of rounds
    grows with the logarithm of a component's width. A node with very many
    neighbours is only ever reduced to a minimum, never gathered.
    """
    links = links.where("a != b")
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    stars, before = staged(links.select(high, low).distinct(), "components"), None
    while True:
        count = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if count == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                stars.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        before = count
        both = stars.union(stars.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        greater = both.where("other > node").join(least, "node").select("other", "least").toDF("high", "low").distinct()
        greater = staged(greater, "components")
        least = greater.groupBy("high").agg(F.min("low").alias("least"))
        smaller = greater.join(least, "high").where("low != least").select("low", "least")
        stars = staged(smaller.toDF("high", "low").union(least.toDF("high", "low")).distinct(), "components")
