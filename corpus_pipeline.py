"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept and returns documents with the same
columns; the last returns the place of every piece in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdelake.llm.exact_dedup import exact_groups
from verdelake.llm.packing import pack_documents
from verdelake.llm.quality_rules import judge_documents
from verdelake.llm.queries import documents, tokenizer_path
from verdelake.llm.simhash_dedup import near_duplicates
from verdelake.llm.source_mixing import mix_sources
from verdelake.llm.staging import staged


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return judge_documents(docs, carry=docs.columns).where("kept").select("document.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of those with the same text."""
    return exact_groups(docs, carry=docs.columns).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group with close fingerprints."""
    return near_duplicates(docs, shingle=3, radius=2, carry=docs.columns).where("kept").select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    A document comes once for each time the mix takes its first word.
    """
    mixed = mix_sources(docs, carry=docs.columns)
    return mixed.withColumn("slot", F.explode("slots")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the tokenized documents in training sequences."""
    return pack_documents(docs, tokenizer_path()).select("document.doc_id", "*").drop("document")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of the documents in `root`; every stage is stored before the next begins."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
