"""The corpus operations over the tables of one folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdelake.llm.collocations import mine_phrases
from verdelake.llm.exact_dedup import exact_groups
from verdelake.llm.language_id import dictionaries, identify
from verdelake.llm.packing import pack_documents
from verdelake.llm.quality_resampling import resample
from verdelake.llm.quality_rules import MEASURES, judge_documents
from verdelake.llm.secret_scan import scan_secrets
from verdelake.llm.sharding import shard_documents
from verdelake.llm.simhash_dedup import near_duplicates
from verdelake.llm.source_mixing import mix_sources
from verdelake.llm.substring_dedup import remove_repeats
from verdelake.llm.text_scoring import score_texts
from verdelake.llm.whitening import whiten
from verdelake.sources.extracts import read_table


TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    """The word tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def _fifth(doc_id: str, number: int) -> Column:
    """Whether a document is in the given fifth of all, dealt out by its id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == number


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document, which one of those with the same text stays."""
    return exact_groups(documents(spark, root)).select(
        "document.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of near-equal bytes that keep equal texts together."""
    return shard_documents(documents(spark, root), 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3, 1, ... takes from each document."""
    return mix_sources(documents(spark, root)).select("document.doc_id", "size", "source_size", "target", "taken", "slots")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document over three-word shingles, and its group at two differing bits or fewer."""
    return near_duplicates(documents(spark, root), shingle=3, radius=2).select(
        "document.doc_id", "fingerprint", "component_id"
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return pack_documents(documents(spark, root), tokenizer_path()).select("document.doc_id", "*").drop("document")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight of each document for text labelled good, and whether the sample keeps it."""
    found = resample(documents(spark, root), read_table(spark, root, "labels"))
    return found.select("document.doc_id", "phrases", "log_weight", "score", "kept")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of likely credentials in each document."""
    found = scan_secrets(documents(spark, root))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "document.doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document's text, and whether it passes all quality rules."""
    found = judge_documents(documents(spark, root), measures=list(MEASURES))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("document.doc_id", *MEASURES, failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"))


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of 35 words or more that occur elsewhere."""
    return remove_repeats(documents(spark, root)).select(
        "document.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; a fifth of the documents, held out, teaches nothing."""
    docs = documents(spark, root)
    found = identify(docs, dictionaries(docs.where(~_fifth("doc_id", 0))))
    return found.select("document.doc_id", _fifth("document.doc_id", 0).alias("held_out"), "lang_pred", "score", "certain")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document's text is for a language model; a fifth of the documents, held out, teaches nothing."""
    docs = documents(spark, root)
    found = score_texts(docs, docs.where(~_fifth("doc_id", 1)))
    return found.select("document.doc_id", _fifth("document.doc_id", 1).alias("held_out"), "*").drop("document")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The leading 32 principal components of all embeddings, scaled to variance 1."""
    return whiten(read_table(spark, root, "embeddings")).select(
        "vector.vec_id",
        "component",
        F.col("rows").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),  # null where it passes 64 bits
        "whitened",
        "explained",
        "identity_error",
    )


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language that hold together best."""
    return mine_phrases(documents(spark, root))
