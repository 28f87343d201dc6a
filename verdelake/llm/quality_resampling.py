"""Select documents that resemble a target text, by importance resampling.

Two generative models over hashed one- and two-word phrases, one of the target
text and one of all text, give every document the logarithm of its importance
weight: the sum over its phrases of log(target share / raw share). Adding a
Gumbel draw to it and keeping the k largest sums is sampling k documents
without replacement in proportion to their weights.

A few insults hardly move that sum, so toxic documents are found on their own:
words that occur in significantly more of the labelled toxic documents than of
the others give every document log odds of being toxic, and those more likely
toxic than not are left out before the k largest are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdelake.functions.keyed import keyed_uniform
from verdelake.llm.staging import staged
from verdelake.llm.words import Block, blocks, phrases, tally

BUCKETS = 1 << 14
LABELLED = 20_000
BINS = 4096
TELLING = 15.0


def _buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every one- and two-word phrase in word order, and the bounds of each text among them."""
    starts, ends, first = block.words()
    words = block.hashes(starts, ends)
    found = np.empty((len(words), 2), np.int64)
    found[:, 0] = words >> np.uint64(50)
    if len(words):
        found[:-1, 1] = phrases(words, 2) >> np.uint64(50)
        last = first[1:][np.diff(first) > 0] - 1
        found[last, 1] = found[last, 0]  # a text's last word starts no pair and counts twice
    return found.ravel(), first * 2


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        wanted = batch.column("wanted").to_numpy(zero_copy_only=False).astype(bool)
        for start, stop, block in blocks(batch.column("text")):
            found, bounds = _buckets(block)
            seen[0] += np.bincount(found, minlength=BUCKETS)
            seen[1] += np.bincount(found[np.repeat(wanted[start:stop], np.diff(bounds))], minlength=BUCKETS)
    at = np.flatnonzero(seen[0])
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[0][at]), pa.array(seen[1][at])], names=["bucket", "raw", "target"])


def phrase_weights(docs: DataFrame, wanted: Column) -> np.ndarray:
    """log(target share / raw share) by bucket; `wanted` marks the documents of the target.

    Counts cover every phrase of every text. A row per bucket reaches the driver.
    """
    rows = docs.select("text", F.coalesce(wanted, F.lit(False)).alias("wanted"))
    found = rows.mapInArrow(_counts, "bucket long, raw long, target long").groupBy("bucket")
    counts = np.ones((2, BUCKETS))
    for r in found.agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect():
        counts[:, r["bucket"]] += r["raw"], r["target"]
    raw, target = counts / counts.sum(axis=1, keepdims=True)
    return np.log(target / raw)


def _owners(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the text it is in."""
    starts, ends, first = block.words()
    return block.hashes(starts, ends), np.repeat(np.arange(len(first) - 1), np.diff(first))


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts, and toxic ones, each word occurs; a null word counts all texts."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for start, stop, block in blocks(batch.column("text")):
            words, owner = _owners(block)
            known, at = np.unique(words, return_inverse=True)
            owner, at = np.divmod(np.unique(owner * len(known) + at), max(1, len(known)))
            own = toxic[start:stop]
            texts = np.append(np.bincount(at, minlength=len(known)), stop - start)
            among = np.append(np.bincount(at[own[owner]], minlength=len(known)), own.sum())
            names = pa.array([*known.view(np.int64).tolist(), None], pa.int64())
            yield pa.RecordBatch.from_arrays([names, pa.array(texts), pa.array(among)], names=["word", "texts", "toxic"])


def toxic_words(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Sorted hashes of the words that tell toxic texts, what each adds to the log odds, and the odds without any.

    `labelled` has `text` and `toxic`. A word tells if the log-likelihood ratio
    of its counts in toxic and other texts is above `TELLING`, which chance
    exceeds for about one word in 10,000. Only such words reach the driver.
    """
    counts = labelled.mapInArrow(_presence, "word long, texts long, toxic long").groupBy("word")
    counts = staged(counts.agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")), "toxic-words")
    whole = counts.where("word is null").first()
    none = np.zeros(0, np.uint64), np.zeros(0), -np.inf
    if whole is None or not 0 < whole["toxic"] < whole["texts"]:
        return none
    texts, toxic = whole["texts"], whole["toxic"]

    def part(seen: Column, among: Column, share: float) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (among * share))).otherwise(0.0)

    here, there = F.col("toxic"), F.col("texts") - F.col("toxic")
    ratio = part(here, F.col("texts"), toxic / texts) + part(there, F.col("texts"), 1 - toxic / texts)
    ratio += part(toxic - here, texts - F.col("texts"), toxic / texts) + part(texts - toxic - there, texts - F.col("texts"), 1 - toxic / texts)
    more = here / toxic > there / (texts - toxic)
    found = counts.where(F.col("word").isNotNull() & more & (2 * ratio > TELLING)).collect()
    if not found:
        return none
    words = np.array([r["word"] for r in found], np.int64).view(np.uint64)
    seen = np.array([(r["toxic"], r["texts"] - r["toxic"]) for r in found], float)
    chance = (seen + 0.5) / (np.array([toxic, texts - toxic]) + 1)
    present, absent = (np.log(c[:, 0] / c[:, 1]) for c in (chance, 1 - chance))
    order = np.argsort(words)
    return words[order], (present - absent)[order], float(np.log(toxic / (texts - toxic)) + absent.sum())


def _toxic(block: Block, words: np.ndarray, gains: np.ndarray, base: float) -> np.ndarray:
    """Whether each text is more likely toxic than not."""
    odds = np.full(len(block.bounds) - 1, base)
    if len(words):
        found, owner = _owners(block)
        at = np.searchsorted(words, found).clip(max=len(words) - 1)
        hit = words[at] == found
        owner, at = np.divmod(np.unique(owner[hit] * len(words) + at[hit]), len(words))
        odds += np.bincount(owner, gains[at], len(odds))
    return odds > 0


def _scores(weights: np.ndarray, telling: tuple[np.ndarray, np.ndarray, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, block in blocks(batch.column("text")):
                found, bounds = _buckets(block)
                sums = np.append(0, weights[found].cumsum())
                columns = [batch.column(c)[start:stop] for c in ("document", "id")]
                columns += [pa.array(np.diff(bounds)), pa.array(np.diff(sums[bounds])), pa.array(_toxic(block, *telling))]
                yield pa.RecordBatch.from_arrays(columns, names=["document", "id", "phrases", "log_weight", "toxic"])

    return run


def kth_largest(rows: DataFrame, value: str, k: int) -> float:
    """The k-th largest of a column of finite doubles, by narrowing a histogram.

    Each pass counts the values between two bounds in `BINS` bins and goes on in
    the bin that holds the k-th. Only bin counts reach the driver.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while True:
        width = (high - low) / BINS
        if low + width <= low:
            return low
        inside = rows.where(F.col(value).between(low, high))
        bin_ = F.least(F.floor((F.col(value) - low) / width), F.lit(BINS - 1))
        found = inside.groupBy(bin_.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for r in sorted(found.collect(), key=lambda r: -r["bin"]):
            if k <= r["n"]:
                low, high = r["low"], r["high"]
                break
            k -= r["n"]
        if low == high:
            return low


def resample(docs: DataFrame, labels: DataFrame, seed: int = 42, carry: list[str] | None = None, labelled: int = LABELLED) -> DataFrame:
    """Sample the documents that resemble those labelled good.

    `docs` has `doc_id` and `text`; `labels` has `doc_id`, `quality` and `toxic`
    (0 or 1). The target text is that of at most `labelled` labelled documents
    with quality 1 and toxic 0; k is their share among the labelled ones, times
    the number of documents. Documents whose words tell them as toxic are not
    kept, even if fewer than k remain. Returns a row per input row: `document` (a struct of
    the `carry` columns, by default `doc_id`), `phrases`, `log_weight`, `score`
    (log weight per phrase) and `kept`. The draws depend on `seed` and `doc_id`
    alone. Null and blank texts have nothing to judge and are not kept. Rows tied at the k-th place
    are all kept. Without labels every document is kept, those too; an empty table gives
    an empty result.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = labels.where("doc_id is not null and quality is not null")
    known = known.select("doc_id", good.alias("good"), (F.coalesce("toxic", F.lit(0)) != 0).alias("toxic"))
    # Bounded by `labelled`, so it may be sent to every task.
    known = known.orderBy(F.xxhash64("doc_id")).limit(labelled).groupBy("doc_id")
    known = staged(known.agg(F.min("good").alias("good"), F.max("toxic").alias("toxic")), "labelled")
    share = known.agg(F.avg(F.col("good").cast("double"))).first()[0]
    named = docs.select("doc_id", "text").join(F.broadcast(known.select("doc_id", "good")), "doc_id", "left")
    weights = phrase_weights(named, F.col("good"))
    telling = toxic_words(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic"))
    rows = docs.select(F.struct(*(carry or ["doc_id"])).alias("document"), F.col("doc_id").alias("id"), "text")
    schema = rows.select("document", "id", F.lit(0).cast("long").alias("phrases"), F.lit(0.0).alias("log_weight"), F.lit(False).alias("toxic")).schema
    scored = rows.mapInArrow(_scores(weights, telling), schema)
    uniform = keyed_uniform(seed, "resample", F.coalesce(F.col("id").cast("string"), F.lit("")))
    gumbel = -F.log(-F.log(uniform + F.lit(2.0**-33)))
    scored = staged(scored.withColumn("key", F.col("log_weight") + gumbel), "resample")
    clean = scored.where(~F.col("toxic") & (F.col("phrases") > 0))
    count, left = scored.count(), clean.count()
    least = kth_largest(clean, "key", min(left, max(1, round(count * share)))) if left and share else None
    kept = ~F.col("toxic") & (F.col("phrases") > 0) & (F.col("key") >= least) if least is not None else F.lit(share is None)
    score = F.col("log_weight") / F.greatest("phrases", F.lit(1))
    return scored.select("document", "phrases", "log_weight", score.alias("score"), kept.alias("kept"))
