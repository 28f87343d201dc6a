"""Language identification by compression with per-language dictionaries.

A text compresses best with a dictionary of its own language. Each language's
dictionary is plain training text; a document is encoded with every one of them
in chunks, so that the dictionary and not the text's own beginning decides, and
the language with the smallest total wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdelake.llm.staging import staged

DICTIONARY = 1 << 17
TEXTS = 400
CHUNK = 2048
LEVEL = 5
MARGIN = 0.02
UNKNOWN = "und"
# ASCII characters other than letters say nothing about the language.
BLANKED = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def letters(text: str) -> bytes:
    """The text in lower case, with every run of ASCII characters that are no letters as one space."""
    return b" ".join(text.lower().encode().translate(BLANKED).split())


def dictionaries(training: DataFrame, texts: int = TEXTS, size: int = DICTIONARY) -> dict[str, bytes]:
    """Raw-content dictionary of each language in `training` (`text`, `lang`, `doc_id`), the commonest language first.

    At most `texts` documents of a language, drawn by a hash of their id, give
    the `size` bytes. They are drawn before any text is moved. Rows without text,
    language or id teach nothing; of rows with the same id and language one does.
    """
    rows = training.where("lang is not null and doc_id is not null and length(text) > 0").select("lang", "doc_id", "text")
    ids = staged(rows.select("lang", "doc_id"), "languages")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    drawn = ids.withColumn("place", place).where(F.col("place") <= texts).groupBy("lang", "doc_id").agg(F.min("place").alias("place"))
    # At most `texts` ids of each language: small enough to send to every task.
    drawn = rows.join(F.broadcast(drawn), ["lang", "doc_id"]).groupBy("lang", "place").agg(F.min(F.substring("text", 1, size)).alias("text"))
    found: dict[str, list[bytes]] = {}
    for r in sorted(drawn.collect(), key=lambda r: (r["lang"], r["place"])):
        found.setdefault(r["lang"], []).append(letters(r["text"]))
    often = {r["lang"]: r["count"] for r in ids.groupBy("lang").count().collect()}
    out = {}
    for lang in sorted(found, key=lambda n: (-often[n], n)):
        own, left = sorted(found[lang], key=len), size
        for at, text in enumerate(own):  # short texts whole, longer ones cut to an equal share
            own[at] = text[: left // (len(own) - at)]
            left -= len(own[at])
        out[lang] = b" ".join(own)
    return out


@cache
def _compressors(words: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    out = []
    options = zstandard.ZstdCompressionParameters.from_level(LEVEL, write_content_size=0, write_checksum=0, write_dict_id=0)
    for content in words:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=options)
        out.append(zstandard.ZstdCompressor(dict_data=known, compression_params=options))
    return out


def sizes(text: str, known: tuple[bytes, ...]) -> list[int]:
    """Compressed bytes of the whole text with each dictionary."""
    data = letters(text)
    chunks = [data[i : i + CHUNK] for i in range(0, max(1, len(data)), CHUNK)]
    return [sum(map(len, map(c.compress, chunks))) for c in _compressors(known)]


def identify(docs: DataFrame, known: dict[str, bytes], carry: list[str] | None = None) -> DataFrame:
    """The language of every text.

    Returns a row per row of `docs`: `document` (a struct of the `carry` columns,
    by default `doc_id`), `lang_pred`, `score` from 0 to 1 and `certain`. The
    score is the weight of the winner if each dictionary's is halved for every
    further 8 bits it needs per 256 bits of the best; `certain` is false where
    the runner-up needs less than `MARGIN` more. A text that is null or has no
    letter is `und`, with score 0. Of equal sizes the first language of
    `known` wins. An empty table gives an empty result. Nothing is shuffled.
    """
    names, content = list(known), tuple(known.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for item in batch.column("text"):
                text = item.as_py()
                if not names or not text or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0, False))
                    continue
                need = np.array(sizes(text, content), float)
                best = int(need.argmin())
                over = need / need[best] - 1
                weight = 0.5 ** (32 * over)
                rest = np.delete(over, best)
                found.append((names[best], float(1 / weight.sum()), bool(not len(rest) or rest.min() >= MARGIN)))
            columns = zip(*found, strict=True) if found else ([], [], [])
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("document"), *arrays], names=["document", "lang_pred", "score", "certain"])

    rows = docs.select(F.struct(*(carry or ["doc_id"])).alias("document"), "text")
    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(run, f"document {kind}, lang_pred string, score double, certain boolean")
