"""Pack tokenized documents into fixed-length sequences, planned on the histogram of their lengths.

Best fit needs only how many pieces have each length. The plan is made from
those counts, of which there are at most as many as a sequence has tokens. It
says, for runs of pieces of one length, which sequences and which offsets they
take. Pieces then find their place by their rank within their length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from verdelake.llm.staging import staged
from verdelake.operators.ranking import dense_index

SEQUENCE = 4096
SEPARATOR = 1
REMEMBERED = 500_000


#: Special tokens, and letters whose lower case or accents take more than a look at each.
ODD = re.compile(rb"<\||\xc4\xb0|[\xc9-\xff]").search


class Ids:
    """Token ids by string, all in one array."""

    def __init__(self) -> None:
        self.places: dict = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def add(self, keys: list, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.places.update(zip(keys, range(len(self.places), len(self.places) + len(keys)), strict=True))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + sizes.cumsum()])

    def trim(self, last: list) -> None:
        """Drop the strings added last if there are too many."""
        if len(self.places) > REMEMBERED:
            for key in last:
                del self.places[key]
            self.ends = self.ends[: len(self.places) + 1]
            self.ids = self.ids[: self.ends[-1]]

    def find(self, keys: list) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all strings one after the other, and how many each has."""
        at = np.fromiter(map(self.places.__getitem__, keys), np.int64, len(keys))
        starts = self.ends[at]
        sizes = self.ends[at + 1] - starts
        before = sizes.cumsum() - sizes
        return self.ids[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))], sizes


class WordIds:
    """Token ids by word, each distinct word being looked at once.

    White space always ends a token and is itself dropped by the tokenizer, so
    the ids of a text are those of its words in order. The tokenizer lower-cases
    a word and cuts it by a pattern into parts with ids of their own. Parts are
    remembered too, as many new words are known ones with other capitals or
    signs. Of both, the first `REMEMBERED` are kept; frequent ones are among them.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        cuts = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        self.cut = regex.compile(cuts[0]["pattern"]["Regex"] + "|\n").findall
        self.words, self.parts = Ids(), Ids()

    def learn(self, words: set[bytes]) -> list[bytes]:
        """Make all words known; returns the new ones."""
        new = [w for w in words if w not in self.words.places]
        if not new:
            return new
        whole = [w for w in new if ODD(w)]
        cut = [w for w in new if not ODD(w)]
        # The parts of all words, with a line feed after each word.
        flat = self.cut(b"\n".join([*cut, b""]).decode().lower())
        flat += chain.from_iterable((w.decode(), "\n") for w in whole)
        fresh = list(set(flat) - self.parts.places.keys())
        found = [e.ids for e in self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.parts.add(fresh, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes)
        ids, sizes = self.parts.find(flat)
        ends = sizes.cumsum()[np.fromiter(map("\n".__eq__, flat), bool, len(flat))]
        new = cut + whole
        self.words.add(new, ids, np.diff(ends, prepend=0))
        self.parts.trim(fresh)
        return new

    def encode(self, words: list[bytes]) -> np.ndarray:
        return self.words.find(words)[0]

    def forget(self, new: list[bytes]) -> None:
        self.words.trim(new)


@cache
def word_ids(path: str) -> WordIds:
    """One memory of words for each worker process and tokenizer."""
    return WordIds(path)


def _pieces(tokenizer: str, sequence: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer)
        for batch in batches:
            out: list[tuple] = []
            for start in range(0, len(batch), 256):
                split = [(t.as_py() or "").encode().split() for t in batch.column("text")[start : start + 256]]
                new = known.learn(set(chain.from_iterable(split)))
                for row, words in enumerate(split, start):
                    ids = np.append(known.encode(words), np.uint32(SEPARATOR)).astype("<u4")
                    for piece, at in enumerate(range(0, len(ids), sequence)):
                        part = ids[at : at + sequence]
                        out.append((row, piece, at, len(part), zlib.crc32(part.tobytes())))
                known.forget(new)
            rows, *columns = zip(*out, strict=True) if out else [()] * 5
            columns = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
            documents = batch.column("document").take(pa.array(rows, pa.int64()))
            names = ["document", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([documents, *columns], names=names)

    return run


def plan(counts: dict[int, int], sequence: int = SEQUENCE) -> np.ndarray:
    """Best fit over counts: rows (length, first rank, first sequence, offset).

    Pieces of a length from the first rank on go to consecutive sequences from
    the first one on, all at that offset, until the next row of that length.
    Lengths are placed from the longest; each run of pieces goes to the open
    sequences with the least room that still holds it, and new sequences are
    opened only when none does.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # (first sequence, how many) by the room they have left
    order: list[int] = []
    out, opened = [], 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(order, length)
            if at == len(order):
                first, many, free = opened, -(-left // (sequence // length)), sequence
                opened += many
            else:
                free = order[at]
                first, many = room[free].pop()
            taken = min(left, many)
            out.append((length, counts[length] - left, first, sequence - free))
            left -= taken
            for rest, part in ((free, (first + taken, many - taken)), (free - length, (first, taken))):
                if part[1] and rest:
                    if not room.setdefault(rest, []) and rest not in order:
                        insort(order, rest)
                    room[rest].append(part)
            if free in room and not room[free]:
                order.pop(bisect_left(order, free))
                del room[free]
    return np.array(sorted(out), np.int64).reshape(-1, 4)


def _places(slots: np.ndarray):
    key = (slots[:, 0] << 48) + slots[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.searchsorted(key, (length << 48) + rank, "right") - 1
            names = [n for n in batch.schema.names if n != "rank"]
            columns = [batch.column(n) for n in names]
            columns += [pa.array(slots[at, 2] + rank - slots[at, 1]), pa.array(slots[at, 3])]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, carry: list[str] | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """Place every document in sequences of at most `sequence` tokens, using few sequences.

    `docs` has `doc_id` and `text`; `tokenizer` is the path of a tokenizer file
    that drops white space and never joins words, readable on every executor. The
    strings of its special tokens get their special ids, wherever they stand. A
    document is the ids of its text and a separator, so null and empty texts
    take one token. Only documents longer than a sequence are cut. Returns a row
    per piece: `document` (a struct of the `carry` columns, by default
    `doc_id`), `piece`, `start`, `length`, `ids_crc32`, `sequence_id` and
    `offset`. Repeated rows are placed each. An empty table gives an empty
    result.

    Only lengths travel through the cluster. Ranks come from range-partitioned
    counts, so a length that very many documents share does not meet in one task.
    """
    rows = docs.select(F.struct(*(carry or ["doc_id"])).alias("document"), "text")
    fields = "piece int, start long, length long, ids_crc32 long"
    kind = rows.schema["document"].dataType.simpleString()
    pieces = staged(rows.mapInArrow(_pieces(tokenizer, sequence), f"document {kind}, {fields}"), "pieces")
    # One row for each length, so at most `sequence`.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    key = F.xxhash64("document", "piece")
    ranked = dense_index(pieces.withColumn("key", key), ["length"], ["key"], "rank").drop("key", "group_size")
    ranked = ranked.select("document", "piece", "start", "length", "ids_crc32", "rank")
    return ranked.mapInArrow(_places(plan(counts, sequence)), f"document {kind}, {fields}, sequence_id long, offset long")
