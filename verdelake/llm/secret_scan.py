"""Find credentials in texts: known shapes, and strings that pass for random.

Beside three fixed shapes, every long unbroken string of an encoding (hex,
base32 or base64) goes through a battery of tests for randomness: chi-squared
uniformity over the encoding's alphabet, runs above and below its middle, and
serial correlation. Keys and tokens are random; identifiers, paths and words
are not. The combined p-values are judged together: the Benjamini-Hochberg
procedure, weighted by length, rejects randomness for as many strings as it can
while bounding the share of true random ones among them. What is not rejected
is reported.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import erfc, exp, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdelake.llm.staging import staged
from verdelake.llm.words import Block, blocks

KINDS = ("assign", "access", "hex", "random")
WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
VALUE, KEY, HEX, RANDOM = 12, 18, 16, 24
DIGITS, LOWER, UPPER = b"0123456789", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = (DIGITS + LOWER[:6], DIGITS + UPPER[:6], UPPER + b"234567", UPPER + LOWER + DIGITS + b"+/", UPPER + LOWER + DIGITS + b"-_")
IN_HEX = np.isin(np.arange(256), np.frombuffer(DIGITS + LOWER[:6], np.uint8))
IN_TOKEN = np.isin(np.arange(256), np.frombuffer(DIGITS + LOWER + UPPER + b"+/-_", np.uint8))
PADDING = 6
GROUPS = 8
FALSE_RATE = 0.01
TYPICAL = 40
STEPS = 100


def normal_tail(z: float) -> float:
    """Chance that a standard normal value is further from 0 than z."""
    return erfc(abs(z) / sqrt(2))


def randomness(token: bytes) -> float | None:
    """Combined p-value of the hypothesis that `token` is random in its encoding; None if it has no encoding.

    The encoding is the first that holds all its characters; strings of only
    letters or only digits have none.
    """
    body = token.rstrip(b"=")
    kinds = [any(c in part for c in body) for part in (DIGITS, LOWER, UPPER)]
    alphabet = next((a for a in ENCODINGS if not body.strip(a) and not body.translate(None, a)), None)
    if alphabet is None or not kinds[0] or sum(kinds) < (3 if len(alphabet) > 32 else 2):
        return None
    n, middle = len(body), (len(alphabet) - 1) / 2
    values = [alphabet.index(c) for c in body]
    seen = Counter(v * GROUPS // len(alphabet) for v in values)
    squares = sum((seen[g] - n / GROUPS) ** 2 for g in range(GROUPS)) * GROUPS / n
    free = GROUPS - 1
    cube = ((squares / free) ** (1 / 3) - 1 + 2 / (9 * free)) / sqrt(2 / (9 * free))
    uniform = erfc(cube / sqrt(2)) / 2
    above = [v > middle for v in values]
    high = sum(above)
    turns, expected = 1 + sum(a != b for a, b in zip(above, above[1:], strict=False)), 1 + 2 * high * (n - high) / n
    spread = (expected - 1) * (expected - 2) / (n - 1)
    runs = normal_tail((turns - expected) / sqrt(spread)) if spread > 0 else 0.0
    mean = sum(values) / n
    variance = sum((v - mean) ** 2 for v in values)
    serial = sum((a - mean) * (b - mean) for a, b in zip(values, values[1:], strict=False))
    serial = normal_tail(serial / variance * sqrt(n)) if variance else 0.0
    # Fisher's sum of three logarithms has this tail.
    half = -sum(log(max(p, 1e-300)) for p in (uniform, runs, serial))
    return exp(-half) * (1 + half + half * half / 2)


def find(text: bytes, hexes: list[tuple[int, int]], tokens: list[tuple[int, int]]) -> list[tuple[int, int, int, float | None]]:
    """(start, end, kind, p-value of randomness) in bytes; long runs of hex and token characters are given."""
    out: list[tuple[int, int, int, float | None]] = []
    lowered = text.lower()
    if any(w in lowered for w in WORDS):
        out += [(*m.span(), 0, None) for m in ASSIGN.finditer(text) if len(m[2]) >= VALUE]
    if b"AKIA" in text:
        out += [(*m.span(), 1, None) for m in ACCESS.finditer(text) if len(m[0]) >= KEY]
    out += [(*span, 2, None) for span in hexes]
    base = list(out)
    for start, end in tokens:
        if not any(a < end and start < b for a, b, _, _ in base) and (p := randomness(text[start:end])) is not None:
            out.append((start, end, 3, p))
    return sorted(out, key=lambda s: (s[0], s[2]))


def token_runs(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of token characters, each with the padding behind it.

    Up to `PADDING` equals signs are padding if no token character follows;
    others divide, as between a name and its value.
    """
    inside = IN_TOKEN[block.data]
    starts, ends, _ = block.runs(~inside)
    begin, stop, _ = block.runs(block.data != ord("="))
    text = np.searchsorted(block.bounds, begin, "right")
    behind = (begin > block.bounds[text - 1]) & inside[begin - 1] & (stop - begin <= PADDING)
    behind &= (stop == block.bounds[text]) | ~inside[np.minimum(stop, len(inside) - 1)]
    ends[np.searchsorted(ends, begin[behind])] = stop[behind]
    return starts, ends


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32()), ("p", pa.float64())])
    for batch in batches:
        for start, stop, block in blocks(batch.column("text")):
            long = []
            for (a, b), least in ((block.runs(~IN_HEX[block.data])[:2], HEX), (token_runs(block), RANDOM)):
                wide = b - a >= least
                owner = np.searchsorted(block.bounds, a[wide], "right") - 1
                own: dict[int, list[tuple[int, int]]] = {}
                for at, x, y in zip(owner.tolist(), a[wide].tolist(), b[wide].tolist(), strict=True):
                    own.setdefault(at, []).append((x - int(block.bounds[at]), y - int(block.bounds[at])))
                long.append(own)
            found = []
            for at in range(stop - start):
                text = block.data[block.bounds[at] : block.bounds[at + 1]].tobytes()
                spans, place, seen = [], 0, 0
                for a, b, kind, p in find(text, long[0].get(at, []), long[1].get(at, [])):
                    seen, place = seen + len(text[place:a].decode()), a
                    spans.append({"start": seen, "end": seen + len(text[a:b].decode()), "kind": kind, "p": p})
                found.append(spans)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document")[start:stop], pa.array(found, pa.list_(span))], names=["document", "found"]
            )


def scan_secrets(docs: DataFrame, carry: list[str] | None = None, false_rate: float = FALSE_RATE) -> DataFrame:
    """Spans of likely secrets in every text.

    `docs` has `doc_id` and `text`; a null text counts as empty. Returns a row
    per input row: `document` (a struct of the `carry` columns, by default
    `doc_id`) and `spans`, an array of `start`, `end` (code points, end exclusive)
    and `kind`, ordered by start, then kind: `assign` (a value given to a word
    such as password), `access` (an access key id), `hex` (a long run of hex
    digits), `random` (found by the battery, outside the others). An empty table
    gives an empty result.

    A string's p-value is divided by its length over `TYPICAL`, so that long ones,
    on which the tests have more power, are rejected first. The p-values of the
    whole corpus are counted in fixed steps; only those counts reach the driver.
    """
    rows = docs.select(F.struct(*(carry or ["doc_id"])).alias("document"), "text")
    kind = rows.schema["document"].dataType.simpleString()
    found = staged(rows.mapInArrow(_scan, f"document {kind}, found array<struct<start:long,end:long,kind:int,p:double>>"), "secrets")

    def step(span):
        weighted = span["p"] * TYPICAL / (span["end"] - span["start"])
        return F.least(F.floor(-F.log10(F.greatest(weighted, F.lit(1e-300))) * STEPS), F.lit(300 * STEPS))

    tested = found.select(F.explode(F.filter("found", lambda s: s["p"].isNotNull())).alias("span"))
    counts = sorted(((r["step"], r["count"]) for r in tested.groupBy(step(F.col("span")).alias("step")).count().collect()), reverse=True)
    total, seen, limit = sum(n for _, n in counts), 0, None
    for at, n in counts:
        seen += n
        if 10 ** (-at / STEPS) <= false_rate * seen / total:
            limit = at
    stays = F.filter("found", lambda s: s["p"].isNull() | F.lit(limit is None) | (step(s) < (limit or 0)))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(stays, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), names[s["kind"]].alias("kind")))
    return found.select("document", spans.alias("spans"))
