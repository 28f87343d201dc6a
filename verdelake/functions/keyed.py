"""Reproducible randomness keyed by row, independent of partitioning.

u(tag, key) is the MD5 digest of the UTF-8 text "seed:tag:key", its first eight
hex digits read as an unsigned 32-bit integer, divided by 2^32. The same seed,
tag and key always give the same number on any cluster, and DuckDB or any other
engine with MD5 can repeat it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296


def keyed_unit(seed: int, tag: str, key: Column | str) -> Column:
    """The integer m in [0, 2^32) behind the keyed uniform, as a bigint."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{int(seed)}:{tag}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_uniform(seed: int, tag: str, key: Column | str) -> Column:
    """Uniform double in [0, 1): keyed_unit / 2^32, exact in binary floating point."""
    return keyed_unit(seed, tag, key) / F.lit(float(TWO_32))


def keyed_index(seed: int, tag: str, key: Column | str, n: Column) -> Column:
    """floor(u * n) computed exactly in integers as (m * n) >> 32."""
    return F.shiftrightunsigned(keyed_unit(seed, tag, key) * n.cast("bigint"), 32)
