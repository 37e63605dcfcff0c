"""Repeatable hash buckets, independent of partitioning and row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 0.2 * 2^32, rounded down: hashes at or below this fall in a 20% test share.
TEST_SHARE_CUTOFF = 858993459


def md5_prefix_uint32(text: Column) -> Column:
    """First 8 hex digits of the MD5 of the UTF-8 text, read as an unsigned 32-bit integer."""
    return F.conv(F.substring(F.md5(text.cast("string")), 1, 8), 16, 10).cast("bigint")


def seeded_key_hash(seed: int, *cols) -> Column:
    """MD5 bucket of the text ``<seed>|<c1>|<c2>...``; integers print in decimal."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") if isinstance(c, str) else c.cast("string")
                                  for c in cols]
    return md5_prefix_uint32(F.concat_ws("|", *parts))
