"""Bounded-memory heavy hitters with Spark's frequent-items sketch (``approx_top_k``).

Each task keeps a sketch of at most ``max_items`` counters over its tokens; sketches are
merged by the aggregate's partial/final steps, so no token leaves the JVM and memory per
task is fixed. The sketch's count error is at most 3.5 * N / max_items for N tokens
(frequent-items sketch of Anderson et al., "A High-Performance Algorithm for Identifying
Frequent Items in Data Streams", IMC 2017), so ``max_items`` is sized from the error
share the caller allows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_ERROR_FACTOR = 3.5
MAX_ITEMS_LIMIT = 1_000_000


def sketch_size(error_share: float, k: int) -> int:
    """Counters needed for an error of ``error_share * N``: a power of two, at least 2k."""
    need = max(SKETCH_ERROR_FACTOR / error_share, 2 * k)
    size = 1 << math.ceil(math.log2(need))
    if size > MAX_ITEMS_LIMIT:
        raise ValueError(f"an error share of {error_share} needs more than {MAX_ITEMS_LIMIT} counters")
    return size


def heavy_hitters(words: DataFrame, k: int, error_share: float) -> DataFrame:
    """At most k (word, est_count) rows: the words with the largest estimated counts."""
    size = sketch_size(error_share, k)
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {size})").alias("top"))
    return top.select(F.explode("top").alias("e")).select(
        F.col("e.item").alias("word"), F.col("e.count").cast("bigint").alias("est_count"))
