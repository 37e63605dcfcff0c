"""Hold documents out of training by a checksum of their id, the same ones in every job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int) -> Column:
    """Whether crc32 of ``doc_id`` as text leaves this remainder. A null id is in no fold."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def at_random() -> Column:
    """A number from 0 to 1 that only depends on ``doc_id``."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
