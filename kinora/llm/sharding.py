"""Cut a corpus into shards along a Hilbert curve through its metadata."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinora.plans.common import store
from kinora.session import work_dir


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell coordinates, ``bits`` bits a dimension.

    Neighbours on the curve are neighbours in every dimension. The coordinates are first turned
    into the curve's own frame, from the highest bit down, then Gray-decoded and interleaved.
    """
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            inverted = (axis >> bit & 1).astype(bool)
            swap = np.where(inverted, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(inverted, axes[0] ^ below, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    out = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            out = out << 1 | (axis ^ flips) >> bit & 1
    return out


def as_number(column: Column, kind: str) -> Column:
    """A number that orders like the column; of a string, its first six bytes. Null comes first."""
    if kind == "string":
        column = F.conv(F.rpad(F.hex(F.substring(column.cast("binary"), 1, 6)), 12, "0"), 16, 10)
    return F.coalesce(column.cast("double"), F.lit(float("-inf")))


def along_curve(rows: DataFrame, dimensions: list[str], bits: int = 5) -> DataFrame:
    """Add ``curve``, the place of each row on a Hilbert curve through the given columns.

    Each column is cut at its own quantiles, taken over all rows, into up to 2**bits cells.
    """
    kinds = dict(rows.dtypes)
    numbers = rows.withColumns({f"_dim{i}": as_number(F.col(f"`{c}`"), kinds[c]) for i, c in enumerate(dimensions)})
    cuts = [i / 2**bits for i in range(1, 2**bits)]
    names = [f"_dim{i}" for i in range(len(dimensions))]
    limits = numbers.agg(*(F.percentile_approx(c, cuts, 10_000) for c in names)).first()
    limits = [np.unique(x or []) for x in limits]

    @F.pandas_udf("long")
    def curve(*columns: pd.Series) -> pd.Series:
        cells = [np.searchsorted(cut, x.to_numpy(), "left") for cut, x in zip(limits, columns, strict=True)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    return numbers.withColumn("curve", curve(*names)).drop(*names)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``rank``, 0 to the number of rows less one in the given order, without one task for all.

    The sorted rows are stored, so that their partitions stay as they are; a row's rank is its
    place in its partition plus the rows of the partitions before, one number a partition.
    """
    spark = rows.sparkSession
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    stored = store(ranged, f"{work_dir(spark, 'ranks')}/rows")
    part = F.shiftright("_at", 33)
    sizes = stored.groupBy(part.alias("part")).count().orderBy("part").toPandas()
    before = dict(zip(sizes["part"].tolist(), (sizes["count"].cumsum() - sizes["count"]).tolist(), strict=True))
    starts = spark.createDataFrame(list(before.items()) or [(0, 0)], "_part int, _before long")
    at = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (stored.withColumn("_part", part.cast("int")).join(F.broadcast(starts), "_part")
            .withColumn("rank", F.col("_before") + at).drop("_part", "_before", "_at"))


def shard_documents(documents: DataFrame, dimensions: list[str], shards: int = 24) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard of each document.

    Documents are ordered along a Hilbert curve through the given metadata columns, equal texts of
    one cell side by side, and cut into runs whose row counts differ by one at most. Each shard
    thus spans a narrow range of every dimension, and a filter on any of them skips most shards.
    ``slot`` numbers a shard's rows from 0. ``size`` is the text's UTF-8 bytes plus 8.
    ``grown_shard`` is null: under this law one more shard moves rows between all shards.

    Null metadata sorts first; a null text has size 8 and the checksum of an empty one. Repeated
    rows get slots of their own. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                            *(F.col(f"`{c}`").alias(f"_by{i}") for i, c in enumerate(dimensions)))
    placed = along_curve(rows, [f"_by{i}" for i in range(len(dimensions))]).select("doc_id", "size", "text_crc32", "curve")
    ranked = numbered(placed, "curve", "text_crc32", "doc_id")
    total = placed.count()
    shard = F.expr(f"(rank * {shards}) div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards} - 1) div {shards}")
    return (ranked.withColumn("shard", shard).withColumn("slot", F.col("rank") - first)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
