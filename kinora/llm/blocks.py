"""Ask the whole corpus about hashes, without a row for each hash.

Documents are grouped into blocks of neighbouring ids. A block asks about each of its distinct
keys once: the keys are dealt into buckets by value, a bucket sees a key once for each block
that holds it, and the answers go back to the blocks. A key that fills a third of the corpus
therefore costs one entry a block, and neither a block nor a bucket grows with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A block holds the documents whose ids agree but for this many low bits: 512 ids at most.
BLOCK_BITS = 9

ASKED = "bucket int, block long, keys array<bigint>"
ASKED_SHORT = "bucket int, block long, keys array<int>"
ANSWERED = "block long, keys array<bigint>"


def in_blocks(documents: DataFrame, *carried: str) -> DataFrame:
    """doc_id, text, the carried columns as struct ``row``, and the block, in the order of ids.

    Rows without an id come first, in blocks of their own by a hash of their text.
    """
    row = [F.struct(*(F.col(f"`{c}`") for c in carried)).alias("row")] if carried else []
    block = F.coalesce(F.shiftright(F.col("doc_id").cast("long"), BLOCK_BITS), F.pmod(F.xxhash64("text"), F.lit(4096)) - F.lit(2**63 - 1))
    return documents.select("doc_id", "text", *row, block.alias("block"))


def bucket_count(spark: SparkSession) -> int:
    """Several buckets for each shuffle partition, which the caller sets in proportion to the input."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def ordered(documents: pa.Table) -> pa.Table:
    """A block's rows by id; rows of one id by text."""
    return documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def block_of(documents: pa.Table) -> int:
    return documents["block"][0].as_py()


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each key: buckets are even ranges of the keys' upper half."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def asked(block: int, keys: np.ndarray, buckets: int, **values: np.ndarray) -> pa.Table:
    """Rows that deal distinct ascending keys, with the values given for each, to their buckets."""
    return _dealt(block, bucket_of(keys, buckets), keys=keys.view(np.int64), **values)


def shortened(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket and the lower 32 bits of each key, for searches that may find a few keys too many.

    Buckets grow in number with the corpus, so the share of wrong finds does not.
    """
    return bucket_of(keys, buckets).astype(np.uint64) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def asked_short(block: int, keys: np.ndarray) -> pa.Table:
    """Deal distinct ascending keys from ``shortened`` to their buckets, in half the space."""
    return _dealt(block, keys >> np.uint64(32), keys=keys.astype(np.uint32).view(np.int32))


def lengthened(table: pa.Table) -> pa.Table:
    """The rows of ``asked_short`` with the keys as ``shortened`` gave them."""
    lists = table["keys"].combine_chunks()
    ends = lists.offsets.to_numpy()
    bucket = np.repeat(table["bucket"].to_numpy().astype(np.int64) << 32, np.diff(ends))
    keys = lists.flatten().to_numpy().view(np.uint32) | bucket
    return pa.table({"block": table["block"], "keys": pa.ListArray.from_arrays(pa.array(ends - ends[0]), pa.array(keys))})


def _dealt(block: int, bucket: np.ndarray, **lists: np.ndarray) -> pa.Table:
    """A row for each bucket that gets a key; ``bucket`` ascends."""
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)])
    bounds = pa.array(np.append(starts, len(bucket)).astype(np.int32))
    return pa.table({"bucket": pa.array(bucket[starts].astype(np.int32)), "block": pa.array(np.full(len(starts), block, np.int64)),
                     **{name: pa.ListArray.from_arrays(bounds, pa.array(value)) for name, value in lists.items()}})


def flat(table: pa.Table, name: str = "keys") -> np.ndarray:
    """The values of all lists of a column, in row order."""
    values = table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.view(np.uint64) if name == "keys" else values


def answer(table: pa.Table, chosen: np.ndarray) -> pa.Table:
    """Return to each block its chosen keys; ``chosen`` follows the order of ``flat``."""
    lengths = np.diff(table["keys"].combine_chunks().offsets.to_numpy())
    ends = np.concatenate(([0], np.cumsum(lengths)))
    kept = np.concatenate(([0], np.cumsum(chosen)))[ends].astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(kept), pa.array(flat(table)[chosen].view(np.int64)))
    return pa.table({"block": table["block"].combine_chunks(), "keys": lists}).filter(pa.array(np.diff(kept) > 0))


def holders(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Of each key, in the order of ``flat``: whether a row before holds it, and whether one behind does."""
    keys = flat(table)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    before, behind = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    behind[order[:-1]] = same
    return before, behind


def in_other_blocks(table: pa.Table) -> pa.Table:
    """Answer with the keys that several blocks hold."""
    before, behind = holders(table)
    return answer(table, before | behind)


def in_earlier_blocks(table: pa.Table) -> pa.Table:
    """Answer with the keys that a block of smaller ids also holds."""
    table = table.sort_by("block")
    return answer(table, holders(table)[0])
