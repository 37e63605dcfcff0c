"""A stored table in hash buckets, of which a merge rewrites only those that it touches.

Merge ``n`` writes its buckets to ``<table>/v=<n>/bucket=<b>/`` and then ``<table>/v=<n>/_BUCKETS``,
which names for every bucket the merge that wrote it last. Readers follow the list with the highest
number, so a merge that stops half way changes nothing, and one that is repeated under a number
already listed is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinora.sources.csv_io import _fs

BUCKET_LIST = "_BUCKETS"


class BucketedTable:
    """A table with one row for each value of ``keys``.

    ``combine`` reduces rows of the table's schema to one for each key; it must give the same result
    in whatever order and grouping rows arrive, as sums and maxima do. The number of buckets is fixed
    by the first merge; a bucket should fit a few tasks. With ``many_keys``, rows are dealt out by key
    before they are combined: a task that combined the rows of a whole file first would hold nearly all of
    them. They move only once, as each task then writes to one bucket. Tables of few keys, each with very
    many rows, do better without.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                 combine: Callable[[DataFrame], DataFrame], buckets: int = 32,
                 many_keys: bool = True):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, keys
        self.combine, self.buckets, self.many_keys = combine, buckets, many_keys
        self._own: set[str] = set()
        self._replaced: list[str] = []

    def _numbers(self) -> list[int]:
        folder, fs = _fs(self.spark, self.path)
        if not fs.exists(folder):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(folder)]
        return sorted((int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit()), reverse=True)

    def is_merged(self, number: int) -> bool:
        path, fs = _fs(self.spark, f"{self.path}/v={number}/{BUCKET_LIST}")
        return bool(fs.exists(path))

    def _folders(self) -> dict[int, str]:
        """The current folder of each bucket that has rows; also takes over the stored bucket count."""
        number = next((n for n in self._numbers() if self.is_merged(n)), None)
        if number is None:
            return {}
        path, fs = _fs(self.spark, f"{self.path}/v={number}/{BUCKET_LIST}")
        stream = fs.open(path)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        count, *lines = text.splitlines()
        self.buckets = int(count)
        return {int(b): f"{self.path}/v={v}/bucket={b}" for b, v in (line.split() for line in lines)}

    def _write_list(self, number: int, folders: dict[int, str]) -> None:
        lines = [f"{b} {f.split('/v=')[-1].split('/')[0]}" for b, f in sorted(folders.items())]
        part, fs = _fs(self.spark, f"{self.path}/v={number}/{BUCKET_LIST}.part")
        stream = fs.create(part, True)
        stream.write(bytearray("\n".join([str(self.buckets), *lines]).encode()))
        stream.close()
        fs.rename(part, _fs(self.spark, f"{self.path}/v={number}/{BUCKET_LIST}")[0])

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """The table as of the last complete merge; empty before the first."""
        return self._load(list(self._folders().values()))

    def merge(self, rows: DataFrame, number: int | None = None) -> None:
        """Combine ``rows`` with the stored rows of the same keys.

        ``number`` is the id of a stream's batch; without one the merge takes the next free number.
        """
        if number is None:
            number = max(self._numbers(), default=-1) + 1
        elif self.is_merged(number):
            return
        folders = self._folders()
        bucket = F.pmod(F.hash(*self.keys), F.lit(self.buckets))
        rows = rows.select(*self.schema.fieldNames())
        touched = {r[0] for r in rows.select(bucket).distinct().collect()} if folders else set()
        replaced = [folders[b] for b in touched if b in folders]
        merged = self._load(replaced).unionByName(rows) if replaced else rows
        if self.many_keys:
            # Spark deals rows out by the same hash, so that a multiple of the buckets keeps these apart.
            tasks = -(-int(self.spark.conf.get("spark.sql.shuffle.partitions")) // self.buckets) * self.buckets
            merged = merged.repartition(tasks, *self.keys)
        target = f"{self.path}/v={number}"
        self.combine(merged).withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket").parquet(target)
        written = {b: f"{target}/bucket={b}" for b in self._written(target)}
        if folders.keys() & written.keys() - touched:
            raise RuntimeError("the rows to merge changed while they were read")
        self._write_list(number, folders | written)
        self._drop_replaced(replaced, set(written.values()))

    def _written(self, folder: str) -> list[int]:
        """The buckets that have rows in the folder of a merge."""
        path, fs = _fs(self.spark, folder)
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        return [int(n.removeprefix("bucket=")) for n in names if n.startswith("bucket=")]

    def _drop_replaced(self, replaced: list[str], written: set[str]) -> None:
        """Delete bucket folders that this object wrote and the merge before this one replaced.

        Readers of the table as it was before this merge can finish.
        """
        for folder in self._replaced:
            path, fs = _fs(self.spark, folder)
            fs.delete(path, True)
        self._replaced = [f for f in replaced if f in self._own]
        self._own = (self._own | written) - set(self._replaced)
