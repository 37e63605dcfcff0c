"""Helpers shared by the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinora.session import work_dir


def store(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a Parquet table and return a DataFrame reading it back.

    Writing cuts the lineage: later steps and the caller read the stored files instead of
    recomputing the plan, and a lost executor only costs re-reading them.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def out_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """The caller's output folder, or a fresh one under the shared checkpoint folder."""
    return out_dir.rstrip("/") if out_dir else work_dir(spark, name)
