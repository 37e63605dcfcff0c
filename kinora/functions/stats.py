"""Scoring arithmetic shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_stderr(n, correct, scale=1.0) -> Column:
    """Standard error of the mean of n hits (0/1) with ``correct`` ones, sample deviation.

    For 0/1 data the sample variance is c(n-c) / (n(n-1)), so the figure follows from the
    two counts alone: it is exact, the same for any partitioning, and can be kept up to
    date by adding counts. Null when n < 2.
    """
    n = F.col(n) if isinstance(n, str) else n
    c = F.col(correct) if isinstance(correct, str) else correct
    nd = n.cast("double")
    cd = c.cast("double")
    se = F.sqrt(cd * (nd - cd) / (nd * nd * (nd - 1.0)))
    return F.when(n >= 2, F.lit(scale) * se)


def task_scale(task) -> Column:
    """Score scale per task: letter accuracy is reported 0-100, everything else 0-1."""
    t = F.col(task) if isinstance(task, str) else task
    return F.when(t == "picture_choice_ru", F.lit(100.0)).otherwise(F.lit(1.0))
