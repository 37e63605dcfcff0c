"""kinora: Spark jobs for movie ratings, plain-text word counts and model benchmark scoring.

The library is a set of functions over DataFrames. ``kinora.functions`` holds column
expressions, ``kinora.operators`` DataFrame-to-DataFrame building blocks,
``kinora.sources`` readers and writers, ``kinora.plans`` the end-to-end batch jobs and
``kinora.streaming`` their Structured Streaming counterparts. The caller owns the
SparkSession; ``kinora.session`` has a builder with sensible defaults.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialize this package's functions by value when Spark sends them to Python
    workers (mapInPandas, stateful streaming), so executors need no install of it."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
