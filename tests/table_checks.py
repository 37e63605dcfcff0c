"""Where the test tables lie, and comparison of results with SQL over them."""

import datetime
import decimal
import math
import os
from collections import Counter


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.001") -> str:
    return os.path.join(data_root(), f"sf{sf}")


def _norm(v, places=6):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # Ten significant digits: sums of doubles may differ in the last bits by order.
        return float(f"{round(v, places + 3):.10g}") if abs(v) >= 1 else round(v, places + 3)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def rows_multiset(rows, places=6):
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def duckdb_rows(sql: str, root: str, tables):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, sql, root, tables, places=6):
    cols = spark_df.columns
    got = rows_multiset([tuple(r[c] for c in cols) for r in spark_df.collect()], places)
    want = rows_multiset(duckdb_rows(sql, root, tables), places)
    assert got == want, (
        f"only in spark: {list((got - want).items())[:5]}; only in sql: {list((want - got).items())[:5]}")
