"""Where the test tables are, and comparisons of results with SQL over them."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from tallyframe.sources.tables import SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in list(SCHEMAS) + ["region", "nation"]:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, expected_rows, columns=None):
    cols = columns or df.columns
    got = as_bag(tuple(r) for r in df.select(*cols).collect())
    exp = as_bag(expected_rows)
    if got != exp:
        missing = list((exp - got).items())[:5]
        extra = list((got - exp).items())[:5]
        raise AssertionError(
            f"rows differ: got {sum(got.values())}, expected {sum(exp.values())}\n"
            f"missing: {missing}\nextra: {extra}"
        )


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write small hand-made tables (lists of dicts) as ``<folder>/<name>.parquet``."""
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
