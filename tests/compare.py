"""Run reference SQL in DuckDB over the landed tables and compare with a Spark result."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

from tradelens.schemas import TABLES

DUCK_TYPES = {
    "INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "VARCHAR": "string",
    "BOOLEAN": "boolean", "DATE": "date", "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>", "VARCHAR[]": "array<string>",
}


def run_duckdb(sql: str, base: str):
    con = duckdb.connect()
    for name in TABLES:
        path = Path(base) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    types = [DUCK_TYPES.get(str(t), str(t)) for t in rel.types]
    return rel.columns, types, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), _norm(v) if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        # Money is summed exactly and divided the same way in both engines, so doubles
        # must agree to the last bit.
        return fa == fb
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, sql: str, base: str) -> None:
    cols, types, expected = run_duckdb(sql, base)
    spark_cols = df.columns
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert spark_cols == cols, f"columns differ: {spark_cols} vs {cols}"
    assert spark_types == types, f"types differ: {spark_types} vs {types}"
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    actual_sorted = sorted(actual, key=_key)
    expected_sorted = sorted(expected, key=_key)
    for a, e in zip(actual_sorted, expected_sorted):
        assert all(_close(x, y) for x, y in zip(a, e)), f"row differs:\n spark  {a}\n duckdb {e}"
