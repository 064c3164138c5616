"""Comparing Spark results with DuckDB statements of the expected rows."""

from __future__ import annotations

import decimal
import os

import duckdb
import pandas as pd

TABLES = [
    "orca_pools_raw", "orca_ticks_raw", "orca_positions_raw", "raydium_pools_raw", "raydium_ticks_raw",
    "raydium_pools_positions_raw", "raydium_personal_position_raw", "accounts", "token_accounts", "mints", "cursors",
]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, list) and v and all(isinstance(x, tuple) and not hasattr(x, "asDict") and len(x) == 2 for x in v):
        return tuple(sorted((str(k), _norm(x)) for k, x in v))
    if isinstance(v, float) and v != v:
        return None
    if isinstance(v, (decimal.Decimal,)):
        return str(int(v)) if v == v.to_integral_value() else str(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else round(v, 9)
    if isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(df, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]
    return sorted(out, key=repr)


def assert_same(spark_df, expected: pd.DataFrame, columns: list[str] | None = None):
    columns = columns or list(spark_df.columns)
    got = spark_rows(spark_df, columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n duckdb {w}"
