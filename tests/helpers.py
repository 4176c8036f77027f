"""Comparison helpers: run reference SQL in DuckDB and compare with a Spark result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["loan_book", "loan_applications", "card_transactions", "account_identities", "model_scores"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        return pd.Timestamp(v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def assert_frames_match(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-7,
                        abs_tol: float = 1e-9):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert list(expected.columns) == cols or set(expected.columns) == set(cols), (expected.columns, cols)
    expected = expected[cols]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    g = got.sort_values(key, na_position="first").reset_index(drop=True)
    e = expected.sort_values(key, na_position="first").reset_index(drop=True)
    for c in cols:
        for i, (a, b) in enumerate(zip(g[c].tolist(), e[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                assert a is None and b is None, f"{c}[{i}]: {a!r} != {b!r}"
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), f"{c}[{i}]: {a} != {b}"
            elif isinstance(a, int) and isinstance(b, int):
                assert a == b, f"{c}[{i}]: {a!r} != {b!r}"
            else:
                assert a == b or str(a) == str(b), f"{c}[{i}]: {a!r} != {b!r}"
