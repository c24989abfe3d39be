"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("places", "watched_sensors", "poll_responses", "sensor_documents", "raw_readings")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        col = out[c]
        if pd.api.types.is_datetime64_any_dtype(col):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = col.astype("datetime64[us]")
        elif col.dtype == object and any(isinstance(v, dt.date) for v in col if v is not None):
            out[c] = pd.to_datetime(col).astype("datetime64[us]")
        elif col.dtype == object:
            out[c] = col.map(lambda v: tuple(v) if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not isinstance(v, str) else v)
    return out


def _is_null(v) -> bool:
    if v is None or v is pd.NA or v is pd.NaT:
        return True
    return isinstance(v, float) and math.isnan(v)


def _key(v):
    if _is_null(v):
        return (0, "")
    return (1, str(v) if not isinstance(v, (int, float)) else f"{float(v):020.6f}")


def rows_equal(spark_df, con, sql: str, rel: float = 1e-9) -> None:
    got = _normalise(spark_df.toPandas())
    want = _normalise(con.execute(sql).df())
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = sorted(got.itertuples(index=False, name=None), key=lambda r: [_key(v) for v in r])
    w = sorted(want.itertuples(index=False, name=None), key=lambda r: [_key(v) for v in r])
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if _is_null(x) or _is_null(y):
                assert _is_null(x) and _is_null(y), (a, b)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
