"""Helpers that compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime

import duckdb
import pandas as pd

TABLES = [
    "meter_messages",
    "meter_registry",
    "substations",
    "report_areas",
    "lookup_requests",
    "meter_inspections",
    "usage_history",
    "events",
]


def duckdb_frame(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con.sql(sql).df()


def _naive_utc(df: pd.DataFrame) -> pd.DataFrame:
    """Timestamps as naive UTC microseconds, dates as timestamps at midnight."""
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif str(s.dtype).startswith("datetime64"):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            sample = s.dropna()
            if len(sample) and isinstance(sample.iloc[0], (datetime.date, datetime.datetime)):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str], rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same rows (as a multiset keyed by ``keys``), same columns, values within tolerance."""
    got = _naive_utc(spark_df.toPandas())
    exp = _naive_utc(expected)
    assert list(got.columns) == list(spark_df.columns)
    missing = set(got.columns) - set(exp.columns)
    assert not missing, f"reference lacks columns {missing}"
    exp = exp[list(got.columns)]
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} reference {len(exp)}"
    got = got.sort_values(keys, kind="mergesort").reset_index(drop=True)
    exp = exp.sort_values(keys, kind="mergesort").reset_index(drop=True)
    for c in got.columns:
        g, e = got[c], exp[c]
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(e):
            gv, ev = g.astype(float), e.astype(float)
            both_null = gv.isna() & ev.isna()
            close = (gv - ev).abs() <= atol + rtol * ev.abs()
            bad = ~(both_null | close)
            assert not bad.any(), f"column {c} differs:\n{pd.DataFrame({'got': gv[bad], 'exp': ev[bad]}).head()}"
        else:
            gn, en = g.isna(), e.isna()
            assert (gn == en).all(), f"column {c}: nulls differ"
            eq = g[~gn].astype(str).values == e[~en].astype(str).values
            assert eq.all(), f"column {c} differs:\n{pd.DataFrame({'got': g[~gn][~eq], 'exp': e[~en][~eq]}).head()}"
