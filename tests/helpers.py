"""Data location and comparison helpers shared by the tests."""

import math
import os
import numbers

import duckdb
import pandas as pd

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in ["invoice_lines", "ledger_text", "till_feed"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).df()


def _null(x) -> bool:
    return x is None or x is pd.NA or x is pd.NaT or (isinstance(x, float) and math.isnan(x))


def _same(x, y, rtol: float) -> bool:
    if _null(x) or _null(y):
        return _null(x) and _null(y)
    if isinstance(x, numbers.Number) and isinstance(y, numbers.Number) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=rtol, abs_tol=1e-9)
    sx, sy = str(x), str(y)
    return sx == sy or (sx[:10] == sy[:10] and sy[10:] in ("", " 00:00:00"))


def sorted_frame(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime"):
            df[c] = df[c].astype("datetime64[us]")
    return df.sort_values(list(df.columns), na_position="first", kind="mergesort").reset_index(drop=True)


def assert_frames_match(spark_pdf: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    assert list(spark_pdf.columns) == list(expected.columns)
    assert len(spark_pdf) == len(expected)
    a, b = sorted_frame(spark_pdf), sorted_frame(expected)
    bad = [
        (c, i, x, y)
        for c in a.columns
        for i, (x, y) in enumerate(zip(a[c], b[c]))
        if not _same(x, y, rtol)
    ]
    assert not bad, bad[:5]
