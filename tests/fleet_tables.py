"""Test table folders and comparison of results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

LANDED = ["farms", "turbine_models", "score_scales", "turbines", "telemetry", "defects", "met", "storms"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def oracle(root: str, sql: str) -> pd.DataFrame:
    return duck(root).execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-9,
                     abs_tol: float = 1e-9, columns: list[str] | None = None) -> None:
    """Compare two frames row by row after sorting on ``key``; floats within tolerance."""
    cols = columns or list(expected.columns)
    assert set(cols) <= set(actual.columns), (set(cols) - set(actual.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a_rows = sorted(_rows(actual, cols), key=lambda r: tuple((x is None, str(x)) for x in (r[cols.index(k)] for k in key)))
    e_rows = sorted(_rows(expected, cols), key=lambda r: tuple((x is None, str(x)) for x in (r[cols.index(k)] for k in key)))
    for ar, er in zip(a_rows, e_rows):
        for c, x, y in zip(cols, ar, er):
            assert _close(x, y, rel, abs_tol), f"column {c}: {x!r} != {y!r} in row {ar} vs {er}"


def check_against_sql(spark_df, root: str, sql: str, key: list[str], **kw) -> pd.DataFrame:
    actual = spark_df.toPandas()
    expected = oracle(root, sql)
    assert list(actual.columns) == list(expected.columns) or set(expected.columns) <= set(actual.columns)
    assert_same_rows(actual, expected, key, **kw)
    return actual
