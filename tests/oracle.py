"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("feed_polls", "api_responses", "gps_pings", "employee_lines", "notice_lines")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    df = df[list(cols)].astype(object).where(pd.notna(df[list(cols)]), None)
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, atol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= atol + 1e-9 * max(abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def compare(spark_df: pd.DataFrame, oracle_df: pd.DataFrame, atol: float = 1e-6) -> list[str]:
    """Multiset comparison; returns a list of differences (empty when equal)."""
    problems = []
    if list(spark_df.columns) != list(oracle_df.columns):
        problems.append(f"columns differ: {list(spark_df.columns)} vs {list(oracle_df.columns)}")
        return problems
    if len(spark_df) != len(oracle_df):
        problems.append(f"row counts differ: {len(spark_df)} vs {len(oracle_df)}")
    cols = list(spark_df.columns)
    a = sorted(_rows(spark_df, cols), key=_key)
    b = sorted(_rows(oracle_df, cols), key=_key)
    for x, y in zip(a, b):
        if not all(_close(u, v, atol) for u, v in zip(x, y)):
            problems.append(f"row differs:\n  spark : {x}\n  oracle: {y}")
            if len(problems) > 5:
                break
    return problems
