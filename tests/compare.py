"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

RAW_TABLES = ["asset_quotes", "fx_quotes", "fx_direct_quotes", "sentiment_readings", "global_snapshots", "feed_payloads",
              "track_events", "shop_orders", "card_charges", "identify_calls", "checkout_charges", "card_customers"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        row = []
        for v in rec:
            try:
                if pd.isna(v) is True:
                    v = None
            except (TypeError, ValueError):
                pass
            row.append(_norm(v))
        out.append(tuple(row))
    return out


def _key(row):
    k = []
    for v in row:
        if v is None:
            k.append((0, ""))
        elif isinstance(v, float):
            k.append((1, f"{v:.6g}"))
        elif isinstance(v, (int, bool)) and not isinstance(v, float):
            k.append((1, f"{float(v):.6g}"))
        else:
            k.append((2, str(v)))
    return k


def _close(a, b, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b and a.time() == dt.time(0)
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a and b.time() == dt.time(0)
    return a == b


def diff(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, abs_tol: float = 1e-6, limit: int = 5) -> list[str]:
    """Differences between two results compared as multisets; empty when they agree."""
    problems = []
    if list(spark_pdf.columns) != list(ref_pdf.columns):
        problems.append(f"columns differ: {list(spark_pdf.columns)} vs {list(ref_pdf.columns)}")
        return problems
    a = sorted(rows_of(spark_pdf), key=_key)
    b = sorted(rows_of(ref_pdf), key=_key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    for ra, rb in zip(a, b):
        if len(problems) >= limit:
            break
        if not all(_close(x, y, abs_tol) for x, y in zip(ra, rb)):
            problems.append(f"row differs:\n  spark {ra}\n  ref   {rb}")
    return problems
