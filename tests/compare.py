"""Multiset comparison of DataFrame results for the tests."""

import math

import duckdb
import pandas as pd

TABLES = ["share_roots", "snapshot_markers", "dir_entries", "image_catalog", "touch_catalog"]


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if not isinstance(v, (list, tuple, dict)) and pd.isna(v):
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return rows_of(df.toPandas())


def duckdb_rows(base: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return rows_of(pd.DataFrame(rows, columns=columns, dtype=object))


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"only spark ({sum((ca - cb).values())}): {only_a}\nonly sql ({sum((cb - ca).values())}): {only_b}"
