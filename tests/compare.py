"""Compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["import_lines", "importer_registry", "taxpayer_activities", "taxpayer_addresses", "load_ledger",
          "code_glosses", "hs_chapters", "section_keywords", "industry_headings", "comuna_places", "port_places"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).tz_localize(None).isoformat() if getattr(v, "tzinfo", None) else pd.Timestamp(v).isoformat()
        except Exception:
            return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        import numpy as np
        if isinstance(v, np.ndarray):
            return tuple(_norm(x) for x in v.tolist())
        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, duck_df: pd.DataFrame, float_round: int = 4) -> None:
    """Multiset equality on the Spark result's columns; floats compared with a tolerance."""
    cols = list(spark_df.columns)
    left = spark_df.toPandas()
    assert list(duck_df.columns) == cols or set(duck_df.columns) >= set(cols), (cols, list(duck_df.columns))

    def rounded(df):
        d = df[cols].copy()
        for c in cols:
            if d[c].dtype.kind == "f":
                d[c] = d[c].round(float_round)
        return d

    lr, rr = _rows(rounded(left), cols), _rows(rounded(duck_df), cols)
    assert len(lr) == len(rr), f"row count {len(lr)} != {len(rr)}"
    lfull, rfull = _rows(left, cols), _rows(duck_df, cols)
    bad = [(a, b) for a, b in zip(lfull, rfull) if not all(_close(x, y) for x, y in zip(a, b))]
    if bad:
        # Sorting on rounded floats may pair rows differently near ties; fall back to rounded equality.
        bad = [(a, b) for a, b in zip(lr, rr) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
