"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("payments", "model_predictions", "workflow_runs", "payment_requests", "merchant_applications",
          "review_replies", "watchlist", "embeddings")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if isinstance(v, decimal.Decimal):
        return ("decimal", str(v))
    return v


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_frames_match(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key: list[str],
                        rel: float = 1e-6, abs_: float = 1e-6):
    cols = list(duck_pdf.columns)
    missing = [c for c in cols if c not in spark_pdf.columns]
    assert not missing, f"columns missing from result: {missing}"
    assert len(spark_pdf) == len(duck_pdf), f"row counts differ: {len(spark_pdf)} vs {len(duck_pdf)}"
    s = [tuple(_norm(v) for v in row) for row in spark_pdf[cols].itertuples(index=False)]
    d = [tuple(_norm(v) for v in row) for row in duck_pdf[cols].itertuples(index=False)]
    idx = [cols.index(k) for k in key]

    def sort_key(r):
        return tuple((r[i] is None, str(r[i]) if not isinstance(r[i], (int, float)) else r[i]) for i in idx)

    if key:
        s.sort(key=sort_key)
        d.sort(key=sort_key)
    bad = 0
    first = None
    for a, b in zip(s, d):
        for j, (x, y) in enumerate(zip(a, b)):
            if not _close(x, y, rel, abs_):
                bad += 1
                if first is None:
                    first = (cols[j], a, b)
                break
    assert bad == 0, f"{bad} rows differ; first: column {first[0]}\n spark {first[1]}\n duck  {first[2]}"


def check(spark_df, data_dir: str, sql: str, key: list[str], **tol):
    assert_frames_match(spark_df.toPandas(), duck(data_dir, sql), key, **tol)
