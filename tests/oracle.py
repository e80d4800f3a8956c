"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ["feed_files", "control_rows", "event_rows", "file_ledger", "event_store", "order_facts",
          "report_snapshots", "export_log", "approval_requests", "review_decisions", "correction_edits", "id_map"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        return None if v != v else round(float(v), 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return "|".join("" if x is None else str(x) for x in list(v))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows(records):
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def assert_same(df, folder: str, sql: str):
    cols, want = duck_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows([tuple(r) for r in df.collect()])
    want = rows(want)
    assert len(got) == len(want)
    assert got == want
