"""Run reference SQL in DuckDB over the same Parquet tables and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["complaint_records", "death_causes", "site_users", "user_submissions", "index_releases",
          "index_vintages", "snapshot_pulls"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).fetchdf()


def _value(v):
    if hasattr(v, "asDict"):
        return tuple(_value(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_value(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_value(x) for x in (v.tolist() if isinstance(v, np.ndarray) else v))
    try:
        if v is None or pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.hour == v.minute == v.second == v.microsecond == 0:
        return v.date().isoformat()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return v.isoformat()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(repr(_value(x)) for x in r) for r in df.itertuples(index=False)))


def spark_rows(sdf) -> list[tuple]:
    return sorted(tuple(repr(_value(x)) for x in r) for r in sdf.collect())


def assert_same(sdf, data_dir: str, sql: str) -> None:
    got, want = spark_rows(sdf), rows(duck(data_dir, sql))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference SQL"
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:3]
        extra = [r for r in got if r not in want_set][:3]
        raise AssertionError(f"reference rows missing: {missing}; unexpected rows: {extra}")
