"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["folder_listing", "extractions", "translations", "record_labels", "predict_requests",
          "category_codes", "term_vectors", "lemma_lexicon"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def canonical(v):
    """A hashable, comparable form of one value from either engine."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canonical(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canonical(x)) for k, x in v.items()))
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(df, source_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(source_dir, sql)
    assert sorted(cols) == sorted(df.columns), (cols, df.columns)
    got = Counter(tuple(canonical(v) for v in row) for row in spark_rows(df, cols))
    want = Counter(tuple(canonical(v) for v in row) for row in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} unexpected {list(extra)[:2]}")
