"""Row-multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("meeting_info", "call_summaries", "utterances", "attendance", "speaker_turns", "speaker_meta",
          "valence_lexicon", "stop_words")


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    def k(v):
        if isinstance(v, float):
            return ("f", round(v, 6))
        if isinstance(v, tuple):
            return ("t", tuple(k(x) for x in v))
        return ("v", "" if v is None else str(v), v is None)
    return tuple(k(v) for v in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_result, tol: float = 1e-9, ordered: bool = False):
    cols, drows = duck_result
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert len(srows) == len(drows), (len(srows), len(drows))
    if not ordered:
        srows, drows = sorted(srows, key=_key), sorted(drows, key=_key)
    for s, d in zip(srows, drows):
        assert _close(s, d, tol), f"\nspark:  {s}\nduckdb: {d}"
