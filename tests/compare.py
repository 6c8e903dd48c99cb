"""Row-set comparison of a Spark result with DuckDB rows, tolerant to float rounding."""

import datetime as dt
import math

import duckdb

TABLES = ("invoice_lines", "invoice_archive", "non_product_codes", "scoring_requests", "segment_personas", "invoice_export")


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    out = []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            v = round(v, 6)
        out.append((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0))
    return tuple((x[0], str(x[2])) for x in out)


def assert_same_rows(spark_df, data_dir, sql, rel=1e-9, abs_=1e-9):
    cols, expected = duck(data_dir, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    got_s = sorted(got, key=_key)
    exp_s = sorted(expected, key=_key)
    for g, e in zip(got_s, exp_s):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b, rel, abs_), (c, a, b, g, e)
