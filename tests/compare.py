"""Row-set comparison of a Spark DataFrame with a DuckDB query result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(records, columns):
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t),
    )


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()], cols


def assert_same_rows(df, con, sql, tol: float = 0.0, columns=None):
    """Assert the Spark result and the SQL result hold the same rows (as a
    multiset). Doubles may differ by ``tol``."""
    expected, sql_cols = duck_rows(con, sql)
    cols = list(columns or df.columns)
    assert [c.lower() for c in sql_cols] == [c.lower() for c in df.columns] or columns, (sql_cols, df.columns)
    got = _rows(spark_rows(df), cols)
    exp = _rows([{c: r[s] for c, s in zip(cols, sql_cols)} for r in expected], cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    bad = []
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                if abs(a - b) > tol:
                    bad.append((g, e))
                    break
            elif a != b:
                bad.append((g, e))
                break
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
