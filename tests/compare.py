"""Order-insensitive comparison of a Spark result with rows from a DuckDB query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(spark_df, duck_con, sql: str, columns: list[str] | None = None):
    got_rows = [tuple(r) for r in spark_df.collect()]
    rel = duck_con.execute(sql)
    want_rows = rel.fetchall()
    names = [d[0] for d in rel.description]
    if columns is not None:
        assert names == columns, (names, columns)
        assert spark_df.columns == columns, (spark_df.columns, columns)
    got, want = normalize(got_rows), normalize(want_rows)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"rows differ: spark={len(got_rows)} duck={len(want_rows)}\n"
            f"missing from spark: {missing}\nextra in spark: {extra}"
        )
    return len(got_rows)


def ordered_values(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]
