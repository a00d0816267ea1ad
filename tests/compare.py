"""Row comparison between a Spark result and a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def duck_columns(con, sql):
    return [d[0] for d in con.execute(sql).description]


def assert_same_rows(df, con, sql, ordered: bool = False):
    """Spark rows equal the SQL's rows, as a multiset or in order."""
    assert df.columns == duck_columns(con, sql), (df.columns, duck_columns(con, sql))
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    if ordered:
        for i, (g, w) in enumerate(zip(got, want)):
            assert g == w, (i, g, w)
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
