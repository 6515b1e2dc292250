"""Compare a Spark job's result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v.as_tuple().exponent <= -2 else str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return str(v)


def rows_of_sql(con, sql: str):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def compare(df, con, sql: str, json_cols: tuple[str, ...] = ()) -> tuple[int, int, list]:
    """Multiset comparison on the SQL's columns. Returns (missing, extra, examples)."""
    cols, expected = rows_of_sql(con, sql)
    got = df.select(*cols).collect()

    def key(row):
        out = []
        for c, v in zip(cols, row):
            if c in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            out.append(norm(v))
        return tuple(out)

    want = Counter(key(r) for r in expected)
    have = Counter(key(tuple(r)) for r in got)
    missing = want - have
    extra = have - want
    examples = list(missing.items())[:3] + list(extra.items())[:3]
    return sum(missing.values()), sum(extra.values()), examples
