"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import glob
import json
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from ledgerlake.plans.expected_sql import load_sql


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float, int)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if f == 0:
            return 0.0
        return float(f"{f:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalise(rows, json_cols=()):
    out = []
    for r in rows:
        vals = list(r)
        for i in json_cols:
            if vals[i] is not None:
                vals[i] = _norm_json(json.loads(vals[i]))
        out.append(tuple(_norm(x) for x in vals))
    return Counter(out)


def _norm_json(o):
    if isinstance(o, dict):
        return json.dumps({k: _norm_json(v) for k, v in sorted(o.items())}, sort_keys=True)
    if isinstance(o, list):
        return json.dumps([_norm_json(v) for v in o])
    if isinstance(o, (int, float)) and not isinstance(o, bool):
        return float(o)
    return o


def assert_same(df, data_dir: str, sql_name: str, json_cols=()):
    cols, expected = duckdb_rows(data_dir, load_sql(sql_name))
    assert df.columns == cols, (df.columns, cols)
    got = normalise([tuple(r) for r in df.collect()], json_cols)
    want = normalise(expected, json_cols)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sql_name}: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
