"""Run SQL over a folder's Parquet tables with DuckDB and compare bags of rows."""

import decimal
import glob
import os

import duckdb


def duck_rows(folder, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v, "f")
    return v


def bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)
