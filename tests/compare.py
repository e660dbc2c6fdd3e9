"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

import collections
import datetime as dt
import decimal
import os

import duckdb

LEDGER_TABLES = [
    "postings", "balances", "accounts", "currencies", "exchange_rates", "ledger_accounts",
    "extract_lines", "posting_lines", "run_log",
]


def data_dir(scale: str = "sf0.001") -> str:
    """A folder of the test tables; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LEDGER_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in records)


def assert_same(spark_df, con, sql: str, columns=None):
    cols = columns or spark_df.columns
    got = rows_of(tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect())
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    want = rows_of(tuple(r[i] for i in idx) for r in res.fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )
