"""Order-free comparison of a Spark result with a DuckDB statement over the raw tables."""

from __future__ import annotations

import datetime
import decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("mensagens_venda", "exportacao_vendas", "produtos", "consumidores", "inventario_nuvem", "historico_precos", "confirmacoes_lago")


def _cell(x):
    if x is None or x is pd.NaT:
        return None
    if isinstance(x, float) and np.isnan(x):
        return None
    if isinstance(x, (list, np.ndarray)):
        return str([_cell(v) for v in x])
    if isinstance(x, (bool, np.bool_)):
        return str(bool(x))
    if isinstance(x, (decimal.Decimal, float, np.floating)):
        f = float(x)
        return str(int(f)) if f == int(f) and abs(f) < 2**53 else f"{f:.10g}"
    if isinstance(x, datetime.date) and not isinstance(x, datetime.datetime):
        x = pd.Timestamp(x)
    if isinstance(x, datetime.datetime):
        x = pd.Timestamp(x)
        if x.tzinfo is not None:
            x = x.tz_convert("UTC").tz_localize(None)
        return x.isoformat()
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    return str(x)


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: [_cell(v) for v in df[c].astype(object)] for c in df.columns})
    return out.sort_values(list(out.columns), key=lambda s: s.fillna("\u0000")).reset_index(drop=True)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con.execute(sql).df()


def assert_same(spark_df, root: str, sql: str) -> None:
    got, want = spark_df.toPandas(), duck(root, sql)
    assert list(got.columns) == list(want.columns)
    a, b = normalise(got), normalise(want)
    assert a.shape == b.shape, f"{a.shape} != {b.shape}"
    diff = a.ne(b) & ~(a.isna() & b.isna())
    assert not diff.any().any(), f"rows differ:\n{a[diff.any(axis=1)].head()}\n{b[diff.any(axis=1)].head()}"
