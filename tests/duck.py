"""Helpers that compare a DataFrame with the rows DuckDB gives for SQL over the same tables."""

from __future__ import annotations

import duckdb

TABLES = ["card_txn", "txn_card", "model_predictions", "experiment_runs", "trial_log"]


def duck_connection(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


def normalize(value):
    """Comparable form of a cell: floats to 9 places, maps and lists as tuples, naive timestamps."""
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def spark_rows(df):
    return sorted((tuple(normalize(r[c]) for c in df.columns) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(normalize(x) for x in r) for r in res.fetchall()), key=repr)
