"""Run a job in Spark and its reference SQL in DuckDB over the same tables, and compare.

Rows are compared as multisets. Timestamps are compared as epoch microseconds,
decimals by value, doubles to a relative 1e-9, and strings holding JSON objects as
parsed JSON (member order and number formatting are free).
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["app_log_records", "order_topic_records", "db_change_entries", "device_admissions", "consumer_offsets"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(v.timestamp() * 1_000_000 + 0.5) if v.timestamp() >= 0 else int(v.timestamp() * 1_000_000))
    if isinstance(v, Decimal):
        return ("num", v.normalize() if v == v.to_integral_value() else v.normalize())
    if isinstance(v, float):
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", Decimal(v))
    if isinstance(v, str) and v.startswith("{") and v.endswith("}"):
        try:
            return ("json", json.dumps(json.loads(v, parse_float=Decimal), sort_keys=True, default=str))
        except ValueError:
            return v
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    for row in df.select(*cols).collect():
        vals = []
        for f, v in zip(df.schema.fields, row):
            if isinstance(f.dataType, T.TimestampType) and v is not None:
                vals.append(("ts", v))
            elif isinstance(f.dataType, T.ArrayType):
                vals.append(json.dumps(_rowify(v), default=str, sort_keys=True) if v is not None else None)
            else:
                vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    rows = []
    for row in rel.fetchall():
        vals = []
        for v in row:
            if isinstance(v, list):
                vals.append(json.dumps([_rowify(x) for x in v], default=str, sort_keys=True))
            else:
                vals.append(_norm(v))
        rows.append(tuple(vals))
    return names, rows


def _rowify(x):
    if hasattr(x, "asDict"):
        return _rowify(x.asDict())
    if isinstance(x, dict):
        return {k: _rowify(v) for k, v in x.items()}
    if isinstance(x, list):
        return [_rowify(v) for v in x]
    return x


def compare(df: DataFrame, tables_dir: str, sql: str) -> dict:
    names, expected = duckdb_rows(tables_dir, sql)
    got = spark_rows(df)
    result = {"columns_match": list(df.columns) == list(names), "spark_columns": df.columns, "sql_columns": names}
    e, g = Counter(expected), Counter(got)
    missing = list((e - g).elements())
    extra = list((g - e).elements())
    result.update(expected=len(expected), got=len(got), missing=missing[:5], extra=extra[:5],
                  n_missing=len(missing), n_extra=len(extra))
    result["ok"] = result["columns_match"] and not missing and not extra
    return result
