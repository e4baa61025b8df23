"""Compare a Spark job with its reference SQL in DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from rentalmart.plans import desk_jobs, mart_jobs, rental_jobs, source_jobs
from rentalmart.sources.schemas import SOURCE_SCHEMAS

JOB_MODULES = (mart_jobs, rental_jobs, desk_jobs, source_jobs)


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def compare(spark, folder: str, name: str, sql: str) -> tuple[list[str], list[str], Counter, Counter]:
    df = job(name)(spark, folder)
    spark_rows = rows_of(df.collect())
    rel = duckdb_for(folder).sql(sql)
    duck_rows = rows_of(rel.fetchall())
    return df.columns, list(rel.columns), spark_rows, duck_rows
