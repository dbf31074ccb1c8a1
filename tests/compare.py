"""Order-free comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "crawl_records kb_labels word_lexicon mentions link_lines gold_lines prediction_lines "
    "search_responses parsed_tokens token_spans relation_rows"
).split()


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``folder``."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    """Hashable, order-free form: rounded floats, structs as tuples, maps as sorted pairs."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        if v and all(isinstance(k, str) for k in v):
            return tuple(_norm(x, digits) for x in v.values())
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def rows_of_spark(df, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> list[tuple]:
    rows = con.execute(sql).fetchall()
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=_key)


def diff(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> str:
    """Empty when equal as multisets; else a short description of the difference."""
    from collections import Counter

    a, b = Counter(spark_rows), Counter(sql_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark rows={len(spark_rows)} sql rows={len(sql_rows)}; "
        f"only in spark: {only_a}; only in sql: {only_b}"
    )
