"""Compare a Spark result with a DuckDB result as multisets of rows.

Doubles compare with a relative tolerance, because the two engines add
floating-point values in different orders; every other value compares exactly.
"""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("ledger_files", "ledger_lines", "operators_raw", "listing_pages")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _exact(v):
    if isinstance(v, float):
        return None
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, dict):
        return ("row", *map(_exact, v.values()))
    if isinstance(v, tuple):
        return ("row", *map(_exact, v))
    if isinstance(v, list):
        return ("list", *map(_exact, v))
    return (type(v).__name__, v)


def _key(row) -> tuple:
    return tuple((0, "") if v is None else (1, repr(_exact(v))) for v in row)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return _exact(a) == _exact(b)


def diff(spark_rows, duck_rows, rel: float = 1e-9) -> tuple[list, list]:
    """(rows only in Spark, rows only in DuckDB), matching rows after sorting."""
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted((tuple(r) for r in duck_rows), key=_key)
    if len(a) == len(b) and all(len(x) == len(y) and all(_same(p, q, rel) for p, q in zip(x, y)) for x, y in zip(a, b)):
        return [], []
    only_a = [x for x in a if not any(len(x) == len(y) and all(_same(p, q, rel) for p, q in zip(x, y)) for y in b)]
    only_b = [y for y in b if not any(len(x) == len(y) and all(_same(p, q, rel) for p, q in zip(x, y)) for x in a)]
    if not only_a and not only_b:
        only_a, only_b = [("row counts differ", len(a))], [("row counts differ", len(b))]
    return only_a, only_b
