"""Cross-checking jobs against their reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from spokeline import reference_sql as RS
from spokeline.sources.landed import LANDED_TABLES


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL over the landed tables."""
    return dict(RS.BY_JOB)


def duckdb_rows(data_dir: str, sql: str, tables=LANDED_TABLES):
    """Run ``sql`` in DuckDB with each landed table as a view; (columns, rows)."""
    import duckdb
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.6g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.6g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalised(rows) -> list[tuple]:
    """Rows as comparable tuples in a canonical order (floats to 6 digits)."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    """Whether a Spark result equals the DuckDB result as a multiset of rows."""
    cols, duck = duckdb_rows(data_dir, sql)
    if sorted(c.lower() for c in cols) != sorted(c.lower() for c in spark_df.columns):
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    index = {c.lower(): i for i, c in enumerate(cols)}
    order = [index[c.lower()] for c in spark_df.columns]
    a = normalised(tuple(r) for r in spark_df.collect())
    b = normalised(tuple(r[i] for i in order) for r in duck)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    return False, (f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {list(sa - sb)[:3]}; "
                   f"only duckdb: {list(sb - sa)[:3]}")
