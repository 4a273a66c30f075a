"""Compare a Spark result with independent SQL run in DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if type(v).__name__ == "Timestamp":
        return v.to_pydatetime()
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _same(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6f}") for x in row)


def assert_frame_matches(actual, expected: pd.DataFrame, ordered: bool = False, tol: float = 1e-6,
                         ignore: tuple = ()) -> None:
    """``actual`` (Spark DataFrame) equals ``expected`` (pandas) up to float tolerance."""
    keep = [i for i, c in enumerate(expected.columns) if c not in ignore]
    cols = [expected.columns[i] for i in keep]
    a_keep = [i for i, c in enumerate(actual.columns) if c not in ignore]
    assert len(a_keep) == len(keep), f"columns {actual.columns} != {list(expected.columns)}"
    a_rows = [tuple(_norm(r[i]) for i in a_keep) for r in actual.collect()]
    e_rows = [tuple(_norm(rec[i]) for i in keep) for rec in expected.itertuples(index=False, name=None)]
    assert len(a_rows) == len(e_rows), f"row count {len(a_rows)} != {len(e_rows)}"
    if not ordered:
        a_rows, e_rows = sorted(a_rows, key=_key), sorted(e_rows, key=_key)
    for i, (ra, re_) in enumerate(zip(a_rows, e_rows)):
        for c, x, y in zip(cols, ra, re_):
            assert _same(x, y, tol), f"row {i} column {c}: {x!r} != {y!r}\nactual {ra}\nexpected {re_}"
