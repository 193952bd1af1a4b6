"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(spark_df, duck_rel, rel_tol=1e-7, abs_tol=1e-9):
    cols = spark_df.columns
    left = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    dd = duck_rel.df()
    missing = [c for c in cols if c not in dd.columns]
    assert not missing, f"SQL result lacks columns {missing}"
    right = [tuple(_norm(v) for v in row) for row in dd[cols].itertuples(index=False, name=None)]
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    left.sort(key=_key)
    right.sort(key=_key)
    for a, b in zip(left, right):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, f"{c}: {a} vs {b}"
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=abs_tol), f"{c}: {a} vs {b}"
            else:
                assert x == y, f"{c}: {a} vs {b}"
