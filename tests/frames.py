"""Order-insensitive comparison of query results."""

import math

import numpy as np
import pandas as pd


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return "null"
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "null"
        v = round(float(v), 6)
        return str(int(v)) if v.is_integer() else repr(v)
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(_cell(x) for x in v) + "]"
    return str(v)


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = out[c].map(_cell)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(a: pd.DataFrame, b: pd.DataFrame):
    assert list(a.columns) == list(b.columns)
    ca, cb = canonical(a), canonical(b)
    if not ca.equals(cb):
        m = ca.merge(cb, how="outer", indicator=True)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; differing:\n{m[m._merge != 'both'].head(10)}")
