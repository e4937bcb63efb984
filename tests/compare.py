"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import pandas as pd


def _plain(v):
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 6)
    return v


def _cell(v) -> str:
    if v is None:
        return "None"
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return str(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "None"
        if v.is_integer():
            return str(int(v))
        return f"{v:.6g}"
    try:
        if pd.isna(v):
            return "None"
    except (TypeError, ValueError):
        pass
    return str(_plain(v))


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = [_cell(v) for v in out[c].astype(object)]
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame) -> None:
    assert list(spark_df.columns) == list(duck_df.columns)
    assert len(spark_df) == len(duck_df)
    a, b = normalise(spark_df), normalise(duck_df)
    diff = (a != b).any(axis=1)
    assert not diff.any(), f"first differing rows:\n{a[diff].head(3)}\n{b[diff].head(3)}"
