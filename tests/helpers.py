"""Comparison helpers for tests."""

from __future__ import annotations

import pandas as pd


def _missing(v) -> bool:
    if v is None:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _same(a, b, tol):
    na, nb = _missing(a), _missing(b)
    if na or nb:
        return na and nb
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)))
    return a == b


def assert_frames_equal(expected: pd.DataFrame, actual: pd.DataFrame, keys: list[str], tol: float = 1e-9):
    assert len(expected) == len(actual), (len(expected), len(actual))
    e = expected.sort_values(keys).reset_index(drop=True)
    a = actual.sort_values(keys).reset_index(drop=True)
    for col in expected.columns:
        for i, (x, y) in enumerate(zip(e[col].tolist(), a[col].tolist())):
            if isinstance(x, pd.Timestamp):
                x = x.to_pydatetime()
            if isinstance(y, pd.Timestamp):
                y = y.to_pydatetime()
            assert _same(x, y, tol), f"{col} row {i}: expected {x!r}, got {y!r}"
