"""Comparing a Spark result with an expected pandas frame."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None,
                        tol: float = 1e-6, columns: list[str] | None = None) -> None:
    columns = columns or list(expected.columns)
    assert list(actual.columns)[: len(columns)] == columns or set(columns) <= set(actual.columns), (
        f"columns {list(actual.columns)} vs {columns}")
    assert len(actual) == len(expected), f"row count {len(actual)} vs {len(expected)}"
    if key:
        actual = actual.sort_values(key, kind="mergesort").reset_index(drop=True)
        expected = expected.sort_values(key, kind="mergesort").reset_index(drop=True)
    bad = []
    for i in range(len(expected)):
        for c in columns:
            a, b = _norm(actual.at[i, c]), _norm(expected.at[i, c])
            if not _close(a, b, tol):
                bad.append((i, c, a, b, {k: expected.at[i, k] for k in (key or [])}))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
