"""Compare a Spark DataFrame with a pandas frame as unordered multisets of rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def to_pandas(df) -> pd.DataFrame:
    """Spark DataFrame -> pandas, timestamps as naive UTC (the test session runs in UTC)."""
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def _norm(col: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(col):
        if getattr(col.dt, "tz", None) is not None:
            col = col.dt.tz_convert("UTC").dt.tz_localize(None)
        return col.astype("datetime64[us]")
    return col


def _is_rounding_unit(d: float) -> bool:
    if d == 0 or not math.isfinite(d):
        return False
    k = round(-math.log10(d))
    return 0 <= k <= 10 and abs(d - 10.0 ** -k) <= 1e-6 * 10.0 ** -k


def compare(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None,
            rtol: float = 1e-9, atol: float = 1e-9, max_unit_diff_share: float = 0.01) -> list[str]:
    """Problems found (empty when the frames match).

    Floats match within ``rtol``/``atol``; a difference of exactly one unit in
    a decimal place (a tie rounded the other way) is tolerated for a small
    share of values.
    """
    problems = []
    if list(actual.columns) != list(expected.columns):
        missing = [c for c in expected.columns if c not in actual.columns]
        extra = [c for c in actual.columns if c not in expected.columns]
        if missing or extra:
            return [f"columns differ: missing {missing}, extra {extra}"]
        actual = actual[list(expected.columns)]
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != expected {len(expected)}")
        return problems
    if len(actual) == 0:
        return problems
    a = actual.copy()
    e = expected.copy()
    for c in a.columns:
        a[c] = _norm(a[c])
        e[c] = _norm(e[c])
    order = keys or list(a.columns)
    a = a.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y) or x.dtype == object and _looks_float(x, y):
            xf = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yf = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            both_nan = np.isnan(xf) & np.isnan(yf)
            close = np.isclose(xf, yf, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
            units = [i for i in bad if _is_rounding_unit(abs(xf[i] - yf[i]))]
            hard = [i for i in bad if i not in set(units)]
            if hard:
                i = hard[0]
                problems.append(f"{c}: {len(hard)} values differ, e.g. row {a.loc[i, order].to_dict()}: {xf[i]!r} != {yf[i]!r}")
            if len(units) > max(1, max_unit_diff_share * len(xf)):
                problems.append(f"{c}: {len(units)} values differ by one rounding unit")
        else:
            xs = x.astype(object).where(pd.notna(x), None)
            ys = y.astype(object).where(pd.notna(y), None)
            diff = [i for i in range(len(xs)) if not _eq(xs[i], ys[i])]
            if diff:
                i = diff[0]
                problems.append(f"{c}: {len(diff)} values differ, e.g. {xs[i]!r} != {ys[i]!r} at {a.loc[i, order].to_dict()}")
    return problems


def _looks_float(x, y) -> bool:
    for v in list(x.dropna()[:5]) + list(y.dropna()[:5]):
        if isinstance(v, float):
            return True
    return False


def _eq(u, v) -> bool:
    if u is None or v is None:
        return u is None and v is None
    if isinstance(u, (int, np.integer)) and isinstance(v, (int, np.integer)):
        return int(u) == int(v)
    if hasattr(u, "isoformat") and hasattr(v, "isoformat"):
        return pd.Timestamp(u) == pd.Timestamp(v)
    if isinstance(u, float) or isinstance(v, float):
        return math.isclose(float(u), float(v), rel_tol=1e-9, abs_tol=1e-9)
    return u == v
