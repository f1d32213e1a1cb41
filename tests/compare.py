"""Comparing a Spark result with an expected pandas frame, as multisets of rows."""

from __future__ import annotations

import numpy as np
import pandas as pd


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year") and not isinstance(s.dropna().iloc[0], str):
            out[c] = pd.to_datetime(s)
    return out


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    got = normalize(got)
    expected = normalize(expected)[list(got.columns)]
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    g = got.sort_values(keys, kind="mergesort").reset_index(drop=True)
    e = expected.sort_values(keys, kind="mergesort").reset_index(drop=True)
    for c in got.columns:
        a, b = g[c], e[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            av = a.astype("float64").to_numpy()
            bv = b.astype("float64").to_numpy()
            both_nan = np.isnan(av) & np.isnan(bv)
            same_inf = np.isinf(av) & np.isinf(bv) & (np.sign(av) == np.sign(bv))
            close = np.isclose(av, bv, rtol=rel, atol=abs_tol)
            bad = ~(both_nan | same_inf | close)
            assert not bad.any(), f"column {c} differs in {bad.sum()} rows, e.g. {av[bad][:3]} vs {bv[bad][:3]}"
        else:
            an = a.isna().to_numpy()
            bn = b.isna().to_numpy()
            assert (an == bn).all(), f"column {c} nulls differ"
            av = a[~an].astype(str).to_numpy() if a.dtype == object else a[~an].to_numpy()
            bv = b[~bn].astype(str).to_numpy() if a.dtype == object else b[~bn].to_numpy()
            mism = av != bv if len(av) else np.array([], dtype=bool)
            assert not np.any(mism), f"column {c} differs in {int(np.sum(mism))} rows, e.g. {av[mism][:3]} vs {bv[mism][:3]}"
