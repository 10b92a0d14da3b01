"""Frame comparison for tests: Spark results against DuckDB or brute force."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["bar_fetches", "weekly_bar_fetches", "intraday_bars", "holder_payloads",
          "watchlist", "tracking_runs", "run_predictions", "run_artifacts"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if isinstance(v, np.generic):
        return v.item()
    return v


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            sample = s.dropna()
            if len(sample) and isinstance(sample.iloc[0], (dt.date, dt.datetime)):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
            else:
                out[c] = s.map(_norm_value)
    return out


def _key_repr(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    return (1, str(v))


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                        rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same column set, same rows (as multisets), floats within tolerance."""
    a = normalize(actual)
    e = normalize(expected)
    assert sorted(a.columns) == sorted(e.columns), (list(a.columns), list(e.columns))
    e = e[list(a.columns)]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    cols = key or list(a.columns)
    a = a.assign(__k=a[cols].apply(lambda r: tuple(_key_repr(x) for x in r), axis=1))
    e = e.assign(__k=e[cols].apply(lambda r: tuple(_key_repr(x) for x in r), axis=1))
    a = a.sort_values("__k", kind="mergesort").reset_index(drop=True)
    e = e.sort_values("__k", kind="mergesort").reset_index(drop=True)
    for c in actual.columns:
        av, ev = a[c], e[c]
        if pd.api.types.is_float_dtype(av) or pd.api.types.is_float_dtype(ev):
            x = pd.to_numeric(av, errors="coerce").to_numpy(dtype="float64")
            y = pd.to_numeric(ev, errors="coerce").to_numpy(dtype="float64")
            both_nan = np.isnan(x) & np.isnan(y)
            close = np.isclose(x, y, rtol=rtol, atol=atol) | both_nan
            if not close.all():
                i = int(np.argmin(close))
                raise AssertionError(f"column {c} differs at row {i}: {x[i]} vs {y[i]}\n"
                                     f"{a.iloc[i].to_dict()}\n{e.iloc[i].to_dict()}")
        else:
            for i, (x, y) in enumerate(zip(av, ev)):
                if not _same(_norm_value(x), _norm_value(y)):
                    raise AssertionError(f"column {c} differs at row {i}: {x!r} vs {y!r}\n"
                                         f"{a.iloc[i].to_dict()}\n{e.iloc[i].to_dict()}")


def _is_missing(v) -> bool:
    if v is None:
        return True
    if isinstance(v, np.datetime64):
        return bool(np.isnat(v))
    if isinstance(v, tuple):
        return False
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _same(x, y) -> bool:
    if _is_missing(x) or _is_missing(y):
        return _is_missing(x) and _is_missing(y)
    if isinstance(x, float) or isinstance(y, float):
        try:
            return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return x == y
