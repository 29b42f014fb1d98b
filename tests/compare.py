"""Helpers to compare a Spark result with a pandas frame."""

import datetime
import math

import pandas as pd


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return out


def as_date(value, other):
    """A pandas Timestamp compared with a date becomes that date."""
    if isinstance(value, pd.Timestamp) and isinstance(other, datetime.date) and not isinstance(other, datetime.datetime):
        return value.date()
    return value


def is_null(x) -> bool:
    if isinstance(x, (list, tuple, dict)) or hasattr(x, "__len__") and not isinstance(x, str):
        return False
    return x is None or bool(pd.isna(x))


def assert_frames_match(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    a = normalise(spark_pdf)
    b = normalise(ref_pdf)[list(a.columns)]
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), b[c].tolist())):
            xn = is_null(x)
            yn = is_null(y)
            if xn or yn:
                assert xn and yn, f"{c} row {i}: {x!r} vs {y!r}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), f"{c} row {i}: {x!r} vs {y!r}"
            else:
                if hasattr(x, "tolist"):
                    x = x.tolist()
                if hasattr(y, "tolist"):
                    y = y.tolist()
                x, y = as_date(x, y), as_date(y, x)
                assert x == y, f"{c} row {i}: {x!r} vs {y!r}"
