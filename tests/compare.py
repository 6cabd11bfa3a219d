"""Row comparison for tests: multisets of rows, doubles to a relative tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(value):
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return ("f", float(value))
    return value


def _key(row):
    return tuple((v is None, str(v[1]) if isinstance(v, tuple) and v and v[0] == "f" else str(v)) for v in row)


def _close(a, b, rel=1e-6, abs_tol=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual, expected, rel=1e-6):
    """Equal as multisets of rows; doubles equal within ``rel``."""
    got = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), f"row width {len(g)} vs {len(w)}: {g} / {w}"
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"row {g} differs from {w}"
