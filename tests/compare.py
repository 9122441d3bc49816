"""Order-insensitive comparison of result rows."""

import math
from datetime import datetime, timezone
from decimal import Decimal


def _plain(value):
    """Timestamps as naive UTC, so that zone-aware and naive readings compare."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _norm(value):
    if isinstance(value, float):
        return ("f", round(value, 6))
    if isinstance(value, Decimal):
        return ("d", value.normalize())
    if value is None:
        return ("", "")
    return (type(value).__name__, value)


def _key(row):
    return tuple((v is not None, _norm(v)) for v in row)


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(actual, expected, tol=1e-9):
    actual = sorted((tuple(_plain(v) for v in r) for r in actual), key=_key)
    expected = sorted((tuple(_plain(v) for v in r) for r in expected), key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        assert all(_same(x, y, tol) for x, y in zip(a, e)), f"row {a} != {e}"
