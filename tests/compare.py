"""Multiset comparison of result rows with a tolerance on floating values."""

from __future__ import annotations

import math
from datetime import date, datetime


def _key(v):
    if v is None:
        return (0, 0)
    if isinstance(v, float):
        if math.isnan(v):
            return (1, 0.0)
        return (1, float(f"{v:.6g}"))
    if isinstance(v, (int, bool)):
        return (1, float(v))
    if isinstance(v, (date, datetime)):
        return (2, v.isoformat())
    return (3, str(v))


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(got: list, want: list, rel: float = 1e-7, abs_: float = 1e-9, ordered: bool = False) -> None:
    """Fail with the first differing row unless both hold the same rows."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=lambda r: [_key(v) for v in r])
        want = sorted(want, key=lambda r: [_key(v) for v in r])
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: {len(g)} values, expected {len(w)}"
        for j, (a, b) in enumerate(zip(g, w)):
            assert _same(a, b, rel, abs_), f"row {i}, column {j}: {a!r} != {b!r}\n got  {g}\n want {w}"
