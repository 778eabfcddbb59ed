"""Order-insensitive comparison of result rows, with a tolerance for doubles."""

from __future__ import annotations

import math
from collections.abc import Iterable


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((_norm(k), _norm(x)) for k, x in v.items())))
    return ("v", v)


def _key(row):
    # doubles are coarsened for sorting only; the comparison below is exact-ish
    def coarse(x):
        if x[0] == "f":
            f = x[1]
            return ("f", "inf" if math.isinf(f) else round(f, 4))
        if x[0] == "l":
            return ("l", tuple(coarse(y) for y in x[1]))
        return x
    return tuple(str(coarse(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == "f":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y) or math.isnan(x) or math.isnan(y):
            return x == y or (math.isnan(x) and math.isnan(y))
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_tol) for x, y in zip(a[1], b[1]))
    return a == b


def same_rows(got: Iterable[tuple], want: Iterable[tuple], rel: float = 1e-9) -> str | None:
    """None when the multisets match; otherwise a short description of the first difference."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    if len(g) != len(w):
        return f"row count {len(g)} != {len(w)}"
    for i, (x, y) in enumerate(zip(g, w)):
        if len(x) != len(y) or not all(_close(a, b, rel) for a, b in zip(x, y)):
            return f"row {i}: {x} != {y}"
    return None
