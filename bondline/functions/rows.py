"""Row-wise statistics across columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def row_mean(*cols) -> Column:
    cs = _cols(cols)
    total = cs[0]
    for c in cs[1:]:
        total = total + c
    return total / F.lit(float(len(cs)))


def row_stddev(*cols) -> Column:
    """Sample standard deviation across columns (two-pass); null if any input is null."""
    cs = _cols(cols)
    m = row_mean(*cs)
    ss = (cs[0] - m) * (cs[0] - m)
    for c in cs[1:]:
        ss = ss + (c - m) * (c - m)
    return F.sqrt(ss / F.lit(float(len(cs) - 1)))


def row_min(*cols) -> Column:
    return F.least(*_cols(cols))
