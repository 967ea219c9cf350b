"""Repeatable pseudo-random draws from a seed and a key.

A draw is the first 8 hex digits of ``md5('<seed>:<key>')`` read as an
integer in ``[0, 2**32)``. It depends only on the seed and the row's key, so
results do not change with partitioning or task retries, unlike ``rand(seed)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW_RANGE = 2 ** 32


def hash_draw(seed, *parts) -> Column:
    """An integer in ``[0, 2**32)`` from the seed and the key parts (columns or literals).

    The seed may itself be a column, e.g. a replicate number.
    """
    cols = [p.cast("string") if isinstance(p, Column) else F.lit(str(p)) for p in (seed, *parts)]
    digest = F.md5(F.concat_ws(":", *cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def uniform(seed, *parts) -> Column:
    """A uniform number in ``[0, 1)``."""
    return hash_draw(seed, *parts) / F.lit(float(DRAW_RANGE))


def row_key(*cols: str) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
