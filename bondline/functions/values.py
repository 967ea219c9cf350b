"""Parsing of hand-entered text values.

Readings arrive as text: padded numbers, blanks, spreadsheet errors, comma
decimals, lot ids and free notes share one column. These expressions stay in
the JVM (regular expressions and casts), so parsing is part of whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional point and fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"

# Side-loaded times accepted as typed: date and time with or without seconds,
# or ISO with a 'T', seconds and an optional fraction of up to six digits.
SIDE_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)$"
)


WHITE_SPACE = " \t\n\x0b\f\r"


def _trimmed(col: Column | str) -> Column:
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def strip_text(col: Column | str) -> Column:
    """Remove outer white space (spaces, tabs, line breaks); empty text becomes null."""
    c = _trimmed(col)
    return F.when(c != "", c)


def to_number(col: Column | str) -> Column:
    """Stripped text read as a decimal number, else null ('NaN', '12,5', 'n/a' give null)."""
    c = _trimmed(col)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def nan_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def parse_side_time(col: Column | str) -> Column:
    """Parse a side-loaded time typed in one of the accepted layouts, else null."""
    c = _trimmed(col)
    return F.when(c.rlike(SIDE_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_day(col: Column | str) -> Column:
    """Parse a 'YYYY-MM-DD' day after stripping, else null."""
    c = _trimmed(col)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date"))
