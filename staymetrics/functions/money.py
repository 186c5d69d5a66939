"""Money amounts stored as text.

A price is valid when it is NULL or a plain decimal number: an optional sign, digits, an optional
point followed by digits and an optional exponent, with no spaces or thousands separators. Valid
text reads as a double; anything else ('', 'N/A', '1.234,50') reads as NULL instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number: sign, digits, optional fraction, optional exponent.
MONEY_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_money(text: Column | str) -> Column:
    """True for NULL or a plain decimal number."""
    t = _col(text)
    return t.isNull() | t.rlike(MONEY_PATTERN)


def money(text: Column | str) -> Column:
    """The amount as a double, NULL for NULL or text that is not a plain decimal number."""
    t = _col(text)
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast("double"))
