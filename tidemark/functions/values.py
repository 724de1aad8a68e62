"""Numeric column helpers that never raise under ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally with an exponent and white space around it.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """True when the value is non-null, not NaN and not infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c) -> Column:
    """The value when finite, else null (NaN and infinities become missing)."""
    c = _col(c)
    return F.when(finite(c), c)


def ratio(a, b) -> Column:
    """a / b, null when b is 0 or either side is null."""
    return F.try_divide(_col(a), _col(b))


def ratio_minus_one(a, b) -> Column:
    """Fractional change a / b - 1, null when b is 0."""
    return ratio(a, b) - F.lit(1.0)


def parse_number(text: Column) -> Column:
    """Decimal text as a double; any other text, such as ``12.5d``, is null."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
