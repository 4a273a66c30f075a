"""Value cleaning, numeric text checks, rounding and banding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers: optional minus sign and digits only.
INTEGER_PATTERN = r"^-?[0-9]+$"
# Decimal numbers: optional minus sign, digits, optional point and digits.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, scale: int) -> Column:
    """Round half away from zero to ``scale`` places (decimal view of the value), as a double."""
    return F.round(_col(c), scale).cast("double")


def null_markers(c, markers) -> Column:
    """NULL when the whole value equals one of ``markers`` (case-sensitive)."""
    c = _col(c)
    return F.when(~c.isin(list(markers)), c)


def strip_whitespace(c) -> Column:
    """Remove surrounding white space of any kind (``trim`` removes only spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def is_blank(c) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | ~c.rlike(r"(?U)\S")


def capitalize_words(c) -> Column:
    """Each space-separated word capitalised, the rest lower case."""
    return F.initcap(_col(c))


def is_integer_text(c) -> Column:
    return _col(c).rlike(INTEGER_PATTERN)


def is_decimal_text(c) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def band(value, cuts, labels, otherwise) -> Column:
    """First label whose inclusive lower bound ``value`` reaches, else ``otherwise``.

    NULL values stay NULL.
    """
    value = _col(value)
    expr = None
    for cut, label in zip(cuts, labels):
        expr = F.when(value >= cut, label) if expr is None else expr.when(value >= cut, label)
    expr = expr.when(value.isNotNull(), otherwise) if expr is not None else F.when(value.isNotNull(), otherwise)
    return expr
