"""Parsing of the traveller measure and value transforms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthline.functions.text import strip_text

# A plain decimal number: optional minus, digits, optionally a dot and digits.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_measure(c) -> Column:
    """Double of the stripped text when it is a plain decimal number, else null.

    `try_cast` alone would accept '1d' or 'NaN'; the pattern guard rejects them,
    along with thousands separators such as '1,012'.
    """
    stripped = strip_text(c)
    return F.when(stripped.rlike(PLAIN_NUMBER), stripped.cast("double"))


def safe_log(c) -> Column:
    """Natural log of positive values; null for zero, negatives and null."""
    v = _col(c)
    return F.when(v > 0, F.ln(v))


def is_fractional(c) -> Column:
    """True when a non-null value is not a whole number."""
    v = _col(c)
    return v != F.floor(v)
