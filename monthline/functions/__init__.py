"""Column-level functions."""

from monthline.functions.dates import month_range, month_start, months_from
from monthline.functions.measure import is_fractional, parse_measure, safe_log
from monthline.functions.text import is_blank, key_of, strip_text, text_key

__all__ = [
    "month_range", "month_start", "months_from", "is_fractional", "parse_measure",
    "safe_log", "is_blank", "key_of", "strip_text", "text_key",
]
