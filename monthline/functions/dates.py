"""Month arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(year, month) -> Column:
    """First day of a month from year and month number; null unless month is 1 to 12."""
    y, m = _col(year), _col(month)
    return F.when(m.between(1, 12) & y.isNotNull(), F.make_date(y, m, F.lit(1)))


def months_from(start, end) -> Column:
    """Whole months from one month-start date to another."""
    return F.months_between(_col(end), _col(start)).cast("int")


def month_range(lo, hi) -> Column:
    """Array of month-start dates from lo to hi inclusive."""
    return F.sequence(_col(lo), _col(hi), F.expr("INTERVAL 1 MONTH"))
