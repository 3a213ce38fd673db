"""Period-date parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YMD = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_period_date(col: Column) -> Column:
    """Parse the text before the first ``T`` as a calendar date, NULL on failure.

    The head must be wholly ``yyyy-M-d`` (four-digit year, one- or two-digit month
    and day). Time and offset after ``T`` are dropped, not converted, so
    ``2024-03-01T00:00:00-08:00`` is 2024-03-01. ``2024``, ``2024-02-30`` and
    ``2024-01-15 10:30:00`` are NULL.
    """
    head = F.substring_index(col, "T", 1)
    # Once the shape is checked, the string-to-date cast reads exactly yyyy-M-d
    # and is far cheaper than a pattern formatter; it is NULL for impossible dates.
    return F.when(head.rlike(_YMD), head.try_cast("date"))


def year_quarter_label(year: Column, quarter: Column) -> Column:
    """``2024-Q1``."""
    return F.format_string("%d-Q%d", year, quarter)


def year_month_label(year: Column, month: Column) -> Column:
    """``2024-01``."""
    return F.format_string("%d-%02d", year, month)


def month_name_of(month: Column) -> Column:
    """English month name."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM")


def quarter_of_month(month: Column) -> Column:
    return ((month + 2) / 3).cast("int")
