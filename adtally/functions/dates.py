"""Date bucketing and calendar window helpers, all independent of the session time zone."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7


def month_label(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first of its month, a cheaper grouping key than ``month_label``."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def calendar_day_window(*keys: Column | str, day: str = "date") -> WindowSpec:
    """Return a window whose ``rangeBetween`` offsets count calendar days rather than rows."""
    return Window.partitionBy(*keys).orderBy(F.unix_date(day))
