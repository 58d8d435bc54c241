"""Date expressions. Weeks follow ISO 8601 and run from Monday to Sunday."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def today() -> date:
    """Return the current date in UTC, the time zone used for snapshot dates."""
    return datetime.now(UTC).date()


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO day of week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before ``date_col``."""
    return F.date_sub(date_col, F.weekday(date_col))


def iso_year(date_col: Column | str) -> Column:
    """Return the ISO week-numbering year, which is the year of that week's Thursday."""
    return F.year(F.date_add(week_start(date_col), 3))


def month_label(date_col: Column | str) -> Column:
    """Format a date as a zero-padded year and month, such as ``2025-01``."""
    return F.date_format(date_col, "yyyy-MM")


def is_in_dates(col_name: str, dates: Collection[date]) -> Column:
    """Build a ``col_name IN (dates)`` predicate that supports partition pruning."""
    if not dates:
        return F.lit(False)
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return F.expr(f"`{col_name}` IN ({date_literals})")
