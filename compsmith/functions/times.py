"""Date expressions evaluated in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, unix_date, unix_seconds

_SECONDS_PER_DAY = 86_400


def arrived_late(arrival_col: str, due_date_col: str) -> Column:
    """Check whether the UTC date of the arrival timestamp is after the due date."""
    return floor(unix_seconds(arrival_col) / _SECONDS_PER_DAY) > unix_date(due_date_col)
