"""Date parsing and calendar period helpers."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.text import quoted

# Spark's cast also accepts '2021-3-4', signs, padding, trailing times and the year 0. Among the strings
# it accepts, only yyyy-MM-dd passes these byte checks. Checking individual bytes is much cheaper
# than using a regex or a date formatter.
_DATE_TEMPLATE = """
    CASE WHEN octet_length({text}) = 10 AND {text} >= '0001'
          AND substring(binary({text}), 5, 1) = binary('-')
          AND substring(binary({text}), 8, 1) = binary('-')
          AND substring(binary({text}), 10, 1) BETWEEN binary('0') AND binary('9')
         THEN try_cast({text} AS DATE) END"""


def parse_date(name: str, strict: bool = False) -> Column:
    """Parse a string column in exact yyyy-MM-dd format. Other values become null, or fail the job if `strict`."""
    date = F.expr(_DATE_TEMPLATE.format(text=quoted(name)))
    if not strict:
        return date
    error_message = F.format_string(
        "%s is not a yyyy-MM-dd date: '%s'", F.lit(name), quoted(name)
    )
    return F.coalesce(date, F.raise_error(error_message))


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date, "week")


def date_parts(date: Column | str) -> dict[str, Column]:
    """Return the `year`, `month_number` and `month_name` (full English name) columns for a date."""
    return {
        "year": F.year(date),
        "month_number": F.month(date),
        "month_name": F.date_format(date, "MMMM"),
    }


def to_timestamp_ntz(timestamp: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal, independent of the session and system time zones."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
