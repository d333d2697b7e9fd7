"""String helpers for blank detection and name matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_blank(name: str) -> Column:
    """Check whether a value is null, empty or only spaces. Tabs and newlines do not count as spaces."""
    return F.expr(f"coalesce(rtrim({quoted(name)}), '') = ''")


def has_non_digit(name: str) -> Column:
    """Check whether a value contains any character other than an ASCII digit. Returns false for null."""
    return F.expr(f"coalesce({quoted(name)} RLIKE '[^0-9]', false)")


def name_key(name: Column | str) -> Column:
    """Normalize a place name for matching and sorting by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(name))


def name_matches(name: str, expected: str) -> Column:
    """Check whether a name column equals `expected`, ignoring case and trailing spaces. Null never matches."""
    return name_key(name) == name_key(F.lit(expected))
