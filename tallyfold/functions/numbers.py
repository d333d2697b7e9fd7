"""Numeric parsing and exact arithmetic.

The rules are defined as SQL templates so that the DataFrame and SQL APIs share one definition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyfold.functions.text import quoted

# Validate the format before every cast, because Spark's cast tolerates padding and throws a costly exception
# for each value it rejects. Keep the checks short: codegen puts a dozen of them in one method,
# and the JVM does not JIT-compile methods larger than 8,000 bytes.
_ONLY_DIGITS = "trim(LEADING '0123456789' FROM {text}) = ''"
_SIGNED_OR_PADDED = r"{text} RLIKE r'\A *[+-]?[0-9]+ *\z'"
_AS_BIGINT = "try_cast({text} AS BIGINT)"

# Most values are blank or 0, so the first comparison short-circuits for those.
CLEAN_COUNT_TEMPLATE = (
    f"if({{text}} > '0' AND {_ONLY_DIGITS}, coalesce({_AS_BIGINT}, 0L), 0L)"
)
_INTEGER_TEMPLATE = f"if({{text}} <> '' AND ({_ONLY_DIGITS} OR {_SIGNED_OR_PADDED}), {_AS_BIGINT}, NULL)"

CELL_CLASSES = ("blank", "digit", "oversized", "signed_or_padded", "other")
_CELL_CLASS_TEMPLATE = f"""
    CASE WHEN coalesce(rtrim({{text}}), '') = '' THEN 'blank'
         WHEN {_ONLY_DIGITS} THEN if({_AS_BIGINT} IS NULL, 'oversized', 'digit')
         WHEN {_SIGNED_OR_PADDED} AND {_AS_BIGINT} IS NOT NULL THEN 'signed_or_padded'
         ELSE 'other' END"""


def clean_count(name: str) -> Column:
    """Parse a string of ASCII digits as a bigint, returning 0 on overflow or for any other value.

    Signed, padded and decimal values all become 0, so totals include positive counts and ignore corrections.
    """
    return F.expr(CLEAN_COUNT_TEMPLATE.format(text=quoted(name)))


def integer_value(name: str) -> Column:
    """Parse a string as a bigint, allowing a sign and surrounding spaces. Invalid values become null."""
    return F.expr(_INTEGER_TEMPLATE.format(text=quoted(name)))


def signed_count(name: str) -> Column:
    """Parse like `integer_value`, replacing null with 0. Unlike `clean_count`, this keeps corrections."""
    return F.coalesce(integer_value(name), F.lit(0))


def cell_class(name: str) -> Column:
    """Classify a numeric string as one of `CELL_CLASSES`."""
    return F.expr(_CELL_CLASS_TEMPLATE.format(text=quoted(name)))


def exact_ratio_sql(
    numerator: str, denominator: str, per: int = 1, precision: int = 18
) -> str:
    """Build the SQL for `exact_ratio` from two SQL expressions."""
    # Decimal division already rounds, and double rounding can change the result. Truncate to five decimal
    # places first, by subtracting the remainder before dividing, so that only the final cast rounds.
    scaled = f"(CAST({numerator} AS DECIMAL(20, 0)) * {per * 100_000}BD)"
    divisor = f"nullif(CAST({denominator} AS DECIMAL(26, 0)), 0)"
    quotient = f"CAST(({scaled} - {scaled} % {divisor}) / {divisor} AS DECIMAL(32, 0))"
    return f"CAST({quotient} * 0.00001BD AS DECIMAL({precision}, 4))"


def exact_ratio(
    numerator: str, denominator: str, per: int = 1, precision: int = 18
) -> Column:
    """Return the ratio of two integer columns times `per`, rounded half away from zero to four decimal places.

    The result is null where the denominator is 0.
    """
    return F.expr(
        exact_ratio_sql(quoted(numerator), quoted(denominator), per, precision)
    )


def fail_on_overflow(value: Column, label: str) -> Column:
    """Return the result of a `try_` arithmetic expression, raising an overflow error if it is null."""
    return F.coalesce(value, F.raise_error(f"{label} is too large for its type"))


def add_null_safe(left: str, right: str, result_type: DataType | str) -> Column:
    """Add two columns, treating null as 0. The job fails if the sum overflows `result_type`."""
    return fail_on_overflow(
        (F.zeroifnull(left) + F.zeroifnull(right)).try_cast(result_type), left
    )
