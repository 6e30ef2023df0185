"""Safe casts for the quote service's string fields: invalid input gives null, never an error.

Each string is validated with a regex before casting, because Spark's casts also accept formats
that are not valid market data, such as ``NaN``, ``12.5d`` and ``2023-4-3``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, when

_DECIMAL_CHARACTERS = r"\A[0-9.eE +-]++\z"
_DIGITS = r"\A[0-9]++\z"
_ZERO = r"\A *+[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?[0-9]++)? *+\z"
_TWENTY_SIGNIFICANT_DIGITS = r"\A[ 0.+-]*+[1-9](?:\.?[0-9]){18}[0.]*+[1-9]"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_price(text: Column) -> Column:
    """Parse a decimal string to the nearest double; null if it is invalid or not finite."""
    value = when(text.rlike(_DECIMAL_CHARACTERS), text.try_cast("double"))
    # Only infinity times zero gives NaN. Unlike a comparison, this lets Spark cast the text once.
    return nanvl(value + value * 0, lit(None))


def parse_volume(text: Column) -> Column:
    """Parse a decimal string to an exact bigint; null unless it is an integer that fits in 64 bits.

    Formats like ``2.50E4`` are cast via a decimal, which is lossless for magnitudes of at least 1
    with at most 19 significant digits. Zero is the only other value that can be valid.
    """
    decimal_value = text.try_cast("decimal(38,19)")
    is_lossless = (F.abs(parse_price(text)) >= 1) & ~text.rlike(
        _TWENTY_SIGNIFICANT_DIGITS
    )
    return (
        when(text.rlike(_DIGITS), text.try_cast("bigint"))
        .when(text.rlike(_ZERO), 0)
        .when(is_lossless & (decimal_value % 1 == 0), decimal_value.try_cast("bigint"))
    )


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string to a date; null if the format or date is invalid."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))
