"""Parse raw input strings into typed values. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, regexp_replace, substring, when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
DOTTED_DATE_PATTERN = r"^(\d\d)\.(\d\d)\.(?!0000)(\d{4})"
INTEGER_PATTERN = r"^ *[+-]?\d++ *\z"
NUMBER_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,4})? *\z"


def is_non_empty(text: Column) -> Column:
    """Check that a string is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def parse_day(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` or ``dd.MM.yyyy`` date; null if it is not a valid date."""
    prefix = substring(text, 1, 10)
    iso_date = when(prefix.rlike(ISO_DATE_PATTERN), prefix).when(
        prefix.rlike(DOTTED_DATE_PATTERN),
        regexp_replace(prefix, DOTTED_DATE_PATTERN, "$3-$2-$1"),
    )
    return iso_date.try_cast("date")


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal, rounding half away from zero; null on overflow."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))


def parse_integer(text: Column, data_type: IntegralType) -> Column:
    """Parse an integer, truncating any fractional part; null on overflow."""
    truncated = call_function("div", parse_decimal(text, DecimalType(38, 28)), lit(1))
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type)).otherwise(
        truncated.try_cast(data_type)
    )


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Parse a string as the target column's type. String columns pass through unchanged."""
    if isinstance(data_type, DateType):
        return parse_day(text)
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, data_type)
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    return text
