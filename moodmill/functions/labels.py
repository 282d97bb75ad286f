"""Parse labels from strings. 0 is negative and 1 is positive."""

from pyspark.sql import Column
from pyspark.sql.functions import trim, when

DECIMAL_NUMBER_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def binary_label(text: Column) -> Column:
    """Parse ``0``, ``0.0``, ``1`` or ``1.0`` as a double, ignoring surrounding spaces. Return null otherwise."""
    trimmed = trim(text)
    return when(trimmed.isin("0", "0.0"), 0.0).when(trimmed.isin("1", "1.0"), 1.0)


def numeric_label(text: Column) -> Column:
    """Parse a decimal number as a double. Return null otherwise, even for ``NaN`` or ``1d``, which a cast accepts."""
    return when(text.rlike(DECIMAL_NUMBER_PATTERN), text.try_cast("double"))


def is_binary(value: Column) -> Column:
    """Check whether a numeric label or prediction is 0 or 1."""
    return value.isin(0, 1)
