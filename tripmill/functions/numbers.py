"""Expressions for parsing, validating and formatting numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.text import as_column

# Spark's cast also accepts 'NaN', 'Infinity', '1d' and hexadecimal, which are invalid in a feed.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# Fast path: nearly all values are too short to overflow and need no further validation.
_SHORT_DECIMAL_PATTERN = r"\A[0-9]{1,15}+(?:\.[0-9]*+)?+\z"

# Matches each digit after the fifteenth significant digit and captures its prefix.
_EXCESS_DIGIT_PATTERN = r"(\A[^1-9eE]*+(?:[0-9]\.?){15}|\G(?!\A)\.?)[0-9]"

# Number format with enough decimal places for the smallest double.
_FULL_PRECISION_FORMAT = "0.0" + "#" * 339


def parse_double(text: Column | str) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding spaces. Return null if invalid."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(
        text.rlike(_SHORT_DECIMAL_PATTERN)
        | (text.rlike(_DECIMAL_PATTERN) & is_finite(number)),
        number,
    )


def parse_int(text: Column | str) -> Column:
    """Truncate a decimal string toward zero to a 32-bit integer, or null if invalid or out of range.

    Digits beyond double precision are zeroed first so they cannot round up to the next integer.
    """
    text = as_column(text)
    truncated = (
        F.regexp_replace(text, _EXCESS_DIGIT_PATTERN, r"$1\0")
        .try_cast("double")
        .try_cast("int")
    )
    return F.when(text.rlike(_DECIMAL_PATTERN), truncated)


def is_finite(number: Column | str) -> Column:
    """Check whether a double is neither infinite nor NaN (which Spark orders above infinity)."""
    return F.abs(number) < math.inf


def is_finite_non_negative(number: Column | str) -> Column:
    """Check whether a double is finite and non-negative."""
    number = as_column(number)
    return (number >= 0) & (number < math.inf)


def is_finite_positive(number: Column | str) -> Column:
    """Check whether a double is finite and strictly positive."""
    number = as_column(number)
    return (number > 0) & (number < math.inf)


def format_decimal(number: Column | str) -> Column:
    """Format a double as a decimal string that round-trips exactly, without scientific notation."""
    number = as_column(number)
    magnitude = F.abs(number)
    # Casting is faster, but produces scientific notation outside this range.
    can_cast = ((magnitude >= 1e-3) & (magnitude < 1e7)) | ~is_finite(number)
    formatted = F.call_function("format_number", number, F.lit(_FULL_PRECISION_FORMAT))
    return F.when(can_cast, number.cast("string")).otherwise(formatted)
