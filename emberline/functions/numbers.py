"""Exact numeric parsing of trimmed strings. Invalid values become null and are never truncated."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_number(text: Column) -> Column:
    """Return whether the text is ASCII digits with an optional sign, decimal point and exponent."""
    return text.rlike(_NUMBER_PATTERN)


def is_whole_number(text: Column) -> Column:
    """Return whether a numeric string has no fractional part.

    Inspects the digits directly, since a cast would round `1e-50` to 0 and make it look whole.
    """
    is_zero = text.rlike(r"\A[+-]?[0.]++(?:[eE]|\z)")
    decimal_places = F.length(F.regexp_extract(text, r"\.(\d*[1-9])", 1))
    trailing_zeros = F.length(
        F.regexp_extract(text, r"\A[+-]?\d*[1-9](0*+)\.?0*+(?:[eE]|\z)", 1)
    )
    exponent = F.coalesce(
        F.regexp_extract(text, "[eE](.+)", 1).try_cast("double"), F.lit(0)
    )
    return is_zero | (exponent + trailing_zeros >= decimal_places)


def parse_decimal(text: Column, type_name: str = "decimal(38,9)") -> Column:
    """Parse a decimal, rounding half away from zero to the type's scale. Overflow yields null."""
    # Handle extreme exponents before the cast, which would try to expand all their zeros.
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = F.when(magnitude < 1e-40, "0").when(magnitude < 1e39, text)
    return F.when(is_number(text), bounded_text).try_cast(type_name)


def parse_integer(text: Column, type_name: str = "int") -> Column:
    """Parse a whole number such as `+3`, `3.0` or `1e3`. Overflow yields null."""
    decimal_fallback = parse_decimal(text, "decimal(38,0)").try_cast(type_name)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(type_name)).when(
        is_whole_number(text), decimal_fallback
    )


def number_error_reason(text: Column, type_name: str) -> Column:
    """Return the error reason for a string that failed to parse as the given numeric type."""
    reason = F.when(~is_number(text), "not_a_number")
    if type_name in INTEGER_TYPES:
        reason = reason.when(~is_whole_number(text), "fractional")
    return reason.otherwise("out_of_range")
