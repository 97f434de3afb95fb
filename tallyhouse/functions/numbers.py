"""Sums, ratios, money and numeric ids. Money is summed as decimal; only ratios are doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(19,2)"

# Capture groups: sign, integer digits, fractional digits, exponent.
_NUMBER_PATTERN = (
    r"\A\s*([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*)(?:[eE]([+-]?[0-9]{1,4}))?\s*\z"
)
# Numeric strings up to this length have too few digits to be rounded up by the decimal cast.
_EXACT_LENGTH = 20


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def mean(value: ColumnOrName) -> Column:
    """Average the non-null values without the rounding that ``avg`` applies to decimals."""
    return safe_ratio(F.sum(value), F.count(value))


def safe_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    *,
    allow_negative: bool = False,
    default: float | None = None,
) -> Column:
    """Divide by a positive denominator (nonzero if ``allow_negative``), else return ``default``."""
    divisor = as_column(denominator)
    is_valid_divisor = divisor != 0 if allow_negative else divisor > 0
    quotient = F.try_divide(as_column(numerator).cast("double"), divisor.cast("double"))
    return F.when(is_valid_divisor, quotient).otherwise(default)


def to_money(value: ColumnOrName) -> Column:
    """Cast to ``MONEY_TYPE``, rounding to two decimal places with ties away from zero."""
    return as_column(value).cast(MONEY_TYPE)


def numeric_id(value: ColumnOrName) -> Column:
    """Parse a number or numeric string as an id: ``12``, ``' 12.7 '`` and ``'1.2e1'`` all give 12.

    Return null for non-numeric input or values that overflow a bigint.
    """
    text = as_column(value).cast("string")
    sign, integer, fraction, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in range(1, 5)
    )
    integer_length = F.length(integer) + F.coalesce(exponent.try_cast("int"), F.lit(0))
    truncated_text = F.concat(
        sign, F.lit("0"), F.rpad(F.concat(integer, fraction), integer_length, "0")
    )
    cast_id = text.try_cast("decimal(38,19)").try_cast("bigint")
    parsed_id = F.when(F.length(text) <= _EXACT_LENGTH, cast_id).otherwise(
        truncated_text.try_cast("bigint")
    )
    return F.when(text.rlike(_NUMBER_PATTERN), parsed_id)
