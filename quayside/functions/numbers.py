"""Exact decimal arithmetic and strict number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType

from quayside.functions.text import fullmatch

# Accepted number formats. None allows thousands separators or scientific notation.
DECIMAL_PATTERN = r"[+-]?\d+(?:\.\d+)?"
INTEGER_PATTERN = r"[+-]?\d+"
DIGITS_PATTERN = r"\d+"

# For integers that would overflow a long.
EXACT_INTEGER_TYPE = "decimal(38,0)"

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.959964


def parse_number(
    text: Column, data_type: DataType, pattern: str = DECIMAL_PATTERN
) -> Column:
    """Parse text as an integer or decimal, rounding half away from zero.

    Leading and trailing spaces are ignored. Returns null on a pattern mismatch or overflow.
    """
    number = F.when(fullmatch(text, f" *{pattern} *"), text)
    if isinstance(data_type, IntegerType):
        number = number.try_cast(DecimalType(10, 0))
    return number.try_cast(data_type)


def ratio(
    numerator: Column, denominator: Column, precision: int = 12, scale: int = 2
) -> Column:
    """Return the exact quotient rounded half away from zero, or null for a zero denominator.

    Doubles round 23/160 incorrectly and decimal division rounds twice. Truncating the quotient
    to ``scale + 1`` decimal places before rounding avoids both problems.
    """
    scale_factor = 10 ** (scale + 1)
    scaled_quotient = F.call_function(
        "div",
        numerator.cast(DecimalType(34, 4)) * scale_factor,
        F.nullifzero(denominator),
    )
    quotient = scaled_quotient.cast(DecimalType(20, 0)) / scale_factor
    return F.round(quotient, scale).cast(DecimalType(precision, scale))


def percent(part: Column | str, total: Column | str, precision: int = 12) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals, or null if ``total`` is 0."""
    part, total = (F.col(arg) if isinstance(arg, str) else arg for arg in (part, total))
    return ratio(part * 100, total, precision)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if none match."""
    return sum_or_zero(F.when(condition, F.col(column)))


def two_proportion_z_score(
    successes_a: Column, n_a: Column, successes_b: Column, n_b: Column
) -> Column:
    """Compute the pooled two-proportion z-score, positive when group A's proportion exceeds B's.

    Returns null when undefined: if either group is empty or all outcomes are identical.
    """
    pooled_rate = F.try_divide(successes_a + successes_b, n_a + n_b)
    inverse_n_sum = F.try_divide(F.lit(1), n_a) + F.try_divide(F.lit(1), n_b)
    rate_diff = F.try_divide(successes_a, n_a) - F.try_divide(successes_b, n_b)
    return F.try_divide(
        rate_diff, F.sqrt(pooled_rate * (1 - pooled_rate) * inverse_n_sum)
    )


def scaled_variance(n: Column, total: Column, sum_of_squares: Column) -> Column:
    """Compute n squared times the population variance of n integers, as an exact integer."""
    return (
        n.cast(EXACT_INTEGER_TYPE) * sum_of_squares
        - total.cast(EXACT_INTEGER_TYPE) * total
    )


def population_stddev(n: Column, total: Column, sum_of_squares: Column) -> Column:
    """Compute the population standard deviation of n integers from their sum and sum of squares."""
    return F.try_divide(F.sqrt(scaled_variance(n, total, sum_of_squares)), n)
