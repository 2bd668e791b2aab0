"""Exact arithmetic on prices and volumes. Operands are column names or other SQL expressions.

Sums, means and ratios are computed in integer cents, which is exact and much faster than high-precision decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from barwright.schemas import PERCENT_TYPE, PRICE_TYPE

# Exclusive upper bound on a price in cents.
CENTS_LIMIT = 10**PRICE_TYPE.precision


def _to_cents_sql(price: str) -> str:
    # A double has ample precision for nine digits, and is far cheaper to scale than a decimal.
    return f"bigint(rint(double({price}) * 100))"


def _from_cents_sql(cents: str, data_type: DecimalType) -> str:
    return (
        f"try_cast(CAST({cents} AS decimal(16,0)) * 0.01 AS {data_type.simpleString()})"
    )


def _rounded_division_sql(dividend: str, divisor: str) -> str:
    """Build SQL for integer division that rounds half away from zero and returns null if the divisor is zero."""
    a, b = f"({dividend})", f"({divisor})"
    return f"if({b} = 0, NULL, {a} div {b} + {a} % {b} * 2 div {b})"


def to_cents(price: str) -> Column:
    return F.expr(_to_cents_sql(price))


def from_cents(cents: str) -> Column:
    return F.expr(_from_cents_sql(cents, PRICE_TYPE))


def mean_sum_terms(col_name: str) -> dict[str, str]:
    """Return the integer SQL expressions to sum when computing the mean of ``volume`` or a price column.

    Volume is summed as separate upper and lower 32-bit halves, so the sums do not overflow however large the values.
    """
    if col_name == "volume":
        return {"upper": "shiftright(volume, 32)", "lower": f"volume & {2**32 - 1}"}
    return {"cents": _to_cents_sql(col_name)}


def mean_from_sums(col_name: str, *aggregates: str) -> Column:
    """Compute the mean from the sums of `mean_sum_terms` and their count.

    The result is rounded half away from zero to whole shares or cents, and is null if the count is zero.
    """
    if col_name != "volume":
        return from_cents(_rounded_division_sql(*aggregates))
    upper_sum, lower_sum, count = (f"({aggregate})" for aggregate in aggregates)
    lower_quotient = _rounded_division_sql(
        f"shiftleft({upper_sum} % {count}, 32) + {lower_sum}", count
    )
    return F.expr(
        f"if({count} = 0, NULL, shiftleft({upper_sum} div {count}, 32) + {lower_quotient})"
    )


def price_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio of two prices as the nearest double, or null if the denominator is zero."""
    return F.expr(
        f"try_divide({_to_cents_sql(numerator)}, {_to_cents_sql(denominator)})"
    )


def relative_change(start: str, end: str, scale: int = 1) -> Column:
    """Return the fractional change between two prices multiplied by ``scale``, or null if ``start`` is zero."""
    return F.expr(
        f"try_divide(({_to_cents_sql(end)} - {_to_cents_sql(start)}) * {scale}, {_to_cents_sql(start)})"
    )


def percent_change(start: str, end: str) -> Column:
    return relative_change(start, end, scale=100)


def rounded_percent_change(
    start: str, end: str, data_type: DecimalType = PERCENT_TYPE
) -> Column:
    """Return `percent_change` rounded half away from zero to two decimals, or null if it overflows ``data_type``."""
    basis_points = _rounded_division_sql(
        f"({_to_cents_sql(end)} - {_to_cents_sql(start)}) * 10000", _to_cents_sql(start)
    )
    return F.expr(_from_cents_sql(basis_points, data_type))


def exact_change_sort_keys(start: str, end: str) -> list[Column]:
    """Return two sort keys that order price changes exactly, even when they are equal as doubles.

    The keys encode end/start to 18 decimal places, which is enough to distinguish any two different price ratios.
    """
    dividend = f"{_to_cents_sql(end)} * {CENTS_LIMIT}"
    divisor = f"nullifzero({_to_cents_sql(start)})"
    return [
        F.expr(f"{dividend} div {divisor}"),
        F.expr(f"{dividend} % {divisor} * {CENTS_LIMIT} div {divisor}"),
    ]
