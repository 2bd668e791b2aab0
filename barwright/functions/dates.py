"""Calendar month and date range helpers, written to allow predicate pushdown."""

from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwright.arguments import ExchangeDay, DateRanges


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike ``lit``, this supports years before 1000, which can occur in mistyped bars."""
    return F.expr(f"DATE '{day}'")


def month_start(date_col: Column | str = "trade_date") -> Column:
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as its calendar month, like 2017-01."""
    return F.date_format(date_col, "yyyy-MM")


def in_month(first_day: date) -> Column:
    start = date_literal(first_day)
    return F.col("trade_date").between(start, F.last_day(start))


def in_date_ranges(ranges: DateRanges, date_col: str = "trade_date") -> Column:
    """Return a predicate matching rows whose date is within their exchange's date range."""
    predicates = (
        (F.col("xchange") == exchange)
        & F.col(date_col).between(date_literal(start), date_literal(end))
        for exchange, (start, end) in ranges.items()
    )
    return reduce(or_, predicates, F.lit(False))


def date_range_bounds(ranges: DateRanges) -> dict[str, Column]:
    """Return ``first`` and ``last`` columns holding the date range bounds for each row's exchange."""

    def get_bound(index: int) -> Column:
        cases = (
            F.when(F.col("xchange") == exchange, date_literal(bounds[index]))
            for exchange, bounds in ranges.items()
        )
        return F.coalesce(*cases)

    return {"first": get_bound(0), "last": get_bound(1)}


def in_exchange_days(exchange_days: Iterable[ExchangeDay]) -> Column:
    """Return a predicate matching rows whose exchange and date are in ``exchange_days``. None matches a null date."""

    def in_dates(dates: list[date | None]) -> Column:
        literals = ", ".join(f"DATE '{day}'" for day in dates if day) or "NULL"
        return F.expr(
            f"trade_date IN ({literals})"
            + (" OR trade_date IS NULL" if None in dates else "")
        )

    predicates = (
        (F.col("xchange") == exchange) & in_dates(dates)
        for exchange, dates in _group_by_exchange(exchange_days).items()
    )
    return reduce(or_, predicates, F.lit(False))


def get_date_ranges(exchange_days: Iterable[ExchangeDay]) -> DateRanges:
    """Return the minimum and maximum date for each exchange in ``exchange_days``."""
    return {
        exchange: (min(dates), max(dates))
        for exchange, dates in _group_by_exchange(exchange_days).items()
    }


def get_days_outside_ranges(
    exchange_days: Iterable[ExchangeDay], ranges: DateRanges
) -> list[ExchangeDay]:
    """Return the ``exchange_days`` that are not covered by a date range for their exchange."""
    return [
        (exchange, day)
        for exchange, day in exchange_days
        if exchange not in ranges
        or not ranges[exchange][0] <= day <= ranges[exchange][1]
    ]


def _group_by_exchange(exchange_days: Iterable[ExchangeDay]) -> dict[str, list]:
    dates_by_exchange = defaultdict(list)
    for exchange, day in exchange_days:
        dates_by_exchange[exchange].append(day)
    return dates_by_exchange


def add_days(day: date, days: int) -> date:
    """Add days to a date, clamping the result between ``date.min`` and ``date.max``."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def extend_date_ranges(
    ranges: DateRanges, before: int = 0, after: int = 0
) -> DateRanges:
    """Extend every range by ``before`` days at the start and ``after`` days at the end."""
    return {
        exchange: (add_days(start, -before), add_days(end, after))
        for exchange, (start, end) in ranges.items()
    }


def list_exchange_days(ranges: DateRanges) -> list[ExchangeDay]:
    """Expand date ranges into one (exchange, date) pair per calendar day."""
    return [
        (exchange, add_days(start, offset))
        for exchange, (start, end) in ranges.items()
        for offset in range((end - start).days + 1)
    ]
