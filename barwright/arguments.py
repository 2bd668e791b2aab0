"""Job argument validation. It runs before any work starts, because the values are interpolated into paths and SQL."""

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime

DateLike = date | str
Exchanges = str | Iterable[str]
# An (exchange, trade date) pair. The date is None for bars with a null trade date.
ExchangeDay = tuple[str, date | None]
# An inclusive (start, end) date range per exchange.
DateRanges = Mapping[str, tuple[date, date]]


def _validate_pattern(value: object, pattern: str, expected: str) -> str:
    if not isinstance(value, str) or not re.fullmatch(pattern, value):
        raise ValueError(f"expected {expected}, got {value!r}")
    return value


def parse_exchange(value: str) -> str:
    return _validate_pattern(
        value, r"[A-Z][A-Z0-9_]{0,31}", "an exchange code in capitals, like NYSE"
    )


def parse_exchanges(value: Exchanges) -> list[str]:
    """Validate one or more exchange codes and return them as a deduplicated list."""
    exchanges = [value] if isinstance(value, str) else list(value or ())
    if not exchanges:
        raise ValueError("expected at least one exchange")
    return list(dict.fromkeys(map(parse_exchange, exchanges)))


def parse_date(value: DateLike) -> date:
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    return date.fromisoformat(
        _validate_pattern(
            value, r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "a date like 2017-02-01"
        )
    )


def parse_month(value: str) -> date:
    """Parse a month like 2017-01 and return its first day."""
    return date.fromisoformat(
        _validate_pattern(value, r"[0-9]{4}-[0-9]{2}", "a month like 2017-01") + "-01"
    )


def parse_date_ranges(value: Mapping[str, tuple[DateLike, DateLike]]) -> DateRanges:
    ranges = {
        exchange: (parse_date(value[exchange][0]), parse_date(value[exchange][1]))
        for exchange in parse_exchanges(value)
    }
    for exchange, (start, end) in ranges.items():
        if start > end:
            raise ValueError(
                f"the range of {exchange} starts on {start}, after its end on {end}"
            )
    return ranges


def validate_identifier(value: str) -> str:
    return _validate_pattern(
        value, r"[A-Za-z][A-Za-z0-9_]*", "a name of letters, digits and underscores"
    )
