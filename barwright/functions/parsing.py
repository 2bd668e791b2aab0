"""Strict parsers for individual text fields. Malformed input returns null and never raises.

The functions that take and return SQL strings are shared by the library's readers and the catalog's views.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from barwright.schemas import COUNT_TYPE, DATE_TYPE, NULL_MARKER, PRICE_TYPE, TEXT_TYPE

# Casts alone would also accept padding, "NaN" and the like, so the format is validated first.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Price files use dates like 06-Feb-2017, optionally followed by a time of day after these eleven characters.
_DATE_WIDTH = 11
_FEED_DATE_PATTERN = r"^[0-9]{1,2}-[A-Za-z]{3}-(?!0000)[0-9]{4}\z"
_MONTHS = [
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
]


def is_blank(line: str) -> str:
    """Return a SQL predicate matching lines that are empty or contain only spaces."""
    return f"(trim({line}) = '')"


def unquote(field: str) -> str:
    """Strip one pair of enclosing single quotes from a field, if present."""
    return rf"if({field} LIKE '\'%\'', substring({field}, 2, length({field}) - 2), {field})"


def _if_matches(pattern: str, field: str, value: str) -> str:
    return f"if({field} RLIKE r'{pattern}', {value}, NULL)"


def parse_text(field: str) -> str:
    return f"if({field} IN ('', '{NULL_MARKER}'), NULL, {field})"


def parse_count(field: str) -> str:
    return _if_matches(_INTEGER_PATTERN, field, f"try_cast({field} AS bigint)")


def parse_price(field: str) -> str:
    """Parse a decimal, rounding half away from zero to cents. Return null if it overflows the price type."""
    # Rounding 1e-999999999 as a decimal would take a billion digits, so detect tiny values as doubles and zero them.
    number = f"if(abs(try_cast({field} AS double)) < 0.001, '0', {field})"
    return _if_matches(
        _DECIMAL_PATTERN, field, f"try_cast({number} AS {PRICE_TYPE.simpleString()})"
    )


def parse_iso_date(field: str) -> str:
    return _if_matches(_ISO_DATE_PATTERN, field, f"try_cast({field} AS date)")


def parse_field(field: str, data_type: DataType) -> str:
    return {
        TEXT_TYPE: parse_text,
        COUNT_TYPE: parse_count,
        PRICE_TYPE: parse_price,
        DATE_TYPE: parse_iso_date,
    }[data_type](field)


def parse_trade_date(field: Column) -> Column:
    """Parse the date from text like 06-Feb-2017 or 6-FEB-2017 16:00, regardless of time zone and locale."""
    date_str = F.trim(F.substring(field, 1, _DATE_WIDTH))
    day = F.substring_index(date_str, "-", 1)
    month = F.find_in_set(
        F.upper(F.substring(date_str, -8, 3)), F.lit(",".join(_MONTHS))
    )
    year = F.substring(date_str, -4, 4)
    return F.when(
        date_str.rlike(_FEED_DATE_PATTERN),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )
