"""Schemas, data types and key columns for all data that the library reads or writes."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT_TYPE = StringType()
DATE_TYPE = DateType()
COUNT_TYPE = LongType()
PRICE_TYPE = DecimalType(9, 2)
PERCENT_TYPE = DecimalType(14, 2)

# Represents a null value in all text formats.
NULL_MARKER = "*"

LISTING_KEY = ["xchange", "symbol"]
SESSION_KEY = ["xchange", "trade_date"]
BAR_KEY = ["xchange", "symbol", "trade_date"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_VALUE_COLUMNS = [*PRICE_COLUMNS, "volume"]
# Sort key that puts landed rows in delivery order.
DELIVERY_ORDER = ["arrived_at", "file_id", "line_no"]


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_BAR_VALUE_FIELDS = {
    "open": PRICE_TYPE,
    "high": PRICE_TYPE,
    "low": PRICE_TYPE,
    "close": PRICE_TYPE,
    "volume": COUNT_TYPE,
}
_DELIVERY_FIELDS = {
    "file_id": COUNT_TYPE,
    "line_no": IntegerType(),
    "xchange": TEXT_TYPE,
    "arrived_at": TimestampNTZType(),
}

BARS_SCHEMA = schema(
    xchange=TEXT_TYPE, symbol=TEXT_TYPE, trade_date=DATE_TYPE, **_BAR_VALUE_FIELDS
)
SYMBOLS_SCHEMA = schema(xchange=TEXT_TYPE, symbol=TEXT_TYPE, company=TEXT_TYPE)

# Deliveries at each parsing stage: raw lines, rows with an unparsed date, and bars. Arrival times are in UTC.
DELIVERED_LINES_SCHEMA = schema(**_DELIVERY_FIELDS, line=TEXT_TYPE)
LANDED_ROWS_SCHEMA = schema(
    **_DELIVERY_FIELDS, symbol=TEXT_TYPE, tdate=TEXT_TYPE, **_BAR_VALUE_FIELDS
)
LANDED_BARS_SCHEMA = schema(
    **_DELIVERY_FIELDS, symbol=TEXT_TYPE, trade_date=DATE_TYPE, **_BAR_VALUE_FIELDS
)

STATISTICS_SCHEMA = schema(
    xchange=TEXT_TYPE,
    symbol=TEXT_TYPE,
    trade_date=DATE_TYPE,
    prev_close=PRICE_TYPE,
    open=PRICE_TYPE,
    close=PRICE_TYPE,
    day_low=PRICE_TYPE,
    day_high=PRICE_TYPE,
    volume=COUNT_TYPE,
    low_52w=PRICE_TYPE,
    high_52w=PRICE_TYPE,
    avg_volume_30d=COUNT_TYPE,
    avg_volume_10d=COUNT_TYPE,
    close_change_52w=PERCENT_TYPE,
    moving_avg_200d=PRICE_TYPE,
    moving_avg_50d=PRICE_TYPE,
)

# Field layout of a line in each text format.
PRICE_FIELDS_SCHEMA = schema(symbol=TEXT_TYPE, tdate=TEXT_TYPE, **_BAR_VALUE_FIELDS)
HISTORY_FIELDS_SCHEMA = schema(
    symbol=TEXT_TYPE, trade_date=DATE_TYPE, **_BAR_VALUE_FIELDS
)
SYMBOL_FIELDS_SCHEMA = schema(symbol=TEXT_TYPE, company=TEXT_TYPE)
# Each record repeats its exchange and date after these fields. Despite its name, chg_52w_volume is the change in close.
RECORD_FIELDS_SCHEMA = schema(
    symbol=TEXT_TYPE,
    prev_close=PRICE_TYPE,
    open=PRICE_TYPE,
    close=PRICE_TYPE,
    day_range=TEXT_TYPE,
    volume=COUNT_TYPE,
    year_range=TEXT_TYPE,
    avg_30d_volume=COUNT_TYPE,
    avg_10d_volume=COUNT_TYPE,
    chg_52w_volume=TEXT_TYPE,
    moving_200d_avg=PRICE_TYPE,
    moving_50d_avg=PRICE_TYPE,
)

RECORD_LINES_SCHEMA = schema(xchange=TEXT_TYPE, trade_date=TEXT_TYPE, line=TEXT_TYPE)
RECORDS_SCHEMA = StructType(
    [*schema(xchange=TEXT_TYPE, trade_date=TEXT_TYPE), *RECORD_FIELDS_SCHEMA]
)

# Stock split announcements. The latest notice for a corporate action supersedes earlier ones.
SPLIT_NOTICES_SCHEMA = schema(
    notice_id=COUNT_TYPE,
    action_id=COUNT_TYPE,
    announced_at=TimestampNTZType(),
    xchange=TEXT_TYPE,
    symbol=TEXT_TYPE,
    ex_date=DATE_TYPE,
    new_shares=IntegerType(),
    old_shares=IntegerType(),
    withdrawn=BooleanType(),
)
