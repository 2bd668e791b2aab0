"""Trading calendars and look-back dates aligned to trading sessions.

There is no holiday table: a session is a date on which any symbol on the exchange traded. A look-back of k
days from date D starts on its *anchor*, the exchange's latest session between D-370 and D-k inclusive. If there
is no such session, the anchor falls back to D-k.

A calendar has one row per exchange and day regardless of symbol count, so it is safe to broadcast or collect.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.arguments import ExchangeDay
from barwright.functions.dates import date_literal
from barwright.operators.bars import (
    listing_date_window,
    filter_valid_keys,
    filter_traded_rows,
)
from barwright.schemas import DATE_TYPE, SESSION_KEY, TEXT_TYPE, schema
from barwright.session import create_literal_df

# Look-back offsets in calendar days. A 10-day window includes its end date, so its offset is 9.
LOOKBACK_1D = 1
LOOKBACK_10D = 9
LOOKBACK_30D = 29
LOOKBACK_50D = 49
LOOKBACK_200D = 199
LOOKBACK_52W = 365
LOOKBACKS = (
    LOOKBACK_1D,
    LOOKBACK_10D,
    LOOKBACK_30D,
    LOOKBACK_50D,
    LOOKBACK_200D,
    LOOKBACK_52W,
)
# Maximum look-back: no statistic depends on bars older than this.
HORIZON_DAYS = 370


def collect_exchange_days(bars: DataFrame) -> list[ExchangeDay]:
    """Collect the distinct exchange-days in ``bars`` to the driver, for use as pushdown filters in other scans."""
    return [tuple(row) for row in bars.select(*SESSION_KEY).distinct().collect()]


def newest_dates(history: DataFrame) -> dict[str, date]:
    """Return the latest trade date per exchange, ignoring rows with a null date."""
    return dict(
        history.filter("trade_date IS NOT NULL")
        .groupBy("xchange")
        .agg(F.max("trade_date"))
        .collect()
    )


def sessions(history: DataFrame) -> DataFrame:
    return filter_traded_rows(history).select(*SESSION_KEY).distinct()


def create_calendar(
    spark: SparkSession, exchange_days: Iterable[ExchangeDay]
) -> DataFrame:
    """Create a DataFrame from known sessions, with the same schema as the output of `sessions`."""
    return create_literal_df(
        spark, exchange_days, schema(xchange=TEXT_TYPE, trade_date=DATE_TYPE)
    )


def trading_calendar(history: DataFrame) -> DataFrame:
    """Return each session with its ``recency`` rank (1 for the latest) and its ``previous_session``."""
    date_desc_window = Window.partitionBy("xchange").orderBy(F.desc("trade_date"))
    return sessions(history).select(
        *SESSION_KEY,
        F.row_number().over(date_desc_window).alias("recency"),
        F.lead("trade_date").over(date_desc_window).alias("previous_session"),
    )


def anchor_column_name(days: int) -> str:
    """Return the name of the anchor column for a look-back."""
    return f"anchor_{days}"


def _latest_session_before(days: int) -> Column:
    date_window = Window.partitionBy("xchange").orderBy(F.unix_date("trade_date"))
    return F.max("trade_date").over(date_window.rangeBetween(-HORIZON_DAYS, -days))


def compute_session_anchors(
    history: DataFrame, lookbacks: Sequence[int] = LOOKBACKS
) -> DataFrame:
    """Return one row per session and look-back, with the anchor date and whether a session was ``found`` for it."""
    matches = [
        F.struct(
            F.lit(days).alias("offset_days"),
            _latest_session_before(days).alias("session"),
        )
        for days in lookbacks
    ]
    lookback_date = F.date_sub("trade_date", "offset_days")
    return (
        sessions(history)
        .withColumn("matches", F.array(*matches))
        .select(*SESSION_KEY, F.inline("matches"))
        .select(
            *SESSION_KEY,
            "offset_days",
            lookback_date.alias("lookback_date"),
            F.coalesce("session", lookback_date).alias("anchor_date"),
            F.col("session").isNotNull().alias("found"),
        )
    )


def with_anchors(calendar: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Add one anchor column per look-back to a calendar returned by `sessions`."""
    anchors = {
        anchor_column_name(days): F.coalesce(
            _latest_session_before(days), F.date_sub("trade_date", days)
        )
        for days in lookbacks
    }
    return calendar.withColumns(anchors)


def filter_active_rows(history: DataFrame, trade_date: date) -> DataFrame:
    """Keep rows with positive volume dated no earlier than ``HORIZON_DAYS`` before ``trade_date``."""
    cutoff_date = F.date_sub(date_literal(trade_date), HORIZON_DAYS)
    return history.filter((F.col("volume") > 0) & (F.col("trade_date") >= cutoff_date))


def filter_rows_as_of(history: DataFrame, trade_date: date) -> DataFrame:
    """Keep traded rows with valid keys within the look-back horizon ending on ``trade_date``."""
    return filter_valid_keys(filter_active_rows(history, trade_date)).filter(
        F.col("trade_date") <= date_literal(trade_date)
    )


def get_anchors_as_of(
    history: DataFrame,
    trade_date: date,
    lookbacks: Sequence[int],
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Return the anchors for ``trade_date``, one row per exchange, with a broadcast hint.

    The date need not be a session. Pass the history's sessions as ``calendar`` to avoid scanning the history.
    """

    def anchor_expr(days: int) -> Column:
        lookback_sql = f"DATE '{trade_date}' - {days}"
        return F.expr(
            f"nvl(max(trade_date) FILTER (WHERE trade_date <= {lookback_sql}), {lookback_sql}) AS {anchor_column_name(days)}"
        )

    trading_days = filter_traded_rows(history) if calendar is None else calendar
    days_in_horizon = trading_days.filter(
        f"trade_date BETWEEN DATE '{trade_date}' - {HORIZON_DAYS} AND DATE '{trade_date}'"
    )
    return F.broadcast(
        days_in_horizon.groupBy("xchange").agg(*map(anchor_expr, lookbacks))
    )


def join_previous_session(
    bars: DataFrame, history: DataFrame, lag_columns: Sequence[str]
) -> DataFrame:
    """Keep the traded ``bars`` of ``history`` whose listing also traded in the exchange's previous session.

    Adds ``previous_session`` and, for each of ``lag_columns``, that session's value as ``prev_<name>``.
    Older bars are never forward-filled into a session in which the listing did not trade.
    """
    date_window = listing_date_window()
    previous_values = {
        f"prev_{name}": F.lag(name).over(date_window) for name in lag_columns
    }
    calendar = trading_calendar(history).drop("recency")
    lagged = bars.withColumns(
        {"previous_session": F.lag("trade_date").over(date_window), **previous_values}
    )
    return lagged.join(
        F.broadcast(calendar), [*SESSION_KEY, "previous_session"], "left_semi"
    )
