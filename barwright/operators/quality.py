"""Data quality checks for keys, gaps and completeness. The tables enforce no constraints, so these report violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.arguments import DateLike, parse_date
from barwright.functions.dates import date_literal
from barwright.operators.bars import (
    deduplicate_bars,
    filter_valid_keys,
    filter_traded_rows,
)
from barwright.operators.loading import has_invalid_range
from barwright.operators.sessions import LOOKBACK_30D, trading_calendar
from barwright.operators.symbols import get_distinct_listings
from barwright.schemas import (
    BAR_KEY,
    BARS_SCHEMA,
    LISTING_KEY,
    PRICE_TYPE,
    PRICE_COLUMNS,
    SESSION_KEY,
)

# Multipliers that correct a decimal point shifted by one or two places.
_DECIMAL_SHIFT_FACTORS = ("0.01", "0.1", "10", "100")
# A high/low ratio this large suggests a decimal shift even in an otherwise valid bar. A repair must leave a smaller ratio.
_SUSPECT_RANGE_RATIO = 8
_MAX_REPAIRED_RANGE_RATIO = 2


def find_unlisted_rows(history: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the history rows whose symbol is missing from their exchange's symbol list."""
    return history.filter(F.col("symbol").isNotNull()).join(
        get_distinct_listings(symbols), LISTING_KEY, "left_anti"
    )


def find_duplicate_bar_keys(history: DataFrame) -> DataFrame:
    """Return the duplicate bar keys, with their row count and number of distinct versions."""
    return (
        filter_valid_keys(history)
        .groupBy(*BARS_SCHEMA.names)
        .count()
        .groupBy(*BAR_KEY)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .filter(F.col("row_count") > 1)
    )


def find_duplicate_symbol_keys(symbols: DataFrame) -> DataFrame:
    """Return the symbols duplicated within an exchange, with their row count and number of distinct company names."""
    return (
        symbols.filter(F.col("symbol").isNotNull())
        .groupBy(*LISTING_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("company").alias("company_count"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_session_gaps(history: DataFrame) -> DataFrame:
    """Return each run of consecutive sessions that a listing missed between two of its trading days."""
    calendar = F.broadcast(trading_calendar(history).select(*SESSION_KEY, "recency"))

    def rename_calendar_columns(recency_column: str, date_column: str) -> DataFrame:
        return calendar.withColumnsRenamed(
            {"recency": recency_column, "trade_date": date_column}
        )

    # A listing's session set is bounded by the calendar size and is aggregated map-side, which also drops duplicates.
    traded_sessions = (
        filter_traded_rows(history)
        .join(calendar, SESSION_KEY)
        .groupBy("symbol", "xchange")
        .agg(F.sort_array(F.collect_set("recency")).alias("recencies"))
    )
    return (
        traded_sessions.select(
            *LISTING_KEY, "recencies", F.posexplode("recencies").alias("place", "newer")
        )
        .select(
            *LISTING_KEY, "newer", F.get("recencies", F.col("place") + 1).alias("older")
        )
        .withColumn("missed_sessions", F.col("older") - F.col("newer") - 1)
        .filter(F.col("missed_sessions") > 0)
        .join(rename_calendar_columns("older", "last_traded"), ["xchange", "older"])
        .join(rename_calendar_columns("newer", "resumed"), ["xchange", "newer"])
        .select(*LISTING_KEY, "last_traded", "resumed", "missed_sessions")
    )


def compute_session_completeness(history: DataFrame) -> DataFrame:
    """Count rows and symbols per exchange and calendar day, to detect missing files and duplicate loads."""
    daily_counts = (
        filter_valid_keys(history)
        .groupBy(*BAR_KEY)
        .agg(F.count("*").alias("copies"), F.max("volume").alias("volume"))
        .groupBy(*SESSION_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("symbol_count"),
            F.count_if(F.col("volume") > 0).alias("traded_count"),
        )
    )
    date_spine = (
        filter_valid_keys(history)
        .groupBy("xchange")
        .agg(
            F.sequence(
                F.unix_date(F.min("trade_date")), F.unix_date(F.max("trade_date"))
            ).alias("days")
        )
        .select("xchange", F.explode("days").alias("day"))
        .select("xchange", F.date_from_unix_date("day").alias("trade_date"))
    )
    status = (
        F.when(F.col("traded_count") > 0, "session")
        .when(F.col("row_count") > 0, "no_trades")
        .when(F.weekday("trade_date") >= 5, "weekend")
        .otherwise("missing")
    )
    return (
        date_spine.join(F.broadcast(daily_counts), SESSION_KEY, "left")
        .fillna(0)
        .withColumn("status", status)
    )


def find_idle_listings(
    history: DataFrame, symbols: DataFrame, as_of: DateLike, days: int = LOOKBACK_30D
) -> DataFrame:
    """Return the listed symbols with no trade on ``as_of`` or in the preceding ``days``, with their last trade date."""
    as_of_date = date_literal(parse_date(as_of))
    last_trades = (
        filter_traded_rows(history)
        .filter(F.col("trade_date") <= as_of_date)
        .groupBy(*LISTING_KEY)
        .agg(F.max("trade_date").alias("last_traded"))
    )
    return (
        get_distinct_listings(symbols)
        .join(last_trades, LISTING_KEY, "left")
        .withColumn("idle_days", F.datediff(as_of_date, "last_traded"))
        .filter(F.isnull("idle_days") | (F.col("idle_days") > days))
    )


def suggest_bar_repairs(history: DataFrame) -> DataFrame:
    """Return repaired versions of bars with an invalid or implausibly wide range that exactly one edit fixes.

    The ``repair`` column is ``swapped_range`` for a swapped high and low, or ``slipped_`` plus the price column
    name for a misplaced decimal point. Bars with several valid repairs are omitted and need manual review.
    The result can be passed to `HistoryTable.upsert`.
    """

    def build_repair_sql(repair: str, **overrides: str) -> str:
        fields = (
            f"try_cast({overrides.get(name, name)} AS {PRICE_TYPE.simpleString()}) AS {name}"
            for name in PRICE_COLUMNS
        )
        return f"struct({', '.join(fields)}, '{repair}' AS repair)"

    candidates = [build_repair_sql("swapped_range", high="low", low="high")]
    for name in PRICE_COLUMNS:
        candidates += [
            build_repair_sql(f"slipped_{name}", **{name: f"{name} * {factor}"})
            for factor in _DECIMAL_SHIFT_FACTORS
        ]
    valid_repairs_sql = f"""filter(array({", ".join(candidates)}), bar ->
        bar.low > 0 AND bar.high <= {_MAX_REPAIRED_RANGE_RATIO} * bar.low
        AND bar.open BETWEEN bar.low AND bar.high AND bar.close BETWEEN bar.low AND bar.high)"""
    return (
        deduplicate_bars(history)
        .filter(
            has_invalid_range() | (F.col("high") >= _SUSPECT_RANGE_RATIO * F.col("low"))
        )
        .filter(f"size({valid_repairs_sql}) = 1")
        .withColumn("mended", F.expr(f"{valid_repairs_sql}[0]"))
        .select(
            *BAR_KEY,
            *(f"mended.{name}" for name in PRICE_COLUMNS),
            "volume",
            "mended.repair",
        )
    )
