"""Normalize, validate and deduplicate landed rows for loading into the history.

Feeds resend and correct bars, so each job must choose which delivery to keep. A regular load keeps the first,
and a correction keeps the latest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.dates import in_exchange_days
from barwright.functions.parsing import parse_trade_date
from barwright.operators.bars import VERSION_ORDER, filter_valid_keys
from barwright.operators.ranking import first_row_per_group
from barwright.operators.sessions import collect_exchange_days
from barwright.operators.symbols import get_distinct_listings
from barwright.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    BARS_SCHEMA,
    DELIVERY_ORDER,
    LISTING_KEY,
    SESSION_KEY,
)

ACCEPTED = "accepted"


def normalize_landed_rows(landed_rows: DataFrame) -> DataFrame:
    """Replace the string column ``tdate`` with ``trade_date``, which is null if unparseable. No rows are dropped."""
    return landed_rows.withColumn("tdate", _parsed_trade_date()).withColumnRenamed(
        "tdate", "trade_date"
    )


def _parsed_trade_date() -> Column:
    # Spark would inline a plain expression into every downstream filter on the date. A generator is evaluated once.
    return F.explode(F.array(parse_trade_date(F.col("tdate"))))


def get_first_deliveries(landed_bars: DataFrame) -> DataFrame:
    """Return one bar per key: the highest by ``VERSION_ORDER`` in the key's earliest file. Null keys are included."""
    sort_order = ["arrived_at", "file_id", *map(F.desc_nulls_last, VERSION_ORDER)]
    return first_row_per_group(
        landed_bars, ["symbol", *SESSION_KEY], sort_order
    ).select(*BARS_SCHEMA.names)


def get_latest_deliveries(landed_bars: DataFrame) -> DataFrame:
    """Return the most recently delivered row for each key with a non-null symbol and date."""
    latest = F.max(F.struct(*DELIVERY_ORDER, *BAR_VALUE_COLUMNS)).alias("last")
    return (
        filter_valid_keys(landed_bars)
        .groupBy("symbol", *SESSION_KEY)
        .agg(latest)
        .select("*", "last.*")
        .select(*BARS_SCHEMA.names)
    )


def filter_new_bars(bars: DataFrame, history: DataFrame) -> DataFrame:
    """Return the bars whose key is not in the history, using a null-safe anti join."""
    existing_keys = history.select(
        *(F.col(name).alias(f"loaded_{name}") for name in BAR_KEY)
    ).distinct()
    return bars.join(
        existing_keys,
        [F.equal_null(name, f"loaded_{name}") for name in BAR_KEY],
        "left_anti",
    )


def reconcile(landed_bars: DataFrame, history: DataFrame) -> DataFrame:
    """Count the new, unchanged, changed and history-only keys for each landed exchange-day.

    Only those days are read from the history. The two sides are unioned and aggregated by version rather than
    joined by key, so even a key with millions of versions is distributed across the cluster.
    """
    landed = get_latest_deliveries(landed_bars)
    stored = (
        filter_valid_keys(history)
        .filter(in_exchange_days(collect_exchange_days(filter_valid_keys(landed_bars))))
        .select(*BARS_SCHEMA.names)
    )
    is_landed = F.col("is_landed")
    key_status = (
        landed.withColumn("is_landed", F.lit(True))
        .unionByName(stored.withColumn("is_landed", F.lit(False)))
        .groupBy(*BARS_SCHEMA.names)
        .agg(
            F.bool_or(is_landed).alias("landed"), F.bool_or(~is_landed).alias("stored")
        )
        .groupBy(*BAR_KEY)
        .agg(
            F.bool_or("landed").alias("landed"),
            F.bool_or("stored").alias("stored"),
            F.bool_or(F.col("landed") & F.col("stored")).alias("agree"),
        )
    )
    return key_status.groupBy(*SESSION_KEY).agg(
        F.expr("count_if(NOT stored) AS new_keys"),
        F.expr("count_if(agree) AS same_keys"),
        F.expr("count_if(landed AND stored AND NOT agree) AS changed_keys"),
        F.expr("count_if(NOT landed) AS history_only_keys"),
    )


def has_missing_value() -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in BAR_VALUE_COLUMNS))


def has_invalid_range() -> Column:
    """Return whether the open or the close is outside the bar's low-high range."""
    return (F.least("open", "close") < F.col("low")) | (
        F.greatest("open", "close") > F.col("high")
    )


def has_valid_close() -> Column:
    """Return whether the close is positive and the bar does not fail the range check. A null check result passes."""
    return (F.col("close") > 0) & ~has_invalid_range().eqNullSafe(True)


def validate_landed_rows(landed_rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add ``trade_date`` and a ``verdict``: the first validation rule that the row fails, or ``accepted``."""
    verdict = (
        F.when(F.isnull("symbol"), "missing_symbol")
        .when(F.isnull("trade_date"), "bad_date")
        .when(has_missing_value(), "missing_value")
        .when(
            F.expr(" OR ".join(f"{name} < 0" for name in BAR_VALUE_COLUMNS)),
            "negative_value",
        )
        .when(has_invalid_range(), "bad_range")
        .when(F.isnull("listed"), "unlisted")
        .otherwise(ACCEPTED)
    )
    return (
        landed_rows.join(
            get_distinct_listings(symbols).withColumn("listed", F.lit(True)),
            LISTING_KEY,
            "left",
        )
        .withColumn("trade_date", _parsed_trade_date())
        .select(*landed_rows.columns, "trade_date", verdict.alias("verdict"))
    )
