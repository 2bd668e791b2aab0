"""Monthly aggregates, and the top-ten reports that rank listings by them.

Unlike the daily statistics, the reports include every bar regardless of volume, and use each listing's own first
and last date. Their ``change_pct`` is first minus last, so it is **positive for a decline**;
`get_gainers_and_losers` uses the conventional sign.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from barwright.functions.dates import month_label, month_start
from barwright.functions.prices import (
    exact_change_sort_keys,
    relative_change,
    rounded_percent_change,
)
from barwright.operators.bars import (
    VERSION_ORDER,
    deduplicate_bars_by_listing,
    listing_window,
    deduplicate_bars,
    filter_valid_keys,
    deduplicate_traded_bars,
    deduplicate_traded_bars_by_listing,
)
from barwright.operators.ranking import (
    get_top_movers,
    top_n_per_group,
    with_rank_counts,
)
from barwright.operators.sessions import sessions
from barwright.operators.symbols import get_distinct_listings
from barwright.schemas import BAR_VALUE_COLUMNS, LISTING_KEY
from barwright.session import materialize

TOP_N = 10
INTRADAY_PERCENT_TYPE = DecimalType(5, 2)

# The published name of each report, and the columns that follow exchange, month and symbol in its file.
HIGH_VOLUME_REPORT = "Top10HighVolumeRpt"
LOW_VOLUME_REPORT = "Top10LowVolumeRpt"
HIGH_CHANGE_REPORT = "Top10HighPrcChgMonRpt"
LOW_CHANGE_REPORT = "Top10LowPrcChgMonRpt"
HIGH_INTRADAY_CHANGE_REPORT = "Top10HighPrcChgDayRpt"
REPORT_COLUMNS = {
    HIGH_VOLUME_REPORT: ["total_volume"],
    LOW_VOLUME_REPORT: ["total_volume"],
    HIGH_CHANGE_REPORT: ["change_pct"],
    LOW_CHANGE_REPORT: ["change_pct"],
    HIGH_INTRADAY_CHANGE_REPORT: ["trade_date", "open", "close", "prcchgpct"],
}

_EXCHANGE_MONTH_KEY = ["xchange", "month"]


def _aggregate_by_month(bars: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by listing and ``month``, which is the first day of the month rather than a label."""
    return bars.groupBy("symbol", "xchange", month_start().alias("month")).agg(
        *aggregates
    )


def _with_month_label(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", month_label("month"))


def _build_report(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    count: int,
) -> DataFrame:
    top_rows = top_n_per_group(rows, _EXCHANGE_MONTH_KEY, order_by, count)
    return _with_month_label(top_rows).select(
        *_EXCHANGE_MONTH_KEY, "position", "symbol", *columns
    )


def _build_sort_order(keys: Sequence[Column], highest: bool) -> list[Column]:
    """Sort descending if ``highest``, otherwise ascending, treating nulls as the lowest values."""
    return [key.desc_nulls_last() if highest else key.asc_nulls_first() for key in keys]


def _aggregate_month_endpoints(
    history: DataFrame, version_columns: Sequence[str]
) -> DataFrame:
    """Return the first and last bar of each listing and month, as the structs ``first`` and ``last``.

    Ordering by date and then by version deduplicates keys in the same aggregation, without shuffling the bars.
    """
    negated_date = (-F.unix_date("trade_date")).alias("earliness")
    return _aggregate_by_month(
        filter_valid_keys(history),
        F.max(F.struct(negated_date, *version_columns, "trade_date")).alias("first"),
        F.max(F.struct("trade_date", *version_columns)).alias("last"),
    )


def _get_endpoint_closes(history: DataFrame) -> DataFrame:
    closes = {"first_close": F.col("first.close"), "last_close": F.col("last.close")}
    return (
        _aggregate_month_endpoints(history, ["volume", "close"])
        .withColumns(closes)
        .drop("first", "last")
    )


def _decline_pct() -> Column:
    return relative_change("first_close", "last_close", scale=-100)


def _sum_monthly_volumes(bars: DataFrame) -> DataFrame:
    return _aggregate_by_month(bars, F.sum("volume").alias("total_volume"))


def get_endpoint_bars(history: DataFrame) -> DataFrame:
    """Return each listing's full first and last bar per month, and the percent decline between their closes."""
    bar_columns = ["trade_date", *BAR_VALUE_COLUMNS]
    columns = [
        f"{end}.{name} AS {end}_{name.removeprefix('trade_')}"
        for end in ("first", "last")
        for name in bar_columns
    ]
    endpoints = _with_month_label(
        _aggregate_month_endpoints(history, VERSION_ORDER)
    ).selectExpr(*LISTING_KEY, "month", *columns)
    return endpoints.withColumn("change_pct", _decline_pct())


def get_top_changes(history: DataFrame, highest: bool, count: int = TOP_N) -> DataFrame:
    """Return the largest declines per exchange and month if ``highest``; otherwise null changes, then the largest gains."""
    decline_keys = [-key for key in exact_change_sort_keys("first_close", "last_close")]
    changes = _get_endpoint_closes(history).withColumn("change_pct", _decline_pct())
    return _build_report(
        changes,
        [*_build_sort_order(decline_keys, highest), "symbol"],
        ["change_pct"],
        count,
    )


def get_top_volumes(history: DataFrame, highest: bool, count: int = TOP_N) -> DataFrame:
    """Return the listings with the highest or lowest total volume per exchange and month."""
    order_by = [*_build_sort_order([F.col("total_volume")], highest), "symbol"]
    return _build_report(
        _sum_monthly_volumes(deduplicate_bars(history, ["volume"])),
        order_by,
        ["total_volume"],
        count,
    )


def get_top_intraday_changes(history: DataFrame, count: int = TOP_N) -> DataFrame:
    """Return the bars with the largest open-to-close gain per exchange and month. A change of 1000% or more is null."""
    change = rounded_percent_change("open", "close", INTRADAY_PERCENT_TYPE)
    bars = deduplicate_bars(history, ["open", "close"]).withColumns(
        {"month": month_start(), "prcchgpct": change}
    )
    order_by = [F.desc_nulls_last("prcchgpct"), "symbol", "trade_date"]
    return _build_report(
        bars, order_by, REPORT_COLUMNS[HIGH_INTRADAY_CHANGE_REPORT], count
    )


def build_all_reports(history: DataFrame, count: int = TOP_N) -> DataFrame:
    """Build all five reports as one table in a single pass over the bars. Columns a report does not use are null.

    Each listing is aggregated once per month and then exploded into entries for all five reports, with a rank key
    that sorts ascending in every report.
    """

    def build_rank_key(highest: bool, first_key: Column, *other_keys: Column) -> Column:
        keys = [
            F.bitwise_not(key) if highest else key
            for key in (first_key.cast("long"), *other_keys)
        ]
        return F.array((first_key.isNull() == highest).cast("long"), *keys)

    def build_entry(report_name: str, rank_key: Column, **values: Column) -> Column:
        columns = dict.fromkeys(
            column
            for report_columns in REPORT_COLUMNS.values()
            for column in report_columns
        )
        fields = (values.get(column, F.lit(None)).alias(column) for column in columns)
        return F.struct(
            F.lit(report_name).alias("report"), rank_key.alias("rank_key"), *fields
        )

    def build_intraday_entry(bar: Column) -> Column:
        values = {
            column: bar[column]
            for column in REPORT_COLUMNS[HIGH_INTRADAY_CHANGE_REPORT]
        }
        return build_entry(HIGH_INTRADAY_CHANGE_REPORT, bar["rank_key"], **values)

    change = rounded_percent_change("open", "close", INTRADAY_PERCENT_TYPE)
    bar = F.struct(
        build_rank_key(True, F.col("prcchgpct") * 100).alias("rank_key"),
        *REPORT_COLUMNS[HIGH_INTRADAY_CHANGE_REPORT],
    )
    monthly_stats = _aggregate_by_month(
        deduplicate_bars(history).withColumn("prcchgpct", change),
        F.sum("volume").alias("volume"),
        F.min_by("close", "trade_date").alias("first_close"),
        F.max_by("close", "trade_date").alias("last_close"),
        F.slice(F.sort_array(F.collect_list(bar)), 1, count).alias("best_bars"),
    )
    volume = F.col("volume")
    decline_keys = [-key for key in exact_change_sort_keys("first_close", "last_close")]
    monthly_entries = F.array(
        build_entry(
            HIGH_VOLUME_REPORT, build_rank_key(True, volume), total_volume=volume
        ),
        build_entry(
            LOW_VOLUME_REPORT, build_rank_key(False, volume), total_volume=volume
        ),
        build_entry(
            HIGH_CHANGE_REPORT,
            build_rank_key(True, *decline_keys),
            change_pct=_decline_pct(),
        ),
        build_entry(
            LOW_CHANGE_REPORT,
            build_rank_key(False, *decline_keys),
            change_pct=_decline_pct(),
        ),
    )
    exploded_entries = F.inline(
        F.concat(monthly_entries, F.transform("best_bars", build_intraday_entry))
    )
    entries = monthly_stats.select(*_EXCHANGE_MONTH_KEY, "symbol", exploded_entries)
    top_rows = top_n_per_group(
        entries,
        [*_EXCHANGE_MONTH_KEY, "report"],
        ["rank_key", "symbol", "trade_date"],
        count,
    )
    value_columns = (
        "total_volume",
        "change_pct",
        *REPORT_COLUMNS[HIGH_INTRADAY_CHANGE_REPORT],
    )
    return _with_month_label(top_rows).select(
        *_EXCHANGE_MONTH_KEY, "report", "position", "symbol", *value_columns
    )


def get_gainers_and_losers(history: DataFrame, count: int = TOP_N) -> DataFrame:
    """Return the top gainers and losers per exchange and month, among listings with a positive first and last close."""
    return _with_month_label(
        get_top_movers(
            _get_endpoint_closes(history),
            _EXCHANGE_MONTH_KEY,
            "first_close",
            "last_close",
            count,
        )
    )


def compute_volume_rollup(history: DataFrame) -> DataFrame:
    """Roll up bar counts and volume per listing and month, with exchange-month and exchange subtotals and a grand total."""
    metric_columns = ["bar_count", "traded_bar_count", "total_volume"]
    monthly_totals = _aggregate_by_month(
        deduplicate_bars_by_listing(history, ["volume"]),
        F.count("*").alias("bar_count"),
        F.count_if(F.col("volume") > 0).alias("traded_bar_count"),
        F.sum("volume").alias("total_volume"),
    )
    level = (
        F.when(F.grouping("xchange") == 1, "all")
        .when(F.grouping("month") == 1, "exchange")
        .when(F.grouping("symbol") == 1, "exchange_month")
        .otherwise("symbol_month")
    )
    return (
        _with_month_label(monthly_totals)
        .rollup(*_EXCHANGE_MONTH_KEY, "symbol")
        .agg(
            level.alias("level"), *(F.sum(name).alias(name) for name in metric_columns)
        )
        .select("level", *_EXCHANGE_MONTH_KEY, "symbol", *metric_columns)
    )


def compute_volume_rank_changes(history: DataFrame) -> DataFrame:
    """Rank all of an exchange's listings by traded volume each month, and compare with the previous month."""
    monthly_volumes = materialize(
        _sum_monthly_volumes(deduplicate_traded_bars_by_listing(history, ["volume"]))
    )
    month_window = listing_window().orderBy("month")
    is_consecutive = F.lag("month").over(month_window) == F.add_months("month", -1)
    return (
        with_rank_counts(monthly_volumes, _EXCHANGE_MONTH_KEY, "total_volume")
        .withColumn("volume_rank", F.col("rows_above") + 1)
        .withColumn(
            "previous_rank",
            F.when(is_consecutive, F.lag("volume_rank").over(month_window)),
        )
        .withColumn("places_gained", F.col("previous_rank") - F.col("volume_rank"))
        .transform(_with_month_label)
        .select(
            *LISTING_KEY,
            "month",
            "total_volume",
            "volume_rank",
            "previous_rank",
            "places_gained",
        )
    )


def get_month_end_quotes(history: DataFrame, symbols: DataFrame) -> DataFrame:
    """Forward-fill every listed symbol's last traded close to each of its exchange's month ends, with no age limit."""
    quotes = _aggregate_by_month(
        deduplicate_traded_bars(history, ["close"]).filter(F.col("close").isNotNull()),
        F.max("trade_date").alias("quote_date"),
        F.max_by("close", "trade_date").alias("close"),
    )
    exchange_months = (
        sessions(history)
        .groupBy("xchange")
        .agg(F.collect_set(month_start()).alias("months"))
    )
    listing_months = get_distinct_listings(symbols).join(
        F.broadcast(exchange_months), "xchange"
    )
    listing_months = listing_months.select(
        *LISTING_KEY, F.explode("months").alias("month")
    )

    running_window = (
        listing_window()
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = [
        F.last(name, ignorenulls=True).over(running_window).alias(name)
        for name in ("quote_date", "close")
    ]
    return (
        listing_months.join(quotes, [*LISTING_KEY, "month"], "left")
        .select(*LISTING_KEY, F.last_day("month").alias("month_end"), *forward_filled)
        .withColumn("age_days", F.datediff("month_end", "quote_date"))
    )
