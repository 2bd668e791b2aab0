"""Tests for physical plan properties that results on small datasets cannot reveal."""

import re

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright import queries
from barwright.operators import bars as bar_operators
from barwright.operators import peers
from barwright.operators.monthly import build_all_reports, compute_volume_rollup
from barwright.operators.quality import find_unlisted_rows
from barwright.operators.returns import find_return_outliers, get_daily_movers
from barwright.operators.signals import find_new_highs_and_lows
from barwright.schemas import SYMBOLS_SCHEMA
from barwright.sources import tables
from barwright.sources.dataset import Dataset
from tests.support import (
    make_bar,
    list_data_files,
    collect_sorted_rows,
    table,
    make_bars_from_returns,
    weekdays,
)

# Queries whose entire computation is captured in the plan they return.
ANALYSES = """
    daily_statistics full_history_statistics session_anchors range_52w_with_dates trailing_volume_totals quote_sheet
    month_endpoint_bars top_month_change_high top_month_volume_low top_intraday_change month_gainers_and_losers
    month_volume_rollup month_end_quotes weekly_and_monthly_bars previous_session_returns monthly_volatility
    market_breadth daily_top_movers dual_listed_spreads max_drawdown new_52w_highs_lows moving_average_crossovers
    unusual_volume_days exponential_moving_averages share_splits unlisted_symbol_bars duplicate_bar_keys
    missing_session_gaps session_completeness idle_listed_symbols reconcile_landing_with_history normalize_landing
    approx_active_symbols approx_volume_quantiles repairable_bars scan_landing_csv scan_statistics_text
""".split()
# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8_000


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_partial_deduplication_and_top_n_limit_run_before_shuffle(
    spark, sample_data, plan_of
):
    plan = plan_of(queries.monthly.top_month_volume_high(spark, sample_data))
    assert "partial_max(volume" in plan
    assert "row_number(), 10, Partial" in plan
    assert (
        "ReadSchema: struct<xchange:string,symbol:string,trade_date:date,volume:bigint>"
        in plan
    )


def test_trailing_volumes_push_down_start_date_filter(spark, sample_data, plan_of):
    plan = plan_of(queries.statistics.trailing_volume_totals(spark, sample_data))
    assert (
        plan.count("PushedFilters") == 1
        and "GreaterThanOrEqual(trade_date,2017-01-03)" in plan
    )


def test_all_monthly_reports_share_single_scan(spark, sample_data, plan_of):
    assert (
        plan_of(
            build_all_reports(Dataset(spark, sample_data).history()), "simple"
        ).count("FileScan")
        == 1
    )


def test_outlier_clipping_uses_single_arrow_udf(spark, plan_of):
    plan = plan_of(
        find_return_outliers(
            table(
                spark,
                make_bars_from_returns("A", weekdays("2016-01-04", 5), [0.01] * 5),
            )
        ),
        "simple",
    )
    assert re.findall(r"\w*(?:Python|Pandas)\w*", plan) == ["ArrowEvalPython"]


def test_skewed_peer_buckets_are_split_by_additional_hyperplanes(spark, monkeypatch):
    rng = np.random.default_rng(1)
    days = weekdays("2016-01-04", 45)
    sector_returns = rng.normal(0, 0.02, 45) + rng.normal(0, 0.009, (200, 45))
    history_df = table(
        spark,
        [
            row
            for i, returns in enumerate(sector_returns)
            for row in make_bars_from_returns(f"S{i}", days, returns)
        ],
    )
    original_chunked = peers._chunked
    bucket_sizes = []

    def record_bucket_sizes(members: DataFrame, tile_rows: int) -> DataFrame:
        bucket_sizes.append(
            dict(collect_sorted_rows(members.groupBy("bucket").count()))
        )
        return original_chunked(members, tile_rows)

    monkeypatch.setattr(peers, "_chunked", record_bucket_sizes)
    peers.find_correlated_peers(history_df, tile_rows=5)
    sizes_before, sizes_after, _ = bucket_sizes
    skewed_buckets = {
        bucket: size for bucket, size in sizes_before.items() if size >= 80
    }
    sub_bucket_sizes = [
        size for bucket, size in sizes_after.items() if bucket not in sizes_before
    ]
    assert skewed_buckets and not skewed_buckets.keys() & sizes_after.keys()
    assert (
        np.average(sub_bucket_sizes, weights=sub_bucket_sizes)
        < np.mean([*skewed_buckets.values()]) / 2
    )


def test_hot_symbol_uses_skew_join_when_symbol_lists_cannot_be_broadcast(
    spark, settings, plan_of
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    symbol_col = F.when(F.col("id") < 50, F.col("id").cast("string")).otherwise("HOT")
    history_df = spark.range(0, 100_000, 1, 8).select(
        F.lit("NYSE").alias("xchange"), symbol_col.alias("symbol"), "id"
    )
    unlisted_df = find_unlisted_rows(
        history_df, table(spark, [("NYSE", "HOT", None)] * 2, SYMBOLS_SCHEMA)
    )
    assert len(unlisted_df.collect()) == 50
    assert "skew=true" in plan_of(unlisted_df)


def create_constant_return_bars(spark, num_listings: int) -> DataFrame:
    days = weekdays("2016-01-04", 10)
    return table(
        spark,
        [
            row
            for i in range(num_listings)
            for row in make_bars_from_returns(f"S{i}", days, [0.01] * 10)
        ],
    )


def test_skewed_symbol_is_deduplicated_before_partitioning_by_listing(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(bar_operators, "_ROWS_PER_TASK", 200)
    duplicates = [
        make_bar("HOT", "2016-01-04", i % 7 or None, i % 5 or None) for i in range(100)
    ]
    duplicates += [
        make_bar("S0", "2016-01-04", None, 200),
        make_bar("HOT", None),
        make_bar(None, "2016-01-04"),
    ]
    history_df = create_constant_return_bars(spark, 3).union(table(spark, duplicates))
    deduplicated_df = bar_operators.deduplicate_bars_by_listing(history_df)
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        bar_operators.deduplicate_bars(history_df)
    )
    assert re.search(
        r"hashpartitioning\(symbol#\d+, trade_date#", plan_of(deduplicated_df)
    )


def test_rescans_only_exchange_partition_with_skewed_listing(
    spark, market, plan_of, monkeypatch
):
    monkeypatch.setattr(bar_operators, "_ROWS_PER_TASK", 200)
    history_table = market.history()
    duplicates = [make_bar("HOT", "2016-01-04", volume=i) for i in range(30)]
    history_table.append(
        table(spark, duplicates + [make_bar("HOT", "2016-01-04", xchange="NASDAQ")] * 2)
    )
    deduplicated_df = bar_operators.deduplicate_bars_by_listing(history_table.read())
    assert re.search(
        r"PartitionFilters: \[\(xchange#\d+ <=> NYSE\)\]", plan_of(deduplicated_df)
    )
    assert collect_sorted_rows(deduplicated_df) == [
        make_bar("HOT", "2016-01-04", xchange="NASDAQ"),
        duplicates[-1],
    ]


@pytest.mark.parametrize(
    "crowded", [[], ["NYSE"], [None], ["NYSE", "NASDAQ", None]], ids=str
)
def test_deduplication_preserves_bars_regardless_of_which_exchanges_are_skewed(
    spark, monkeypatch, crowded
):
    monkeypatch.setattr(bar_operators, "_ROWS_PER_TASK", 200)
    base_bars = [
        make_bar(symbol, "2016-01-04", xchange=exchange)
        for symbol in ("HOT", None)
        for exchange in ("NYSE", "NASDAQ", None)
    ]
    skewed_bars = [
        make_bar("HOT", "2016-01-05", None, i or None, exchange)
        for exchange in crowded
        for i in range(30)
    ]
    history_df = table(spark, base_bars * 2 + skewed_bars)
    assert collect_sorted_rows(
        bar_operators.deduplicate_bars_by_listing(history_df)
    ) == collect_sorted_rows(bar_operators.deduplicate_bars(history_df))
    assert (
        collect_sorted_rows(
            bar_operators.deduplicate_bars_by_listing(history_df.limit(0))
        )
        == []
    )


def test_statistics_table_is_smaller_than_default_parquet_encoding(spark, tmp_path):
    statistics_table = tables.statistics_table(spark, str(tmp_path / "packed"))
    key_columns = {
        "xchange": F.lit("NYSE"),
        "symbol": F.col("id"),
        "trade_date": F.lit("2017-02-01"),
    }
    columns = [
        key_columns.get(field.name, F.rand(seed) * 300)
        .cast(field.dataType)
        .alias(field.name)
        for seed, field in enumerate(statistics_table.schema)
    ]
    statistics_df = spark.range(0, 10_000, 1, 1).select(*columns)
    statistics_table.replace(statistics_df)
    statistics_df.write.parquet(str(tmp_path / "plain"))
    packed_bytes, plain_bytes = (
        sum(path.stat().st_size for path in list_data_files(tmp_path / name))
        for name in ("packed", "plain")
    )
    assert packed_bytes < 0.7 * plain_bytes
    assert collect_sorted_rows(statistics_table.read()) == collect_sorted_rows(
        statistics_df
    )


@pytest.fixture
def tasks_of(spark, plan_of, monkeypatch):
    """Return a function that gets an analysis's shuffle partition counts for 800 and 2,400 bars at 100 rows per task."""
    monkeypatch.setattr(bar_operators, "_ROWS_PER_TASK", 100)

    def get_partition_counts(analysis) -> list[int]:
        plans = "".join(
            plan_of(analysis(create_constant_return_bars(spark, num_listings)))
            for num_listings in (80, 240)
        )
        return [
            int(num_partitions)
            for num_partitions in re.findall(
                r"hashpartitioning\(symbol#[^)]*, (\d+)\)", plans
            )
        ]

    return get_partition_counts


def test_new_highs_shuffle_partitions_scale_with_row_count(tasks_of):
    assert tasks_of(find_new_highs_and_lows) == [8, 24]


def test_daily_movers_shuffle_partitions_scale_with_row_count(tasks_of):
    assert tasks_of(get_daily_movers) == [8, 24]


def test_volume_rollup_shuffle_partitions_scale_with_row_count(tasks_of):
    assert tasks_of(compute_volume_rollup) == [8, 24]
