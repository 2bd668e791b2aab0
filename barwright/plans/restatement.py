"""Restate stored statistics when late bars arrive for days that are already published."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwright.functions.dates import (
    get_days_outside_ranges,
    in_date_ranges,
    get_date_ranges,
    extend_date_ranges,
)
from barwright.operators.bars import filter_valid_keys, filter_traded_rows
from barwright.operators.joins import build_lookup_table
from barwright.operators.sessions import (
    HORIZON_DAYS,
    create_calendar,
    collect_exchange_days,
)
from barwright.operators.statistics import rolling_statistics, statistics_changes
from barwright.plans.load import new_bars
from barwright.schemas import BAR_KEY, LISTING_KEY, TEXT_TYPE, schema
from barwright.session import ScratchSpace
from barwright.sources import files
from barwright.sources.partitioned import PartitionedTable
from barwright.sources.tables import HistoryTable, list_partitions_in_spans

# A broadcast hash table with this many listings takes about 100 MB.
_MAX_BROADCAST_LISTINGS = 1_000_000


def compute_statistics_changes(
    added_bars: DataFrame,
    history: HistoryTable,
    statistics: PartitionedTable,
    first_dates: Mapping[str, date] | None = None,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Diff the stored statistics against those recomputed with ``added_bars``, from ``first_dates`` onward.

    A bar affects only its own listing, for ``HORIZON_DAYS`` from its date. An exchange is fully recomputed only where
    a bar creates a new session, which shifts all anchors, and on unpublished days, so that no day is ever partially
    stored. ``added_bars`` is read more than once. If ``scratch`` is given, the result is only valid while it is open.
    """
    traded_bars = filter_traded_rows(added_bars)
    added_days = collect_exchange_days(traded_bars)
    affected_ranges = {
        exchange: (start, last)
        for exchange, (first, last) in extend_date_ranges(
            get_date_ranges(added_days), after=HORIZON_DAYS
        ).items()
        if (start := max(first, (first_dates or {}).get(exchange, first))) <= last
    }
    published_partitions = set(list_partitions_in_spans(statistics, affected_ranges))
    stored_stats = statistics.read(published_partitions)
    if not affected_ranges:
        return statistics_changes(stored_stats, stored_stats)

    input_ranges = extend_date_ranges(affected_ranges, before=HORIZON_DAYS)
    existing_sessions = history.sessions(input_ranges)
    new_sessions = set(added_days).difference(existing_sessions)
    anchor_shift_bounds = [
        (exchange, bound)
        for exchange, date_range in extend_date_ranges(
            get_date_ranges(new_sessions), after=HORIZON_DAYS
        ).items()
        for bound in date_range
    ]
    unpublished_days = [
        (exchange, day)
        for exchange, day in existing_sessions
        if day >= affected_ranges[exchange][0]
        and (exchange, str(day)) not in published_partitions
    ]
    full_recompute_ranges = get_date_ranges(anchor_shift_bounds + unpublished_days)
    all_sessions = [*existing_sessions, *new_sessions]
    calendar = create_calendar(history.spark, all_sessions)
    # End each range at the latest session: shorter ranges let more old bars be pre-aggregated before windowing.
    output_ranges = {
        exchange: (affected_ranges[exchange][0], last)
        for exchange, (_, last) in get_date_ranges(all_sessions).items()
        if exchange in affected_ranges
    }

    # Bars needed for a full recompute bypass the join on affected listings.
    incremental_days = get_days_outside_ranges(
        existing_sessions,
        extend_date_ranges(full_recompute_ranges, before=HORIZON_DAYS),
    )
    bars = history.read(
        get_date_ranges(set(existing_sessions).difference(incremental_days))
    ).unionByName(traded_bars)
    # Per-listing filtering only applies to published days that are not fully recomputed. A batch of new sessions has none.
    if not get_days_outside_ranges(
        [(exchange, date.fromisoformat(day)) for exchange, day in published_partitions],
        full_recompute_ranges,
    ):
        return statistics_changes(
            stored_stats, rolling_statistics(bars, output_ranges, calendar)
        )

    date_bounds = F.min("trade_date").alias("earliest"), F.date_add(
        F.max("trade_date"), HORIZON_DAYS
    ).alias("latest")
    listing_ranges = build_lookup_table(traded_bars, LISTING_KEY, *date_bounds).filter(
        ~(
            in_date_ranges(full_recompute_ranges, "earliest")
            & in_date_ranges(full_recompute_ranges, "latest")
        )
    )
    scratch = scratch or ScratchSpace(history.spark)
    listing_ranges = scratch.store(listing_ranges)
    # Without a broadcast hint, Spark shuffles the history before it learns that the other side of the join is small.
    if listing_ranges.count() <= _MAX_BROADCAST_LISTINGS:
        listing_ranges = F.broadcast(listing_ranges)

    def filter_affected_rows(df: DataFrame, lookback_days: int = 0) -> DataFrame:
        in_listing_range = (F.datediff("earliest", "trade_date") <= lookback_days) & (
            F.col("trade_date") <= F.col("latest")
        )
        return (
            df.join(listing_ranges, LISTING_KEY, "left")
            .filter(in_listing_range | in_date_ranges(full_recompute_ranges))
            .select(*df.columns)
        )

    if incremental_days:
        # Computing the statistics scans the bars up to three times, so materialize the affected listings' bars first.
        bars = bars.unionByName(
            scratch.store(
                filter_affected_rows(
                    filter_traded_rows(history.read_days(incremental_days)),
                    lookback_days=HORIZON_DAYS,
                )
            )
        )
    return statistics_changes(
        filter_affected_rows(stored_stats),
        filter_affected_rows(rolling_statistics(bars, output_ranges, calendar)),
    )


def apply_changes(statistics: PartitionedTable, changes: DataFrame) -> None:
    """Apply ``changes`` by rewriting the affected exchange-day partitions. This is idempotent."""
    if changed_days := collect_exchange_days(changes):
        unchanged_rows = statistics.read(changed_days).join(
            changes, BAR_KEY, "left_anti"
        )
        statistics.rewrite(
            unchanged_rows.unionByName(
                changes.filter("change_type != 'removed'").drop("change_type")
            ),
            changed_days,
        )


def restate(
    history: HistoryTable,
    statistics: PartitionedTable,
    landed_bars: DataFrame,
    log_root: str,
) -> DataFrame:
    """Load late-arriving bars, restate the stored statistics they affect, and return the changed rows.

    A bar is late if it is missing from the history and dated on or before its exchange's latest stored date. Changes
    are logged first under ``log_root``, partitioned by the history's fingerprint, and the bars are appended last. A
    retry before that append still sees the bars as late, completes the restatement, and also reports the changes made
    by the interrupted run.
    """
    history.storage.finish_interrupted_rewrite()
    history_fingerprint = files.fingerprint(history.read().inputFiles())
    loaded_ranges = {
        exchange: (date.min, latest_date)
        for exchange, latest_date in history.newest_dates().items()
    }
    with ScratchSpace(history.spark) as scratch:
        late_bars = scratch.store(
            new_bars(
                history,
                filter_valid_keys(landed_bars).filter(in_date_ranges(loaded_ranges)),
            )
        )
        changes = scratch.store(
            compute_statistics_changes(late_bars, history, statistics, scratch=scratch)
        )
        change_log = PartitionedTable(
            history.spark,
            log_root,
            StructType([*changes.schema, *schema(state=TEXT_TYPE)]),
            ["state"],
        )
        log_entries = changes.withColumn("state", F.lit(history_fingerprint))
        if (history_fingerprint,) in change_log.partitions():
            previous_entries = change_log.read([(history_fingerprint,)]).join(
                changes, BAR_KEY, "left_anti"
            )
            change_log.rewrite(previous_entries.unionByName(log_entries))
        else:
            change_log.append(log_entries)
        apply_changes(statistics, changes)
        history.append(late_bars)
    return change_log.read([(history_fingerprint,)]).drop("state")
