"""Maintenance jobs that correct stored data. Each is idempotent and safe to rerun after a failure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.arguments import Exchanges, parse_exchanges
from barwright.operators.bars import deduplicate_bars, filter_null_keys
from barwright.operators.loading import get_latest_deliveries
from barwright.operators.symbols import diff_symbol_lists
from barwright.session import materialize
from barwright.sources import files
from barwright.sources.partitioned import PartitionedTable
from barwright.sources.tables import HistoryTable, null_key_table


def merge_corrections(history: HistoryTable, landed_bars: DataFrame) -> None:
    """Upsert the latest delivery of each landed bar into the history."""
    history.upsert(materialize(get_latest_deliveries(landed_bars)))


def compact(history: HistoryTable, exchanges: Exchanges, null_key_root: str) -> None:
    """Deduplicate the history to one bar per key, moving rows with a null symbol or date to ``null_key_root``."""
    exchanges = parse_exchanges(exchanges)
    history.storage.finish_interrupted_rewrite()
    bars = history.read_exchanges(exchanges)
    # Partition null-key rows by the history's fingerprint so that a retry overwrites the failed run's output.
    history_fingerprint = files.fingerprint(bars.inputFiles())
    null_key_table(history.spark, null_key_root).replace(
        filter_null_keys(bars).withColumn("state", F.lit(history_fingerprint))
    )
    history.rewrite(deduplicate_bars(bars), exchanges)


def refresh_symbol_lists(
    symbols: PartitionedTable, exchanges: Exchanges, snapshot: DataFrame
) -> DataFrame:
    """Replace the exchanges' symbol lists with a new snapshot, and return each listing's change status."""
    partitions = [(exchange,) for exchange in parse_exchanges(exchanges)]
    changes = materialize(diff_symbol_lists(symbols.read(partitions), snapshot))
    current_listings = changes.filter(F.col("status") != "removed").withColumnRenamed(
        "new_company", "company"
    )
    symbols.rewrite(current_listings, partitions)
    return changes
