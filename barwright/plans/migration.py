"""Migrate statistics that exist only as published text records because their source bars are no longer retained."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.arguments import Exchanges, parse_exchanges
from barwright.functions.parsing import parse_iso_date
from barwright.functions.records import statistics_columns
from barwright.plans.steps import step
from barwright.schemas import BAR_KEY, RECORD_LINES_SCHEMA
from barwright.session import ScratchSpace
from barwright.sources.catalog import MarketCatalog
from barwright.sources.partitioned import PartitionedTable
from barwright.sources.tables import rejected_record_table
from barwright.sources.text import RECORD_FORMAT, record_rejection_reason


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Return each line with its ``symbol``, ``volume`` and rejection reason (``fault``, null for valid lines)."""
    annotated_lines = lines.withColumns(
        {"fault": record_rejection_reason(), "text": F.col("line")}
    )
    key_error = F.when(F.isnull("symbol"), "missing_symbol").when(
        F.expr(parse_iso_date("trade_date")).isNull(), "bad_date"
    )
    return RECORD_FORMAT.parse(annotated_lines, skip_blank=False).select(
        *BAR_KEY,
        "volume",
        F.col("text").alias("line"),
        F.coalesce("fault", key_error).alias("fault")
    )


def migrate_records(
    records: PartitionedTable,
    exchanges: Exchanges,
    statistics: PartitionedTable,
    catalog: MarketCatalog,
    rejected_root: str,
    table_name: str = "daily_statistics",
) -> PartitionedTable:
    """Write and register a ``statistics`` partition for each exchange-day that has valid ``records``.

    Lines are deduplicated per symbol and partition, keeping the maximum by volume and then by text. The source records
    and all other exchange-days are unchanged. Returns the table of rejected lines, with the reason in ``fault``.
    """
    exchanges = parse_exchanges(exchanges)
    partitions = [
        partition for partition in records.partitions() if partition[0] in exchanges
    ]
    rejected_table = rejected_record_table(records.spark, rejected_root)
    with ScratchSpace(records.spark) as scratch:
        with step("read records"):
            validated_lines = scratch.store(_validate_lines(records.read(partitions)))
            valid_lines = validated_lines.filter("fault IS NULL")
            max_line_per_key = valid_lines.groupBy(*BAR_KEY).agg(
                F.max(F.struct("volume", "line"))["line"].alias("line")
            )
            deduplicated_lines = scratch.store(
                max_line_per_key.select(*RECORD_LINES_SCHEMA.names)
            )
        with step("set other lines aside"):
            superseded_lines = (
                valid_lines.select(*deduplicated_lines.columns)
                .exceptAll(deduplicated_lines)
                .withColumn("fault", F.lit("superseded"))
            )
            invalid_lines = validated_lines.filter("fault IS NOT NULL").select(
                *superseded_lines.columns
            )
            rejected_table.replace(invalid_lines.union(superseded_lines), partitions)
        with step("write statistics"):
            statistics.replace(
                RECORD_FORMAT.parse(deduplicated_lines).select(*statistics_columns())
            )
    with step("register partitions"):
        catalog.declare_table(table_name, statistics)
        catalog.register_all(table_name)
    return rejected_table
