"""Operators for exchange symbol lists. The lists grow with the market, so no broadcast hints are used here."""

from collections.abc import Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.components import find_connected_components
from barwright.operators.joins import build_lookup_table
from barwright.schemas import LISTING_KEY


def union_exchange_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-exchange tables, adding the exchange as a leading ``xchange`` column."""
    tagged_dfs = (
        df.select(F.lit(exchange).alias("xchange"), "*")
        for exchange, df in tables.items()
    )
    return reduce(lambda left, right: left.unionByName(right), tagged_dfs)


def get_distinct_listings(symbols: DataFrame) -> DataFrame:
    """Return each exchange's distinct non-null symbols."""
    return build_lookup_table(symbols.filter(F.col("symbol").isNotNull()), LISTING_KEY)


def get_company_names(symbols: DataFrame) -> DataFrame:
    """Return one row per listing, with its lexicographically smallest company name."""
    by_listing = symbols.filter(F.col("symbol").isNotNull()).groupBy(*LISTING_KEY)
    return by_listing.agg(F.min("company").alias("company"))


def diff_symbol_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two symbol list snapshots, classifying each listing as added, removed, renamed or unchanged."""

    def prepare_snapshot(symbols: DataFrame, label: str) -> DataFrame:
        company_names = get_company_names(symbols).withColumnRenamed(
            "company", f"{label}_company"
        )
        return company_names.withColumn(f"in_{label}", F.lit(True))

    status = (
        F.when(F.isnull("in_old"), "added")
        .when(F.isnull("in_new"), "removed")
        .when(F.equal_null("old_company", "new_company"), "unchanged")
        .otherwise("renamed")
    )
    joined = prepare_snapshot(old, "old").join(
        prepare_snapshot(new, "new"), LISTING_KEY, "full"
    )
    return joined.select(
        *LISTING_KEY, "old_company", "new_company", status.alias("status")
    )


def group_listings_by_issuer(symbols: DataFrame) -> DataFrame:
    """Group listings into connected components linked by shared symbols or company names.

    Names are matched after trimming, ignoring ASCII case. Each group is identified by its smallest
    symbol. Each symbol is linked only to the smallest symbol with the same name, so the edge count for a
    common name is linear rather than quadratic in the number of symbols.
    """
    normalized_name = F.translate(F.trim("company"), ascii_lowercase, ascii_uppercase)
    symbol_names = symbols.select("symbol", normalized_name.alias("name"))
    symbol_names = symbol_names.filter(
        F.col("symbol").isNotNull() & (F.col("name") != "")
    )
    min_symbol_by_name = build_lookup_table(
        symbol_names, ["name"], F.min("symbol").alias("first_holder")
    )
    components = find_connected_components(
        symbol_names.join(min_symbol_by_name, "name").select("symbol", "first_holder")
    )

    grouped = (
        get_distinct_listings(symbols)
        .join(components.withColumnRenamed("node", "symbol"), "symbol", "left")
        .select(*LISTING_KEY, F.coalesce("root", "symbol").alias("group_symbol"))
    )
    group_sizes = build_lookup_table(
        grouped, ["group_symbol"], F.count("*").alias("group_size")
    )
    return grouped.join(group_sizes, "group_symbol").select(
        *LISTING_KEY, "group_symbol", "group_size"
    )
