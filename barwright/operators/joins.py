"""Helpers for joining raw rows with skewed join keys to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_lookup_table(
    df: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key, with any ``aggregates``, in a form that allows skew join optimization.

    Adaptive query execution broadcasts the table if it turns out to be small. Otherwise it splits the skewed
    partitions of the other side, but only when both sides are shuffled for the join itself. A plain
    ``groupBy(key_columns)`` would let the join reuse its output partitioning and prevent that; grouping by a
    struct of the key columns does not.
    """
    key_struct = F.struct(*key_columns).alias("packed_key")
    grouped = (
        df.groupBy(key_struct).agg(*aggregates)
        if aggregates
        else df.select(key_struct).distinct()
    )
    return grouped.select("packed_key.*", *grouped.columns[1:])
