"""Queries that read, profile and refresh the exchange symbol lists."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.operators import profiles, symbols
from barwright.plans import maintenance
from barwright.queries import sql
from barwright.queries.restore import restore_files, create_scratch_market
from barwright.sources.dataset import EXCHANGES, Dataset, symbol_table_name
from barwright.sources.text import read_symbol_files


def symbol_master(
    spark: SparkSession, data_dir: str, view_name: str = "symbol_master"
) -> DataFrame:
    """Union both symbol lists, tagged by exchange, and register the result as a temporary view for Spark SQL."""
    Dataset(spark, data_dir).symbols().createOrReplaceTempView(view_name)
    return spark.table(view_name)


SYMBOL_MASTER_SQL = f"SELECT * FROM {sql.SYMBOLS}"


def symbol_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count, and average and maximum length of each symbol list column."""

    def profile_symbol_list(exchange: str) -> DataFrame:
        profile_df = profiles.profile_text_columns(
            Dataset(spark, data_dir).symbol_list(exchange)
        )
        return profile_df.select(
            F.lit(symbol_table_name(exchange)).alias("table_name"), "*"
        )

    return reduce(
        lambda left, right: left.union(right), map(profile_symbol_list, EXCHANGES)
    )


SYMBOL_COLUMN_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        avg(length({column})) AS avg_length, CAST(max(length({column})) AS INT) AS max_length FROM {table}"""
    for table in ("nasdaq_symbols", "nyse_symbols")
    for column in ("symbol", "company")
)


def scan_symbol_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming snapshot of the symbol lists from TSV files."""
    symbol_dirs = restore_files(
        create_scratch_market(spark),
        "symbol_lists",
        Dataset(spark, data_dir).symbol_list_lines(),
    )
    return read_symbol_files(spark, symbol_dirs)


SCAN_SYMBOL_TSV_SQL = f"SELECT * FROM {sql.NEXT_SYMBOLS}"


def refresh_symbol_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored symbol lists with the incoming snapshot, and report added, removed and renamed symbols."""
    dataset = Dataset(spark, data_dir)
    market = create_scratch_market(spark)
    market.symbols().append(dataset.symbols())
    snapshot_df = read_symbol_files(
        spark, restore_files(market, "symbol_lists", dataset.symbol_list_lines())
    )
    return maintenance.refresh_symbol_lists(market.symbols(), EXCHANGES, snapshot_df)


REFRESH_SYMBOL_LISTS_SQL = f"""
    SELECT xchange, symbol, o.company AS old_company, n.company AS new_company,
        CASE WHEN o.symbol IS NULL THEN 'added' WHEN n.symbol IS NULL THEN 'removed'
            WHEN o.company IS DISTINCT FROM n.company THEN 'renamed' ELSE 'unchanged' END AS status
    FROM {sql.LISTINGS} o
    FULL JOIN (SELECT xchange, symbol, min(company) AS company FROM {sql.NEXT_SYMBOLS}
        WHERE symbol IS NOT NULL GROUP BY ALL) n USING (xchange, symbol)"""


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings by issuer across exchanges, share classes and takeovers."""
    return symbols.group_listings_by_issuer(Dataset(spark, data_dir).symbols())


ISSUER_GROUPS_SQL = f"""
    WITH RECURSIVE names AS (
        SELECT symbol,
            translate(trim(company, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name
        FROM {sql.SYMBOLS} WHERE symbol IS NOT NULL),
    links AS (SELECT a.symbol AS one, b.symbol AS other FROM names a JOIN names b USING (name) WHERE name <> ''),
    reach AS (
        SELECT symbol, symbol AS reached FROM names
        UNION SELECT symbol, other FROM reach JOIN links ON one = reached)
    SELECT xchange, symbol, group_symbol, count(*) OVER (PARTITION BY group_symbol) AS group_size
    FROM {sql.LISTINGS} JOIN (SELECT symbol, min(reached) AS group_symbol FROM reach GROUP BY ALL) USING (symbol)"""
