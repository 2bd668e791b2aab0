"""Machine learning queries for forecasting, clustering and anomaly scoring."""

from pyspark.sql import DataFrame, SparkSession

from barwright.models.bad_bars import score_bars
from barwright.models.clusters import cluster_listings
from barwright.models.direction import forecast_directions
from barwright.models.volume import forecast_volumes
from barwright.operators.loading import normalize_landed_rows
from barwright.queries.defaults import TRAINING_CUTOFF
from barwright.sources.dataset import Dataset


def next_session_volume_model(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Return actual and forecast volume for each bar from the cutoff onward. Forecasts use only earlier bars."""
    return forecast_volumes(Dataset(spark, data_dir).history(), cutoff)


def next_session_direction_model(
    spark: SparkSession, data_dir: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Return the probability of a higher next-session close, and the outcome, for each bar from the cutoff onward."""
    return forecast_directions(Dataset(spark, data_dir).history(), cutoff)


def symbol_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings into five clusters by price level, liquidity and trading regularity."""
    return cluster_listings(Dataset(spark, data_dir).history())


def bad_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each landed row is to be a feed error rather than a real price move, with the reason."""
    dataset = Dataset(spark, data_dir)
    return score_bars(normalize_landed_rows(dataset.landed_rows()), dataset.history())
