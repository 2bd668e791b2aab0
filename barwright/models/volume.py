"""Forecast each listing's volume for the next session."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.arguments import DateLike, parse_date
from barwright.functions.dates import date_literal
from barwright.operators.bars import listing_date_window, deduplicate_traded_bars
from barwright.operators.sessions import join_previous_session
from barwright.schemas import BAR_KEY
from barwright.session import materialize

# The features are the mean log volume over each of these lookback windows (in bars), and over all earlier bars.
_LOOKBACK_WINDOWS = (1, 5, 20)
# Just enough regularization to keep the fit well-defined when features are collinear, as in a very short history.
_RIDGE_PENALTY = 1e-6
_MAX_LOG_VOLUME = math.log(2**63)


def build_volume_examples(history: DataFrame) -> DataFrame:
    """Build an example for each bar whose listing traded in the previous session. ``inputs`` use only earlier bars."""

    def lagged_cumsum(lookback: int) -> Column:
        frame = listing_date_window().rowsBetween(
            Window.unboundedPreceding, -lookback - 1
        )
        return F.coalesce(F.sum("label").over(frame), F.lit(0.0))

    prior_count = F.col("seen")
    prior_sum = F.col("total_0")
    rolling_means = [
        (prior_sum - F.col(f"total_{n}")) / F.least(prior_count, F.lit(n))
        for n in _LOOKBACK_WINDOWS
    ]
    bars = (
        deduplicate_traded_bars(history, ["volume"])
        .withColumn("label", F.log("volume"))
        .withColumns({f"total_{n}": lagged_cumsum(n) for n in (0, *_LOOKBACK_WINDOWS)})
        .withColumn("seen", F.row_number().over(listing_date_window()) - 1)
    )
    return join_previous_session(bars, history, ["volume"]).select(
        *BAR_KEY,
        "prev_volume",
        "volume",
        "label",
        F.array(*rolling_means, prior_sum / prior_count).alias("inputs"),
    )


def forecast_volumes(history: DataFrame, cutoff: DateLike) -> DataFrame:
    """Fit one linear model of log volume on the examples before ``cutoff``, and forecast those on or after it."""
    examples = materialize(build_volume_examples(history)).withColumn(
        "features", array_to_vector(F.col("inputs"))
    )
    is_training = F.col("trade_date") < date_literal(parse_date(cutoff))
    train_df = examples.filter(is_training)
    if train_df.isEmpty():
        predictions = train_df.withColumn("prediction", F.lit(0.0))
    else:
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(train_df)
        predictions = model.transform(examples.filter(~is_training))
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_VOLUME)
    )
    return predictions.select(
        *BAR_KEY,
        "prev_volume",
        "volume",
        F.exp(clipped_prediction).alias("predicted_volume"),
    )
