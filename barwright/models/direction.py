"""Predict the probability that a listing closes higher in the next session."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.arguments import DateLike, parse_date
from barwright.functions.dates import date_literal
from barwright.operators.bars import listing_date_window
from barwright.operators.returns import compute_daily_returns
from barwright.schemas import BAR_KEY
from barwright.session import materialize

# The daily return feature, in percent, is clipped to this magnitude so that feed errors cannot distort the fit.
_MAX_ABS_RETURN = 10.0


def build_direction_examples(history: DataFrame) -> DataFrame:
    """Build ``inputs`` for each bar with a return, labelled with ``went_up`` if the next session also has a return."""
    date_window = listing_date_window()
    has_next_session = F.lead("previous_session").over(date_window) == F.col(
        "trade_date"
    )
    clipped_return = F.greatest(
        F.least(F.col("daily_return") * 100, F.lit(_MAX_ABS_RETURN)),
        F.lit(-_MAX_ABS_RETURN),
    )
    return compute_daily_returns(history).select(
        *BAR_KEY,
        F.array(clipped_return, F.log(F.col("volume") / F.col("prev_volume"))).alias(
            "inputs"
        ),
        F.when(has_next_session, F.lead("trade_date").over(date_window)).alias(
            "next_session"
        ),
        F.when(has_next_session, F.lead("daily_return").over(date_window) > 0).alias(
            "went_up"
        ),
    )


def forecast_directions(history: DataFrame, cutoff: DateLike) -> DataFrame:
    """Fit one logistic regression on the labels known before ``cutoff``, and score the bars on or after it.

    The fit minimizes the summed log loss plus half the squared L2 norm of the weights. The result is empty unless
    the training set contains both classes.
    """
    cutoff_date = date_literal(parse_date(cutoff))
    examples = materialize(build_direction_examples(history)).withColumn(
        "features", array_to_vector(F.col("inputs"))
    )
    train_df = examples.filter(F.col("next_session") < cutoff_date).withColumn(
        "label", F.col("went_up").cast("double")
    )
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("went_up")
    ).first()
    if num_positives in (0, num_examples):
        return examples.limit(0).select(
            *BAR_KEY, "went_up", F.lit(0.0).alias("probability_up")
        )

    # Spark averages the loss, so the penalty is divided by the number of examples too.
    model = LogisticRegression(
        regParam=1 / num_examples, standardization=False, tol=1e-14
    ).fit(train_df)
    predictions = model.transform(examples.filter(F.col("trade_date") >= cutoff_date))
    return predictions.select(
        *BAR_KEY,
        "went_up",
        vector_to_array(F.col("probability"))[1].alias("probability_up"),
    )
