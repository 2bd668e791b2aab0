"""Cluster listings by price level, liquidity and trading frequency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.prices import to_cents
from barwright.operators.bars import deduplicate_traded_bars
from barwright.schemas import LISTING_KEY
from barwright.session import materialize

FEATURE_COLUMNS = ["log_close", "log_volume", "bar_count"]
_NUM_RESTARTS = 10


def build_listing_features(history: DataFrame) -> DataFrame:
    return (
        deduplicate_traded_bars(history, ["close", "volume"])
        .filter(F.col("close") > 0)
        .groupBy(*LISTING_KEY)
        .agg(
            F.log(F.avg(to_cents("close")) / 100).alias("log_close"),
            F.log(F.avg("volume")).alias("log_volume"),
            F.count("*").alias("bar_count"),
        )
    )


def cluster_listings(
    history: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each listing a ``cluster`` by running k-means on its standardized features.

    K-means can leave a cluster empty even with enough distinct points, in which case it is restarted with a new seed.
    """
    features = materialize(build_listing_features(history))
    num_clusters = min(
        num_clusters, features.select(*FEATURE_COLUMNS).distinct().count()
    )
    if num_clusters < 2:
        return features.withColumn("cluster", F.lit(0))

    vectors = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="traits").transform(
        features
    )
    vectors = (
        StandardScaler(inputCol="traits", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    for attempt in range(_NUM_RESTARTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=300,
            tol=2e-3,
        )
        model = kmeans.setPredictionCol("cluster").fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(vectors).select(
                *LISTING_KEY, *FEATURE_COLUMNS, "cluster"
            )
    raise RuntimeError(
        f"k-means filled fewer than {num_clusters} clusters in {_NUM_RESTARTS} attempts"
    )
