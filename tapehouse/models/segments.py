"""K-means segmentation of tickers by trading behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tapehouse.functions.columns import (
    finite_or_null,
    is_finite,
    is_nonnegative,
    is_positive,
)
from tapehouse.functions.statistics import is_non_constant
from tapehouse.operators.picking import drop_null_keys
from tapehouse.sources.workspace import cached, materialize

MAX_ATTEMPTS = 5


def build_trading_profiles(bars: DataFrame, min_bars: int = 20) -> DataFrame:
    """Compute mean relative price range and volume per ticker with at least ``min_bars`` valid bars."""
    high, low = col("high"), col("low")
    has_range = is_finite(high) & is_finite(low) & (high > low)
    return (
        drop_null_keys(bars, "ticker")
        .filter(has_range & is_positive("close") & is_nonnegative("volume"))
        .groupBy("ticker")
        .agg(
            avg((high - low) / col("close")).alias("avg_range"),
            avg("volume").alias("avg_volume"),
            count("*").alias("bars"),
        )
        .filter(col("bars") >= min_bars)
        .drop("bars")
    )


def cluster_tickers(bars: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each trading profile a k-means ``cluster`` using standardized log-scaled features."""
    profiles = materialize(build_trading_profiles(bars))
    scaled_features = _standardize_features(
        profiles, [log("avg_range"), log1p("avg_volume")]
    )
    features_df = profiles.withColumn("features", array_to_vector(scaled_features))
    effective_k = (
        profiles.select(scaled_features).distinct().limit(num_clusters).count()
    )
    if effective_k < 2:
        return profiles.withColumn("cluster", lit(0))
    with cached(features_df):
        # Poor initialization can leave a cluster empty, so retry with a different seed.
        for seed in range(MAX_ATTEMPTS):
            kmeans = KMeans(
                predictionCol="cluster", k=effective_k, maxIter=100, seed=seed
            )
            model = kmeans.setInitSteps(2 + seed).fit(features_df)
            if all(model.summary.clusterSizes):
                break
    return model.transform(features_df).drop("features")


def _standardize_features(df: DataFrame, features: list[Column]) -> Column:
    """Return the features as an array of z-scores, using 0 for constant features."""
    values = [finite_or_null(feature) for feature in features]
    moments = df.agg(
        *[
            struct(avg(value), when(is_non_constant(value), stddev_pop(value)))
            for value in values
        ]
    ).first()
    return array(
        *[
            coalesce((value - mean) / stddev, lit(0.0)) if stddev else lit(0.0)
            for value, (mean, stddev) in zip(values, moments, strict=True)
        ]
    )
