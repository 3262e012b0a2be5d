"""Per-ticker anomaly detection on windowed return, volume and news sentiment."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tapehouse.functions.columns import clamp, finite_or_null
from tapehouse.functions.statistics import correlation, is_non_constant
from tapehouse.operators.prices import compute_window_returns, compute_window_volumes
from tapehouse.operators.windows import compute_market_sentiment
from tapehouse.sources.workspace import materialize

FACTORS = {"return": "log_return", "volume": "log_volume", "sentiment": "avg_sentiment"}

# Three jointly normal factors exceed this Mahalanobis distance in 0.1% of windows.
DEFAULT_DISTANCE_THRESHOLD = 4.03
# The distance between the 10th and the 90th percentile of a standard normal distribution.
_NORMAL_INTERDECILE_RANGE = 2.5631
# Shrink correlations towards 0 to keep the correlation matrix invertible.
_SHRINKAGE = 0.9


def compute_window_factors(bars: DataFrame, news: DataFrame) -> DataFrame:
    """Compute the three factors for each window with a return. Volume and sentiment may be null."""
    return (
        compute_window_returns(bars)
        .join(compute_window_volumes(bars), ["ticker", "window_start"], "left")
        .join(compute_market_sentiment(news), "window_start", "left")
        .select(
            "ticker",
            "window_start",
            (log("price") - log("previous_price")).alias("log_return"),
            finite_or_null(log1p("avg_volume")).alias("log_volume"),
            "avg_sentiment",
        )
    )


def fit_profiles(windows: DataFrame, min_windows: int = 20) -> DataFrame:
    """Estimate each factor's centre and spread, and the pairwise correlations, per ticker.

    Percentiles and clipped z-scores make the estimates robust to the anomalies themselves.
    """
    agg_exprs = []
    for factor, column in FACTORS.items():
        p10, median, p90 = (
            percentile_approx(column, [0.1, 0.5, 0.9])[i] for i in range(3)
        )
        spread = when(p90 > p10, (p90 - p10) / _NORMAL_INTERDECILE_RANGE).when(
            is_non_constant(column), stddev_pop(column)
        )
        agg_exprs += [
            median.alias(f"{factor}_centre"),
            spread.alias(f"{factor}_spread"),
        ]
    profiles = (
        windows.groupBy("ticker")
        .agg(*agg_exprs, count("*").alias("windows"))
        .filter(col("windows") >= min_windows)
    )
    clipped = {factor: clamp(_z_score(factor), -3.0, 3.0) for factor in FACTORS}
    correlations = [
        coalesce(_SHRINKAGE * correlation(clipped[a], clipped[b]), lit(0.0)).alias(
            f"{a}_{b}"
        )
        for a, b in combinations(FACTORS, 2)
    ]
    return (
        windows.join(profiles, "ticker").groupBy(*profiles.columns).agg(*correlations)
    )


def score_windows(windows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each window's Mahalanobis distance from its profile and the factor that deviates most."""
    x, y, z = (_z_score(factor) for factor in FACTORS)
    xy, xz, yz = (col(f"{a}_{b}") for a, b in combinations(FACTORS, 2))
    # Cholesky whitening: keep each factor's residual after regressing on the preceding factors.
    y_scale = sqrt(1 - xy * xy)
    y_resid = (y - xy * x) / y_scale
    z_on_y = (yz - xy * xz) / y_scale
    z_resid = (z - xz * x - z_on_y * y_resid) / sqrt(1 - xz * xz - z_on_y * z_on_y)
    deviations = [
        struct(F.abs(_z_score(factor)).alias("size"), lit(factor).alias("factor"))
        for factor in FACTORS
    ]
    return windows.join(profiles, "ticker").select(
        *windows.columns,
        sqrt(x * x + y_resid * y_resid + z_resid * z_resid).alias("anomaly_score"),
        greatest(*deviations)["factor"].alias("leading_factor"),
    )


def detect_anomalous_windows(
    bars: DataFrame, news: DataFrame, threshold: float = DEFAULT_DISTANCE_THRESHOLD
) -> DataFrame:
    """Return the windows whose distance from their ticker's profile exceeds ``threshold``."""
    windows = materialize(compute_window_factors(bars, news))
    return score_windows(windows, fit_profiles(windows)).filter(
        col("anomaly_score") > threshold
    )


def _z_score(factor: str) -> Column:
    """Return the factor's robust z-score, or 0 if the factor is missing or constant."""
    deviation = col(FACTORS[factor]) - col(f"{factor}_centre")
    return coalesce(try_divide(deviation, f"{factor}_spread"), lit(0.0))
