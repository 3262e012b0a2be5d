"""Forecasts for a ticker's next window.

To avoid look-ahead bias, features use only the current and earlier windows. Models train only on
windows whose label was known by the cutoff, and predict for windows starting at or after it.
"""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    lit,
    log1p,
    signum,
    sin,
    unix_seconds,
    when,
)

from tapehouse.feeds import WINDOW_DURATION
from tapehouse.functions.columns import finite_or_null
from tapehouse.functions.times import DAY, HOUR, MINUTE, timestamp_literal
from tapehouse.models.training import LABEL_COLUMN, fit_and_save, with_features
from tapehouse.operators.prices import (
    get_adjacent_window_value,
    series,
    trailing_window_spec,
    compute_window_prices,
    compute_window_volumes,
    with_returns,
)
from tapehouse.operators.windows import compute_market_sentiment
from tapehouse.sources.workspace import materialize

DAILY_HARMONICS = 4
RIDGE_PENALTY = 0.005


def forecast_volume(bars: DataFrame, cutoff: datetime, model_path: str) -> DataFrame:
    """Predict the next window's log volume from the ticker's moving averages and time of day."""
    log_volume = col("log_volume")
    expanding_window = series().rangeBetween(Window.unboundedPreceding, 0)
    features = {
        "below_half_hour": avg(log_volume).over(trailing_window_spec(30 * MINUTE))
        - log_volume,
        "below_two_hours": avg(log_volume).over(trailing_window_spec(2 * HOUR))
        - log_volume,
        "below_history": avg(log_volume).over(expanding_window) - log_volume,
        **_time_of_day_features(),
    }
    volumes = compute_window_volumes(bars).withColumn("log_volume", log1p("avg_volume"))
    windows = materialize(
        with_features(
            volumes.withColumn(
                "next_log_volume", get_adjacent_window_value("log_volume", 1)
            ),
            features,
        )
    )
    examples = _build_training_examples(
        windows, list(features), col("next_log_volume") - log_volume, cutoff
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
    model = fit_and_save(
        assembler, regression, examples, model_path, blank=0.0, labels=[0.0]
    )
    forecast = coalesce(finite_or_null(log_volume), lit(0.0)) + col("prediction")
    return model.transform(_filter_from_cutoff(windows, cutoff)).select(
        "ticker",
        "window_start",
        "log_volume",
        "next_log_volume",
        forecast.alias("forecast"),
    )


def predict_direction(
    bars: DataFrame, news: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Predict the probability of a next-window price rise from sentiment, breadth and momentum."""
    return_sign = signum("window_return")
    next_price = get_adjacent_window_value("price", 1)
    prices = with_returns(compute_window_prices(bars)).withColumn(
        "went_up", when(next_price != col("price"), next_price > col("price"))
    )
    breadth = prices.groupBy("window_start").agg(avg(return_sign).alias("breadth"))
    market = breadth.join(compute_market_sentiment(news), "window_start", "left")
    signals = {
        "mood": col("avg_sentiment"),
        "breadth": col("breadth"),
        "move": return_sign,
    }
    features = {
        f"{name}_{minutes}m": avg(signal).over(trailing_window_spec(minutes * MINUTE))
        for name, signal in signals.items()
        for minutes in (5, 15, 60)
    }
    windows = materialize(with_features(prices.join(market, "window_start"), features))
    examples = _build_training_examples(
        windows, list(features), col("went_up").cast("double"), cutoff
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4)
    model = fit_and_save(
        assembler, regression, examples, model_path, blank=0.0, labels=[0.0, 1.0]
    )
    up_probability = vector_to_array(col("probability"))[1]
    return model.transform(_filter_from_cutoff(windows, cutoff)).select(
        "ticker",
        "window_start",
        "price",
        "went_up",
        up_probability.alias("up_probability"),
    )


def _time_of_day_features() -> dict[str, Column]:
    phase = (
        unix_seconds("window_start")
        % DAY.total_seconds()
        * (math.tau / DAY.total_seconds())
    )
    return {
        f"{trig_fn.__name__}_{harmonic}": trig_fn(phase * harmonic)
        for harmonic in range(1, DAILY_HARMONICS + 1)
        for trig_fn in (sin, cos)
    }


def _build_training_examples(
    windows: DataFrame, feature_cols: list[str], label: Column, cutoff: datetime
) -> DataFrame:
    """Return features and labels for labelled windows whose next window ended by the cutoff."""
    train_df = windows.filter(
        col("window_start") <= timestamp_literal(cutoff - 2 * WINDOW_DURATION)
    )
    return train_df.select(
        *feature_cols, finite_or_null(label).alias(LABEL_COLUMN)
    ).dropna(subset=LABEL_COLUMN)


def _filter_from_cutoff(windows: DataFrame, cutoff: datetime) -> DataFrame:
    return windows.filter(col("window_start") >= timestamp_literal(cutoff))
