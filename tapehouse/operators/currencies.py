"""Currency conversion using as-of rates, window averages and multi-hop routes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    map_from_entries,
    max_by,
    struct,
    try_divide,
    try_element_at,
)

from tapehouse.feeds import STOCK_CURRENCY
from tapehouse.functions.columns import is_finite, is_positive
from tapehouse.functions.times import HOUR, floor_time
from tapehouse.operators.asof import asof_join
from tapehouse.operators.picking import drop_null_keys, union_all
from tapehouse.operators.prices import POLL_KEY, filter_priced_bars
from tapehouse.operators.quantiles import compute_exact_percentiles
from tapehouse.operators.windows import fx_windows, stock_windows
from tapehouse.sources.workspace import materialize

REPORTING_CURRENCIES = ("EUR", "GBP", "JPY", "CHF")
BASIS_POINT = 1e-4
MAX_SPREADS, MIN_DEVIATION = 5.0, 0.005


def filter_valid_quotes(rates: DataFrame) -> DataFrame:
    """Keep quotes with both currency codes, an event time and a finite positive rate."""
    return drop_null_keys(rates, "base", "target", "event_time").filter(
        is_positive("rate")
    )


def find_outlier_quotes(
    rates: DataFrame,
    iqr_multiplier: float = MAX_SPREADS,
    min_deviation: float = MIN_DEVIATION,
) -> DataFrame:
    """Find non-positive quotes and outliers from their pair's hourly median of positive rates.

    The threshold is ``iqr_multiplier`` times the hourly interquartile range (IQR), so it is tighter
    for low-volatility pairs. It is never below ``min_deviation`` times the median.
    """
    group_keys = ["base", "target", "hour_start"]
    quotes = (
        drop_null_keys(rates, "base", "target", "event_time")
        .filter(is_finite("rate"))
        .withColumn("hour_start", floor_time("event_time", HOUR))
    )
    counts = materialize(
        filter_valid_quotes(quotes).groupBy(*group_keys, "rate").count()
    )
    rate_bucket = floor(log("rate") / BASIS_POINT)
    percentiles = {"low": 25, "median_rate": 50, "high": 75}
    quartiles = compute_exact_percentiles(
        counts, group_keys, "rate", percentiles, rate_bucket
    )
    rate, median = col("rate"), col("median_rate")
    threshold = greatest(
        iqr_multiplier * (col("high") - col("low")), min_deviation * median
    )
    return (
        quotes.join(materialize(quartiles), group_keys, "left")
        .filter((rate <= 0) | (F.abs(rate - median) > threshold))
        .select(
            "base",
            "target",
            "event_time",
            rate,
            median,
            (rate / median).alias("rate_ratio"),
        )
    )


def convert_closes(
    bars: DataFrame, rates: DataFrame, currency: str = "EUR", max_age: timedelta = HOUR
) -> DataFrame:
    """Convert each bar's close to ``currency`` using the latest quote no older than ``max_age``."""
    is_requested_pair = (col("base") == STOCK_CURRENCY) & (col("target") == currency)
    quotes = (
        filter_valid_quotes(rates)
        .filter(is_requested_pair)
        .select("event_time", "ingested_at", "rate")
    )
    closes = drop_null_keys(bars, *POLL_KEY).select(*POLL_KEY, "close")
    return asof_join(closes, quotes, [], max_age, name="quote").select(
        *closes.columns,
        "quote.rate",
        col("quote.event_time").alias("rate_time"),
        (col("close") * col("quote.rate")).alias(f"close_{currency.lower()}"),
    )


def convert_windows(
    bars: DataFrame, rates: DataFrame, currencies: Sequence[str] = REPORTING_CURRENCIES
) -> DataFrame:
    """Convert each window's average close to each currency using that window's average rate.

    Rates are joined as one row per window and exploded afterwards to avoid shuffling a copy of each
    row per currency.
    """
    is_requested_pair = (col("base") == STOCK_CURRENCY) & col("target").isin(
        *currencies
    )
    rates_by_window = (
        fx_windows(filter_valid_quotes(rates).filter(is_requested_pair))
        .groupBy("window_start")
        .agg(
            map_from_entries(collect_list(struct("target", "avg_rate"))).alias("rates")
        )
    )
    return (
        stock_windows(filter_priced_bars(bars))
        .join(rates_by_window, "window_start", "left")
        .withColumn("currency", explode(lit(list(currencies))))
        .withColumn("avg_rate", try_element_at("rates", "currency"))
        .select("ticker", "window_start", "currency", "avg_close", "avg_rate")
        .withColumn("converted_close", col("avg_close") * col("avg_rate"))
    )


def compute_cross_rates(rates: DataFrame, pivot: str = STOCK_CURRENCY) -> DataFrame:
    """Compute implied cross rates per window via the ``pivot`` currency, alongside direct quotes.

    The self-join produces only the currency pairs in the result. It uses one average per currency
    and window, so its size does not depend on the number of quotes.
    """
    avg_rates = materialize(fx_windows(filter_valid_quotes(rates)).drop("window_end"))
    legs = avg_rates.filter((col("base") == pivot) & (col("target") != pivot)).drop(
        "base"
    )
    from_legs = legs.withColumnsRenamed(
        {"target": "from_currency", "avg_rate": "from_rate"}
    )
    to_legs = legs.withColumnsRenamed({"target": "to_currency", "avg_rate": "to_rate"})
    direct_rates = avg_rates.withColumnsRenamed(
        {"base": "from_currency", "target": "to_currency", "avg_rate": "direct_rate"}
    )
    join_keys = ["window_start", "from_currency", "to_currency"]
    return (
        from_legs.join(to_legs, "window_start")
        .filter(col("from_currency") != col("to_currency"))
        .select(*join_keys, (col("to_rate") / col("from_rate")).alias("implied_rate"))
        .join(direct_rates, join_keys, "left")
        .withColumn("direct_to_implied", try_divide("direct_rate", "implied_rate"))
    )


def find_conversion_routes(rates: DataFrame, origin: str = STOCK_CURRENCY) -> DataFrame:
    """Find the fewest ``hops`` from ``origin`` and the best shortest-path ``rate`` per hour and currency.

    A breadth-first search runs over all hours in parallel until it reaches no new currency.
    """
    node_keys = ["hour_start", "currency"]
    edges = materialize(_build_hourly_conversion_edges(rates))
    currencies = edges.select(*node_keys).distinct()
    frontier = currencies.filter(col("currency") == origin).withColumns(
        {"hops": lit(0), "rate": lit(1.0)}
    )
    levels = [frontier]
    while not frontier.isEmpty():
        neighbours = (
            frontier.join(edges, node_keys)
            .groupBy("hour_start", col("next_currency").alias("currency"))
            .agg(F.max(col("rate") * col("step_rate")).alias("rate"))
            .withColumn("hops", lit(len(levels)))
        )
        # Edges are bidirectional, so any visited neighbour must be in the last two levels.
        frontier = materialize(
            neighbours.join(union_all(levels[-2:]), node_keys, "left_anti")
        )
        levels.append(frontier)
    return currencies.join(union_all(levels), node_keys, "left").select(
        *node_keys, "hops", "rate"
    )


def _build_hourly_conversion_edges(rates: DataFrame) -> DataFrame:
    """Build hourly conversion edges in both directions, preferring direct quotes over inverse rates."""

    def build_edge(
        from_column: str, to_column: str, rate: Column, is_quoted: bool
    ) -> Column:
        return struct(
            col(from_column).alias("currency"),
            col(to_column).alias("next_currency"),
            rate.alias("step_rate"),
            lit(is_quoted).alias("is_quoted"),
        )

    bidirectional_edges = array(
        build_edge("base", "target", col("avg_rate"), True),
        build_edge("target", "base", 1 / col("avg_rate"), False),
    )
    return (
        fx_windows(
            filter_valid_quotes(rates).filter(col("base") != col("target")), HOUR
        )
        .select(col("window_start").alias("hour_start"), inline(bidirectional_edges))
        .groupBy("hour_start", "currency", "next_currency")
        .agg(max_by("step_rate", "is_quoted").alias("step_rate"))
    )
