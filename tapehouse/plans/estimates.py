"""Approximate queries that trade a small, known error for bounded memory or less computation."""

from pyspark.sql import DataFrame, SparkSession

from tapehouse.feeds import NEWS, STOCKS
from tapehouse.operators import peers, sketches
from tapehouse.sources.dataset import Dataset
from tapehouse.sources.lakehouse import Lakehouse


def approx_distinct_coverage(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct tickers and articles per hour, per day and overall, with about 1% error.

    Distinct counts are not additive, but the stored hourly sketches are mergeable, so longer
    periods can be estimated without rescanning the records.
    """
    data = Dataset(spark, data_dir)
    hourly_sketches = sketches.build_hourly_entity_sketches(
        {STOCKS: data.bars(), NEWS: data.news()}
    )
    sketch_table = Lakehouse.at(spark, root).publish(
        "marts/entity_sketches", hourly_sketches
    )
    return sketches.estimate_distinct_entities(sketch_table.read())


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail lag from poll to ingestion, in seconds, per feed and day.

    Each quantile is an observed lag with a small rank error. The maximum is exact.
    """
    return sketches.estimate_ingest_lag_quantiles(
        Dataset(spark, data_dir).all_records()
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Return the hex-encoded keys with roughly ``min_share`` or more of their topic's messages.

    These hot keys cause partition skew. Memory usage is independent of key cardinality.
    """
    return sketches.find_heavy_hitters(
        Dataset(spark, data_dir).messages().read(), min_share
    )


def approx_correlated_peers(
    spark: SparkSession,
    data_dir: str,
    top_k: int = 5,
    recall: float = peers.TARGET_RECALL,
) -> DataFrame:
    """Find each ticker's ``top_k`` most correlated peers, for use as hedges or benchmarks.

    Scores are exact cosine similarities of five-minute returns. The approximate search targets the
    given ``recall`` and replaces any missed peers with the next-best candidates.
    """
    return peers.find_correlated_peers(Dataset(spark, data_dir).bars(), top_k, recall)
