"""Model training and inference queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tapehouse.jobs.feeds import tune_analyser
from tapehouse.models import anomalies, forecasts, lexicon, scorer, segments, themes
from tapehouse.sources.dataset import Dataset
from tapehouse.sources.lakehouse import Lakehouse

# Default train/test split time for the built-in backtests.
TRAINING_CUTOFF = datetime(2024, 3, 4, tzinfo=UTC)


def score_sentiment_general(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Score each article with a general-purpose English analyser, alongside the feed's own scores.

    The analyser is tuned on stored scores before ``cutoff`` and saved for use by the live news
    feed. Its errors on the later, held-out articles are written to ``audits/sentiment_errors``.
    """
    news = Dataset(spark, data_dir).news()
    lake = Lakehouse.at(spark, root)
    tune_analyser(lake, news, cutoff)
    return lexicon.add_general_scores(news, lexicon.load_lexicon(lake)).select(
        "id",
        "event_time",
        "sentiment_polarity",
        "sentiment_subjectivity",
        "general_polarity",
        "general_subjectivity",
    )


def learn_sentiment_scorer(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on the feed's polarity scores before ``cutoff`` and predict them for later articles.

    The saved model needs only title and description, so it can score any news on the cluster.
    """
    model_path = Lakehouse.at(spark, root).new_model_path("polarity")
    predictions = scorer.backtest_scorer(
        Dataset(spark, data_dir).news(), cutoff, model_path
    )
    return predictions.select(
        "id", "event_time", "sentiment_polarity", "predicted_polarity"
    )


def forecast_window_volume(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Return each ticker's forecast and actual next-window log volume from ``cutoff`` onwards.

    Fits and saves a regression model of mean reversion and intraday seasonality in volume.
    """
    model_path = Lakehouse.at(spark, root).new_model_path("volume")
    return forecasts.forecast_volume(
        Dataset(spark, data_dir).bars(), cutoff, model_path
    )


def predict_price_direction(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Return each ticker's probability of a next-window rise and the outcome, from ``cutoff`` on.

    Fits and saves a logistic regression on recent news, market returns and the ticker's returns.
    """
    data = Dataset(spark, data_dir)
    model_path = Lakehouse.at(spark, root).new_model_path("direction")
    return forecasts.predict_direction(data.bars(), data.news(), cutoff, model_path)


def cluster_tickers(spark: SparkSession, data_dir: str, clusters: int = 4) -> DataFrame:
    """Cluster tickers by price range and trading volume.

    Tickers in a cluster can share alert thresholds and polling rates. Cluster IDs are arbitrary.
    """
    return segments.cluster_tickers(Dataset(spark, data_dir).bars(), clusters)


def news_topic_sentiment(
    spark: SparkSession, data_dir: str, theme_count: int = 12
) -> DataFrame:
    """Group news into themes and compute the daily article volume and sentiment of each.

    Shows which themes drive market-wide sentiment. Each theme is labelled with its top terms.
    """
    news = Dataset(spark, data_dir).news()
    return themes.aggregate_theme_sentiment(themes.assign_themes(news, theme_count))


def anomalous_market_windows(
    spark: SparkSession,
    data_dir: str,
    distance: float = anomalies.DEFAULT_DISTANCE_THRESHOLD,
) -> DataFrame:
    """Detect windows that are multivariate outliers in a ticker's return, volume and sentiment.

    A window can be anomalous with no single extreme value, e.g. a price drop on positive news. Each
    row reports the Mahalanobis distance as its score, and the feature that deviates most.
    """
    data = Dataset(spark, data_dir)
    return anomalies.detect_anomalous_windows(data.bars(), data.news(), distance)
