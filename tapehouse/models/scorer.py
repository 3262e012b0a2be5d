"""A regression model that approximates the news feed's polarity scores."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tapehouse.functions.columns import clamp, is_finite
from tapehouse.functions.text import article_text
from tapehouse.functions.times import timestamp_literal
from tapehouse.models.training import LABEL_COLUMN, fit_and_save
from tapehouse.operators.sentiment import SentimentModifiers

NUM_HASH_FEATURES = 1 << 15


def train_scorer(news: DataFrame, model_path: str) -> PipelineModel:
    """Regress polarity on hashed word features. The L1 penalty zeroes out uninformative words."""
    examples = news.filter(is_finite("sentiment_polarity")).select(
        _tokenize_with_negation(), col("sentiment_polarity").alias(LABEL_COLUMN)
    )
    hasher = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    regression = LinearRegression(
        regParam=0.01, elasticNetParam=0.5, maxIter=25, tol=1e-3
    )
    return fit_and_save(
        hasher, regression, examples, model_path, blank=[""], labels=[0.0]
    )


def predict_polarity(model: PipelineModel, news: DataFrame) -> DataFrame:
    """Add ``predicted_polarity``. Supports streaming DataFrames."""
    predictions = model.transform(news.withColumn("terms", _tokenize_with_negation()))
    polarity = clamp(col("prediction"), -1.0, 1.0)
    return predictions.select(*news.columns, polarity.alias("predicted_polarity"))


def backtest_scorer(news: DataFrame, cutoff: datetime, model_path: str) -> DataFrame:
    """Train on news before ``cutoff`` and predict polarity for news at or after it."""
    is_train = col("event_time") < timestamp_literal(cutoff)
    return predict_polarity(
        train_scorer(news.filter(is_train), model_path), news.filter(~is_train)
    )


def _tokenize_with_negation() -> Column:
    """Tokenize the article text, marking negated words so that they become separate features."""
    return SentimentModifiers().marked_words(article_text()).alias("terms")
