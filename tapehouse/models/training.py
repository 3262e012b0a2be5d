"""Shared training utilities for the supervised models."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, explode, lit

from tapehouse.functions.columns import finite_or_null
from tapehouse.sources.workspace import cached

LABEL_COLUMN = "label"


def with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add feature columns, imputing null and non-finite values with 0. Features must be zero-centred."""
    features_df = df.withColumns(dict(features))
    return features_df.withColumns(
        {name: coalesce(finite_or_null(name), lit(0.0)) for name in features}
    )


def fit_and_save(
    featurizer: Transformer,
    estimator: Estimator,
    training_df: DataFrame,
    path: str,
    *,
    blank: object,
    labels: Sequence[float],
) -> PipelineModel:
    """Fit a model, save it with its featurizer to a new ``path``, and return the reloaded pipeline.

    One synthetic example is added per value in ``labels``, with every input set to ``blank``. These
    act as a weak prior and yield a neutral model when there is no training data.
    """
    blank_inputs = [
        lit(blank).alias(name) for name in training_df.columns if name != LABEL_COLUMN
    ]
    single_row_df = training_df.sparkSession.range(0, 1, 1, 1)
    prior_df = single_row_df.select(
        *blank_inputs, explode(lit(list(labels))).alias(LABEL_COLUMN)
    )
    featurized = featurizer.transform(training_df.unionByName(prior_df)).select(
        "features", LABEL_COLUMN
    )
    with cached(featurized):
        PipelineModel([featurizer, estimator.fit(featurized)]).save(path)
    return PipelineModel.load(path)
