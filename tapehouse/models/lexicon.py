"""A general English opinion lexicon, tuned to approximate the news feed's sentiment scores.

The feed's analyser cannot run on the cluster, but its past scores are stored with the articles.
They are used to discover additional opinion words and to estimate the scores of all words.
"""

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    explode,
    from_json,
    greatest,
    hypot,
    lit,
    pmod,
    row_number,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tapehouse import schemas
from tapehouse.functions.columns import finite_or_null, is_finite
from tapehouse.functions.text import article_text
from tapehouse.operators.sentiment import (
    NEGATION_MARKER,
    SentimentModifiers,
    create_lexicon_df,
    score_sentiment,
    text_digest,
    extract_word_usages,
)
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.tables import SnapshotTable
from tapehouse.sources.workspace import cached, materialize

ENGLISH_MODIFIERS = SentimentModifiers(
    intensifiers=("very", "extremely", "highly", "really"),
    negators=("not", "never", "no"),
)

# Common English opinion words by polarity. These values are priors that tuning adjusts.
ENGLISH_WORDS_BY_POLARITY = {
    0.9: (
        "amazing best brilliant excellent exceptional fantastic outstanding perfect superb "
        "wonderful"
    ),
    0.6: "beautiful better confident good great happy impressive optimistic strong successful",
    0.3: (
        "attractive bright encouraging fair fine healthy nice positive promising safe solid useful"
    ),
    -0.3: (
        "difficult doubtful dull expensive negative nervous risky slow tough uncertain weak wrong"
    ),
    -0.6: "angry bad dangerous disappointing gloomy painful pessimistic poor sad ugly unfair worse",
    -0.9: "appalling awful catastrophic devastating disastrous dreadful horrible terrible worst",
}
PRIOR_SUBJECTIVITY = 0.5
# Inverse-variance weight, assuming a prior has five times the standard deviation of a stored score.
PRIOR_WEIGHT = 1 / 5**2

# Opinion word thresholds: the maximum fraction of a word's articles that are neutral, and the
# minimum shift in their mean scores, in standard deviations and in standard errors.
MAX_NEUTRAL_SHARE = 0.02
MIN_EFFECT = 0.2
MIN_SIGNIFICANCE = 10**0.5

# Maximum number of regression coefficients. Beyond this, words share coefficients; none is dropped.
MAX_COEFFICIENTS = 1 << 22
_INDEXING_PARTITIONS = 16

_SCORE_RANGES = {"polarity": (-1.0, 1.0), "subjectivity": (0.0, 1.0)}


def build_english_lexicon(spark: SparkSession) -> DataFrame:
    """Build the untuned lexicon, for use when the lakehouse has no scored history yet."""
    word_scores = {
        word: (polarity, PRIOR_SUBJECTIVITY)
        for polarity, words in ENGLISH_WORDS_BY_POLARITY.items()
        for word in words.split()
    }
    return create_lexicon_df(spark, word_scores)


def get_tuned_lexicons_table(lake: Lakehouse) -> SnapshotTable:
    """Return the lexicon snapshot table, which has one version per tuning run."""
    return lake.snapshot_table("models/sentiment_lexicon", schemas.LEXICON)


def load_lexicon(lake: Lakehouse) -> DataFrame:
    """Load the latest tuned lexicon, falling back to the untuned one."""
    table = get_tuned_lexicons_table(lake)
    return table.read() if table.versions() else build_english_lexicon(lake.spark)


def tune_lexicon(
    news: DataFrame, modifiers: SentimentModifiers = ENGLISH_MODIFIERS
) -> DataFrame:
    """Extend the English lexicon and fit it to the stored scores by least squares.

    An article's score is the mean of its opinion words' scores, each scaled by its modifiers, so it
    is linear in the word scores. Each word's prior is added as a one-word pseudo-observation, so
    words absent from the news keep their priors. The vocabulary is never collected to the driver.
    """
    spark = news.sparkSession
    scores = {score: col(f"sentiment_{score}") for score in _SCORE_RANGES}
    articles = news.withColumns(scores).filter(
        is_finite("polarity") & is_finite("subjectivity")
    )
    priors = (
        _select_opinion_words(articles, modifiers)
        .join(build_english_lexicon(spark), "word", "full")
        .fillna({"polarity": 0.0, "subjectivity": PRIOR_SUBJECTIVITY})
    )
    partition_id = pmod(F.hash("word"), lit(_INDEXING_PARTITIONS))
    rank = row_number().over(Window.partitionBy(partition_id).orderBy("word")) - 1
    feature_index = (rank * _INDEXING_PARTITIONS + partition_id) % MAX_COEFFICIENTS
    priors = materialize(priors.withColumn("slot", feature_index))
    n_features = priors.agg(F.max("slot")).first()[0] + 1
    examples = materialize(_build_training_examples(articles, priors, modifiers))
    coefficients = {
        score: _fit_coefficients(examples, score, n_features) for score in _SCORE_RANGES
    }
    fitted = spark.createDataFrame(
        pa.table({"slot": range(n_features), **coefficients})
    )
    return priors.select("word", "slot").join(fitted, "slot").drop("slot")


def add_general_scores(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``general_polarity`` and ``general_subjectivity``, preserving the feed's own scores."""
    temp_names = {f"sentiment_{score}": f"_stored_{score}" for score in _SCORE_RANGES}
    scored = score_sentiment(
        news.withColumnsRenamed(temp_names), lexicon, ENGLISH_MODIFIERS
    )
    return scored.select(
        *[col(temp_names.get(name, name)).alias(name) for name in news.columns],
        *[
            col(f"sentiment_{score}").alias(f"general_{score}")
            for score in _SCORE_RANGES
        ],
    )


def compute_scoring_errors(scored: DataFrame) -> DataFrame:
    """Compute the mean absolute error of each general score, ignoring non-finite feed scores."""
    residuals = {
        s: col(f"general_{s}") - finite_or_null(f"sentiment_{s}") for s in _SCORE_RANGES
    }
    errors = [
        avg(F.abs(residual)).alias(f"{score}_error")
        for score, residual in residuals.items()
    ]
    return scored.agg(count("*").alias("article_count"), *errors)


def _build_training_examples(
    articles: DataFrame, priors: DataFrame, modifiers: SentimentModifiers
) -> DataFrame:
    """Build training examples from the distinct article texts and the word priors.

    Each has both scores, a ``weight`` and ``terms``: the summed modifier multipliers for each score
    by feature index (``slot``).
    """
    multipliers = {
        "subjectivity": when(col("usage.intensified"), modifiers.intensity).otherwise(
            1.0
        )
    }
    negation = when(col("usage.negated"), modifiers.negation).otherwise(1.0)
    multipliers["polarity"] = negation * multipliers["subjectivity"]
    terms = (
        extract_word_usages(articles, modifiers)
        .join(priors.select("word", "slot"), "word")
        .groupBy("_digest", "slot")
        .agg(
            count("*").alias("uses"),
            *[F.sum(multipliers[s]).alias(s) for s in _SCORE_RANGES],
        )
        .groupBy("_digest")
        .agg(
            F.sum("uses").alias("uses"),
            sort_array(collect_list(struct("slot", *_SCORE_RANGES))).alias("terms"),
        )
    )
    text_scores = articles.groupBy(text_digest()).agg(
        count("*").cast("double").alias("weight"),
        *[avg(s).alias(s) for s in _SCORE_RANGES],
    )
    prior_examples = priors.select(
        *_SCORE_RANGES,
        lit(PRIOR_WEIGHT).alias("weight"),
        lit(1).alias("uses"),
        array(struct("slot", *[lit(1.0).alias(s) for s in _SCORE_RANGES])).alias(
            "terms"
        ),
    )
    return (
        text_scores.join(terms, "_digest").drop("_digest").unionByName(prior_examples)
    )


def _fit_coefficients(examples: DataFrame, score: str, n_features: int) -> list[float]:
    values = transform(f"terms.{score}", lambda multiplier: multiplier / col("uses"))
    features = _sparse_vector(n_features, col("terms.slot"), values).alias("features")
    regression = LinearRegression(
        labelCol=score,
        weightCol="weight",
        fitIntercept=False,
        solver="l-bfgs",
        tol=1e-7,
    )
    with cached(examples.select(features, score, "weight")) as train_df:
        return (
            regression.fit(train_df)
            .coefficients.toArray()
            .clip(*_SCORE_RANGES[score])
            .tolist()
        )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, since Spark has no built-in function to create one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*[field.alias(name) for name, field in fields.items()]).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector)), schema)["vector"]


def _select_opinion_words(
    articles: DataFrame, modifiers: SentimentModifiers
) -> DataFrame:
    """Select words that rarely occur in neutral articles and significantly shift the mean scores.

    An article without an opinion word scores exactly 0, which rules out most words. The effect size
    filter then removes words that merely co-occur with opinion words.
    """
    is_neutral = (col("polarity") == 0) & (col("subjectivity") == 0)
    moments = [struct(avg(score), stddev_pop(score)) for score in _SCORE_RANGES]
    baseline = articles.filter(~is_neutral).agg(*moments).first()
    effect_sizes = [
        (avg(score) - mean) / stddev if stddev else lit(0.0)
        for score, (mean, stddev) in zip(_SCORE_RANGES, baseline, strict=True)
    ]
    modifier_words = (*modifiers.intensifiers, *modifiers.negators)
    distinct_words = array_distinct(modifiers.marked_words(article_text()))
    return (
        articles.withColumn("word", explode(distinct_words))
        .filter(
            ~col("word").startswith(NEGATION_MARKER)
            & ~col("word").isin(*modifier_words)
        )
        .groupBy("word")
        .agg(
            count("*").alias("uses"),
            avg(is_neutral.cast("int")).alias("neutral_share"),
            hypot(*effect_sizes).alias("effect"),
        )
        .filter(col("neutral_share") <= MAX_NEUTRAL_SHARE)
        .filter(
            col("effect") >= greatest(lit(MIN_EFFECT), MIN_SIGNIFICANCE / sqrt("uses"))
        )
        .select("word")
    )
