"""News theme detection by clustering articles on their informative terms."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    sort_array,
    struct,
)

from tapehouse.functions.columns import finite_or_null
from tapehouse.functions.text import article_text, words
from tapehouse.functions.times import to_utc_date
from tapehouse.operators.news import get_first_seen_articles
from tapehouse.operators.picking import get_top_n_per_key
from tapehouse.sources.workspace import cached, materialize

NUM_HASH_FEATURES = 1 << 16
TERMS_PER_LABEL = 6


def assign_themes(
    news: DataFrame, themes: int = 12, max_doc_fraction: float = 0.1
) -> DataFrame:
    """Return each article's first-seen record with its ``theme`` ID and the theme's ``top_terms``.

    All informative terms are used, with feature hashing for the clustering. Each theme is labelled
    with the terms that have the highest document frequency among its articles.
    """
    text = concat_ws(" ", article_text(), "content")
    tokenized = news.withColumn("terms", array_distinct(words(text, r"\p{L}{3,}")))
    articles = materialize(
        get_first_seen_articles(tokenized, "sentiment_polarity", "terms")
    )
    article_terms = materialize(_extract_informative_terms(articles, max_doc_fraction))
    articles = articles.drop("terms")
    if article_terms.isEmpty():
        return articles.withColumns({"theme": lit(0), "top_terms": lit("")})
    term_lists = article_terms.groupBy("id").agg(collect_list("term").alias("terms"))
    documents = articles.join(term_lists, "id", "left")
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=NUM_HASH_FEATURES
    )
    term_counts = hashing_tf.transform(
        documents.withColumn("terms", coalesce("terms", array()))
    )
    featurized = Normalizer(inputCol="counts", outputCol="features").transform(
        term_counts
    )
    featurized = materialize(featurized.drop("terms", "counts"))
    with cached(featurized.select("features")) as features:
        model = KMeans(predictionCol="theme", k=themes, seed=0, tol=0.01).fit(features)
    clustered_articles = materialize(model.transform(featurized).drop("features"))
    labels = _build_theme_labels(
        article_terms.join(clustered_articles.select("id", "theme"), "id")
    )
    return clustered_articles.join(labels, "theme", "left").fillna({"top_terms": ""})


def aggregate_theme_sentiment(clustered_articles: DataFrame) -> DataFrame:
    """Compute the new article count and mean sentiment polarity per theme and day."""
    return clustered_articles.groupBy(
        "theme", "top_terms", to_utc_date("event_time").alias("news_day")
    ).agg(
        count("*").alias("article_count"),
        avg(finite_or_null("sentiment_polarity")).alias("avg_sentiment"),
    )


def _extract_informative_terms(
    articles: DataFrame, max_doc_fraction: float
) -> DataFrame:
    """Return article-term pairs, excluding stop words and terms too rare or common to identify a theme."""
    article_terms = articles.select("id", explode("terms").alias("term"))
    article_terms = article_terms.filter(
        ~col("term").isin(StopWordsRemover.loadDefaultStopWords("english"))
    )
    doc_frequencies = article_terms.groupBy("term").count()
    vocabulary = doc_frequencies.filter(
        col("count").between(2, max_doc_fraction * articles.count())
    )
    return article_terms.join(materialize(vocabulary), "term", "left_semi")


def _build_theme_labels(article_terms: DataFrame) -> DataFrame:
    counts = article_terms.groupBy("theme", "term").count()
    top_terms = get_top_n_per_key(
        counts, ["theme"], [desc("count"), "term"], TERMS_PER_LABEL
    )
    sorted_terms = sort_array(collect_list(struct("position", "term")))["term"]
    return materialize(
        top_terms.groupBy("theme").agg(array_join(sorted_terms, ",").alias("top_terms"))
    )
