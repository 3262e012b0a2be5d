"""Lexicon-based sentiment scores, after Taboada et al., Computational Linguistics 37(2), 2011."""

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    try_divide,
    unhex,
    when,
)

from tapehouse.functions.columns import clamp, evaluate_once, once
from tapehouse.functions.text import article_text, words
from tapehouse.sources.workspace import materialize

INLINE_LEXICON_LIMIT = 2048
NEGATION_MARKER = "not'"

# Maps each word of a small lexicon to its (polarity, subjectivity).
LexiconScores = dict[str, tuple[float, float]]


@dataclass(frozen=True)
class SentimentModifiers:
    """Intensifiers and negators, and the multipliers they apply to the following sentiment word."""

    intensifiers: tuple[str, ...] = ("very",)
    intensity: float = 1.5
    negators: tuple[str, ...] = ("not",)
    negation: float = -0.5

    def marked_words(self, text: Column) -> Column:
        """Tokenize text, replacing a negated word's modifiers with a ``NEGATION_MARKER`` prefix."""
        negator_regex = "|".join(map(re.escape, self.negators))
        intensifier_regex = "|".join(map(re.escape, self.intensifiers))
        negation_regex = f"(?<![a-z'])(?:{negator_regex})[^a-z']+(?:(?:{intensifier_regex})[^a-z']+)?"
        return words(
            regexp_replace(lower(text), negation_regex, NEGATION_MARKER)
            if negator_regex
            else text
        )

    def usage(self, tokens: Column, index: Column) -> Column:
        """Return a struct of ``intensified`` and ``negated`` flags for the token at ``index``."""

        def is_preceded_by(candidates: tuple[str, ...], offset: Column | int) -> Column:
            return coalesce(get(tokens, index - offset).isin(*candidates), lit(False))

        is_intensified = is_preceded_by(self.intensifiers, 1)
        return struct(
            is_intensified.alias("intensified"),
            is_preceded_by(self.negators, 1 + is_intensified.cast("int")).alias(
                "negated"
            ),
        )

    def contribution(
        self, usage: Column, polarity: Column, subjectivity: Column
    ) -> Column:
        """Score one word occurrence by intensifying its lexicon scores, then applying negation."""

        def apply_intensity(score: Column, lower_bound: float) -> Column:
            boosted = clamp(score * self.intensity, lower_bound, 1.0)
            return when(usage["intensified"], boosted).otherwise(score)

        negation_factor = when(usage["negated"], self.negation).otherwise(1.0)
        return struct(
            (apply_intensity(polarity, -1.0) * negation_factor).alias("polarity"),
            apply_intensity(subjectivity, 0.0).alias("subjectivity"),
        )


def score_sentiment(
    articles_df: DataFrame,
    lexicon: DataFrame,
    modifiers: SentimentModifiers = SentimentModifiers(),
    inline_limit: int = INLINE_LEXICON_LIMIT,
) -> DataFrame:
    """Score title and description as the mean score of their lexicon matches, or 0 if none match.

    Sets ``matched_words``, ``sentiment_polarity`` and ``sentiment_subjectivity``. A lexicon of up
    to ``inline_limit`` words is inlined in the expression to avoid a shuffle. A larger one is
    joined and gives the same scores. Regardless of lexicon size, streams must be scored per
    micro-batch, as in the news feed and the ``rescored_news`` monitor.
    """
    if articles_df.isStreaming:
        raise ValueError("score a stream one micro-batch at a time")
    entries = lexicon.take(inline_limit + 1)
    if len(entries) <= inline_limit:
        word_scores = {
            entry.word: (entry.polarity, entry.subjectivity) for entry in entries
        }
        summed_df = articles_df.withColumn(
            "_sums", once(_sum_scores_inline(word_scores, modifiers))
        )
    else:
        summed_df = _sum_scores_with_join(articles_df, lexicon, modifiers)

    def compute_mean(name: str) -> Column:
        return coalesce(try_divide(f"_sums.{name}", "_sums.matches"), lit(0.0))

    return summed_df.withColumns(
        {
            "matched_words": coalesce(col("_sums.matches").cast("int"), lit(0)),
            "sentiment_polarity": compute_mean("polarity"),
            "sentiment_subjectivity": compute_mean("subjectivity"),
        }
    ).drop("_sums")


def create_lexicon_df(spark: SparkSession, word_scores: LexiconScores) -> DataFrame:
    """Convert a small lexicon to the DataFrame that ``score_sentiment`` expects."""
    entries_df = spark.range(0, 1, 1, 1).select(
        explode(_to_map_literal(word_scores)).alias("word", "values")
    )
    polarity = col("values")[0]
    subjectivity = col("values")[1]
    return entries_df.select(
        "word", polarity.alias("polarity"), subjectivity.alias("subjectivity")
    )


def text_digest() -> Column:
    """Return the SHA-256 digest that identifies an article's text."""
    return unhex(sha2(article_text(), 256)).alias("_digest")


def extract_word_usages(
    articles_df: DataFrame, modifiers: SentimentModifiers
) -> DataFrame:
    """Explode each distinct text into ``word`` rows with ``usage`` and the text's ``_digest``."""
    return (
        articles_df.select(text_digest(), article_text().alias("text"))
        .distinct()
        .select("_digest", words("text").alias("tokens"))
        .select("_digest", "tokens", posexplode("tokens").alias("index", "word"))
        .select(
            "_digest",
            "word",
            modifiers.usage(col("tokens"), col("index")).alias("usage"),
        )
    )


def _to_map_literal(word_scores: LexiconScores) -> Column:
    return from_json(lit(json.dumps(word_scores)), "map<string,array<double>>")


def _sum_scores_inline(
    word_scores: LexiconScores, modifiers: SentimentModifiers
) -> Column:
    """Return a struct of an article's ``matches`` count and its polarity and subjectivity sums."""
    lookup = _to_map_literal(word_scores)

    def score_tokens(tokens: Column) -> Column:
        def score_token(index: Column) -> Column:
            usage = modifiers.usage(tokens, index)
            base_scores = lookup[get(tokens, index)]
            return evaluate_once(
                base_scores,
                lambda pair: modifiers.contribution(usage, pair[0], pair[1]),
            )

        # ``isin`` probes a hash set, but a map lookup is a linear scan, so only look up matches.
        match_indices = transform(
            tokens, lambda word, index: when(word.isin(*word_scores), index)
        )
        return transform(
            F.filter(match_indices, lambda index: index.isNotNull()), score_token
        )

    def sum_scores(scores: Column) -> Column:
        return struct(
            size(scores).alias("matches"),
            *[
                aggregate(scores[name], lit(0.0), lambda acc, x: acc + x).alias(name)
                for name in ("polarity", "subjectivity")
            ],
        )

    return evaluate_once(evaluate_once(words(article_text()), score_tokens), sum_scores)


def _sum_scores_with_join(
    articles_df: DataFrame, lexicon: DataFrame, modifiers: SentimentModifiers
) -> DataFrame:
    """Add the same ``_sums`` as ``_sum_scores_inline``, scoring each distinct text once."""
    keyed_df = articles_df.withColumn("_digest", text_digest())
    usages_df = extract_word_usages(articles_df, modifiers)
    score = modifiers.contribution(col("usage"), col("polarity"), col("subjectivity"))
    sums = struct(
        count("*").alias("matches"),
        F.sum(score["polarity"]).alias("polarity"),
        F.sum(score["subjectivity"]).alias("subjectivity"),
    )
    text_scores_df = (
        usages_df.join(lexicon, "word").groupBy("_digest").agg(sums.alias("_sums"))
    )
    # Heavily duplicated texts skew the join, and AQE can split skewed partitions only if the join
    # does not read directly from an aggregate.
    return keyed_df.join(materialize(text_scores_df), "_digest", "left").drop("_digest")
