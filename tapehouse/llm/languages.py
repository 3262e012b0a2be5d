"""Language identification using per-language character n-gram models.

The predicted language is the one with the fewest bits per character. Because there is always a best
match, a text is also marked ``rejected`` if it needs more bits than nearly all documents in that
language. This rejection threshold is calibrated on held-out documents.
"""

from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    sha2,
    substr,
    when,
    xxhash64,
)

from tapehouse.llm.character_models import (
    CharacterModel,
    Grams,
    ModelTable,
    count_ngrams,
    estimate_full_models,
)
from tapehouse.llm.tasks import (
    Fields,
    sanitize_text,
    filter_documents,
    with_computed_columns,
)
from tapehouse.llm.training import softmax
from tapehouse.sources.workspace import materialize

UNDETERMINED_LANGUAGE = "und"
FALSE_REJECTION_RATE = 0.002
# Maximum number of n-grams to broadcast, at up to 32 bytes each. Larger models stay in a table.
MAX_NGRAMS = 4_000_000
CALIBRATION_FOLDS = 5
# Bits allowed above the median when there are too few documents to estimate the tail.
UNSEEN_TAIL_MARGIN = 2.0
# Clean documents can exceed the calibrated quantile, so its distance from the median is scaled up.
TAIL_SCALE_FACTOR = 2.0


def fit_language_identifier(
    docs: DataFrame,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    max_ngrams: int = MAX_NGRAMS,
) -> "LanguageIdentifier":
    """Fit a model for every non-null ``lang`` that has at least one text containing a letter.

    Rejection thresholds are calibrated by training on 80% of the texts and scoring the other 20%.
    Duplicates fall in the same split. The final models are trained on all texts. A language with no
    held-out text has no threshold. ``max_ngrams`` only determines whether the models are broadcast
    or joined.
    """
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    labeled = docs.filter(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    split_prefix = when(is_holdout, "1").otherwise("0")
    counts = count_ngrams(
        labeled.select(concat(split_prefix, "lang").alias("corpus"), "text")
    )
    counts = materialize(
        counts.groupBy(substr("corpus", lit(2)).alias("corpus"), "gram").agg(
            F.sum("n").alias("n"),
            F.sum(when(col("corpus").startswith("0"), col("n"))).alias("n_seen"),
        )
    )
    train_counts = counts.select("corpus", "gram", col("n_seen").alias("n")).dropna()
    calibration_identifier = LanguageIdentifier(
        estimate_full_models(train_counts, max_ngrams)
    )
    limits = (
        identify_languages(labeled.filter(is_holdout), calibration_identifier)
        .filter(col("lang_pred") == col("lang"))
        .groupBy("lang")
        .agg(_rejection_threshold(false_rejection_rate).alias("limit"))
    )
    models = estimate_full_models(counts.drop("n_seen"), max_ngrams)
    return LanguageIdentifier(models, dict(limits.dropna().collect()))


def identify_languages(docs: DataFrame, identifier: "LanguageIdentifier") -> DataFrame:
    """Add the ``lang_pred``, ``score``, ``bits_per_char`` and ``rejected`` columns.

    The score is the predicted language's per-character probability, normalized across languages.
    Ties go to the first language alphabetically. A text without letters is labeled ``und``, with a
    score of 0 and null bits, and is rejected. The same applies to all texts if there are no models.
    """
    schema = "lang_pred string, score double, bits_per_char double, rejected boolean"
    if not isinstance(identifier.models, ModelTable):
        return with_computed_columns(
            docs, sanitize_text(), identifier.predictions, schema
        )

    digest = sha2(sanitize_text(), 256)
    texts = docs.select(digest.alias("digest"), sanitize_text().alias("text"))
    bits = materialize(identifier.models.bits_per_char(texts)).toDF("_digest", "_bits")
    scored = docs.join(bits, digest == col("_digest"), "left")
    predict = partial(
        _predict_from_lists, names=identifier.models.corpora, limits=identifier.limits
    )
    return with_computed_columns(scored, col("_bits"), predict, schema).drop(
        "_digest", "_bits"
    )


def drop_unidentified(docs: DataFrame, identifier: "LanguageIdentifier") -> DataFrame:
    """Return the documents that are not rejected, with their columns unchanged."""
    return filter_documents(
        docs, lambda df: identify_languages(df, identifier), ~col("rejected")
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and their rejection thresholds in bits per character."""

    models: dict[str, CharacterModel] | ModelTable
    limits: dict[str, float] = field(default_factory=dict)

    def predictions(self, texts: pa.Array) -> Fields:
        ngrams = Grams.of(texts)
        n_chars = ngrams.words.totals(ngrams.lengths)
        is_unknown = (n_chars == 0) | (not self.models)
        names = list(self.models) or [UNDETERMINED_LANGUAGE]
        bits = np.zeros((len(texts), len(names)))
        for lang_index, model in enumerate(self.models.values()):
            surprisal = -np.log2(model.probabilities(ngrams.distinct))
            bits[:, lang_index] = ngrams.totals(surprisal) / n_chars.clip(1)
        return _predict_from_bits(bits, is_unknown, names, self.limits)


def _rejection_threshold(false_rejection_rate: float) -> Column:
    """Compute a language's rejection threshold from the spread and count of its held-out scores.

    ``UNSEEN_TAIL_MARGIN`` is weighted by the probability that no held-out text is in the tail, so
    its effect decays as the sample grows. The threshold is never below the calibrated quantile.
    """
    median, tail = (
        percentile_approx("bits_per_char", q) for q in (0.5, 1 - false_rejection_rate)
    )
    observed_margin = least(
        TAIL_SCALE_FACTOR * (tail - median), lit(UNSEEN_TAIL_MARGIN)
    )
    p_unseen = F.pow(lit(1 - false_rejection_rate), count("bits_per_char"))
    return greatest(
        tail, median + p_unseen * UNSEEN_TAIL_MARGIN + (1 - p_unseen) * observed_margin
    )


def _predict_from_lists(
    lists: pa.Array, names: list[str], limits: dict[str, float]
) -> Fields:
    """Predict from each text's list of bits per character, which is null if it has no letters."""
    is_unknown = lists.is_null().to_numpy(zero_copy_only=False)
    bits = np.zeros((len(lists), len(names)))
    bits[~is_unknown] = pc.list_flatten(lists).to_numpy().reshape(-1, len(names))
    return _predict_from_bits(bits, is_unknown, names, limits)


def _predict_from_bits(
    bits: np.ndarray, is_unknown: np.ndarray, names: list[str], limits: dict[str, float]
) -> Fields:
    best_idx = bits.argmin(axis=1)
    min_bits = bits.min(axis=1)
    thresholds = np.array([limits.get(name, np.inf) for name in names])
    return {
        "lang_pred": np.where(
            is_unknown, UNDETERMINED_LANGUAGE, np.array(names, object)[best_idx]
        ),
        "score": np.where(is_unknown, 0.0, softmax(-bits * np.log(2)).max(axis=1)),
        "bits_per_char": pa.array(min_bits, mask=is_unknown),
        "rejected": is_unknown | (min_bits > thresholds[best_idx]),
    }
