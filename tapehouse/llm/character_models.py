"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

A model predicts the lowercased letters of each word and the end-of-word boundary. N-grams are
counted across all input documents and smoothed in Spark. The probabilities are collected to the
driver if they are small enough to broadcast. Otherwise they stay in a table, and texts are scored
with a join.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    left,
    lit,
    log,
    log2,
    sort_array,
    struct,
    substring,
)

from tapehouse.llm.arrays import (
    Words,
    flatten_code_points,
    mix64,
    hash_ngrams,
    segment_positions,
    segment_sums,
)
from tapehouse.llm.tasks import slices
from tapehouse.sources.workspace import materialize, ship_library

ORDER = 4
DISCOUNT = 0.75
# Base probability of a character, used when backing off from the shortest context.
UNIFORM_PROBABILITY = 2.0**-16
QUANTIZATION_LEVELS_PER_DOUBLING = 4


@dataclass(frozen=True)
class Grams:
    """Dictionary-encoded character n-grams for a batch of texts.

    ``distinct`` holds the unique n-grams as rows of code points. For each vocabulary word in order,
    ``ids`` holds the index of the n-gram ending at each character and ``lengths`` holds the number
    of n-grams. Words without letters have no n-grams.
    """

    words: Words
    distinct: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Grams":
        words = Words.of(texts)
        letters = pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", " "
        )
        letters = pc.ascii_trim(letters, " ").cast("string")
        padded = pc.binary_join_element_wise(" " * (ORDER - 1), letters, " ", "")
        has_letter = pc.match_substring_regex(letters, r"\pL")
        code_points, lengths = flatten_code_points(pc.if_else(has_letter, padded, ""))
        ngram_ends = np.flatnonzero(segment_positions(lengths) >= ORDER - 1)
        *_, hashes = hash_ngrams(code_points, ORDER)
        encoded = pa.array(hashes[ngram_ends]).dictionary_encode()
        ids = encoded.indices.to_numpy()
        end_by_id = np.zeros(len(encoded.dictionary), np.intp)
        end_by_id[ids] = ngram_ends
        unique_ngrams = code_points[end_by_id[:, None] + np.arange(1 - ORDER, 1)]
        return cls(
            words, unique_ngrams, ids.astype(np.intp), (lengths - ORDER + 1).clip(0)
        )

    def counts(self) -> np.ndarray:
        """Return the occurrence count of each distinct n-gram."""
        word_counts = np.bincount(self.words.ids, minlength=len(self.lengths))
        return np.bincount(self.ids, np.repeat(word_counts, self.lengths)).astype(
            np.int64
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum n-gram values per text, given one value per distinct n-gram."""
        return self.words.totals(segment_sums(values[self.ids], self.lengths))


@dataclass(frozen=True)
class HashArray:
    """Lookup table keyed by 64-bit hash, stored as parallel arrays sorted for binary search."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def summing(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        unique_keys, indices = np.unique(keys, return_inverse=True)
        return cls(unique_keys, np.bincount(indices, values))

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        if not len(self.keys):
            return np.zeros(len(keys))
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], 0.0)


@dataclass(frozen=True)
class CharacterModel:
    """In-memory model holding discounted n-gram probabilities and their sum per context.

    The remaining probability mass is the backoff weight for the next shorter context.
    """

    discounted: HashArray
    claimed: HashArray

    @classmethod
    def of(cls, ngrams: pa.Array, discounted: np.ndarray) -> "CharacterModel":
        code_points, _ = flatten_code_points(pc.utf8_lpad(ngrams, ORDER, "\0"))
        rows = code_points.reshape(-1, ORDER)
        return cls(
            *(
                HashArray.summing(_hash_ngram_rows(key_rows), discounted)
                for key_rows in (rows, rows[:, :-1])
            )
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each row's last code point given the preceding ones."""
        probabilities = np.full(len(ngrams), UNIFORM_PROBABILITY)
        for n in range(1, ORDER + 1):
            backoff_weights = 1 - self.claimed.get(_hash_ngram_rows(ngrams[:, -n:-1]))
            probabilities = (
                self.discounted.get(_hash_ngram_rows(ngrams[:, -n:]))
                + backoff_weights * probabilities
            )
        return probabilities


@dataclass(frozen=True)
class ModelTable:
    """Per-corpus models stored as a DataFrame of corpus, n-gram and discounted probability."""

    ngrams: DataFrame
    corpora: list[str]

    def bits_per_char(self, texts_df: DataFrame) -> DataFrame:
        """Return ``bits`` per character under each model, keyed by ``digest``.

        Rows whose ``text`` has no letters are omitted.
        """
        counts_df = materialize(
            count_ngrams(texts_df.select(col("digest").alias("corpus"), "text"))
        )
        surprisal_df = materialize(self._surprises(counts_df.select("gram").distinct()))
        count, surprisal = col("n"), col("surprise")
        bits = [
            F.sum(count * surprisal[model_idx]) / F.sum(count)
            for model_idx in range(len(self.corpora))
        ]
        return (
            counts_df.join(surprisal_df, "gram")
            .groupBy(col("corpus").alias("digest"))
            .agg(array(*bits).alias("bits"))
        )

    def _surprises(self, ngrams_df: DataFrame) -> DataFrame:
        """Compute the surprisal in bits of the last character of each ``gram`` under each model."""
        length = F.length("ending")
        context = left("ending", length - 1).alias("context")
        model_df = self.ngrams.select(
            "corpus", col("gram").alias("ending"), "discounted"
        )
        context_mass_df = model_df.groupBy("corpus", context).agg(
            F.sum("discounted").alias("claimed")
        )
        suffixes = array(*[substring("gram", -k, k) for k in range(1, ORDER + 1)])
        interpolation_terms = sort_array(
            collect_list(struct(length, "discounted", "claimed"))
        )
        probability = aggregate(
            interpolation_terms,
            lit(UNIFORM_PROBABILITY),
            lambda acc, term: term["discounted"] + (1 - term["claimed"]) * acc,
        )
        return (
            ngrams_df.select("gram", explode(suffixes).alias("ending"))
            .select("*", context, explode(lit(self.corpora)).alias("corpus"))
            .join(model_df, ["corpus", "ending"], "left")
            .join(context_mass_df, ["corpus", "context"], "left")
            .fillna(0.0, ["discounted", "claimed"])
            .groupBy("gram", "corpus")
            .agg((-log2(probability)).alias("bits"))
            .groupBy("gram")
            .agg(
                sort_array(collect_list(struct("corpus", "bits")))["bits"].alias(
                    "surprise"
                )
            )
        )


def count_ngrams(texts_df: DataFrame) -> DataFrame:
    """Count the n-grams in ``text``, returning the count ``n`` per ``corpus`` and ``gram``."""
    ship_library(texts_df.sparkSession)
    partial_counts_df = texts_df.mapInArrow(
        _count_batch_ngrams, "corpus string, gram string, n long"
    )
    return partial_counts_df.groupBy("corpus", "gram").agg(F.sum("n").alias("n"))


def estimate_full_models(
    counts_df: DataFrame, max_collected: int
) -> dict[str, CharacterModel] | ModelTable:
    """Estimate unpruned models from materialized n-gram counts.

    Return a ``ModelTable`` instead of collecting if there are more than ``max_collected`` n-grams.
    """
    smoothed_df = _smooth_counts(counts_df)
    model_sizes = dict(smoothed_df.groupBy("corpus").count().collect())
    if sum(model_sizes.values()) > max_collected:
        return ModelTable(smoothed_df, sorted(model_sizes))
    return _collect_models(smoothed_df, sorted(model_sizes))


def estimate_pruned_models(
    counts_df: DataFrame, max_ngrams: int
) -> dict[str, CharacterModel]:
    """Estimate a pruned model for each corpus from materialized n-gram counts.

    To stay small enough to broadcast, the models hold at most ``max_ngrams`` n-grams in total, with
    an equal quota per corpus and n-gram length. When a quota is exceeded, the rarest n-grams are
    pruned. Their probability mass moves to the backoff context, which is then used to score them.
    """
    smoothed_df = _smooth_counts(counts_df)
    level_counts = smoothed_df.groupBy("corpus", "length", "level").count().toArrow()
    corpora = sorted(set(level_counts["corpus"].to_pylist()))
    remaining_quota = defaultdict(lambda: max_ngrams // (len(corpora) * ORDER))
    keep_mask = []
    level_counts = level_counts.sort_by([("level", "descending")])
    for row in level_counts.to_pylist():
        remaining_quota[row["corpus"], row["length"]] -= row["count"]
        keep_mask.append(remaining_quota[row["corpus"], row["length"]] >= 0)
    retained_levels_df = counts_df.sparkSession.createDataFrame(
        level_counts.filter(pa.array(keep_mask, pa.bool_()))
    )
    pruned_df = smoothed_df.join(
        broadcast(retained_levels_df), ["corpus", "length", "level"], "left_semi"
    )
    return _collect_models(pruned_df, corpora)


def _smooth_counts(counts_df: DataFrame) -> DataFrame:
    length, count = F.length("gram"), col("n")
    suffixes = explode(array(*[substring("gram", -k, k) for k in range(2, ORDER + 1)]))
    continuation_counts_df = (
        counts_df.select("corpus", suffixes.alias("ending"))
        .distinct()
        .groupBy("corpus", substring("ending", 2, ORDER).alias("gram"))
        .agg(F.count("*").alias("n"))
    )
    # Each window partition is bounded by the alphabet size.
    context_window = Window.partitionBy("corpus", left("gram", length - 1))
    return materialize(
        counts_df.unionByName(continuation_counts_df).select(
            "corpus",
            "gram",
            length.alias("length"),
            floor(log(count) * (QUANTIZATION_LEVELS_PER_DOUBLING / math.log(2))).alias(
                "level"
            ),
            ((count - DISCOUNT) / F.sum(count).over(context_window)).alias(
                "discounted"
            ),
        )
    )


def _collect_models(ngrams: DataFrame, corpora: list[str]) -> dict[str, CharacterModel]:
    ngrams = ngrams.select("corpus", "gram", "discounted").toArrow().sort_by("gram")

    def build_model(corpus: str) -> CharacterModel:
        rows = ngrams.filter(pc.equal(ngrams["corpus"], corpus))
        return CharacterModel.of(
            rows["gram"].combine_chunks(), rows["discounted"].to_numpy()
        )

    return {corpus: build_model(corpus) for corpus in corpora}


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for corpus in batch["corpus"].unique():
            for texts in slices(
                batch["text"].filter(pc.equal(batch["corpus"], corpus))
            ):
                ngrams = Grams.of(texts)
                ngram_strings = pa.array(
                    ngrams.distinct.view(f"<U{ORDER}").ravel().tolist(), pa.string()
                )
                columns = [
                    pa.repeat(corpus, len(ngram_strings)),
                    ngram_strings,
                    ngrams.counts(),
                ]
                yield pa.record_batch(columns, ["corpus", "gram", "n"])


def _hash_ngram_rows(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points, ignoring zeros so that padding does not affect the hash."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for code_points in ngrams.T:
        hashes = np.where(code_points > 0, mix64(hashes ^ code_points), hashes)
    return hashes
