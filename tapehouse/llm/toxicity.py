"""A fastText-style toxicity classifier over bags of subwords.

Each word is represented by embeddings for the whole word and its character n-grams. A text's
embeddings are averaged and passed to a linear softmax classifier (Joulin et al., "Bag of Tricks for
Efficient Text Classification", 2017). The embeddings and classifier are trained jointly. An unseen
misspelling shares most of its n-grams with the original word, so it gets a similar score.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapehouse.llm.arrays import (
    Words,
    flatten_code_points,
    hash_ngrams,
    segment_positions,
    segment_offsets,
    segment_sums,
)
from tapehouse.llm.tasks import (
    Fields,
    sanitize_text,
    filter_documents,
    with_computed_columns,
)
from tapehouse.llm.training import Adam, Sample, sample_labelled_documents, softmax

TOXICITY_THRESHOLD = 0.7
# Size limits for the labelled training sample.
MAX_TRAINING_DOCUMENTS = 6_000
MAX_TRAINING_BYTES = 24_000_000

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 6
BUCKET_BITS = 22
EMBEDDING_DIM = 8
STEPS = 300
LEARNING_RATE = 0.05
WEIGHT_DECAY = 3e-3
# G-test threshold for selecting a subword for training (p = 0.0001).
LIKELIHOOD_RATIO_THRESHOLD = 15.1
MIN_TRAINING_SIZE = 200
# Cap on a subword's count per text in the G-test, so that one text's topic cannot dominate.
MOST_VOTES = 3


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> "SubwordClassifier":
    """Train on a bounded sample of labelled documents. If it is empty, all scores are 0.5."""
    return SubwordClassifier.fit(
        sample_labelled_documents(docs, labels, column, max_documents, max_bytes)
    )


def score_toxicity(
    docs: DataFrame, model: "SubwordClassifier", threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` and a ``predicted`` label, which is 1 at or above the threshold.

    The score is the probability of toxicity assuming balanced classes. A text without words has a
    zero embedding and scores the same as a text of harmless words.
    """
    scored = with_computed_columns(docs, sanitize_text(), model.scores, "score double")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: "SubwordClassifier", threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, preserving the input schema."""
    is_clean = col("predicted") == 0
    return filter_documents(
        docs, lambda df: score_toxicity(df, model, threshold), is_clean
    )


@dataclass(frozen=True)
class SubwordClassifier:
    """A classifier with embedding ``vectors`` for selected hash ``buckets``; the rest are zero."""

    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, sample: Sample, seed: int = 0) -> "SubwordClassifier":
        """Fit the model by minimizing cross-entropy with full-batch updates.

        Insults are a tiny part of a long text, and the model would overfit the many rare subwords
        around them, so only discriminative subwords are trained. Class weights are balanced so
        that the rarity of toxic texts does not bias their scores downwards.
        """
        weights = Sample.of(sample.texts, sample.labels, totals=np.ones(2)).weights
        buckets = _select_toxic_buckets(sample)
        rows, columns, freqs = _compute_bucket_frequencies(sample, buckets)
        # Frequencies are small. Rescale them so that one learning rate suits all parameters.
        scale = 1 / np.median(freqs) / 10 if len(freqs) else 1.0
        freqs = freqs * scale
        targets = np.eye(2)[sample.labels]
        vectors = np.zeros((len(buckets), EMBEDDING_DIM))
        bias = np.zeros(2)
        output = np.random.default_rng(seed).normal(0, 0.1, (EMBEDDING_DIM, 2))
        optimizer = Adam(
            {"vectors": vectors, "output": output, "bias": bias}, LEARNING_RATE, STEPS
        )
        for _ in range(STEPS):
            logits = (
                _sparse_dense_matmul(
                    rows, columns, freqs, vectors @ output, len(targets)
                )
                + bias
            )
            errors = (softmax(logits) - targets) * weights[:, None]
            bucket_grads = _sparse_dense_matmul(
                columns, rows, freqs, errors, len(buckets)
            )
            gradients = {
                "vectors": bucket_grads @ output.T + WEIGHT_DECAY * vectors,
                "output": vectors.T @ bucket_grads + WEIGHT_DECAY * output,
                "bias": errors.sum(axis=0),
            }
            optimizer.step(gradients)
        return cls(buckets, vectors * scale, output, bias)

    def scores(self, texts: pa.Array) -> Fields:
        """Score each text. The output layer is linear, so it can be applied before averaging."""
        words = Words.of(texts)
        buckets, sizes = _hash_subwords(words.vocabulary)
        indices = _build_bucket_index(self.buckets)[buckets]
        word_ids = np.repeat(np.arange(len(sizes)), sizes)[indices >= 0]
        word_logits = _sparse_dense_matmul(
            word_ids, indices[indices >= 0], 1, self.vectors @ self.output, len(sizes)
        )
        totals = np.column_stack([words.totals(logits) for logits in word_logits.T])
        return {
            "score": softmax(totals / words.totals(sizes).clip(1)[:, None] + self.bias)[
                :, 1
            ]
        }


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened subword hash buckets and the number of buckets per word.

    Words are lowercased, stripped of surrounding punctuation and wrapped in angle brackets.
    """
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), string.punctuation).cast(
        "string"
    )
    code_points, lengths = flatten_code_points(
        pc.binary_join_element_wise("<", normalized, ">", "")
    )
    positions = segment_positions(lengths)
    hashes = list(hash_ngrams(code_points, LONGEST_NGRAM))[SHORTEST_NGRAM - 1 :]
    masks = [positions >= n - 1 for n in range(SHORTEST_NGRAM, LONGEST_NGRAM + 1)]
    hashes.append(np.repeat(segment_sums(hashes[0] * masks[0], lengths), lengths))
    masks.append(positions == SHORTEST_NGRAM - 1)
    shift = np.uint64(64 - BUCKET_BITS)
    buckets = np.column_stack([(h >> shift).astype(np.int32) for h in hashes])
    return buckets[np.column_stack(masks)], segment_sums(sum(masks), lengths)


def _iter_subword_bags(sample: Sample) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all subwords in each text."""
    for batch in sample.slices():
        words = Words.of(batch)
        buckets, sizes = _hash_subwords(words.vocabulary)
        offsets = segment_offsets(sizes)
        for ids in np.split(words.ids, np.cumsum(words.counts()))[:-1]:
            yield buckets[
                np.repeat(offsets[ids], sizes[ids]) + segment_positions(sizes[ids])
            ]


def _select_toxic_buckets(sample: Sample) -> np.ndarray:
    """Use a G-test to select buckets that are overrepresented across multiple toxic texts."""
    counts_by_label = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    toxic_doc_freq = np.zeros(1 << BUCKET_BITS, np.int32)
    for label, bag in zip(sample.labels, _iter_subword_bags(sample)):
        buckets, counts = np.unique(bag, return_counts=True)
        counts_by_label[label, buckets] += counts.clip(max=MOST_VOTES)
        toxic_doc_freq[buckets] += label
    seen = np.flatnonzero(counts_by_label.any(axis=0))
    observed = counts_by_label[:, seen]
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        observed.sum(), 1
    )
    g_stats = 2 * (observed * np.log(observed.clip(1) / expected.clip(1e-9))).sum(
        axis=0
    )
    g_stats *= (observed[1] > expected[1]) & (toxic_doc_freq[seen] > 1)
    n_selected = max(
        np.count_nonzero(g_stats >= LIKELIHOOD_RATIO_THRESHOLD), MIN_TRAINING_SIZE
    )
    return seen[np.argsort(-g_stats, kind="stable")[:n_selected]]


def _compute_bucket_frequencies(
    sample: Sample, buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each bucket's relative frequency per text in COO format (rows, columns, values)."""
    bucket_index = _build_bucket_index(buckets)
    entries = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for row, bag in enumerate(_iter_subword_bags(sample)):
        indices = bucket_index[bag]
        columns, counts = np.unique(indices[indices >= 0], return_counts=True)
        entries.append((np.full(len(columns), row), columns, counts / max(len(bag), 1)))
    return tuple(map(np.concatenate, zip(*entries)))


def _build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    """Build a lookup table from each hash bucket to its index in ``buckets``, or -1 if absent."""
    bucket_index = np.full(1 << BUCKET_BITS, -1, np.int32)
    bucket_index[buckets] = np.arange(len(buckets))
    return bucket_index


def _sparse_dense_matmul(
    rows, columns, values, dense: np.ndarray, n_rows: int
) -> np.ndarray:
    """Multiply a sparse matrix in COO format by a dense matrix."""
    return np.column_stack(
        [np.bincount(rows, values * vector[columns], n_rows) for vector in dense.T]
    )
