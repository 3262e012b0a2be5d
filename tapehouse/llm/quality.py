"""Document quality classifier using attention-based multiple instance learning.

Labels apply to whole documents, but low-quality text is often confined to part of a document. Each
document is therefore modelled as a bag of passages. Passages are encoded and weighted by gated
attention, and the weighted mean of the encodings is scored (Ilse et al., "Attention-based Deep
Multiple Instance Learning", 2018). The encoder, attention and output layers are trained jointly
from document-level labels alone.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapehouse.llm.arrays import (
    Words,
    flatten_code_points,
    mix64,
    hash_ngrams,
    segment_positions,
    segment_offsets,
    segment_sums,
    to_list_array,
)
from tapehouse.llm.tasks import Fields, sanitize_text, with_computed_columns
from tapehouse.llm.training import Adam, Sample, sample_labelled_documents, sigmoid

QUALITY_THRESHOLD = 0.3
# Size limits for the labelled training sample.
MAX_TRAINING_DOCUMENTS = 6_000
MAX_TRAINING_BYTES = 24_000_000

PASSAGE_WORDS = 64
# ASCII character classes to count. Other ASCII and non-ASCII characters form two more classes.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",",
    "!?",
)
WORD_BUCKETS = 32
HIDDEN, ATTENTION = 24, 12
STEPS = 600
BATCH_DOCUMENTS = 128
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> "AttentionClassifier":
    """Train on a bounded sample of labelled documents. If there are none, all scores are 0.5."""
    return AttentionClassifier.fit(
        sample_labelled_documents(docs, labels, column, max_documents, max_bytes)
    )


def score_quality(
    docs: DataFrame, model: "AttentionClassifier", threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted`` and ``attention`` columns.

    ``score`` is the probability of good quality, and ``predicted`` is 1 if ``score >= threshold``.
    ``attention`` holds each passage's weight, showing which passages drive the score. Documents are
    split evenly into passages of up to 64 words. A text with no words yields one empty passage.
    """
    scored_df = with_computed_columns(
        docs, sanitize_text(), model.scores, "score double, attention array<float>"
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


@dataclass(frozen=True)
class Bags:
    """Passage ``features`` (one row per passage) and passage counts per document (``sizes``)."""

    features: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        """Split texts into passages and extract character, word and repetition features."""
        words = Words.of(texts)
        n_words = words.counts()
        bag_sizes = (-(-n_words // PASSAGE_WORDS)).clip(1)
        doc_lengths = np.repeat(n_words, bag_sizes)
        n_passages = np.repeat(bag_sizes, bag_sizes)
        positions = segment_positions(bag_sizes)
        passage_lengths = (
            doc_lengths * (positions + 1) // n_passages
            - doc_lengths * positions // n_passages
        )
        passage_ids = np.repeat(np.arange(len(passage_lengths)), passage_lengths)

        word_class_counts, buckets = _extract_word_features(words.vocabulary)
        class_counts = segment_sums(word_class_counts[words.ids], passage_lengths)
        n_chars = class_counts.sum(axis=1, keepdims=True)
        flat_indices = passage_ids * WORD_BUCKETS + buckets[words.ids]
        bucket_counts = np.bincount(
            flat_indices, minlength=len(passage_lengths) * WORD_BUCKETS
        )
        safe_lengths = passage_lengths.clip(1)[:, None]
        features = (
            np.sqrt(class_counts / n_chars.clip(1)),
            segment_sums(_flag_repetitions(words, passage_ids), passage_lengths)
            / safe_lengths,
            bucket_counts.reshape(-1, WORD_BUCKETS) / safe_lengths,
            np.log1p(n_chars / safe_lengths),
            np.log1p(passage_lengths[:, None]) / np.log1p(PASSAGE_WORDS),
        )
        return cls(np.hstack(features), bag_sizes)

    def take(self, doc_indices: np.ndarray) -> "Bags":
        bag_sizes = self.sizes[doc_indices]
        passage_indices = np.repeat(
            segment_offsets(self.sizes)[doc_indices], bag_sizes
        ) + segment_positions(bag_sizes)
        return Bags(self.features[passage_indices], bag_sizes)


@dataclass(frozen=True)
class AttentionClassifier:
    """Gated attention model with named ``weights`` and a ``centre`` subtracted from features."""

    weights: dict[str, np.ndarray]
    centre: np.ndarray

    @classmethod
    def fit(cls, sample: Sample, seed: int = 0) -> "AttentionClassifier":
        rng = np.random.default_rng(seed)
        if not len(sample.texts):
            return cls.untrained(Bags.of(pa.array([""])).features[0], rng)
        chunks = [Bags.of(texts) for texts in sample.slices()]
        bags = Bags(
            np.vstack([c.features for c in chunks]),
            np.hstack([c.sizes for c in chunks]),
        )
        model = cls.untrained(bags.features.mean(axis=0), rng)
        optimizer = Adam(model.weights, LEARNING_RATE, STEPS)
        for batch in rng.choice(
            len(bags.sizes), (STEPS, BATCH_DOCUMENTS), p=sample.weights
        ):
            gradients = model.gradients(bags.take(batch), sample.labels[batch])
            optimizer.step(
                {k: g + WEIGHT_DECAY * model.weights[k] for k, g in gradients.items()}
            )
        return model

    @classmethod
    def untrained(
        cls, centre: np.ndarray, rng: np.random.Generator
    ) -> "AttentionClassifier":
        weights = {
            "encoder": rng.normal(0, 1, (len(centre), HIDDEN)),
            "encoder_bias": np.zeros(HIDDEN),
            "content": rng.normal(0, HIDDEN**-0.5, (HIDDEN, ATTENTION)),
            "gate": rng.normal(0, HIDDEN**-0.5, (HIDDEN, ATTENTION)),
            "relevance": rng.normal(0, ATTENTION**-0.5, ATTENTION),
            "output": np.zeros(HIDDEN),
            "output_bias": np.zeros(1),
        }
        return cls(weights, centre)

    def scores(self, texts: pa.Array) -> Fields:
        bags = Bags.of(texts)
        activations = self.forward(bags)
        attention = to_list_array(
            activations["attention"].astype(np.float32), bags.sizes
        )
        return {"score": activations["score"], "attention": attention}

    def forward(self, bags: Bags) -> dict[str, np.ndarray]:
        """Return all layer activations: per passage through ``attention``, then per document."""
        w, bag_sizes = self.weights, bags.sizes
        encoded = np.tanh(
            (bags.features - self.centre) @ w["encoder"] + w["encoder_bias"]
        )
        content = np.tanh(encoded @ w["content"])
        gate = sigmoid(encoded @ w["gate"])
        exp_logits = np.exp((content * gate) @ w["relevance"])
        attention = exp_logits / np.repeat(
            segment_sums(exp_logits, bag_sizes), bag_sizes
        )
        pooled = segment_sums(attention[:, None] * encoded, bag_sizes)
        return {
            "encoded": encoded,
            "content": content,
            "gate": gate,
            "attention": attention,
            "pooled": pooled,
            "score": sigmoid(pooled @ w["output"] + w["output_bias"]),
        }

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight array."""
        w = self.weights
        doc_indices = np.repeat(np.arange(len(labels)), bags.sizes)
        encoded, content, gate, attention, pooled, score = self.forward(bags).values()
        grad_logit = (score - labels) / len(labels)
        grad_passage_logit = grad_logit[doc_indices] * attention
        grad_relevance = grad_passage_logit * (
            (encoded - pooled[doc_indices]) @ w["output"]
        )
        grad_product = np.outer(grad_relevance, w["relevance"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoded = np.outer(grad_passage_logit, w["output"])
        grad_encoded += grad_content @ w["content"].T + grad_gate @ w["gate"].T
        grad_preactivation = grad_encoded * (1 - encoded**2)
        return {
            "encoder": (bags.features - self.centre).T @ grad_preactivation,
            "encoder_bias": grad_preactivation.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "relevance": (content * gate).T @ grad_relevance,
            "output": pooled.T @ grad_logit,
            "output_bias": grad_logit.sum(keepdims=True),
        }


def _extract_word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the character class counts and hash bucket of each word."""
    n_classes = len(CHARACTER_CLASSES) + 2
    class_lookup = np.append(np.full(128, n_classes - 2), n_classes - 1)
    for class_id, characters in enumerate(CHARACTER_CLASSES):
        class_lookup[list(characters.encode())] = class_id
    code_points, lengths = flatten_code_points(vocabulary)
    flat_indices = (
        np.repeat(np.arange(len(lengths)), lengths) * n_classes
        + class_lookup[code_points.clip(max=128)]
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(lengths) * n_classes
    ).reshape(-1, n_classes)
    buckets = segment_sums(mix64(code_points), lengths) % np.uint64(WORD_BUCKETS)
    return class_counts.astype(np.int32), buckets.astype(np.intp)


def _flag_repetitions(words: Words, passage_ids: np.ndarray) -> np.ndarray:
    """Return three repetition flags per word.

    The flags mark a word that repeats the previous word, repeats an earlier word in its passage,
    or ends a trigram already seen in its document.
    """
    positions = segment_positions(words.counts())
    *_, trigram_hashes = hash_ngrams(words.ids, 3)
    doc_trigram_keys = np.where(
        positions >= 2, trigram_hashes, positions.astype(np.uint64)
    ) ^ mix64(mix64(words.rows))
    flags = (
        (positions > 0) & (words.ids == np.roll(words.ids, 1)),
        _flag_duplicate_keys(passage_ids * len(words.vocabulary) + words.ids),
        _flag_duplicate_keys(doc_trigram_keys),
    )
    return np.column_stack(flags).astype(np.int32)


def _flag_duplicate_keys(keys: np.ndarray) -> np.ndarray:
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
