"""What the classifiers share: a bounded sample of labelled documents, and an optimizer."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    crc32,
    octet_length,
    xxhash64,
)

from tapehouse.llm.tasks import slices, sanitize_text
from tapehouse.sources.workspace import materialize

# Fitting shares its machine with the session, so it works on less text at once than a task does.
TRAINING_SLICE_SIZE = 500_000


@dataclass(frozen=True)
class Sample:
    """Whole texts with labels of 0 or 1, and weights that restore the labels' true shares."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, labels: np.ndarray, totals: np.ndarray | None = None
    ) -> "Sample":
        """``totals`` has the number of documents with each label that the texts were drawn from."""
        drawn = np.bincount(labels, minlength=2)
        weights = ((drawn if totals is None else totals) / drawn.clip(1))[labels]
        return cls(texts, labels, weights / max(weights.sum(), 1))

    def slices(self) -> Iterator[pa.Array]:
        return slices(self.texts, TRAINING_SLICE_SIZE)


def assign_fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % folds


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, column: str, max_documents: int, max_bytes: int
) -> Sample:
    """Draw documents whose ``column`` in ``labels`` is 0 or 1, the same ones on every run.

    Each label gets half of ``max_documents`` and of ``max_bytes``, so a rare one is well covered.
    Texts are never cut: one that no longer fits is passed over. Repeated rows count once, and null
    ids and labels are ignored.
    """
    label, draw = col("label"), xxhash64("doc_id")
    known = labels.select("doc_id", col(column).cast("int").alias("label"))
    known = materialize(
        known.filter(label.isin(0, 1) & col("doc_id").isNotNull()).distinct()
    )
    totals = known.agg(*[count_if(label == value) for value in (0, 1)]).first()
    negatives, positives = (
        known.filter(label == value).orderBy(draw).limit(max_documents // 2)
        for value in (0, 1)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    drawn = texts.join(broadcast(negatives.union(positives)), "doc_id").distinct()
    drawn = materialize(drawn.withColumn("key", xxhash64("doc_id", "label", "text")))

    room, keys = [max_bytes // 2] * 2, []
    for key, value, size in sorted(
        drawn.select("key", "label", octet_length("text")).collect()
    ):
        if size <= room[value] and len(keys) < max_documents:
            room[value] -= size
            keys.append(key)
    fitting = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array(keys, pa.int64())})
    )
    rows = drawn.join(broadcast(fitting), "key").toArrow().sort_by("key")
    return Sample.of(
        rows["text"].combine_chunks(), rows["label"].to_numpy(), np.array(totals)
    )


class Adam:
    """Updates named arrays in place (Kingma and Ba, 2015), at a rate that falls evenly to zero."""

    MOMENTUM, SMOOTHING, FLOOR = 0.9, 0.99, 1e-12

    def __init__(self, parameters: Mapping[str, np.ndarray], rate: float, steps: int):
        self._parameters = parameters
        self._rate = rate
        self._steps = steps
        self._taken = 0
        self._means = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }
        self._squares = {
            name: np.zeros_like(values) for name, values in parameters.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray]) -> None:
        rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        rate *= (1 - self.SMOOTHING**self._taken) ** 0.5 / (
            1 - self.MOMENTUM**self._taken
        )
        for name, gradient in gradients.items():
            mean = self._means[name]
            square = self._squares[name]
            values = self._parameters[name]
            mean += (1 - self.MOMENTUM) * (gradient - mean)
            square += (1 - self.SMOOTHING) * (gradient**2 - square)
            values -= rate * mean / (np.sqrt(square) + self.FLOOR)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def softmax(logits: np.ndarray) -> np.ndarray:
    """Each row as probabilities."""
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)
