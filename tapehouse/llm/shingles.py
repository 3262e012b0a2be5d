"""Convert texts to word shingle sets and compute their digests and partition signatures."""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from tapehouse.llm.arrays import (
    Words,
    from_list_array,
    hash_ngrams,
    hash_strings,
    to_list_array,
)
from tapehouse.llm.tasks import Fields

# Sentinel partition count for the partitioning that puts each shingle in its own partition.
BY_SHINGLE = 0


class PartitionSignatures(NamedTuple):
    """Signatures of a shingle set split into ``parts`` hash partitions.

    There is one signature per non-empty partition. A matching set must share at least ``needed``.
    """

    parts: int
    needed: int
    signatures: np.ndarray


@dataclass(frozen=True)
class Shingling:
    """Builds sets of word n-grams (n = ``words``) for comparison at a Jaccard ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than n words yields one
    shingle, and a text with no words yields none. Shingles are stored as 64-bit hashes.
    """

    words: int
    threshold: Fraction

    SUMMARY = (
        "n_shingles long, digest binary, cuts array<struct<parts: int, spare: int>>"
    )
    CONTENT = "shingles array<long>, digest binary"
    SIGNATURES = "cuts array<struct<parts: int, needed: int, signatures: array<long>>>"

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        words = Words.of(pc.ascii_lower(texts))
        ngram_hashes = hash_ngrams(
            hash_strings(words.vocabulary)[words.ids], self.words
        )
        hashes_by_length = [hashes.view(np.int64) for hashes in ngram_hashes]
        shingle_sets, start = [], 0
        for n_words in words.counts().tolist():
            length = max(min(n_words, self.words), 1)
            shingles = np.sort(
                hashes_by_length[length - 1][start + length - 1 : start + n_words]
            )
            is_first = np.ones(len(shingles), bool)
            is_first[1:] = shingles[1:] != shingles[:-1]
            shingle_sets.append(shingles[is_first])
            start += n_words
        return shingle_sets

    def cuts(self, set_size: int) -> list[tuple[int, int]]:
        """Return (partition count, required equal partitions) for each partitioning of a set.

        Each shingle in the symmetric difference of two sets makes one partition differ. Two sets
        are compared using the smaller set's partition count, so some need several partitionings.
        """
        if not set_size:
            return []
        min_bits, max_bits = (
            self._bits(n) for n in (math.ceil(set_size * self.threshold), set_size)
        )
        partition_counts = [1 << bits for bits in range(min_bits, max_bits + 1)]
        return [
            (n, n - min(self._most_differing(set_size), 3 * n // 4 - 1))
            for n in partition_counts
        ]

    def signed_cuts(self, shingles: np.ndarray) -> list[PartitionSignatures]:
        """Compute the signatures for each partitioning of a set.

        Empty partitions are skipped because unrelated sets share them. A short text may fill so few
        partitions that a matching set shares none of them. In that case the other set is sparse
        too, so both also use their individual shingles as signatures.
        """
        partitionings, is_sparse = [], False
        for n_partitions, min_overlap in self.cuts(len(shingles)):
            signatures = _compute_signatures(shingles, n_partitions)
            n_empty = n_partitions - len(signatures)
            is_sparse |= n_empty >= min_overlap
            partitionings.append(
                PartitionSignatures(
                    n_partitions, max(min_overlap - n_empty, 1), signatures
                )
            )
        if is_sparse:
            partitionings.append(
                PartitionSignatures(
                    BY_SHINGLE, math.ceil(len(shingles) * self.threshold), shingles
                )
            )
        return partitionings

    def summaries(self, texts: pa.Array) -> Fields:
        """Return each text's shingle count, digest and slack per partitioning.

        The slack (``spare``) is the number of signatures that a matching set may lack.
        """
        shingle_sets = self.sets(texts)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
            "cuts": [
                [
                    (p.parts, len(p.signatures) - p.needed)
                    for p in self.signed_cuts(shingles)
                ]
                for shingles in shingle_sets
            ],
        }

    def contents(self, texts: pa.Array) -> Fields:
        shingle_sets = self.sets(texts)
        return {
            "shingles": shingle_sets,
            "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
        }

    def signatures(self, values: pa.Array) -> Fields:
        """Compute all partition signatures for an array of texts or shingle sets."""
        shingle_sets = (
            from_list_array(values)
            if pa.types.is_nested(values.type)
            else self.sets(values)
        )
        partitionings_by_row = [self.signed_cuts(shingles) for shingles in shingle_sets]
        partitionings = [p for row in partitionings_by_row for p in row]
        columns = [
            pa.array([p.parts for p in partitionings], pa.int32()),
            pa.array([p.needed for p in partitionings], pa.int32()),
            pa.array([p.signatures for p in partitionings], pa.list_(pa.int64())),
        ]
        entries = pa.StructArray.from_arrays(columns, PartitionSignatures._fields)
        return {
            "cuts": to_list_array(entries, [len(row) for row in partitionings_by_row])
        }

    def _most_differing(self, set_size: int) -> int:
        """Return the maximum size of the symmetric difference with any matching set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return set_size * (denominator - numerator) // numerator

    def _bits(self, set_size: int) -> int:
        """Return the hash bits needed for over a quarter of partitions to be equal in a match."""
        return (-(-4 * (self._most_differing(set_size) + 1) // 3) - 1).bit_length()


def _compute_signatures(shingles: np.ndarray, n_partitions: int) -> np.ndarray:
    """Return the sum of the shingle hashes in each non-empty partition."""
    sums = np.zeros(n_partitions, np.int64)
    np.add.at(sums, shingles & (n_partitions - 1), shingles)
    return sums[sums != 0]
