"""Array helpers for the work inside tasks: words, hashes and lists."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """The words of some texts.

    Most words are repeats, so whatever depends on a word alone is worked out for ``vocabulary``,
    the distinct words. In reading order, ``ids`` has each word's place in the vocabulary and
    ``rows`` the number of its text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """The runs between ASCII white space."""
        lists = pc.ascii_split_whitespace(texts)
        encoded = pc.dictionary_encode(lists.flatten())
        ids = encoded.indices.to_numpy()
        rows = pc.list_parent_indices(lists).to_numpy()
        is_word = ids != pc.index(encoded.dictionary, "").as_py()
        return cls(
            encoded.dictionary, ids[is_word].astype(np.intp), rows[is_word], len(texts)
        )

    @classmethod
    def cut(
        cls, texts: pa.Array, find_cuts: Callable[[np.ndarray], np.ndarray]
    ) -> "Words":
        """All of the texts, cut before the places that ``find_cuts`` gives for their bytes."""
        content = _concat_strings(texts).as_buffer()
        ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        is_bound = np.zeros(len(content) + 1, bool)
        is_bound[
            np.concatenate([[0], ends, find_cuts(np.frombuffer(content, np.uint8))])
        ] = True
        bounds = np.flatnonzero(is_bound)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), content
        )
        encoded = pc.dictionary_encode(words)
        rows = np.searchsorted(ends, bounds[1:])
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.intp),
            rows,
            len(texts),
        )

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(np.searchsorted(self.rows, np.arange(self.n_texts + 1)))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Each text's sum over its words, given one value for each word of the vocabulary."""
        return segment_sums(values[self.ids], self.counts())


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def flatten_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all strings in a row, and the length of each string."""
    return to_code_points(_concat_strings(strings).as_py()), pc.utf8_length(
        strings
    ).to_numpy().astype(np.intp)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, keeping different ones different."""
    numbers = numbers.astype(np.uint64) + GOLDEN_RATIO
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS):
        numbers ^= numbers >> np.uint64(shift)
        numbers *= multiplier
    return numbers ^ (numbers >> np.uint64(31))


def hash_ngrams(symbols: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For n from 1 to ``longest``, the hash of the n symbols that end at each place.

    The first places, which have too few symbols before them, get the hash of those there are.
    """
    own = hashes = mix64(symbols)
    yield hashes
    for _ in range(longest - 1):
        before, hashes = hashes[:-1], own.copy()
        hashes[1:] += (before ^ (before >> np.uint64(29))) * GOLDEN_RATIO
        yield hashes


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each run starts when runs of these lengths are laid end to end."""
    return np.cumsum(lengths) - lengths


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Each element's place within its run: 0, 1, 0, 1, 2 for runs of two and three."""
    return np.arange(lengths.sum()) - np.repeat(segment_offsets(lengths), lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run of values or rows, which is zero for an empty run."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    sums[lengths > 0] = np.add.reduceat(values, segment_offsets(lengths)[lengths > 0])
    return sums


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Cut values into consecutive lists of these lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Each list of numbers as an array. A null list gives an empty one."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.split(pc.list_flatten(lists).to_numpy(), np.cumsum(lengths))[:-1]


def _concat_strings(strings: pa.Array) -> pa.StringScalar:
    return pc.binary_join(to_list_array(strings.cast("string"), [len(strings)]), "")[0]
