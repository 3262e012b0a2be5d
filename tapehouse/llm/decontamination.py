"""Detect benchmark contamination in documents using approximate string matching.

An item has leaked into a document if some passage is within the item's maximum edit distance
(character insertions, deletions and substitutions). Both are lowercased and whitespace-normalized.

An item that allows k edits is split into k + 1 seeds. By the pigeonhole principle, every leak
contains at least one seed verbatim, so edit distance is only computed around exact seed hits, using
Myers' bit-parallel algorithm (J. ACM 46(3), 1999). There are no false negatives within k edits.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, size, sort_array, struct

from tapehouse.llm.arrays import to_code_points, segment_positions, segment_offsets
from tapehouse.llm.tasks import (
    Fields,
    sanitize_text,
    filter_documents,
    with_computed_columns,
)
from tapehouse.sources.workspace import materialize

ERROR_RATE = 0.1
# Characters of item text per broadcast block. Larger benchmarks require multiple passes.
BLOCK_CHARS = 1_000_000

LEAK_SCHEMA = "leaks array<struct<item_id: long, distance: int, passage: string>>"
PIECES_PER_SECTION = 3
WORD_BITS = 64
HITS_AT_ONCE = 1 << 15


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``contaminated`` flag, the match count ``n_items`` and the ``leaks`` to each document.

    ``items`` has an integer ``item_id`` and a ``text``. An item's maximum edit distance is
    ``error_rate`` times its length, rounded down. Each leak holds the ``item_id``, the minimum
    ``distance`` and the normalized ``passage``, with ties going to the earliest passage. Leaks are
    sorted. Null or blank items never match, duplicate items count once, and empty documents are
    never flagged.
    """
    result_df = docs.drop("contaminated", "n_items", "leaks").select(
        struct("*").alias("row"), array().alias("leaks")
    )
    for block_idx, block in enumerate(_iter_item_blocks(items, block_chars)):
        previous_df = (materialize(result_df) if block_idx else result_df).toDF(
            "row", "known"
        )
        matcher = ItemMatcher(block, error_rate)
        block_leaks_df = with_computed_columns(
            previous_df, sanitize_text("row.text"), matcher.leaks, LEAK_SCHEMA
        )
        result_df = block_leaks_df.select(
            "row", concat("known", "leaks").alias("leaks")
        )
    return result_df.select(
        "row.*",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        sort_array("leaks").alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Drop documents flagged by ``find_leaks``, preserving the input schema."""
    is_clean = ~col("contaminated")
    return filter_documents(
        docs, lambda df: find_leaks(df, items, error_rate), is_clean
    )


def normalize(text: str) -> str:
    return " ".join(text.lower().split())


def find_closest_passage(pattern: str, text: str) -> tuple[int, str]:
    """Return the pattern's minimum edit distance to any substring, and the first such substring."""
    distance, end = _find_best_match_end(pattern, text)
    _, length = _find_best_match_end(pattern[::-1], text[:end][::-1])
    return distance, text[end - length : end]


class ItemMatcher:
    """Searches texts for approximate matches to a block of normalized benchmark items.

    Short seeds often match by chance, so each hit is prefiltered against its section: a group of n
    adjacent seeds that allows n - 1 edits. By the pigeonhole principle, at least one section of
    every leak passes (Navarro and Baeza-Yates, 1999). A section's bitmask fits in a machine word,
    so the check can be vectorized across thousands of hits.
    """

    def __init__(
        self, items: Sequence[tuple[int | None, str]], error_rate: float = ERROR_RATE
    ):
        if not 0 <= error_rate < 1:
            raise ValueError("error_rate must be at least 0 and less than 1")
        self._items = items
        self._budgets = [
            int(len(text) * Fraction(str(error_rate))) for _, text in items
        ]
        postings_by_seed, masks = defaultdict(list), []
        for item_idx, ((_, text), max_edits) in enumerate(zip(items, self._budgets)):
            for bounds in _iter_section_boundaries(len(text), max_edits + 1):
                section = text[bounds[0] : bounds[-1]][:WORD_BITS]
                for start, end in zip(bounds, bounds[1:]):
                    posting = (
                        item_idx,
                        start,
                        len(masks),
                        start - bounds[0],
                        len(section),
                        len(bounds) - 2,
                    )
                    postings_by_seed[text[start:end]].append((*posting, end - start))
                masks.append(_build_character_bitmasks(section))

        self._masks = np.array(masks, np.uint64).ravel()
        self._uses = np.array(
            list(chain.from_iterable(postings_by_seed.values())), np.int64
        )
        self._use_counts = np.array(
            [len(postings) for postings in postings_by_seed.values()], np.int64
        )
        self._first_uses = segment_offsets(self._use_counts)
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_id, seed in enumerate(postings_by_seed):
            self._pieces.add_word(seed, seed_id)
        self._pieces.make_automaton()

    def leaks(self, texts: pa.Array) -> Fields:
        normalized = [normalize(text) for text in texts.to_pylist()]
        leaks = [[] for _ in normalized]
        for (row, item_idx), offsets in self._candidates(normalized).items():
            (item_id, pattern), max_edits = (
                self._items[item_idx],
                self._budgets[item_idx],
            )
            spans = _merge_overlapping_spans(
                (max(offset - max_edits, 0), offset + len(pattern) + max_edits)
                for offset in sorted(offsets)
            )
            matches = (
                find_closest_passage(pattern, normalized[row][start:end])
                for start, end in spans
            )
            distance, passage = min(matches, key=lambda match: match[0])
            if distance <= max_edits:
                leaks[row].append((item_id, distance, passage))
        return {"leaks": leaks}

    def _candidates(self, texts: list[str]) -> dict[tuple[int, int], set[int]]:
        """Map (text index, item index) to candidate item start offsets, assuming no edits."""
        candidates = defaultdict(set)
        if not self._items:
            return candidates
        joined_text = "\n".join(texts)
        char_buckets = (to_code_points(joined_text) % WORD_BITS).astype(np.uint8)
        text_starts = segment_offsets(np.array([len(text) + 1 for text in texts]))
        for hit_ends, postings in self._hits(joined_text):
            (
                item_indices,
                item_offsets,
                section_ids,
                section_offsets,
                section_lengths,
                max_edits,
                seed_lengths,
            ) = postings.T
            hit_starts = hit_ends + 1 - seed_lengths
            window_starts = hit_starts - section_offsets - max_edits
            steps = range((section_lengths + 2 * max_edits).max())
            mask_offsets = section_ids * WORD_BITS
            columns = (
                self._masks[
                    mask_offsets + char_buckets.take(window_starts + i, mode="clip")
                ]
                for i in steps
            )
            high_bits = np.uint64(1) << (section_lengths - 1).astype(np.uint64)
            is_candidate = (
                reduce(
                    np.minimum,
                    _iter_edit_distances(columns, section_lengths, high_bits),
                )
                <= max_edits
            )

            rows = np.searchsorted(text_starts, hit_starts[is_candidate], "right") - 1
            item_starts = (hit_starts - item_offsets)[is_candidate] - text_starts[rows]
            for row, item_idx, offset in zip(
                rows.tolist(), item_indices[is_candidate].tolist(), item_starts.tolist()
            ):
                candidates[row, item_idx].add(offset)
        return candidates

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches pairing each exact hit's inclusive end offset with its seed's postings."""
        flat_hits = chain.from_iterable(self._pieces.iter(text))
        batch_size = 2 * max(HITS_AT_ONCE // int(self._use_counts.max()), 1)
        while len(hits := np.fromiter(islice(flat_hits, batch_size), np.int64)):
            hit_ends, seed_ids = hits[0::2], hits[1::2]
            counts = self._use_counts[seed_ids]
            posting_indices = np.repeat(
                self._first_uses[seed_ids], counts
            ) + segment_positions(counts)
            yield np.repeat(hit_ends, counts), self._uses[posting_indices]


def _iter_item_blocks(
    items: DataFrame, block_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield one or more blocks of normalized items, fetching one partition at a time."""
    distinct_df = items.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    total_chars = distinct_df.agg(F.sum(F.length("text"))).first()[0] or 0
    block, n_chars = [], 0
    for item_id, text in distinct_df.repartition(
        total_chars // block_chars + 1
    ).toLocalIterator():
        if text := normalize(text):
            if block and n_chars + len(text) > block_chars:
                yield block
                block, n_chars = [], 0
            block.append((item_id, text))
            n_chars += len(text)
    yield block


def _iter_section_boundaries(length: int, n_seeds: int) -> Iterator[list[int]]:
    """Split a length evenly into seeds and yield each section's seed boundaries, including both ends."""
    n_sections = -(-n_seeds // PIECES_PER_SECTION)
    for section_idx in range(n_sections):
        start_seed, end_seed = (
            n_seeds * (section_idx + offset) // n_sections for offset in (0, 1)
        )
        yield [
            length * seed_idx // n_seeds for seed_idx in range(start_seed, end_seed + 1)
        ]


def _build_character_bitmasks(section: str) -> list[int]:
    """Build position bitmasks for 64 character buckets. Collisions can only lower edit distances."""
    masks = [0] * WORD_BITS
    for position, character in enumerate(section):
        masks[ord(character) % WORD_BITS] |= 1 << position
    return masks


def _find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    masks = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    columns = (masks[character] for character in text)
    distances = [
        len(pattern),
        *_iter_edit_distances(columns, len(pattern), 1 << (len(pattern) - 1)),
    ]
    min_distance = min(distances)
    return min_distance, distances.index(min_distance)


def _iter_edit_distances(columns: Iterable, pattern_length, high_bit) -> Iterator:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    Implements Myers' algorithm. Each column is a bitmask of the pattern positions that match the
    current text character. Values are either arbitrary-precision integers for a single search or
    arrays for vectorized searches.
    """
    full_mask = high_bit | (high_bit - 1)
    vert_pos = full_mask
    vert_neg = full_mask ^ full_mask
    distance = pattern_length
    for match_mask in columns:
        x_vert = match_mask | vert_neg
        x_horiz = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(x_horiz | vert_pos)
        horiz_neg = vert_pos & x_horiz
        distance = (
            distance + ((horiz_pos & high_bit) != 0) - ((horiz_neg & high_bit) != 0)
        )
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(x_vert | horiz_pos)) & full_mask
        vert_neg = horiz_pos & x_vert
        yield distance


def _merge_overlapping_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping spans. Both starts and ends must be in ascending order."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
