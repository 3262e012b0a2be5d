"""Count a unigram tokenizer's tokens without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word. A Viterbi pass then tracks the
best score and token count of each prefix, so no backpointers or backtracking are needed.
"""

from array import array
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tapehouse.llm.arrays import Words
from tapehouse.llm.tasks import (
    Fields,
    BoundedCache,
    sanitize_text,
    with_computed_columns,
)

# SentencePiece's space marker, and its unknown-character penalty below the lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, counter: "UnigramCounter") -> DataFrame:
    """Add ``n_tokens``, excluding BOS and EOS tokens. Null and empty texts have zero tokens."""
    return with_computed_columns(docs, sanitize_text(), counter.counts, "n_tokens long")


class UnigramCounter:
    """Token counter that reproduces SentencePiece's unigram segmentation for a given model.

    As in SentencePiece, scores accumulate in single precision and ties go to the path with the
    longest last piece. An out-of-vocabulary character counts as one token per UTF-8 byte if the
    model uses byte fallback; otherwise consecutive unknown characters count as one token.

    If no piece spans a word boundary, as in most models, tokens are counted word by word and the
    count for each distinct word is cached.
    """

    def __init__(self, model_proto: bytes):
        self._model = model_proto

    @classmethod
    def from_file(cls, path: str | Path) -> "UnigramCounter":
        return cls(Path(path).read_bytes())

    def __reduce__(self):
        return type(self), (self._model,)

    def count(self, text: str) -> int:
        return int(self.counts(pa.array([text]))["n_tokens"][0])

    def counts(self, texts: pa.Array) -> Fields:
        normalized = pa.array(
            map(self._processor.normalize, texts.to_pylist()), pa.string()
        )
        words = Words.cut(normalized, self._word_starts)
        distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._known_counts.__getitem__, distinct_words), np.int64
        )
        return {"n_tokens": words.totals(counts)}

    def _word_starts(self, utf8_bytes: np.ndarray) -> np.ndarray:
        """Return the byte offset of each run of space markers, or none if pieces can span words."""
        first, second, third = SPACE_MARKER.encode()
        starts = np.flatnonzero((utf8_bytes[:-2] == first) & self._keeps_words_apart)
        starts = starts[
            (utf8_bytes[starts + 1] == second) & (utf8_bytes[starts + 2] == third)
        ]
        return starts[np.diff(starts, prepend=0) != len(SPACE_MARKER.encode())]

    def _count_word(self, word: str) -> int:
        """Count the tokens in a word with a Viterbi pass.

        Array index n represents the prefix ending at character n, and index -1 the empty prefix.
        """
        best_scores = array("f", [float("-inf")] * len(word) + [0.0])
        counts = [0] * (len(word) + 1)
        last_unknown_end = None
        for end, (length, score, is_piece) in self._matches(word):
            if (path_score := best_scores[end - length] + score) > best_scores[end]:
                best_scores[end], counts[end] = (
                    path_score,
                    counts[end - length] + is_piece,
                )
                if not is_piece:
                    n_bytes = len(word[end].encode())
                    starts_unknown_run = last_unknown_end != end - 1
                    counts[end] += n_bytes if self._has_bytes else starts_unknown_run
                    last_unknown_end = end
        return counts[-2]

    def _matches(self, word: str) -> Iterable[tuple[int, tuple[int, float, bool]]]:
        """Return a word's pieces and unknown characters by end position, longest first on ties."""
        piece_matches = self._automaton.iter(word)
        if self._alphabet.issuperset(word):
            return piece_matches
        unknown = (1, self._unknown_score, False)
        unknown_matches = [
            (i, unknown) for i, char in enumerate(word) if char not in self._alphabet
        ]
        return sorted([*piece_matches, *unknown_matches], key=lambda match: match[0])

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        """Processor used only to read the model and normalize text, never to tokenize."""
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _scores(self) -> dict[str, float]:
        processor = self._processor
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = (
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        )
        return {processor.id_to_piece(i): processor.get_score(i) for i in regular_ids}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score, True))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _alphabet(self) -> frozenset[str]:
        return frozenset(piece for piece in self._scores if len(piece) == 1)

    @cached_property
    def _keeps_words_apart(self) -> bool:
        return SPACE_MARKER in self._scores and all(
            SPACE_MARKER not in p.lstrip(SPACE_MARKER) for p in self._scores
        )

    @cached_property
    def _unknown_score(self) -> float:
        return min(self._scores.values()) - UNKNOWN_PENALTY

    @cached_property
    def _has_bytes(self) -> bool:
        return any(map(self._processor.is_byte, range(len(self._processor))))

    @cached_property
    def _known_counts(self) -> BoundedCache:
        return BoundedCache(self._count_word)
