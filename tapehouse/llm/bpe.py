"""Byte-level byte pair encoding (BPE) and decoding, using dynamic programming over prefixes.

Two tokens are compatible if their concatenated bytes encode to the same two tokens. A token
sequence is a valid encoding if and only if all adjacent pairs are compatible. Of the tokens that
are suffixes of a given prefix, exactly one is therefore compatible with the preceding token.
Storing that token per prefix gives the encoding of every prefix and supports incremental appends
and edits. Token ids match those of tiktoken for the same ranks and split pattern.
"""

import base64
import hashlib
from array import array
from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tapehouse.llm.arrays import Words, from_list_array, segment_sums, to_list_array
from tapehouse.llm.tasks import (
    Fields,
    BoundedCache,
    sanitize_text,
    with_computed_columns,
)

# Pre-tokenization pattern for the public rank files: contractions, letters, digits, other symbols
# and whitespace. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

NO_MERGE = float("inf")


def encode_documents(docs: DataFrame, codec: "BytePairCodec") -> DataFrame:
    """Add ``token_ids``, empty for null or empty text. Special tokens are encoded as plain text."""
    return with_computed_columns(
        docs, sanitize_text(), codec.encoded, "token_ids array<int>"
    )


def decode_documents(encoded_df: DataFrame, codec: "BytePairCodec") -> DataFrame:
    """Add the ``decoded`` bytes of ``token_ids``. A null list or a null or unknown id yields null."""
    return with_computed_columns(
        encoded_df, col("token_ids"), codec.decoded, "decoded binary"
    )


def edit_documents(encoded_df: DataFrame, codec: "BytePairCodec") -> DataFrame:
    """Update ``token_ids`` by replacing the byte range ``[start, end)`` with ``replacement``.

    Only the words around the edit are re-encoded, and the result matches a full re-encode. To
    append, set both bounds to the text's byte length. The result is null if any of the four columns
    is null, the ids cannot be decoded, the range is out of bounds, or the edit yields invalid UTF-8.
    """
    edits_df = encoded_df.withColumn(
        "_edit", struct("token_ids", "start", "end", "replacement")
    )
    return with_computed_columns(
        edits_df, col("_edit"), codec.edited, "token_ids array<int>"
    ).drop("_edit")


def encode_and_verify(docs: DataFrame, codec: "BytePairCodec") -> DataFrame:
    """Encode and decode in one pass, adding ``token_ids``, ``n_tokens`` and two checksums.

    ``ids_sha256`` hashes the ids as little-endian 32-bit integers. ``decoded_sha256`` hashes the
    decoded bytes and matches the checksum of the text if the round trip is lossless.
    """
    schema = (
        "token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    return with_computed_columns(docs, sanitize_text(), codec.verified, schema)


class BytePairCodec:
    """Byte-level BPE encoder and decoder. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must have a rank")
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.compatible = BoundedCache(self._are_compatible)
        self._pattern = regex.compile(pattern)
        self._packed_ids = BoundedCache(self._encode_piece)
        self._table = PrefixTable(self)

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a rank file with one space-separated base64 token and rank per line."""
        entries = (
            line.rsplit(b" ", 1)
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def __reduce__(self):
        return type(self), (self.ranks, self._pattern.pattern)

    @cached_property
    def endings(self) -> dict[bytes, tuple[bytes, ...]]:
        """Map each token prefix to the tokens that are its suffixes, longest first."""
        prefixes = {
            token[:end] for token in self.ranks for end in range(1, len(token) + 1)
        }
        return {
            prefix: tuple(
                prefix[i:] for i in range(len(prefix)) if prefix[i:] in self.ranks
            )
            for prefix in prefixes
        }

    def encoded(self, texts: pa.Array) -> Fields:
        """Encode texts to token ids. Each distinct word is split and encoded only once."""
        words = Words.cut(texts, self._safe_cuts)
        pieces = []
        piece_counts = []
        for word in words.vocabulary.to_numpy(zero_copy_only=False):
            matches = self._pattern.findall(word, concurrent=False)
            pieces += matches
            piece_counts.append(len(matches))
        ids_by_piece = self._encode_pieces(pa.array(pieces, pa.string()))
        tokens_per_word = segment_sums(
            ids_by_piece.value_lengths().to_numpy(), np.array(piece_counts, np.intp)
        )
        ids = (
            to_list_array(ids_by_piece.flatten(), tokens_per_word)
            .take(words.ids)
            .flatten()
        )
        return {"token_ids": to_list_array(ids, words.totals(tokens_per_word))}

    def decoded(self, token_ids: pa.Array) -> Fields:
        ids = pc.list_flatten(token_ids).fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        token_lists = to_list_array(
            tokens, pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        return {
            "decoded": pc.if_else(
                token_ids.is_valid(), pc.binary_join(token_lists, b""), None
            )
        }

    def edited(self, edits: pa.StructArray) -> Fields:
        contents = self.decoded(edits.field("token_ids"))["decoded"].to_pylist()
        rows = [
            (content, *edit.values())
            for content, edit in zip(contents, edits.to_pylist())
        ]
        return {
            "token_ids": [None if None in row else self._edit(*row) for row in rows]
        }

    def verified(self, texts: pa.Array) -> Fields:
        token_ids = self.encoded(texts)["token_ids"]
        decoded = self.decoded(token_ids)["decoded"]
        return {
            "token_ids": token_ids,
            "n_tokens": pc.list_value_length(token_ids),
            "ids_sha256": [
                _sha256(ids.astype("<u4").tobytes())
                for ids in from_list_array(token_ids)
            ],
            "decoded_sha256": [_sha256(content) for content in decoded.to_pylist()],
        }

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )

    def _edit(
        self, content: bytes, ids: list[int], start: int, end: int, replacement: str
    ) -> list[int] | None:
        if not 0 <= start <= end <= len(content):
            return None
        splits = self._safe_cuts(np.frombuffer(content, np.uint8))
        span_start = splits[splits < start].max(initial=0)
        span_end = splits[splits > end].min(initial=len(content))
        try:
            text = (
                content[span_start:start] + replacement.encode() + content[end:span_end]
            ).decode()
        except UnicodeDecodeError:
            return None
        token_ends = np.cumsum(
            pc.binary_length(self._tokens.take(pa.array(ids, pa.int32())))
        )
        start_idx, end_idx = np.searchsorted(
            token_ends, [span_start, span_end], "right"
        )
        return (
            ids[:start_idx]
            + self.encoded(pa.array([text]))["token_ids"][0].as_py()
            + ids[end_idx:]
        )

    def _safe_cuts(self, content: np.ndarray) -> np.ndarray:
        """Return byte offsets where splitting does not affect tokenization.

        With the default pattern, a match always ends between a visible ASCII character and a
        space. No offsets are returned for custom patterns.
        """
        is_boundary = (
            (content[1:] == ord(" "))
            & (content[:-1] >= ord("!"))
            & (content[:-1] <= ord("~"))
        )
        return (
            np.flatnonzero(is_boundary & (self._pattern.pattern == SPLIT_PATTERN)) + 1
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces, processing them in sorted order to reuse shared prefixes."""
        unique_pieces = pieces.unique().sort()
        packed_ids = list(
            map(
                self._packed_ids.__getitem__,
                unique_pieces.to_numpy(zero_copy_only=False),
            )
        )
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        lengths = np.fromiter(map(len, packed_ids), np.intp) // ids.itemsize
        return to_list_array(ids, lengths).take(pc.index_in(pieces, unique_pieces))

    def _encode_piece(self, piece: str) -> bytes:
        self._table.reset(piece.encode())
        return array("i", self._table.ids()).tobytes()

    def _are_compatible(self, pair: tuple[bytes, bytes]) -> bool:
        """Check whether BPE on the pair's bytes reproduces the pair. The first token may be empty."""
        content = b"".join(pair)
        parts = [content[i : i + 1] for i in range(len(content))]
        ranks = [self.ranks.get(a + b, NO_MERGE) for a, b in pairwise(parts)]
        while (min_rank := min(ranks, default=NO_MERGE)) != NO_MERGE:
            merge_idx = ranks.index(min_rank)
            parts[merge_idx] += parts.pop(merge_idx + 1)
            del ranks[merge_idx]
            for i in range(max(merge_idx - 1, 0), min(merge_idx + 1, len(ranks))):
                ranks[i] = self.ranks.get(parts[i] + parts[i + 1], NO_MERGE)
        return parts == [token for token in pair if token]


class PrefixTable:
    """Stores the last token of each prefix of a byte string, encoded without pre-tokenization."""

    def __init__(self, codec: BytePairCodec, content: bytes = b""):
        self._codec = codec
        self._content = b""
        self._last = [b""]
        if content:
            self.append(content)

    def ids(self, length: int | None = None) -> list[int]:
        """Return the token ids of the first ``length`` bytes, or of all bytes by default."""
        end = len(self._content) if length is None else length
        ranks = self._codec.ranks
        ids = []
        # A piece in the vocabulary encodes as one token, even if no merge sequence produces it.
        if 0 < end <= self._codec.longest and self._content[:end] in ranks:
            return [ranks[self._content[:end]]]
        while end:
            ids.append(ranks[self._last[end]])
            end -= len(self._last[end])
        return ids[::-1]

    def append(self, suffix: bytes) -> None:
        """Append bytes, computing entries only for the new prefixes."""
        self._content += suffix
        self._fill(len(self._content))

    def reset(self, content: bytes) -> None:
        """Replace the content, reusing entries for the prefix shared with the previous content."""
        prefix_length = min(len(content), len(self._content), self._codec.longest)
        while not content.startswith(self._content[:prefix_length]):
            prefix_length -= 1
        del self._last[prefix_length + 1 :]
        self._content = content
        self._fill(len(content))

    def replace(self, start: int, end: int, replacement: bytes) -> int:
        """Replace the byte range ``[start, end)`` and return the number of recomputed prefixes.

        An entry depends only on preceding bytes and entries within the maximum token length. Once
        that many consecutive entries after the edit are unchanged, the rest can be reused.
        """
        if not 0 <= start <= end <= len(self._content):
            raise IndexError("the edit lies outside the content")
        old_entries = self._last
        lookback = self._codec.longest
        shift = len(replacement) - (end - start)
        self._content = self._content[:start] + replacement + self._content[end:]
        self._last = old_entries[: start + 1]
        position = end + shift
        while position + lookback < len(self._content):
            position += lookback
            self._fill(position)
            if (
                self._last[-lookback:]
                == old_entries[position - shift - lookback + 1 : position - shift + 1]
            ):
                self._last += old_entries[position - shift + 1 :]
                return position - start
        self._fill(len(self._content))
        return len(self._content) - start

    def _fill(self, length: int) -> None:
        content, last_tokens = self._content, self._last
        suffix_tokens = self._codec.endings
        compatible = self._codec.compatible
        start = max(len(last_tokens) - self._codec.longest, 0)
        for end in range(len(last_tokens), length + 1):
            while (candidates := suffix_tokens.get(content[start:end])) is None:
                start += 1
            for token in candidates:
                if compatible[last_tokens[end - len(token)], token]:
                    last_tokens.append(token)
                    break


def _sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()
