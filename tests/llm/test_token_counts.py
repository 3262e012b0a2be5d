"""Tests for token counting against SentencePiece's unigram segmentation."""

import random
import struct

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tapehouse.llm.token_counts import UnigramCounter, count_tokens
from tapehouse.llm.vocabularies import SENTENCEPIECE_FILENAME, resolve_vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

NORMAL, UNKNOWN = 1, 2
# Appending this field to a serialized model protobuf sets the model type to unigram.
UNIGRAM_MODEL_TYPE_FIELD = b"\x12\x02\x18\x01"


def encode_score_field(score):
    return b"\x15" + struct.pack("<f", score)


def make_model_proto(scores):
    """Build a serialized model protobuf from a mapping of pieces to scores."""
    proto = b""
    for text, score, piece_type in [
        ("<unk>", 0, UNKNOWN),
        *[(*entry, NORMAL) for entry in scores.items()],
    ]:
        piece = bytes(
            [
                10,
                len(text.encode()),
                *text.encode(),
                *encode_score_field(score),
                24,
                piece_type,
            ]
        )
        proto += bytes([10, len(piece), *piece])
    return proto + UNIGRAM_MODEL_TYPE_FIELD


def sentencepiece_token_counts(model, texts):
    processor = SentencePieceProcessor(model_proto=model)
    return [len(processor.encode(text or "")) for text in texts]


@pytest.fixture(scope="module")
def public_model():
    """Load the public vocabulary as a unigram model with adjusted whitespace scores.

    The original score of -1e9 would cause precision loss in SentencePiece's running sums.
    """
    proto = resolve_vocabulary_path(SENTENCEPIECE_FILENAME).read_bytes()
    return (
        proto.replace(encode_score_field(-1e9), encode_score_field(-32_000))
        + UNIGRAM_MODEL_TYPE_FIELD
    )


def test_counts_match_sentencepiece_on_public_vocabulary(
    spark, public_model, small_dir
):
    corpus = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    texts = [
        *corpus,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(corpus),
        "  two  spaces   ",
        "<s>▁</s>",
    ]
    docs = documents(spark, texts, n_tokens=["own"] * len(texts))
    rows = count_tokens(docs, UnigramCounter(public_model)).orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == sentencepiece_token_counts(
        public_model, texts
    )


@pytest.mark.parametrize("seed", range(12))
def test_ties_unknown_tokens_and_cross_word_pieces_match_sentencepiece(seed):
    rng = random.Random(seed)
    alphabet = "ab▁" if seed % 3 == 0 else "ab"
    pieces = ["".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(14)]
    pieces += ["▁", "▁a", "▁ba", "ac"]
    model = make_model_proto(
        {piece: -len(piece) - rng.choice([0, 0, 1]) for piece in pieces}
    )
    texts = [
        "".join(rng.choices("aaabbb cd", k=rng.randint(0, 30))) for _ in range(300)
    ]
    assert list(map(UnigramCounter(model).count, texts)) == sentencepiece_token_counts(
        model, texts
    )


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"▁": -1, "a": -1, "b": -1, "c": -1, "▁ab": -3, "bc": -2}
    assert UnigramCounter(make_model_proto(scores)).count("abc") == 3


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            documents(spark, []), UnigramCounter(make_model_proto({"a": -1}))
        ).count()
        == 0
    )
