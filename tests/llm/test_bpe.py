"""Tests for byte pair encoding: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tapehouse.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    PrefixTable,
    decode_documents,
    edit_documents,
    encode_and_verify,
    encode_documents,
)
from tapehouse.llm.vocabularies import BYTE_BPE_FILENAME, resolve_vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [
    "the",
    "ing",
    "a",
    "aa",
    "'s",
    "'",
    " ",
    "  ",
    "\n",
    "\x1c",
    "0",
    "00",
    "é",
    "日",
    "😀",
    "=",
]


def make_tiktoken_encoding(codec, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=codec.ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(resolve_vocabulary_path(BYTE_BPE_FILENAME))


@pytest.fixture(
    scope="module", params=[BYTE_BPE_FILENAME, "byte_bpe_multi_50k.tiktoken"]
)
def both(request):
    codec = BytePairCodec.from_file(resolve_vocabulary_path(request.param))
    return codec, make_tiktoken_encoding(codec)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_token_ids_match_tiktoken(both, text):
    codec, reference = both
    assert codec.encoded(pa.array([text]))["token_ids"][
        0
    ].as_py() == reference.encode_ordinary(text)


def test_encoded_documents_match_tiktoken_and_have_correct_checksums(
    spark, codec, small_dir
):
    corpus = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    texts = [*corpus, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "<|endoftext|>"]
    reference = make_tiktoken_encoding(codec)
    rows = encode_and_verify(documents(spark, texts, token_ids=texts), codec).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = reference.encode_ordinary(row.text or "")
        assert (row.token_ids, row.n_tokens) == (ids, len(ids))
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert (
            row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
        )


def test_encode_decode_round_trip(spark, codec):
    rows = decode_documents(
        encode_documents(documents(spark, EDGE_CASE_TEXTS), codec), codec
    ).collect()
    assert [bytes(row.decoded) for row in rows] == [
        (row.text or "").encode() for row in rows
    ]


def test_invalid_token_ids_decode_to_null(spark, codec):
    token_ids = pa.array(
        [None, [None], [64, -1], [10**6], [], [64]], pa.list_(pa.int32())
    )
    decoded_df = decode_documents(
        documents(spark, [None] * 6, token_ids=token_ids), codec
    )
    assert [row.decoded for row in decoded_df.orderBy("doc_id").collect()] == [
        None
    ] * 4 + [b"", b"a"]


def test_token_unreachable_by_merges_requires_exact_match():
    ranks = {bytes([n]): n for n in range(256)} | {b"bc": 256, b"abcd": 257}
    codec = BytePairCodec(ranks)
    texts = ["abcd", "abcde", "xabcd"]
    expected = [make_tiktoken_encoding(codec).encode_ordinary(text) for text in texts]
    assert codec.encoded(pa.array(texts))["token_ids"].to_pylist() == expected


def test_append_encodes_every_prefix(codec):
    unsplit_reference = make_tiktoken_encoding(codec, r"(?s).+")
    text = "aaaaaaa" + generate_text(random.Random(0), 40)
    table = PrefixTable(codec)
    for start in range(0, len(text), 7):
        table.append(text[start : start + 7].encode())
    for length in range(len(text) + 1):
        assert table.ids(length) == unsplit_reference.encode_ordinary(text[:length])


def test_replace_matches_full_encoding_with_bounded_recomputation(codec):
    rng = random.Random(1)
    unsplit_reference = make_tiktoken_encoding(codec, r"(?s).+")
    text = generate_text(rng, 600)
    table = PrefixTable(codec, text.encode())
    for _ in range(60):
        start = rng.choice([0, len(text), *rng.sample(range(len(text)), 8)])
        end = min(start + rng.randint(0, 9), len(text))
        replacement = generate_text(rng, rng.randint(0, 2))
        text = text[:start] + replacement + text[end:]
        assert table.replace(start, end, replacement.encode()) < 3 * codec.longest
        assert table.ids() == unsplit_reference.encode_ordinary(text)


def test_edited_documents_match_full_encoding(spark, codec):
    rng = random.Random(2)
    encode = make_tiktoken_encoding(codec).encode_ordinary
    cases = []
    for _ in range(500):
        prefix, old, new, suffix = (
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(n))) for n in (30, 3, 3, 30)
        )
        byte_range = len(prefix.encode()), len((prefix + old).encode())
        cases.append(
            (
                encode(prefix + old + suffix),
                *byte_range,
                new,
                encode(prefix + new + suffix),
            )
        )
    invalid_edits = [
        (encode("é"), 1, 1, "x"),
        ([64], 0, 2, ""),
        ([64], 0, 1, None),
        (None, 0, 0, "x"),
    ]
    schema = "token_ids array<int>, start int, end int, replacement string, expected array<int>"
    edits_df = spark.createDataFrame(
        cases + [(*edit, None) for edit in invalid_edits], schema
    )
    rows = edit_documents(edits_df, codec).collect()
    assert [row.token_ids for row in rows] == [row.expected for row in rows]


def test_empty_input_returns_no_rows(spark, codec):
    assert encode_and_verify(documents(spark, []), codec).count() == 0
