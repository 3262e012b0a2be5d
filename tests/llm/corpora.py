"""Synthetic test documents, with words generated from meaningless syllables."""

import random
from collections.abc import Iterable

import pyarrow as pa

SYLLABLES = {
    "aa": "ka ri to mu se na lo pi ke su".split(),
    "bb": "schw ung ach ter pf ei ck öl zt br".split(),
    "cc": "eau oi qué vè ç ill gn ou ax jé".split(),
}
UNSEEN_SYLLABLES = "yx wy dh fy hw yd xy wf".split()
# Made-up insults.
INSULTS = ["blockheadish", "dunderwit", "numbskullery"]

# Synthetic edge cases that operators must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "?!",
    "12 345",
    "a\x00b c",
    "ÀÉÎ İstanbul ẞ K",
    "日本語のテキストには空白がない",
    "😀 é    end",
    "same same same same same same same",
    "z" * 20_000,
]


def words(rng: random.Random, num_words: int, syllables=SYLLABLES["aa"]) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, syllables=SYLLABLES["aa"]) -> str:
    return " ".join(words(rng, num_words, syllables))


def insulting(rng: random.Random, insults=INSULTS) -> str:
    """Generate text in which every 40th word is an insult."""
    tokens = words(rng, rng.randint(40, 200))
    for index in range(0, len(tokens), 40):
        tokens[index] = rng.choice(insults)
    return " ".join(tokens)


def replace_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"new{rng.getrandbits(32)}"
    return " ".join(tokens)


def documents(
    spark,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
    **extra_columns,
):
    """Create a three-partition DataFrame of documents, numbered from 0 unless ``ids`` is given."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).repartition(3)


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node in ``range(num_nodes)`` with the smallest ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
