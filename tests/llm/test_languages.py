"""Tests for Kneser-Ney model probabilities and language identification on unseen texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tapehouse.llm.arrays import to_code_points
from tapehouse.llm.character_models import (
    DISCOUNT,
    ORDER,
    UNIFORM_PROBABILITY,
    count_ngrams,
    estimate_pruned_models,
)
from tapehouse.llm.languages import (
    drop_unidentified,
    fit_language_identifier,
    identify_languages,
)
from tapehouse.sources.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    UNSEEN_SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
)


def generate_samples(seed, n_per_language):
    rng = random.Random(seed)
    languages = list(SYLLABLES) * n_per_language
    return [
        generate_text(rng, rng.randint(5, 80), SYLLABLES[lang]) for lang in languages
    ], languages


@pytest.fixture(scope="module")
def identifier(spark):
    texts, languages = generate_samples(0, 60)
    return fit_language_identifier(
        documents(
            spark, [*texts, None, "zzz", "123"], lang=[*languages, "aa", None, "dd"]
        )
    )


def fit_language_model(spark, text, max_ngrams):
    counts = count_ngrams(
        documents(spark, [text]).select(lit("x").alias("corpus"), "text")
    )
    return estimate_pruned_models(materialize(counts), max_ngrams)["x"]


def reference_probability(text, ngram):
    padded = [f"{' ' * (ORDER - 1)}{word} " for word in text.split()]
    tables = [
        Counter(w[n : n + ORDER] for w in padded for n in range(len(w) - ORDER + 1))
    ]
    while len(tables) < ORDER:
        tables.append(
            Counter(higher_order_ngram[1:] for higher_order_ngram in tables[-1])
        )
    probability = UNIFORM_PROBABILITY
    for length, counts in enumerate(reversed(tables), 1):
        if successor_counts := [
            n for observed, n in counts.items() if observed[:-1] == ngram[-length:-1]
        ]:
            discounted_count = max(counts[ngram[-length:]] - DISCOUNT, 0)
            probability = (
                discounted_count + DISCOUNT * len(successor_counts) * probability
            ) / sum(successor_counts)
    return probability


def test_probabilities_match_reference_kneser_ney(spark):
    text = generate_text(random.Random(1), 300)
    ngrams = ["   k", "  ka", "kari", "ari ", "arix", "xxka", "xxxx", "😀ari"]
    rows = np.array([to_code_points(ngram) for ngram in ngrams])
    expected = [reference_probability(text, ngram) for ngram in ngrams]
    assert fit_language_model(spark, text.upper(), 10**6).probabilities(
        rows
    ) == pytest.approx(expected)


def test_pruned_model_probabilities_sum_to_one(spark):
    model = fit_language_model(spark, generate_text(random.Random(1), 2000), 30 * ORDER)
    assert 30 < len(model.discounted.keys) <= 30 * ORDER
    for context in ("   ", " ka", "kar", "xyz"):
        alphabet = np.arange(1, round(1 / UNIFORM_PROBABILITY) + 1, dtype=np.uint32)
        rows = np.column_stack(
            [np.tile(to_code_points(context), (len(alphabet), 1)), alphabet]
        )
        assert model.probabilities(rows).sum() == pytest.approx(1)


def test_identifies_language_of_unseen_texts(spark, identifier):
    texts, languages = generate_samples(2, 40)
    result = collect_by_id(identify_languages(documents(spark, texts), identifier))
    assert sorted(identifier.models) == sorted(SYLLABLES)
    assert [result[n].lang_pred for n in range(len(texts))] == languages
    assert not any(row.rejected or not 0.5 < row.score <= 1 for row in result.values())


def test_models_too_large_to_broadcast_give_the_same_results(spark):
    texts, languages = generate_samples(0, 20)
    train_docs = documents(spark, texts, lang=languages)
    unseen_texts = [
        *generate_samples(5, 3)[0],
        generate_text(random.Random(6), 50, UNSEEN_SYLLABLES),
        *EDGE_CASE_TEXTS,
    ] * 2
    docs = documents(spark, unseen_texts, score=["own"] * len(unseen_texts))
    broadcast_model = fit_language_identifier(train_docs)
    distributed_model = fit_language_identifier(train_docs, max_ngrams=120)
    expected, actual = (
        identify_languages(docs, model).orderBy("doc_id").collect()
        for model in (broadcast_model, distributed_model)
    )
    assert len(actual) == len(unseen_texts)
    for row, expected_row in zip(actual, expected):
        assert row.asDict() == pytest.approx(expected_row.asDict(), abs=1e-9)
    assert distributed_model.limits == pytest.approx(broadcast_model.limits)


def test_long_text_is_classified_without_truncation(spark, identifier):
    rng = random.Random(3)
    text = f"{generate_text(rng, 50_000, SYLLABLES['aa'])} {generate_text(rng, 700_000, SYLLABLES['bb'])}"
    assert (
        identify_languages(documents(spark, [text]), identifier).first().lang_pred
        == "bb"
    )


def test_unknown_language_is_rejected_and_dropped(spark, identifier):
    rng = random.Random(4)
    texts = [
        generate_text(rng, 50),
        generate_text(rng, 50, UNSEEN_SYLLABLES),
        None,
        "12 34",
    ]
    filtered = drop_unidentified(
        documents(spark, texts, rejected=["own"] * 4), identifier
    )
    assert [tuple(row) for row in filtered.collect()] == [(0, texts[0], "own")]


def test_model_trained_on_large_corpus_rejects_dialect_but_not_clean_texts(spark):
    rng = random.Random(7)
    texts = [generate_text(rng, rng.randint(5, 40)) for _ in range(10_000)]
    identifier = fit_language_identifier(
        documents(spark, texts, lang=["aa"] * len(texts))
    )
    clean_texts = [generate_text(rng, rng.randint(5, 40)) for _ in range(500)]
    # Synthetic dialect with one extra syllable.
    dialect_texts = [
        generate_text(rng, 400, [*SYLLABLES["aa"], "ti"]) for _ in range(20)
    ]
    result = identify_languages(
        documents(spark, clean_texts + dialect_texts), identifier
    ).orderBy("doc_id")
    rejected = [row.rejected for row in result.collect()]
    assert (sum(rejected[:500]), sum(rejected[500:])) == (0, 20)


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    docs = documents(spark, EDGE_CASE_TEXTS, score=["own"] * len(EDGE_CASE_TEXTS))
    for row in identify_languages(docs.union(docs), identifier).collect():
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred in SYLLABLES) == has_letter
        assert has_letter or (row.lang_pred, row.score, row.rejected) == (
            "und",
            0.0,
            True,
        )


def test_language_ties_are_broken_alphabetically(spark):
    docs = documents(spark, ["kari tomu"] * 2, lang=["zz", "mm"])
    rows = identify_languages(docs, fit_language_identifier(docs)).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("mm", 0.5)}


def test_empty_training_set_and_empty_input(spark):
    empty_docs = documents(spark, [], lang=pa.array([], pa.string()))
    empty_identifier = fit_language_identifier(empty_docs)
    assert identify_languages(empty_docs, empty_identifier).count() == 0
    assert (
        identify_languages(documents(spark, ["kari"]), empty_identifier)
        .first()
        .lang_pred
        == "und"
    )
