"""Tests for the quality and toxicity classifiers on unseen documents. The insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tapehouse.llm.quality import AttentionClassifier, Bags, fit_quality, score_quality
from tapehouse.llm.toxicity import (
    SubwordClassifier,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tapehouse.llm.training import Sample, sample_labelled_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    insulting,
    generate_text,
    words,
)

MODELS = [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]


def with_junk(rng, before=None, after=None):
    junk = " ".join(f"{word}$$$" for word in words(rng, 64))
    lengths = [rng.randint(0, 300) if n is None else n for n in (before, after)]
    return f"{generate_text(rng, lengths[0])} {junk} {generate_text(rng, lengths[1])}"


def make_labelled_documents(spark, seed, text_factory, label):
    """Build documents where every fourth one comes from ``text_factory`` and has ``label``."""
    rng = random.Random(seed)
    texts = [
        generate_text(rng, rng.randint(20, 500)) if n % 4 else text_factory(rng)
        for n in range(240)
    ]
    labels = [1 - label if n % 4 else label for n in range(240)]
    return documents(spark, texts, quality=labels, toxic=labels)


@pytest.fixture(scope="module")
def toxicity(spark):
    docs = make_labelled_documents(spark, 0, insulting, 1)
    return fit_toxicity(docs, docs)


@pytest.fixture(scope="module")
def quality(spark):
    docs = make_labelled_documents(spark, 0, with_junk, 0)
    return fit_quality(docs, docs)


def test_toxicity_model_classifies_unseen_documents(spark, toxicity):
    scored = score_toxicity(make_labelled_documents(spark, 1, insulting, 1), toxicity)
    assert scored.filter("predicted <> toxic").isEmpty()


def test_drop_toxic_detects_unseen_misspellings(spark, toxicity):
    rng = random.Random(2)
    texts = [
        insulting(rng, [word])
        for word in ("BLOCKHEADDISH!", "dunderwitt", "numbskul1ery")
    ]
    docs = documents(
        spark, [*texts, insulting(rng, ["sunflower"]), None], score=["own"] * 5
    )
    filtered = drop_toxic(docs, toxicity).select("doc_id", "score")
    assert sorted(filtered.collect()) == [(3, "own"), (4, "own")]


def test_learns_from_term_frequency_when_word_appears_in_every_text():
    rng = random.Random(6)
    labels = (np.arange(400) % 10 == 0).astype(int)
    texts = [
        f"{generate_text(rng, 200)}{' dunderwit' * (8 if label else 1)}"
        for label in labels
    ]
    model = SubwordClassifier.fit(Sample.of(pa.array(texts[:200]), labels[:200]))
    assert ((model.scores(pa.array(texts[200:]))["score"] >= 0.7) == labels[200:]).all()


def test_single_junk_passage_marks_unseen_document_as_low_quality(spark, quality):
    scored = score_quality(make_labelled_documents(spark, 1, with_junk, 0), quality)
    assert scored.filter("predicted <> quality").count() <= 2


def test_attention_peaks_at_junk_passage_late_in_long_document(spark, quality):
    text = with_junk(random.Random(3), before=64 * 3000, after=64)
    attention = score_quality(documents(spark, [text]), quality).first().attention
    assert (len(attention), np.argmax(attention)) == (3002, 3000)
    assert sum(attention) == pytest.approx(1)


def test_gradients_match_finite_differences():
    rng = random.Random(4)
    np_rng = np.random.default_rng(4)
    bags = Bags.of(pa.array([with_junk(rng), generate_text(rng, 200), ""]))
    labels = np.array([0, 1, 1])
    model = AttentionClassifier.untrained(bags.features.mean(axis=0), np_rng)
    model.weights["output"] += np_rng.normal(size=model.weights["output"].shape)

    def loss(weights):
        scores = AttentionClassifier(weights, model.centre).forward(bags)["score"]
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(bags, labels).items():
        step = np_rng.normal(size=gradient.shape) * 1e-6
        loss_plus, loss_minus = (
            loss(model.weights | {name: model.weights[name] + s}) for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


@pytest.mark.parametrize(
    ("name", "score"), [("quality", score_quality), ("toxicity", score_toxicity)]
)
def test_score_is_independent_of_other_rows(request, spark, name, score):
    model = request.getfixturevalue(name)
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, insulting(rng), with_junk(rng)] * 2
    rows = score(
        documents(spark, texts, [None] * len(texts), predicted=texts), model
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert 0 <= row.score <= 1 and row.predicted in (0, 1)
        assert row.score == pytest.approx(
            model.scores(pa.array([row.text or ""]))["score"][0]
        )


@pytest.mark.parametrize(("fit", "score"), MODELS)
def test_scores_default_to_one_half_without_labels(spark, fit, score):
    null_labels = pa.array([None, None], pa.int32())
    docs = documents(spark, ["some text", None], quality=null_labels, toxic=null_labels)
    model = fit(docs, docs)
    assert [row.score for row in score(docs, model).collect()] == [0.5, 0.5]
    assert score(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(("fit", "score"), MODELS)
def test_fits_edge_case_texts_with_single_class(spark, fit, score):
    labels = [1] * len(EDGE_CASE_TEXTS)
    docs = documents(spark, EDGE_CASE_TEXTS, quality=labels, toxic=labels)
    assert score(docs, fit(docs, docs)).filter("predicted = 0").isEmpty()


def test_sample_respects_size_limits_and_weights_preserve_class_proportions(spark):
    texts = [f"{n:010d}" for n in range(100)] + ["long" * 100]
    docs = documents(spark, texts, toxic=[0] * 90 + [1] * 11)
    duplicated = docs.union(docs)
    sample = sample_labelled_documents(
        duplicated, duplicated, "toxic", max_documents=30, max_bytes=240
    )
    assert np.bincount(sample.labels).tolist() == [12, 10]
    assert len(set(sample.texts.to_pylist()) & set(texts[:100])) == 22
    assert sample.weights[sample.labels == 1].sum() == pytest.approx(11 / 101)
    assert (
        sample_labelled_documents(docs.coalesce(1), docs, "toxic", 30, 240).texts
        == sample.texts
    )
