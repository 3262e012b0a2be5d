"""Tests for model performance on held-out data and for look-ahead bias."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, upper, when

from tapehouse.feeds import NEWS
from tapehouse.functions.times import timestamp_literal
from tapehouse.models import anomalies, forecasts, lexicon, scorer, segments, themes
from tapehouse.operators.sentiment import score_sentiment
from tapehouse.plans import models, sql
from tapehouse.plans.models import TRAINING_CUTOFF
from tapehouse.sources.dataset import Dataset
from tapehouse.streaming.runner import append_job
from tests.building import Inbox, at, bar, bars, make_post, make_posts_df, rows
from tests.comparing import assert_matches_sql, assert_same_table

CUTOFF_SQL = f"TIMESTAMP '{TRAINING_CUTOFF:%Y-%m-%d}'"
AFTERNOON = TRAINING_CUTOFF + timedelta(hours=17)


@pytest.fixture
def data(spark, sample_dir):
    return Dataset(spark, sample_dir)


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def number_to_word(number):
    """Encode a number as a unique synthetic word."""
    return "zz" + "".join("abcdefghij"[int(digit)] for digit in str(number))


def before(df, cutoff, column="event_time"):
    return df.where(col(column) < timestamp_literal(cutoff))


def test_scorer_beats_mean_baseline_without_label_leakage(
    spark, data, sample_dir, tmp_path
):
    result_df = models.learn_sentiment_scorer(spark, sample_dir)
    expected_sql = f"""
        WITH {sql.NEWS}
        SELECT id, event_time, sentiment_polarity FROM news WHERE event_time >= {CUTOFF_SQL}
    """
    assert_matches_sql(result_df.drop("predicted_polarity"), expected_sql, sample_dir)
    result_pdf = table(result_df)
    train_mean = table(before(data.news(), TRAINING_CUTOFF))[
        "sentiment_polarity"
    ].mean()
    labels = result_pdf["sentiment_polarity"]
    predictions = result_pdf["predicted_polarity"]
    assert predictions.between(-1, 1).all()
    assert (labels - predictions).abs().mean() <= 0.6 * (
        labels - train_mean
    ).abs().mean()

    train_label = when(
        col("event_time") < timestamp_literal(TRAINING_CUTOFF),
        col("sentiment_polarity"),
    )
    masked_upper_df = data.news().withColumns(
        {"sentiment_polarity": train_label, "title": upper("title")}
    )
    masked_result_df = scorer.backtest_scorer(
        masked_upper_df, TRAINING_CUTOFF, str(tmp_path / "model")
    )
    prediction_cols = ("id", "event_time", "predicted_polarity")
    assert_same_table(
        *(df.select(*prediction_cols).toArrow() for df in (masked_result_df, result_df))
    )


def test_volume_forecast_beats_persistence_baseline_without_lookahead(
    spark, data, sample_dir, tmp_path
):
    result_df = models.forecast_window_volume(spark, sample_dir)
    expected_sql = f"""
        WITH {sql.BARS}, volumes AS (
            SELECT ticker, {sql.WINDOW_START} AS window_start, ln(1 + avg(volume)) AS log_volume
            FROM bars WHERE ticker IS NOT NULL AND isfinite(volume) AND volume >= 0 GROUP BY ALL
        )
        SELECT v.*, n.log_volume AS next_log_volume FROM volumes v LEFT JOIN volumes n
            ON n.ticker = v.ticker AND n.window_start = v.window_start + INTERVAL 5 MINUTE
        WHERE v.window_start >= {CUTOFF_SQL}
    """
    assert_matches_sql(result_df.drop("forecast"), expected_sql, sample_dir)
    result_pdf = table(result_df)
    mse = (
        result_pdf[["forecast", "log_volume"]]
        .sub(result_pdf["next_log_volume"], axis=0)
        .pow(2)
        .mean()
    )
    assert mse["forecast"] ** 0.5 <= 0.92 * mse["log_volume"] ** 0.5

    truncated_bars_df = before(data.bars(), AFTERNOON)
    truncated_result_df = forecasts.forecast_volume(
        truncated_bars_df, TRAINING_CUTOFF, str(tmp_path / "model")
    )
    expected_df = before(result_df, AFTERNOON, "window_start")
    assert_same_table(
        *(
            df.drop("next_log_volume").toArrow()
            for df in (truncated_result_df, expected_df)
        )
    )


def test_direction_prediction_beats_chance_without_lookahead(
    spark, data, sample_dir, tmp_path
):
    result_df = models.predict_price_direction(spark, sample_dir)
    expected_sql = f"""
        WITH {sql.WINDOW_PRICES}
        SELECT p.*, nullif(n.price, p.price) > p.price AS went_up FROM prices p LEFT JOIN prices n
            ON n.ticker = p.ticker AND n.window_start = p.window_start + INTERVAL 5 MINUTE
        WHERE p.window_start >= {CUTOFF_SQL}
    """
    assert_matches_sql(result_df.drop("up_probability"), expected_sql, sample_dir)
    by_outcome = table(result_df).groupby("went_up")["up_probability"]
    negative_scores, positive_scores = (
        probabilities.to_numpy() for _, probabilities in by_outcome
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.6

    truncated_inputs = [before(df, AFTERNOON) for df in (data.bars(), data.news())]
    truncated_result_df = forecasts.predict_direction(
        *truncated_inputs, TRAINING_CUTOFF, str(tmp_path / "model")
    )
    expected_df = before(result_df, AFTERNOON, "window_start")
    assert_same_table(
        *(df.drop("went_up").toArrow() for df in (truncated_result_df, expected_df))
    )


def test_clusters_converge_and_explain_half_of_variance(spark, sample_dir):
    result_df = models.cluster_tickers(spark, sample_dir)
    expected_sql = """
        SELECT ticker, avg((high - low) / close) AS avg_range, avg(volume) AS avg_volume
        FROM stock_bars WHERE ticker IS NOT NULL AND high > low AND close > 0 AND volume >= 0
            AND isfinite(high + low + close + volume)
        GROUP BY ticker HAVING count(*) >= 20
    """
    assert_matches_sql(result_df.drop("cluster"), expected_sql, sample_dir)
    result_pdf = table(result_df)
    features = np.column_stack(
        [np.log(result_pdf["avg_range"]), np.log1p(result_pdf["avg_volume"])]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result_pdf["cluster"]) == {0, 1, 2, 3}
    centroids = np.array(
        [features[result_pdf["cluster"] == n].mean(axis=0) for n in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result_pdf["cluster"]).all()
    assert squared_distances.min(axis=1).sum() <= (features**2).sum() / 2


@pytest.mark.parametrize("volumes", [[5], [5, 5], [5, 9, 9], [1] * 30 + [2, 3, 10**9]])
def test_cluster_count_matches_distinct_profile_count(spark, volumes):
    bar_rows = [
        bar(f"T{n}", 0, 1.0, high=2.0, low=1.0, volume=volume)
        for n, volume in enumerate(volumes)
    ]
    result_pdf = table(segments.cluster_tickers(bars(spark, *bar_rows * 20)))
    assert set(result_pdf["cluster"]) == set(range(len(set(volumes))))


def test_tuned_lexicon_generalizes_to_held_out_data(data):
    lexicon_df = lexicon.tune_lexicon(before(data.news(), TRAINING_CUTOFF))
    holdout_df = data.news().where(
        col("event_time") >= timestamp_literal(TRAINING_CUTOFF)
    )
    labels_pdf = table(holdout_df)
    scored_pdf = table(
        score_sentiment(holdout_df, lexicon_df, lexicon.ENGLISH_MODIFIERS)
    )
    for column in ("sentiment_polarity", "sentiment_subjectivity"):
        mae = (labels_pdf[column] - scored_pdf[column]).abs().mean()
        assert (
            mae <= 0.45 * (labels_pdf[column] - labels_pdf[column].mean()).abs().mean()
        )


def test_tuning_learns_new_words_and_preserves_unseen_entries(spark):
    scores = {"soaring": 0.8, "sinking": -0.4, "soaring sinking": 0.2, "": 0.0}
    articles = [
        make_post(
            "a",
            0,
            polarity,
            title=f"shares {words}",
            sentiment_subjectivity=0.5 * bool(words),
        )
        for words, polarity in scores.items()
    ]
    tuned = dict(
        rows(
            lexicon.tune_lexicon(make_posts_df(spark, *articles * 200)),
            "word",
            "polarity",
        )
    )
    assert "shares" not in tuned and tuned["awful"] == pytest.approx(-0.9)
    assert [tuned["soaring"], tuned["sinking"]] == pytest.approx([0.8, -0.4], abs=0.01)


def test_saved_lexicon_has_error_audit_and_no_label_leakage(
    spark, data, lake, sample_dir
):
    scored_df = models.score_sentiment_general(spark, sample_dir, lake.root)
    [(count, *errors)] = rows(
        spark.read.parquet(lake.path("audits/sentiment_errors/version-0"))
    )
    assert 0 < count < scored_df.count() == data.news().count() and max(errors) <= 0.12
    expected_pdf = table(
        lexicon.tune_lexicon(before(data.news(), TRAINING_CUTOFF)).orderBy("word")
    )
    saved_pdf = table(lexicon.load_lexicon(lake).orderBy("word"))
    pd.testing.assert_frame_equal(saved_pdf, expected_pdf, atol=1e-3)


def test_tuning_learns_large_vocabulary_with_negated_examples(spark):
    polarities = {number_to_word(n): 0.6 if n % 2 else -0.6 for n in range(3000)}
    articles = [
        make_post(
            "a", 0, -0.5 * polarity, title=f"not {word}", sentiment_subjectivity=0.5
        )
        for word, polarity in polarities.items()
    ] + [
        make_post("a", 0, v, title=w, sentiment_subjectivity=0.5)
        for w, v in polarities.items()
    ] * 12
    tuned = dict(
        rows(lexicon.tune_lexicon(make_posts_df(spark, *articles)), "word", "polarity")
    )
    assert {word: tuned[word] for word in polarities} == pytest.approx(
        polarities, abs=0.01
    )


def test_detects_rare_word_theme_in_large_vocabulary(spark):
    def make_theme_articles(word_offset, num_articles):
        text = " ".join(number_to_word(word_offset + n) for n in range(500))
        return [
            make_post(f"{word_offset}/{n}", 0, content=text)
            for n in range(num_articles)
        ]

    common_articles = [
        article
        for theme_index in range(10)
        for article in make_theme_articles(500 * theme_index, 6)
    ]
    result_pdf = table(
        themes.assign_themes(
            make_posts_df(spark, *common_articles, *make_theme_articles(9000, 3)),
            themes=11,
        )
    )
    [top_terms] = set(result_pdf[result_pdf["id"].str.startswith("9000/")]["top_terms"])
    assert set(top_terms.split(",")) <= {number_to_word(9000 + n) for n in range(500)}


def test_saved_scorer_scores_stream_and_refit_uses_new_path(spark, lake):
    training_posts = [
        make_post("a", 0, 0.8, title="good"),
        make_post("b", 0, -0.4, title="not very good"),
    ]
    model_path = lake.new_model_path("polarity")
    scorer.train_scorer(make_posts_df(spark, *training_posts * 50), model_path)
    assert lake.new_model_path("polarity") != model_path
    inbox = Inbox(lake, "news", NEWS.silver_schema)
    inbox.add(
        make_post("c", 0, title="A knot? Good!"), make_post("d", 0, title="NOT good")
    )
    predictions_df = scorer.predict_polarity(
        PipelineModel.load(model_path), inbox.stream()
    )
    actual = dict(
        rows(
            append_job(lake, predictions_df, "scored").drain(),
            "id",
            "predicted_polarity",
        )
    )
    assert actual == pytest.approx({"c": 0.8, "d": -0.4}, abs=0.05)


def test_themes_match_url_sections(data):
    themes_df = themes.assign_themes(data.news())
    result_pdf = table(themes_df)
    section_counts = pd.crosstab(
        result_pdf["theme"], result_pdf["id"].str.split("/").str[3]
    )
    assert section_counts.max(axis=1).sum() >= 0.9 * section_counts.to_numpy().sum()
    assert (
        table(themes.aggregate_theme_sentiment(themes_df))["article_count"].sum()
        == result_pdf["id"].nunique()
    )


def test_flags_injected_anomalies_with_leading_factor(spark):
    rng = random.Random(9)
    price = 100.0
    bar_rows = []
    articles = []
    for step in range(400):
        polarity = rng.uniform(-0.5, 0.5)
        price_return = polarity / 100 + rng.uniform(-0.0005, 0.0005)
        # Step 300 is a multivariate outlier: neither value is extreme, but they break the usual correlation.
        polarity, price_return = {100: (0.0, 0.08), 300: (0.5, -0.005)}.get(
            step, (polarity, price_return)
        )
        price *= 1 + price_return
        volume = 10**6 if step == 200 else rng.uniform(900, 1100)
        bar_rows += [
            bar("A", 300 * step, price, volume=volume),
            bar("FLAT", 300 * step, 1.0),
        ]
        articles.append(make_post("x", 300 * step, polarity))
    anomalies_df = anomalies.detect_anomalous_windows(
        bars(spark, *bar_rows), make_posts_df(spark, *articles)
    )
    actual = rows(anomalies_df, "ticker", "window_start", "leading_factor")
    assert [row[:2] for row in actual] == [
        ("A", at(300 * step)) for step in (100, 200, 300)
    ]
    assert [row[2] for row in actual[:2]] == ["return", "volume"]


@pytest.mark.parametrize("dataset", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query, output",
    [
        (models.score_sentiment_general, "general_polarity"),
        (models.learn_sentiment_scorer, "predicted_polarity"),
        (models.forecast_window_volume, "forecast"),
        (models.predict_price_direction, "up_probability"),
        (models.cluster_tickers, "cluster"),
        (models.news_topic_sentiment, "theme"),
        (models.anomalous_market_windows, "anomaly_score"),
    ],
)
def test_outputs_are_finite_for_edge_case_and_empty_tables(
    request, spark, query, output, dataset
):
    assert np.isfinite(
        table(query(spark, request.getfixturevalue(dataset)))[output]
    ).all()


def test_models_return_neutral_predictions_without_training_data(spark, tmp_path):
    news_df = make_posts_df(spark, make_post("a", 0, 1.0, title="good"))
    bars_df = bars(spark, bar("A", 0, 1.0, volume=0))
    polarity_df = scorer.backtest_scorer(news_df, at(0), str(tmp_path / "polarity"))
    volume_df = forecasts.forecast_volume(bars_df, at(0), str(tmp_path / "volume"))
    direction_df = forecasts.predict_direction(
        bars_df, news_df, at(0), str(tmp_path / "direction")
    )
    assert (
        rows(polarity_df, "predicted_polarity")
        == rows(volume_df, "forecast")
        == [(0.0,)]
    )
    assert rows(direction_df, "up_probability") == [(0.5,)]
