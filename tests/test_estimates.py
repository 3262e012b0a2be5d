"""Tests that approximate queries stay within their documented error bounds."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds, when

from tapehouse.feeds import NEWS
from tapehouse.operators import peers, sketches
from tapehouse.plans import estimates, sql
from tapehouse.sources.workspace import materialize
from tests.building import rows
from tests.comparing import run_sql


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(query, data_dir):
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def make_vector_entries(spark, vectors, spacing=1):
    names = [f"T{i:04}" for i in range(len(vectors))]
    columns = {
        "ticker": np.repeat(names, vectors.shape[1]),
        "axis": np.tile(np.arange(vectors.shape[1]) * spacing, len(names)),
        "weight": (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).ravel(),
    }
    return names, materialize(spark.createDataFrame(pa.table(columns)))


def assert_finds_peers(result_df, names, vectors, k=5):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine_matrix = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosine_matrix, -np.inf)
    k = min(k, len(names) - 1)
    actual = rows(result_df)
    assert [row[:2] for row in actual] == [
        (name, n + 1) for name in names for n in range(k)
    ]
    assert len({(row[0], row[2]) for row in actual}) == len(actual)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3]))
    misses = 0
    for ticker, _, peer, similarity in actual:
        exact_similarities = cosine_matrix[names.index(ticker)]
        assert similarity == pytest.approx(
            exact_similarities[names.index(peer)], abs=1e-12
        )
        misses += similarity < np.sort(exact_similarities)[-k] - 1e-12
    assert misses <= 0.1 * len(actual)


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    expected = exact(
        f"""
        WITH {sql.BARS}, {sql.NEWS}, seen AS (
            SELECT 'stock-prices' AS feed, ticker AS entity, event_time FROM bars
            UNION ALL SELECT 'news-posts', id, event_time FROM news
        )
        SELECT feed, grain, epoch(date_trunc(if(grain = 'all', 'day', grain), min(event_time))),
            count(*), count(DISTINCT entity)
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM seen)
        WHERE entity IS NOT NULL AND event_time IS NOT NULL
        GROUP BY feed, grain, date_trunc(nullif(grain, 'all'), event_time) ORDER BY ALL
        """,
        data_dir,
    )
    result_df = estimates.approx_distinct_coverage(spark, data_dir)
    actual = rows(result_df.withColumn("period_start", unix_seconds("period_start")))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=0.05
    )


def test_high_cardinality_sketches_merge_without_double_counting(spark):
    row_id = col("id")
    events_df = spark.range(600_000).select(
        (row_id % 200_000).cast("string").alias("id"),
        timestamp_seconds(row_id).alias("event_time"),
    )
    coverage_df = sketches.estimate_distinct_entities(
        sketches.build_hourly_entity_sketches({NEWS: events_df})
    )
    overall = rows(
        coverage_df.where(col("grain") == "all"), "row_count", "distinct_estimate"
    )
    assert overall == [(600_000, pytest.approx(200_000, rel=0.03))]


def test_lag_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    expected = exact(
        f"""
        WITH {sql.RECORDS}
        SELECT feed, ingested_at::DATE,
            list_sort(list(date_diff('microsecond', event_time, ingested_at) / 1e6))
        FROM records WHERE event_time IS NOT NULL GROUP BY ALL ORDER BY ALL
        """,
        data_dir,
    )
    actual = rows(estimates.approx_ingest_lag_quantiles(spark, data_dir))
    for row, (*group_key, lags) in zip(actual, expected, strict=True):
        feed, day, count, *quantiles, max_lag = row
        assert [feed, day, count, max_lag] == [*group_key, len(lags), lags[-1]]
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            ranks = np.flatnonzero(np.array(lags) == lag) + 1
            assert np.abs(ranks - probability * count).min() <= 0.002 * count + 1


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(spark, data_dir):
    key_counts = exact(
        """
        SELECT topic, hex(msg_key), count(*), sum(count(*)) OVER (PARTITION BY topic)::BIGINT
        FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY topic, msg_key
        """,
        data_dir,
    )
    expected = {row[:2]: row[2:] for row in key_counts}
    actual = {
        row[:2]: row[2:] for row in rows(estimates.approx_heavy_keys(spark, data_dir))
    }
    assert {
        key for key, (count, total) in expected.items() if count >= 0.01 * total
    } <= set(actual)
    for key, (estimate, total) in actual.items():
        count, expected_total = expected[key]
        assert (
            total == expected_total and abs(estimate - count) <= 0.005 * total <= count
        )


def test_finds_heavy_hitters_with_more_keys_than_counters(spark):
    bucket = col("id") % 1000
    key = (
        when(bucket < 10, "a")
        .when(bucket < 14, "b")
        .otherwise(col("id").cast("string"))
    )
    log_df = spark.range(400_000).withColumns(
        {"topic": lit("t"), "msg_key": key.cast("binary")}
    )
    assert rows(sketches.find_heavy_hitters(log_df)) == [
        ("t", "61", pytest.approx(4000, abs=2000), 400_000)
    ]


def test_approx_peers_have_high_top_five_recall(spark, data_dir):
    returns = run_sql(f"WITH {sql.WINDOW_RETURNS} FROM returns", data_dir).to_pandas()
    matrix = returns.pivot(
        index="ticker", columns="window_start", values="window_return"
    ).fillna(0)
    matrix = matrix[(matrix != 0).sum(axis=1) >= 10]
    result_df = estimates.approx_correlated_peers(spark, data_dir)
    assert_finds_peers(result_df, list(matrix.index), matrix.to_numpy())


@pytest.mark.parametrize("copies", [0, 130], ids=["noise", "a third are copies"])
def test_peer_search_widens_on_unclustered_data_and_shards_skewed_cells(spark, copies):
    vectors = np.random.default_rng(8).normal(size=(400, 40))
    vectors[:copies] = vectors[0]
    names, entries_df = make_vector_entries(spark, vectors)
    assert_finds_peers(
        peers.find_nearest_neighbours(entries_df, 5, 0.95, shard_tickers=64),
        names,
        vectors,
    )


def test_candidate_pair_fraction_decreases_as_ticker_count_grows(spark):
    fractions = []
    for size in (1000, 4000):
        rng = np.random.default_rng(size)
        vectors = rng.normal(size=(size // 25, 60)).repeat(25, axis=0)
        vectors += 0.6 * rng.normal(size=vectors.shape)
        # The windows span years, so the sketches must map them into fewer dimensions.
        names, entries_df = make_vector_entries(spark, vectors, spacing=7919)
        search = peers.CellSearch.plan(
            materialize(peers.build_count_sketches(entries_df)), 5, peers.TARGET_RECALL
        )
        fractions.append(search.visits.join(search.homes, "cell").count() / size**2)
    assert fractions[1] < fractions[0] < 0.1
    assert_finds_peers(
        peers.find_nearest_neighbours(entries_df, 5, peers.TARGET_RECALL),
        names,
        vectors,
    )


@pytest.mark.parametrize("sector_weight", [0, 0.5], ids=["noise", "sectors"])
def test_finds_peers_when_history_far_exceeds_sketch_dimensions(spark, sector_weight):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(200, 3 * peers.SKETCH_DIMENSIONS + 500))
    vectors += sector_weight * rng.normal(size=(2, vectors.shape[1])).repeat(
        100, axis=0
    )
    names, entries_df = make_vector_entries(spark, vectors)
    assert_finds_peers(
        peers.find_nearest_neighbours(entries_df, 5, peers.TARGET_RECALL),
        names,
        vectors,
    )
