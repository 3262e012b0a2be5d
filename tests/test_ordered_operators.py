"""Compare block-partitioned operators on ordered data with sequential reference implementations."""

import itertools
import math
import random
import re
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col, floor

from tapehouse.feeds import WINDOW_DURATION
from tapehouse.operators import prices, sequences
from tapehouse.operators.asof import asof_join
from tapehouse.operators.log_audits import find_offset_gaps
from tapehouse.operators.market import compute_max_drawdown
from tapehouse.operators.quantiles import compute_exact_percentiles
from tapehouse.operators.trends import compute_trend_signals
from tapehouse.sources.workspace import materialize
from tests.building import at, bar, bars, make_df, make_message, messages, rows
from tests.comparing import get_query_plan

BLOCK_SIZES = [1, 7, 1000]


def history(values):
    rng = random.Random(3)
    positions_by_key = {"hot": sorted(rng.sample(range(300), 120)), "single": [5]}
    return {
        key: [(pos, rng.choice(values)) for pos in positions]
        for key, positions in positions_by_key.items()
    }


def series_to_df(spark, series):
    records = [(key, *entry) for key, entries in series.items() for entry in entries]
    return make_df(spark, "key string, place int, value int", records)


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("block_size", BLOCK_SIZES)
def test_running_aggregates_are_independent_of_block_size(spark, block_size, inclusive):
    series = history(range(-50, 50))
    result = sequences.with_running_aggregates(
        series_to_df(spark, series),
        ["key"],
        floor(col("place") / block_size),
        ["place"],
        inclusive=inclusive,
        peak=sequences.highest("value"),
        balance=sequences.total("value"),
    )
    expected = []
    for key, entries in series.items():
        for index, (pos, _) in enumerate(entries):
            prefix = [value for _, value in entries[: index + inclusive]]
            expected.append(
                (key, pos, max(prefix, default=None), sum(prefix) if prefix else None)
            )
    assert rows(result, "key", "place", "peak", "balance") == expected


@pytest.mark.parametrize("block_size", BLOCK_SIZES)
@pytest.mark.parametrize("min_length", [1, 3])
def test_runs_are_merged_across_blocks(spark, block_size, min_length):
    series = history([1, 1, 1, 1, None, None, 2])
    block = floor(col("place") / block_size)
    result = sequences.collapse_runs(
        series_to_df(spark, series), ["key"], block, ["place"], ["value"], min_length
    )
    expected = []
    for key, entries in series.items():
        runs = [
            list(run) for _, run in itertools.groupby(entries, lambda entry: entry[1])
        ]
        next_starts = [run[0][0] for run in runs[1:]] + [None]
        for run_number, (run, next_start) in enumerate(
            zip(runs, next_starts, strict=True), start=1
        ):
            expected.append(
                (
                    key,
                    run_number,
                    run[0][1],
                    run[0][0],
                    run[-1][0],
                    len(run),
                    next_start,
                )
            )
    assert rows(result) == [run for run in expected if run[5] >= min_length]


def test_run_detection_uses_single_sort_and_no_aggregation(spark, monkeypatch):
    plans = []

    def spy_materialize(df):
        plans.append(get_query_plan(df))
        return materialize(df)

    monkeypatch.setattr(sequences, "materialize", spy_materialize)
    values = [math.nan, math.nan, 1.0, None, None, None, 0.0, -0.0, -0.0, 0.0, 2.0]
    series = make_df(
        spark, "key int, place int, value double", [(1, *v) for v in enumerate(values)]
    )
    block = floor(col("place") / 4)
    result = sequences.collapse_runs(series, ["key"], block, ["place"], ["value"], 2)
    assert rows(result, "run_start", "run_end", "run_length") == [
        (0, 1, 2),
        (3, 5, 3),
        (6, 9, 4),
    ]
    assert re.findall(r"- (Sort|\w*Aggregate) \(", plans[0]) == ["Sort"]


@pytest.mark.parametrize("max_age", [0, 90, 100_000])
def test_asof_join_matches_latest_row_within_max_age(spark, max_age):
    rng = random.Random(4)
    left = [(rng.choice("abc"), rng.randrange(100) * 30) for _ in range(200)]
    right = [
        (rng.choice("ab"), rng.randrange(100) * 30, rng.randrange(9)) for _ in range(80)
    ]
    base_schema = "key string, event_time timestamp"
    joined = asof_join(
        make_df(spark, base_schema, [(k, at(t)) for k, t in left]),
        make_df(spark, f"{base_schema}, v int", [(k, at(t), v) for k, t, v in right]),
        ["key"],
        timedelta(seconds=max_age),
    )

    def find_match(key, time):
        candidates = [
            (t, v) for k, t, v in right if k == key and time - max_age <= t <= time
        ]
        return max(candidates)[1] if candidates else None

    expected = [(key, at(time), find_match(key, time)) for key, time in sorted(left)]
    assert rows(joined, "key", "event_time", "match.v") == expected


@pytest.mark.parametrize("bin_width", [0.5, 10, 1e9])
def test_percentiles_are_exact_for_any_bin_width(spark, bin_width):
    series = history([None, *range(-20, 20), 10**6])
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    counts = series_to_df(spark, series).groupBy("key", "value").count()
    expected = []
    for key, entries in series.items():
        sorted_values = sorted(value for _, value in entries if value is not None)
        ranks = [
            -(-len(sorted_values) * percentile // 100)
            for percentile in percentiles.values()
        ]
        expected.append((key, *[sorted_values[rank - 1] for rank in ranks]))
    bins = floor(col("value") / bin_width)
    assert (
        rows(compute_exact_percentiles(counts, ["key"], "value", percentiles, bins))
        == expected
    )


@pytest.mark.parametrize("block_log2", [0, 2, 20])
def test_offset_gaps_are_found_within_and_between_blocks(spark, block_log2):
    log = messages(
        spark, *[make_message(offset, None) for offset in (-3, -2, 0, 3, 4, 6, 40)]
    )
    gaps = rows(
        find_offset_gaps(log, block_log2), "first_missing", "last_missing", "after_time"
    )
    assert gaps == [(-1, -1, at(0)), (1, 2, at(3)), (5, 5, at(6)), (7, 39, at(40))]


def test_forward_fill_covers_gap_spanning_multiple_arrays(spark):
    num_windows = 10_000
    bars_df = bars(
        spark,
        bar("A", 0, 1.0),
        bar("A", num_windows * WINDOW_DURATION.total_seconds(), 2.0),
    )
    filled = rows(prices.forward_fill_prices(bars_df), "window_start", "price")
    assert [start for start, _ in filled] == [
        at(0) + n * WINDOW_DURATION for n in range(num_windows + 1)
    ]
    assert [price for _, price in filled] == [1.0] * 13 + [None] * (
        num_windows - 13
    ) + [2.0]


def test_ema_matches_pandas_across_blocks_with_extreme_outlier(spark):
    rng = random.Random(5)
    closes = pd.Series([math.exp(rng.gauss(4, 1)) for _ in range(6000)])
    closes[20] = 1e120
    bars_df = bars(spark, *[bar("A", 600 * n, close) for n, close in enumerate(closes)])
    result_pdf = (
        compute_trend_signals(bars_df)
        .orderBy("window_start")
        .drop("window_start")
        .toPandas()
    )
    fast, slow = (closes.ewm(span=span, adjust=False).mean() for span in (12, 26))
    assert list(result_pdf["ema_12"]) == pytest.approx(list(fast), rel=1e-11)
    assert list(result_pdf["ema_26"]) == pytest.approx(list(slow), rel=1e-11)
    signal = (fast / slow).ewm(span=9, adjust=False).mean()
    assert list(result_pdf["signal"]) == pytest.approx(list(signal), rel=1e-11)


def test_latest_bars_deduplicates_polls_before_applying_limit(spark):
    corrected = bar("A", 30, 4.0, ingested_at=at(99))
    polls = [
        bar("A", 10, 1.0),
        bar("A", 20, 2.0),
        bar("A", 30, 9.0),
        corrected,
        corrected,
    ]
    latest = prices.latest_bars(bars(spark, *polls), 2)
    assert rows(latest, "event_time", "close") == [(at(20), 2.0), (at(30), 4.0)]


def test_drawdown_window_pruning_preserves_peak_and_trough(spark):
    rng, polls, expected = random.Random(11), [], []
    for index in range(40):
        ticker, trend = f"T{index:02}", index % 4 - 1
        steps = [rng.randint(trend - 2, trend + 2) for _ in range(rng.randint(1, 150))]
        closes = list(itertools.accumulate(steps, initial=1000.0))
        polls += [bar(ticker, 70 * n, close) for n, close in enumerate(closes)]
        # A duplicate poll with a lower close is ignored and must not mask the true trough.
        polls.append(bar(ticker, 70 * rng.randrange(len(closes)), 1.0))
        peaks = list(itertools.accumulate(closes, max))
        trough = min(range(len(closes)), key=lambda n: closes[n] / peaks[n])
        expected.append((ticker, at(70 * closes.index(peaks[trough])), at(70 * trough)))
    assert (
        rows(
            compute_max_drawdown(bars(spark, *polls)),
            "ticker",
            "peak_time",
            "trough_time",
        )
        == expected
    )
