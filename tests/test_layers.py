"""Tests for the bronze, silver and gold layers across micro-batches, restarts and failures."""

import json
import os
import time
from datetime import timedelta
from unittest.mock import Mock, call

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from tapehouse import schemas
from tapehouse.feeds import NEWS, STOCKS
from tapehouse.jobs import layers
from tapehouse.session import scoped_settings
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.topics import FolderBroker, KafkaBroker
from tapehouse.streaming.runner import CLUSTER_DEFAULTS, append_job, run_concurrently
from tapehouse.streaming.windows import gold_rows
from tests.building import (
    START,
    Inbox,
    at,
    bar,
    make_message,
    messages,
    make_post,
    rows,
)

GOLD = ("ticker", "window_start", "avg_close", "avg_sentiment")
TRIGGER_INTERVAL = timedelta(milliseconds=100)


def price(offset, seconds, close, ticker="A"):
    payload = {"ticker": ticker, "price": close, "timestamp": at(seconds).timestamp()}
    return make_message(offset, json.dumps(payload))


@pytest.fixture
def log(lake):
    return Inbox(lake, "log", schemas.MESSAGES)


@pytest.fixture
def bronze(lake):
    return Inbox(lake, "bronze", schemas.BRONZE)


@pytest.fixture
def stocks(lake):
    return Inbox(lake, "stocks", STOCKS.silver_schema)


@pytest.fixture
def news(lake):
    return Inbox(lake, "news", NEWS.silver_schema)


@pytest.mark.parametrize(
    "backlog", [[], [make_message(0, "old")]], ids=["empty", "backlog"]
)
def test_latest_starting_offsets_apply_only_to_first_run(lake, log, backlog):
    def run_bronze():
        return layers.build_bronze_job(
            lake, FolderBroker(log.table), starting="latest"
        ).drain()

    if backlog:
        log.add(*backlog)
    assert run_bronze().isEmpty()
    log.add(make_message(1, b"\xff"), make_message(2, "x", topic="other"))
    run_bronze()
    assert rows(run_bronze(), "msg_offset", "msg_value") == [(1, b"\xff")]


def test_kafka_source_sets_starting_offsets_and_maps_columns_to_bronze(lake):
    # Stub the broker with a source that has the same schema as Spark's Kafka connector.
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    source = Inbox(lake, "kafka", kafka_schema)
    source.add((b"A", b"{}", STOCKS.topic, 3, 70, START, 0))
    mock_spark = Mock()
    reader = mock_spark.readStream.format.return_value.option.return_value
    reader.options.return_value.load.return_value = source.stream()
    options = {"minPartitions": "64"}
    broker = KafkaBroker(mock_spark, "host:9092", options)
    job = layers.build_bronze_job(lake, broker, ["a", "b"], "latest")
    reader.options.assert_called_once_with(
        subscribe="a,b", startingOffsets="latest", **options
    )
    assert rows(job.drain().drop("ingested_at")) == [
        (b"A", b"{}", STOCKS.topic, 3, 70, START, 0)
    ]


def test_kafka_sink_writes_keys_and_values_to_topic(spark, monkeypatch):
    batch_df = messages(spark, make_message(1, "{}", msg_key=b"A"))
    writer = Mock()
    written = []
    monkeypatch.setattr(
        type(batch_df), "write", property(lambda df: written.append(df) or writer)
    )
    KafkaBroker(spark, "host:9092").publish("prices", batch_df, 0)
    expected = call.format("kafka").option("kafka.bootstrap.servers", "host:9092")
    assert (
        writer.mock_calls
        == expected.options(topic="prices").mode("append").save().call_list()
    )
    assert written[0].first().asDict() == {"key": b"A", "value": b"{}"}


@pytest.mark.parametrize("settings", [{}, CLUSTER_DEFAULTS], ids=["heap", "rocksdb"])
def test_silver_keeps_first_duplicate_drops_late_rows_and_evicts_expired_state(
    spark, lake, bronze, settings
):
    job = layers.build_silver_job(lake, STOCKS, bronze.stream())
    batches = [
        [
            price(2, 0, 9.0),
            price(1, 0, 1.0),
            price(3, 600, 2.0),
            make_message(4, "{oops"),
        ],
        [
            price(0, 600, 9.0),
            price(5, 480, 9.0),
            price(6, 480.001, 3.0),
            make_message(7, None),
        ],
        [price(8, 3600, 4.0)],
    ]
    with scoped_settings(spark, settings):
        for batch in batches:
            bronze.add(*batch)
            job.run()
        assert rows(job.drain(), "close") == [(None,), (1.0,), (2.0,), (3.0,), (4.0,)]
        state_df = spark.read.format("statestore").load(lake.checkpoint(job.table))
        assert rows(state_df, "key.event_time") == [(None,), (at(3600),)]


def test_silver_replays_batch_that_failed_after_state_commit(lake, bronze, crash_at):
    job = layers.build_silver_job(lake, STOCKS, bronze.stream())
    bronze.add(price(1, 0, 1.0))
    job.run()
    bronze.add(price(2, 0, 9.0), price(3, 1, 2.0))
    with crash_at("stocks"):
        job.run()
    assert rows(job.drain(), "close") == [(1.0,), (2.0,)]


@pytest.mark.parametrize(
    "long_history", [0, 10**9], ids=["loaded in batch", "streamed"]
)
def test_batch_backfill_matches_streaming_in_silver_and_gold(
    lake, bronze, news, long_history
):
    def run_silver():
        [job] = layers.build_silver_jobs(
            lake, bronze.table, feeds=[STOCKS], long_history=long_history
        )
        return job.drain()

    history = [
        price(1, 0, 1.0),
        price(2, 0, 9.0),
        price(3, 480, 2.0),
        make_message(4, None),
    ]
    bronze.add(*history, price(5, 480.001, 3.0), price(6, 600, 4.0))
    run_silver()
    bronze.add(*[price(7 + n, t, 9.0) for n, t in enumerate([0, 1, 480, 480.001, 600])])
    bronze.add(make_message(20, None), price(21, 481, 5.0), price(22, 9000, 6.0))
    assert rows(run_silver(), "close") == [
        (None,),
        (1.0,),
        (2.0,),
        (3.0,),
        (4.0,),
        (5.0,),
        (6.0,),
    ]
    silver = lake.silver(STOCKS)
    assert silver.read_batches([0]).count() == (5 if long_history else 3)
    news.add(make_post("x", 9000, 0.0))
    gold_df = layers.build_gold_job(lake, silver.read_stream(), news.stream()).drain()
    assert rows(gold_df, "window_start", "avg_close") == [
        (at(0), 1),
        (at(300), 10 / 3),
        (at(600), 4),
    ]


def test_bronze_ingests_file_with_old_modification_time(lake, log, tmp_path):
    job = layers.build_bronze_job(lake, FolderBroker(log.table))
    log.add(make_message(1, "new"))
    job.run()
    log.add(make_message(2, "archived"))
    for path in tmp_path.glob("lake/inbox/log/batch=1/*.parquet"):
        os.utime(path, (86_400, 86_400))
    assert rows(job.drain(), "msg_offset") == [(1,), (2,)]


# The fully qualified Parquet name exercises the code path for formats that manage their own commits.
@pytest.mark.parametrize("format", ["json", "csv", "org.apache.spark.sql.parquet"])
def test_silver_and_gold_work_in_any_format(spark, tmp_path, bronze, format):
    lake = Lakehouse(spark, str(tmp_path / "other"), format)
    article = json.dumps(
        {"id": "", "sentiment_polarity": 1, "timestamp": at(900).timestamp()}
    )
    bronze.add(
        price(1, 0.001, 1.0, " A"),
        price(2, 900, 2.0),
        make_message(3, article, NEWS.topic),
    )
    for _ in range(2):
        run_concurrently(layers.build_silver_jobs(lake, bronze.table))
        streams = [lake.silver(feed).read_stream() for feed in (STOCKS, NEWS)]
        assert rows(layers.build_gold_job(lake, *streams).drain(), *GOLD) == [
            (" A", at(0), 1.0, None)
        ]
    assert rows(lake.silver(NEWS).read(), "id", "title") == [("", None)]


def test_dropped_late_rows_are_logged(lake, bronze, caplog):
    job = layers.build_silver_job(lake, STOCKS, bronze.stream())
    bronze.add(price(1, 600, 1.0))
    job.run()
    bronze.add(price(2, 0, 9.0), price(3, 601, 2.0))
    with caplog.at_level("INFO", logger="tapehouse"):
        job.run()
    assert "silver/stocks: read 2 rows, dropped 1 keys as late" in caplog.text


def test_silver_accepts_millisecond_timestamps(lake, bronze):
    bronze.add(
        make_message(
            1, '{"ticker":"A","close":10.5,"price":1,"timestamp":1704067200000}'
        )
    )
    silver_df = layers.build_silver_job(
        lake, STOCKS, bronze.stream(), unit="ms"
    ).drain()
    assert rows(silver_df, "close", "event_time") == [(10.5, START)]


def test_gold_finalizes_open_windows_after_restart(lake, stocks, news, crash_at):
    job = layers.build_gold_job(lake, stocks.stream(), news.stream())
    stocks.add(
        bar("a", 0, 10.0), bar("a", 299, 20.0), bar(None, 60, 5.0), bar("a", 420, 30.0)
    )
    news.add(
        make_post("x", 10, 0.5), make_post("y", 20, -0.25), make_post("z", 700, 1.0)
    )
    closed_windows = [(None, at(0), 5.0, 0.125), ("a", at(0), 15.0, 0.125)]
    assert rows(job.drain(), *GOLD) == closed_windows
    stocks.add(bar("a", 1, 99.0), bar("a", 300, 40.0), bar("z", 9000, 0.0))
    news.add(make_post("end", 9000, 0.0))
    with crash_at("stock_prices"):
        job.run()
    job.run()
    assert rows(job.drain(), *GOLD) == [*closed_windows, ("a", at(300), 35.0, None)]


@pytest.mark.parametrize("settings", [{}, CLUSTER_DEFAULTS], ids=["heap", "rocksdb"])
def test_gold_recovers_from_mid_batch_cache_loss(
    spark, lake, stocks, news, monkeypatch, settings
):
    def evict_cache_and_build_gold_rows(*args):
        jsc = spark.sparkContext._jsc
        assert jsc.getPersistentRDDs()
        for rdd_id in jsc.getPersistentRDDs():
            jsc.env().blockManager().master().removeRdd(rdd_id, True)
        return gold_rows(*args)

    monkeypatch.setattr(layers, "gold_rows", evict_cache_and_build_gold_rows)
    job = layers.build_gold_job(lake, stocks.stream(), news.stream()).with_settings(
        settings
    )
    for first_time, second_time in [(0, 600), (601, 9000)]:
        stocks.add(bar("a", first_time, 1.0), bar("a", second_time, 2.0))
        news.add(make_post("x", first_time, 0.5), make_post("y", second_time, 0.0))
        job.run()
    assert rows(job.table.read(), *GOLD) == [
        ("a", at(0), 1.0, 0.5),
        ("a", at(600), 1.5, 0.25),
    ]


@pytest.mark.parametrize("close_by, windows", [("slower", 0), ("faster", 1)])
def test_idle_feed_blocks_gold_only_with_slower_watermark(
    lake, stocks, news, close_by, windows
):
    stocks.add(bar("a", 0, 1.0), bar("a", 9000, 2.0))
    news.add(make_post("x", 10, 0.5))
    gold_df = layers.build_gold_job(
        lake, stocks.stream(), news.stream(), close_by=close_by
    ).drain()
    assert gold_df.count() == windows


def test_pre_epoch_backlog_is_not_dropped_as_late(lake, stocks, news):
    pre_epoch = -START.timestamp() - 600
    stocks.add(bar("a", pre_epoch + 30, 1.0), bar("a", 0, 2.0))
    news.add(make_post("x", pre_epoch + 59, 0.5), make_post("y", 0, 0.0))
    job = layers.build_gold_job(
        lake, stocks.stream(), news.stream(), size=timedelta(minutes=1)
    )
    assert rows(job.drain(), *GOLD) == [("a", at(pre_epoch), 1.0, 0.5)]


def test_one_failing_stream_stops_the_others(spark, lake, bronze):
    bronze.add(price(1, 0, 1.0))
    failing_df = bronze.stream().select(
        raise_error("out of order").cast("string").alias("value")
    )
    jobs = [
        *layers.build_silver_jobs(lake, bronze.table),
        append_job(lake, failing_df, "failing"),
    ]
    with pytest.raises(StreamingQueryException, match="out of order"):
        run_concurrently(jobs, every=TRIGGER_INTERVAL)
    assert spark.streams.active == []


def test_all_layers_stream_concurrently_from_empty_lakehouse(lake, log):
    stages = layers.build_layer_stages(lake, FolderBroker(log.table))
    queries = [job.start(TRIGGER_INTERVAL) for stage in stages for job in stage]
    try:
        article = json.dumps(
            {"id": "x", "sentiment_polarity": 1, "timestamp": at(900).timestamp()}
        )
        log.add(
            price(1, 0, 1.0), price(2, 900, 2.0), make_message(3, article, NEWS.topic)
        )
        deadline = time.monotonic() + 120
        while lake.gold().read().isEmpty() and time.monotonic() < deadline:
            assert [query.exception() for query in queries] == [None] * 5
            time.sleep(0.2)
    finally:
        for query in queries:
            query.stop()
    assert rows(lake.gold().read(), *GOLD) == [("A", at(0), 1.0, None)]
