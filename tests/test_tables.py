"""Tests for table storage, including idempotent reruns and recovery from interrupted writes."""

import json
import zipfile

import pytest
from pyspark import SparkFiles
from pyspark.sql.functions import col, sha2, unhex

from tapehouse import schemas
from tapehouse.feeds import NEWS, STOCKS
from tapehouse.jobs.layers import build_bronze_job, build_silver_job
from tapehouse.jobs.maintenance import compact, build_compaction_report
from tapehouse.jobs.migration import migrate
from tapehouse.jobs.retraction import retract_outlets
from tapehouse.jobs.upserts import (
    BarHistory,
    CorrectedBars,
    IncrementalGold,
    upsert_bar_history,
    restate,
)
from tapehouse.operators.windows import build_price_sentiment_windows
from tapehouse.plans.upserts import gold_incremental_upsert
from tapehouse.session import scoped_settings
from tapehouse.sources import keyed, workspace
from tapehouse.sources.dataset import Dataset
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.tables import FILE_FORMATS
from tapehouse.sources.topics import FolderBroker
from tapehouse.streaming.runner import append_job
from tests.building import (
    Inbox,
    at,
    bar,
    bars,
    make_df,
    make_message,
    messages,
    make_post,
    make_posts_df,
    make_response,
    rows,
)
from tests.comparing import get_query_plan

SECONDS_PER_DAY = 86_400


@pytest.mark.parametrize("format", ["parquet", "orc"])
def test_append_is_idempotent_per_batch_id(spark, tmp_path, format):
    table = Lakehouse(spark, str(tmp_path), format).append_table("numbers", "id bigint")
    assert rows(table.read()) == []
    for batch_id in (0, 1, 1):
        table.append(spark.range(2), batch_id)
    assert rows(table.read()) == [(0,), (0,), (1,), (1,)]
    assert list(tmp_path.rglob(f"*.{format}"))


def test_interrupted_append_is_not_visible_to_readers(spark, lake, crash_at):
    table = lake.append_table("numbers", "id bigint")
    with crash_at("numbers"):
        table.append(spark.range(5), 0)
    assert rows(table.read()) == []
    table.append(spark.range(1), 0)
    assert rows(table.read()) == [(0,)]


def test_snapshot_is_replaced_only_if_validation_passes(spark, lake):
    def fail_validation(written_df):
        raise ValueError(f"{written_df.count()} rows")

    table = lake.snapshot_table("numbers", "id bigint")
    first_snapshot = table.replace(spark.range(3))
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="9 rows"):
        table.replace(spark.range(9), verify=fail_validation)
    assert rows(table.read()) == [(0,)]
    assert table.superseded() == [first_snapshot.path]
    assert first_snapshot.read().count() == 3


def test_merge_writes_only_changed_rows(spark, lake):
    corrected = CorrectedBars(lake)
    corrected.apply(
        "first/try", bars(spark, bar("A", 0, 1.0), bar("A", SECONDS_PER_DAY, 2.0))
    )
    corrected.apply("nothing", bars(spark))
    corrected.apply(
        "fix", bars(spark, bar("A", 0, None, ingested_at=at(2 * SECONDS_PER_DAY)))
    )
    corrected.apply(
        "first/try", bars(spark, bar("A", 0, 7.0, ingested_at=at(3 * SECONDS_PER_DAY)))
    )
    assert rows(corrected.read(), "close", "first_ingested_at") == [
        (None, at(0)),
        (2.0, at(SECONDS_PER_DAY)),
    ]
    assert corrected.table.applied() == ["first/try", "nothing", "fix"]
    assert rows(corrected.table.written_by("fix"), "event_time") == [(at(0),)]


def test_upsert_compacts_accumulated_layers(spark, lake, monkeypatch):
    monkeypatch.setattr(keyed, "LAYERS_PER_FOLD", 2)
    table = lake.merge_table(
        "t", "key int, value int", ["key"], keyed.partition_by_hash("key", 2)
    )
    expected = {}
    for batch_id in range(9):
        changes = {batch_id % 4: batch_id, None: -batch_id}
        table.upsert(str(batch_id), make_df(spark, table.schema, list(changes.items())))
        expected |= changes
        assert dict(rows(table.read())) == expected and table.read().count() == len(
            expected
        )
    active_dirs = {
        path.rsplit("/", 3)[1] + path.rsplit("/", 3)[2]
        for path in table.read().inputFiles()
    }
    superseded_dirs = {
        "".join(directory.split("/")[-2:]) for directory in table.superseded()
    }
    assert (
        len(active_dirs) <= 6 and superseded_dirs and not active_dirs & superseded_dirs
    )


def test_late_bar_restates_its_row_and_late_article_restates_its_window(spark, lake):
    gold = IncrementalGold(lake)
    gold.apply(
        "1",
        bars(spark, *[bar(t, s, 1.0) for t in ("A", None) for s in (0, 300)]),
        make_posts_df(spark),
    )
    gold.apply("2", bars(spark, bar(None, 1, 3.0)), make_posts_df(spark))
    gold.apply("3", bars(spark), make_posts_df(spark, make_post("x", 301, 0.5)))
    restated = [
        rows(gold.table.written_by(batch_id), "ticker", "window_start")
        for batch_id in "23"
    ]
    assert restated == [[(None, at(0))], [(None, at(300)), ("A", at(300))]]
    assert gold.read().count() == 4


@pytest.mark.parametrize("failing_table", ["window_totals", "stock_prices_restated"])
def test_retried_restatement_does_not_double_count_batch(
    spark, lake, crash_at, failing_table
):
    gold = IncrementalGold(lake)
    on_time_bars_df = bars(spark, bar("A", 0, 1.0), bar("B", 0, 5.0))
    gold.apply("1", on_time_bars_df, make_posts_df(spark, make_post("x", 300, 1.0)))
    late_bars_df = bars(spark, bar("A", 1, 2.0), bar("A", 2, 6.0), bar("A", 300, 4.0))
    late_news_df = make_posts_df(spark, make_post("y", 0, 0.5))
    with crash_at(failing_table):
        gold.apply("2", late_bars_df, late_news_df)
    gold.apply("2", late_bars_df, late_news_df)
    assert rows(gold.read(), "ticker", "avg_close", "bar_count", "avg_sentiment") == [
        ("A", 3.0, 3, 0.5),
        ("A", 4.0, 1, 1.0),
        ("B", 5.0, 1, 0.5),
    ]


def test_resumed_backfill_processes_new_files_regardless_of_ingestion_time(spark, lake):
    batches = [
        [bar("A", 0, 1.0), bar("A", 10, 2.0)],
        [bar("A", 20, 6.0), bar("A", 30, 7.0, ingested_at=at(SECONDS_PER_DAY))],
        [bar("A", 40, 8.0, ingested_at=at(SECONDS_PER_DAY)), bar("A", 50, 0.0)],
    ]
    lake.silver(NEWS).append(make_posts_df(spark, make_post("x", 5, 0.5)), 0)
    for batch_id, batch in enumerate(batches):
        lake.silver(STOCKS).append(bars(spark, *batch), batch_id)
        gold_df = gold_incremental_upsert(spark, lake.root, lake.path("restated"))
    assert rows(gold_df, "bar_count", "avg_close", "avg_sentiment") == [(6, 4.0, 0.5)]


def test_resumed_bar_history_upserts_late_responses_and_ignores_duplicates(lake):
    def make_poll_response(sequence_number, close):
        values = [
            {"datetime": "2024-01-01 00:00:00", **dict.fromkeys(STOCKS.numbers, close)}
        ]
        return make_response(
            sequence_number, STOCKS.topic, json.dumps({"values": values})
        )

    source = Inbox(lake, "responses", schemas.RESPONSES)
    for batch in (
        [make_poll_response(50, 2), make_poll_response(50, 2)],
        [make_poll_response(10, 1), make_poll_response(50, 2)],
        [make_poll_response(10, 1)],
    ):
        source.add(*batch)
        upsert_bar_history(lake, source.stream())
    assert rows(BarHistory(lake).read(), "close", "poll_count") == [(2.0, 2)]


def test_restate_processes_new_same_day_messages_and_deduplicates_redeliveries(lake):
    def make_bar_message(offset, event_second, close, ingestion_second):
        payload = {
            "ticker": "A",
            "close": close,
            "timestamp": at(event_second).timestamp(),
        }
        return make_message(
            offset, json.dumps(payload), ingested_at=at(ingestion_second)
        )

    bronze = Inbox(lake, "bronze", schemas.BRONZE)
    for batch in (
        [make_bar_message(1, 0, 1.0, 5)],
        [make_bar_message(2, 10, 3.0, 5), make_bar_message(3, 0, 1.0, SECONDS_PER_DAY)],
    ):
        bronze.add(*batch)
        restate(lake, bronze.stream())
    assert rows(IncrementalGold(lake).read(), "bar_count", "avg_close") == [(2, 2.0)]


def test_compaction_keeps_recent_messages_byte_for_byte(spark, lake):
    payloads = [b"old", None, b"", b"\xff\xfe", b"{}"]
    messages_df = messages(
        spark, *[make_message(n, value, "007") for n, value in enumerate(payloads)]
    )
    messages_df.repartition(5).write.parquet(lake.bronze().path, "append", "topic")
    for _ in range(2):
        compacted = compact(lake.bronze(), at(1))
        assert (
            rows(compacted.read(), "msg_offset", "msg_value")
            == list(enumerate(payloads))[1:]
        )
    assert rows(build_compaction_report(compacted), "topic", "file_count") == [
        ("007", 1)
    ]


def test_readers_see_compacted_and_appended_files_and_silver_has_no_duplicates(
    spark, lake
):
    message_log = Inbox(lake, "log", schemas.MESSAGES)
    for offsets, cutoff in [((1, 2), 2), ((3,), None), ((4,), 3), ((5,), None)]:
        message_log.add(
            *[
                make_message(n, json.dumps({"close": n, "timestamp": n}))
                for n in offsets
            ]
        )
        build_bronze_job(lake, FolderBroker(message_log.table)).run()
        if cutoff:
            compact(lake.bronze(), at(cutoff))
        silver_df = build_silver_job(lake, STOCKS, lake.bronze().read_stream()).drain()
    bronze_df = Dataset(spark, lake.root).messages().read()
    assert rows(bronze_df, "msg_offset", "topic") == [
        (n, STOCKS.topic) for n in (3, 4, 5)
    ]
    assert sorted(
        "compacted" in path.split("/lake/")[1] for path in bronze_df.inputFiles()
    ) == [False, True]
    assert len(lake.bronze().superseded()) > 3
    assert rows(silver_df, "close") == [(1.0,), (2.0,), (3.0,), (4.0,), (5.0,)]


def test_compaction_splits_day_exceeding_target_file_size(spark, lake):
    messages_df = messages(
        spark, *[make_message(n, None) for n in range(4000)]
    ).repartition(8)
    with_payloads_df = messages_df.withColumn(
        "msg_value", unhex(sha2(col("msg_offset").cast("string"), 512))
    )
    with_payloads_df.write.parquet(lake.bronze().path, "append", "topic")
    [(message_count, file_count)] = rows(
        build_compaction_report(compact(lake.bronze(), at(0), 64_000)),
        "message_count",
        "file_count",
    )
    assert message_count == 4000 and file_count >= 4


@pytest.mark.parametrize(
    "failing_table", ["news_posts/batch=0", "stock_prices/batch=0", "report"]
)
def test_resumed_retraction_deletes_and_restates_exactly_once(
    spark, lake, crash_at, failing_table
):
    retracted_posts = [
        make_post("a", 0, 1.0, source="X"),
        make_post("b", 300, 1.0, source="X"),
        make_post("c", None, source="X"),
    ]
    retained_posts = [make_post("d", 1, 0.5), make_post("e", 600, -1.0, source="x")]
    news_df = make_posts_df(spark, *retracted_posts, *retained_posts)
    bars_df = bars(spark, *[bar("A", s, 2.0) for s in (0, 300, 600)])
    lake.silver(NEWS).append(
        make_posts_df(spark, *retracted_posts[1:], *retained_posts).coalesce(1), 0
    )
    lake.silver(NEWS).append(make_posts_df(spark, retracted_posts[0]), 1)
    lake.gold().append(build_price_sentiment_windows(bars_df, news_df), 0)
    downstream_job = append_job(lake, lake.silver(NEWS).read_stream(), "follower")
    downstream_job.run()
    with crash_at(failing_table):
        retract_outlets(lake, ["X"])
    for _ in range(2):
        assert rows(
            retract_outlets(lake, ["X"]).drop("old_subjectivity", "new_subjectivity")
        ) == [
            (None, 1, 0, None, None, 0),
            (at(0), 1, 1, 0.75, 0.5, 1),
            (at(300), 1, 0, 1.0, None, 1),
        ]
    assert rows(lake.silver(NEWS).read()) == rows(make_posts_df(spark, *retained_posts))
    assert rows(lake.gold().read()) == rows(
        build_price_sentiment_windows(bars_df, make_posts_df(spark, *retained_posts))
    )
    assert downstream_job.drain().count() == 5


def test_migration_that_loses_precision_is_not_committed(
    spark, lake, tmp_path, monkeypatch
):
    bars_df = bars(spark, bar("", 0.000001, float("inf")))
    target = Lakehouse(spark, str(tmp_path / "new"), "json")
    lake.silver(STOCKS).append(bars_df, 0)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="does not keep the rows"
    ):
        patch.setitem(FILE_FORMATS, "json", {})
        migrate(lake, target)
    assert target.silver(STOCKS).read().isEmpty()
    for _ in range(2):
        report = rows(migrate(lake, target), "table_name", "row_count", "measure_sum")
    assert report == [("stock_prices", 1, 0.0), ("stocks", 1, 0.0)]
    assert rows(target.silver(STOCKS).read()) == rows(bars_df)
    bronze = Inbox(target, "bronze", schemas.BRONZE)
    bronze.add(make_message(1, '{"ticker":"A"}'))
    assert rows(
        build_silver_job(target, STOCKS, bronze.stream()).drain(), "ticker"
    ) == [("",), ("A",)]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [file_path] = workspace.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_broadcast_if_small_respects_row_limit(spark):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for row_count, is_broadcast in [(5, True), (6, False)]:
            joined_df = spark.range(9).join(
                workspace.broadcast_if_small(spark.range(row_count), 5), "id"
            )
            assert ("Broadcast" in get_query_plan(joined_df), joined_df.count()) == (
                is_broadcast,
                row_count,
            )


def test_ship_library_is_idempotent(spark):
    for _ in range(2):
        workspace.ship_library(spark)
    assert (
        sum(workspace.LIBRARY_ARCHIVE in path for path in spark.sparkContext.listFiles)
        == 1
    )
    with zipfile.ZipFile(SparkFiles.get(workspace.LIBRARY_ARCHIVE)) as archive:
        assert "tapehouse/sources/workspace.py" in archive.namelist()


def test_scratch_path_requires_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "tapehouse.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.new_scratch_path(spark)


def test_scoped_settings_restores_conf_after_exception(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.cbo.enabled": "true"}
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(KeyError), scoped_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf
