"""Check physical plans for scalability problems that results on small tables would not reveal."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tapehouse.feeds import STOCKS
from tapehouse.jobs.feeds import get_response_ledger
from tapehouse.jobs.layers import build_bronze_job
from tapehouse.operators import windows
from tapehouse.operators.messages import decode
from tapehouse.plans import audits, currencies, news, prices
from tapehouse.session import scoped_settings
from tapehouse.sources.dataset import Dataset
from tapehouse.sources.keyed import partition_by_hash
from tapehouse.sources.topics import FolderBroker
from tests.building import make_response, responses
from tests.comparing import get_query_plan

NO_AUTO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_gold_prunes_columns_and_aggregates_before_shuffle(spark, small_dir):
    data = Dataset(spark, small_dir)
    plan = get_query_plan(
        windows.build_price_sentiment_windows(data.bars(), data.news())
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "ticker:string,close:double,volume:double,event_time:timestamp",
        "sentiment_polarity:double,sentiment_subjectivity:double,event_time:timestamp",
    ]
    assert plan.count("PushedFilters: [IsNotNull(event_time)]") == 2
    assert "partial_avg(close" in plan and "partial_avg(sentiment_polarity" in plan


def test_decode_prunes_topic_partitions_and_parses_payload_once(spark, lake, small_dir):
    bronze = build_bronze_job(
        lake, FolderBroker(Dataset(spark, small_dir).messages())
    ).drain()
    plan = get_query_plan(
        decode(bronze, STOCKS).filter("close > 0 AND event_time IS NOT NULL")
    )
    assert re.search(r"PartitionFilters: .*topic#\d+ = stock-prices", plan)
    assert plan.count("from_json(") == 1


def test_small_batch_does_not_shuffle_large_ledger(spark, lake):
    ledger = lake.merge_table("ledger", "id bigint", ["id"], partition_by_hash("id"))
    ledger.claim("first", spark.range(100_000))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        unseen_df = ledger.unseen(spark.range(99_998, 100_001))
        assert "BroadcastHashJoin LeftSemi" in get_query_plan(unseen_df)
        assert unseen_df.collect() == [(100_000,)]


def test_layers_are_shuffled_without_file_paths_and_sorted_once(spark, lake):
    table = lake.merge_table(
        "t", "id bigint, value int", ["id"], partition_by_hash("id", 2)
    )
    for index, batch_id in enumerate(["z-9/first", "a-1"]):
        table.upsert(batch_id, spark.range(index, 3).withColumn("value", lit(-index)))
    plan = get_query_plan(table.read())
    assert re.findall(r"- (Sort|Exchange) \(", plan) == ["Sort", "Exchange"]
    assert re.search(
        r"\) Exchange\nInput \[3\]: \[id#\d+L, value#\d+, \w+#\d+L\]", plan
    )
    assert sorted(table.read().collect()) == [(0, 0), (1, -1), (2, -1)]


def test_merge_filters_to_batch_keys_before_selecting_latest_rows(spark, lake):
    table = lake.merge_table(
        "t", "id bigint, value int", ["id"], partition_by_hash("id", 2)
    )
    plans = []

    def sum_by_id(df):
        plans.append(get_query_plan(df))
        return df.groupBy("id").agg(F.sum("value").cast("int").alias("value"))

    with scoped_settings(spark, NO_AUTO_BROADCAST_SETTINGS):
        for index in range(3):
            table.merge(
                str(index), spark.range(index, 3).withColumn("value", lit(1)), sum_by_id
            )
    assert re.findall(r"Aggregate(?= \()|LeftSemi(?= \()", plans[-1])[-1] == "LeftSemi"
    assert sorted(table.read().collect()) == [(0, 1), (1, 2), (2, 3)]


def test_response_batch_reads_only_matching_ledger_date_partitions(spark, lake):
    ledger = get_response_ledger(lake, STOCKS)
    polls = [make_response(n * 86_400, "", "") for n in range(5)]
    ledger.claim("history", responses(spark, *polls))
    unseen_df = ledger.unseen(
        responses(spark, polls[2], make_response(2 * 86_400 + 1, "", ""))
    )
    assert {path.split("/")[-2] for path in unseen_df.inputFiles()} == {
        "part=2024-01-03"
    }
    assert unseen_df.count() == 1


@pytest.mark.parametrize(
    "query",
    [
        audits.gold_late_data_drift,
        audits.lateness_audit,
        audits.stale_bar_runs,
        currencies.fx_cross_rates,
        currencies.gold_in_currencies,
        currencies.prices_in_euro,
        news.news_price_impact,
        news.publication_lag,
        news.source_sentiment_profile,
        news.ticker_news_sentiment,
        news.trending_terms,
        prices.market_beta,
        prices.max_drawdown,
        prices.sentiment_return_correlation,
        prices.volume_spikes,
    ],
)
def test_queries_use_equi_joins_without_forced_broadcast(spark, small_dir, query):
    with scoped_settings(spark, NO_AUTO_BROADCAST_SETTINGS):
        plan = get_query_plan(query(spark, small_dir))
    assert not re.search("Cartesian|Broadcast|Python", plan)
