"""Tests for the catalog, staging views and data quality checks."""

import pytest

from tapehouse.descriptions import TABLE_DESCRIPTIONS
from tapehouse.feeds import FX, NEWS, STOCKS
from tapehouse.jobs.warehouse import Warehouse
from tapehouse.operators.checks import check_primary_key
from tapehouse.operators.freshness import check_table_freshness
from tapehouse.operators.staging import STAGED_NEWS, STAGING_MODELS
from tapehouse.plans.warehouse import document_tables_job
from tapehouse.sources.catalog import list_databases
from tapehouse.sources.dataset import Dataset
from tests.building import (
    at,
    bar,
    bars,
    make_df,
    make_post,
    make_posts_df,
    quote,
    make_quotes_df,
    rows,
)
from tests.comparing import assert_same_table


@pytest.fixture
def warehouse(spark):
    return Warehouse.at(spark)


def test_reregistering_table_shows_new_rows_and_drop_preserves_files(spark, warehouse):
    silver = warehouse.lake.silver(STOCKS)
    for batch_id in range(2):
        warehouse.register_silver({STOCKS: silver})
        assert warehouse.database.read("stocks").count() == batch_id
        silver.append(bars(spark, bar("A", batch_id, 1.0)), batch_id)
    assert warehouse.database.name in list_databases(spark)
    spark.sql(f"DROP TABLE {warehouse.database.qualified('stocks')}")
    assert silver.read().count() == 2


def test_partitioned_table_is_registered_with_its_partitions(spark, warehouse):
    table = warehouse.lake.publish(
        "by_ticker", bars(spark, bar("A", 0, 1.0)), ("ticker",)
    )
    warehouse.database.register("by_ticker", table)
    assert rows(warehouse.database.read("by_ticker"), "ticker", "close") == [("A", 1.0)]


def test_derived_view_reflects_rebuilt_base_table(spark, warehouse):
    database = warehouse.database
    database.materialize_table(
        "rates", make_quotes_df(spark, quote("USD", "EUR", 0, 1.0))
    )
    assert warehouse.derive_view("dollars", "rates", "base", "USD").count() == 1
    new_rates_df = make_quotes_df(
        spark, quote("USD", "JPY", 0, 2.0), quote("usd", "GBP", 0, 3.0)
    )
    assert database.materialize_table("rates", new_rates_df).count() == 2
    assert rows(database.read("dollars"), "target") == [("JPY",)]


def test_materialize_table_does_not_overwrite_managed_table(spark, warehouse):
    spark.range(3).write.saveAsTable(warehouse.database.qualified("theirs"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.database.materialize_table("theirs", spark.range(1))
    assert warehouse.database.read("theirs").count() == 3


@pytest.mark.parametrize("model", STAGING_MODELS, ids=lambda model: model.name)
def test_staging_model_returns_same_rows_as_view_and_dataframe(
    spark, warehouse, odd_dir, model
):
    silver = Dataset(spark, odd_dir).records(model.feed)
    warehouse.register_silver({model.feed: silver})
    warehouse.stage(model)
    view_df = warehouse.stage(model)
    transformed_df = model.apply(silver.read())
    assert [entry.tableType for entry in warehouse.staging.entries()] == ["VIEW"]
    assert_same_table(
        view_df.drop("loaded_at").toArrow(), transformed_df.drop("loaded_at").toArrow()
    )


def test_streaming_table_can_be_staged_by_path(spark, warehouse):
    silver = warehouse.lake.silver(NEWS)
    assert warehouse.stage(STAGED_NEWS, by_path=silver).isEmpty()
    silver.append(make_posts_df(spark, make_post("a", 0), make_post(None, 0)), 0)
    assert rows(warehouse.stage(STAGED_NEWS, by_path=silver), "id") == [("a",)]


def test_descriptions_persist_in_catalog_across_rebuilds(spark, lake):
    lake.silver(STOCKS).append(
        bars(spark, bar("A", 0, 1.0), bar(None, 0, 2.0), bar("A", 1, 3.0)), 0
    )
    lake.silver(NEWS).create()
    lake.silver(FX).create()
    for _ in range(2):
        column_metadata = {
            row[:2]: row[2:]
            for row in rows(document_tables_job(spark, lake.root, lake.root))
        }
    gold_description, silver_description = (
        TABLE_DESCRIPTIONS[name].text for name in ("stock_prices", "stocks")
    )
    assert len(column_metadata) == 9 + 14 + 6 + 7
    assert column_metadata["stock_prices", "ticker"] == (
        "string",
        gold_description,
        "Stock ticker symbol",
        2,
        1,
    )
    assert column_metadata["stocks", "epoch_ms"] == (
        "bigint",
        silver_description,
        None,
        3,
        3,
    )
    assert column_metadata["fx_rates", "rate"][3:] == (0, 0)
    view_name = Warehouse.at(spark, lake.root).staging.qualified(STAGED_NEWS.name)
    assert spark.catalog.getTable(view_name).description
    assert [c.name for c in spark.catalog.listColumns(view_name) if c.description] == [
        "id"
    ]


def test_null_keys_fail_not_null_check_and_pass_unique_check(spark):
    ids_df = make_df(spark, "id int", [(1,), (None,), (None,)])
    assert rows(check_primary_key(ids_df, "id")) == [
        ("id", "not_null", 3, 2, "fail"),
        ("id", "unique", 3, 0, "pass"),
    ]


@pytest.mark.parametrize(
    "age, status",
    [(-1, "pass"), (1800, "pass"), (1800.001, "warn"), (3600, "warn"), (3601, "error")],
)
def test_freshness_thresholds_trigger_only_when_exceeded(spark, age, status):
    freshness_df = check_table_freshness(
        bars(spark, bar("A", 0, 1.0)), "event_time", at(age)
    )
    assert rows(freshness_df) == [(at(0), age, status)]
