"""Helpers for building test data and collecting results."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tapehouse import schemas
from tapehouse.feeds import FX, NEWS, STOCKS
from tests.odd_data import make_arrow_table

START = datetime(2024, 1, 1, tzinfo=UTC)


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_df(spark: SparkSession, schema: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame from records, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    collected = [tuple(record.values()) for record in table.to_pylist()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def bar(
    ticker: str | None, seconds: float | None, close: float | None, **overrides
) -> dict:
    return _make_record(seconds, {"ticker": ticker, "close": close, **overrides})


def make_post(
    article_id: str | None,
    seconds: float | None,
    polarity: float | None = None,
    **overrides,
) -> dict:
    return _make_record(
        seconds, {"id": article_id, "sentiment_polarity": polarity, **overrides}
    )


def quote(base: str, target: str, seconds: float, rate: float, **overrides) -> dict:
    return _make_record(
        seconds, {"base": base, "target": target, "rate": rate, **overrides}
    )


def make_message(
    offset: int, value: str | bytes | None, topic: str = STOCKS.topic, **overrides
) -> dict:
    return {
        "msg_value": value.encode() if isinstance(value, str) else value,
        "topic": topic,
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_timestamp": at(offset),
        "timestamp_type": 0,
        "ingested_at": at(offset),
        **overrides,
    }


def make_response(response_id: int, topic: str, body: str | None, **overrides) -> dict:
    defaults = {
        "symbol": "A",
        "lang": "en",
        "http_status": 200,
        "fetched_at": at(response_id),
    }
    return {
        "response_id": response_id,
        "feed": topic,
        "body": body,
        **defaults,
        **overrides,
    }


def bars(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, STOCKS.silver_schema, list(records))


def make_posts_df(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, NEWS.silver_schema, list(records))


def make_quotes_df(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, FX.silver_schema, list(records))


def messages(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, schemas.BRONZE, list(records))


def responses(spark: SparkSession, *records: dict) -> DataFrame:
    return make_df(spark, schemas.RESPONSES, list(records))


class Inbox:
    """A source table that a test appends to while a streaming job reads from it."""

    def __init__(self, lake, name: str, schema: str):
        self.table = lake.append_table(f"inbox/{name}", schema)
        self.batches = 0

    def stream(self) -> DataFrame:
        return self.table.read_stream()

    def add(self, *records: dict) -> None:
        self.table.append(
            make_df(self.table.spark, self.table.schema, list(records)), self.batches
        )
        self.batches += 1


def _make_record(seconds: float | None, fields: dict) -> dict:
    return {"event_time": at(seconds), "ingested_at": at(seconds or 0), **fields}
