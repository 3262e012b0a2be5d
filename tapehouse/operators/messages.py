"""Convert between records and keyed JSON messages. Encoding and decoding also support streams."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    current_timestamp,
    from_json,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from tapehouse.feeds import FEEDS, NEWS, Feed
from tapehouse.functions.columns import once
from tapehouse.functions.payloads import (
    encode_json,
    parse_epoch_millis,
    millis_to_epoch_seconds,
    parse_json,
    decode_utf8,
)
from tapehouse.functions.text import outlet
from tapehouse.functions.times import TimeUnit, timestamp_literal
from tapehouse.operators.picking import get_first_per_key
from tapehouse.operators.responses import APPEARANCE_ORDER

LOG_POSITION = ("topic", "msg_partition", "msg_offset")
LOG_ORDER = ("msg_timestamp", "msg_partition", "msg_offset")

# Broker timestamp type for producer-assigned timestamps.
CREATE_TIME = 0


def to_messages(records: DataFrame, feed: Feed) -> DataFrame:
    """Serialize each record to a JSON message, with the poll ``timestamp`` in epoch seconds.

    The broker assigns partitions and offsets. ``response_id`` and ``position`` are passed through
    for brokers that can store them.
    """
    key = outlet() if feed is NEWS else col(feed.entity[0])
    fields = [name for name in records.columns if name not in APPEARANCE_ORDER]
    fetched_at_ms = unix_millis("fetched_at")
    return records.select(
        key.cast("binary").alias("msg_key"),
        encode_json(
            *fields, millis_to_epoch_seconds(fetched_at_ms).alias("timestamp")
        ).alias("msg_value"),
        lit(feed.topic).alias("topic"),
        timestamp_millis(fetched_at_ms).alias("msg_timestamp"),
        lit(CREATE_TIME).alias("timestamp_type"),
        "response_id",
        "position",
    )


def parse_published_records(
    messages: DataFrame, feed: Feed, *extra_string_fields: str
) -> DataFrame:
    """Parse ``to_messages`` output from a file-backed topic, preserving response lineage."""
    fields = [feed.field_schema, *[f"{name} string" for name in extra_string_fields]]
    schema = ", ".join([*fields, "timestamp decimal(19,3)"])
    payload = from_json(col("msg_value").cast("string"), schema)
    return (
        filter_by_topic(messages, feed)
        .withColumn("payload", once(payload))
        .select(
            "response_id",
            "position",
            "topic",
            col("msg_key").cast("string").alias("msg_key"),
            *[f"payload.{name}" for name in feed.fields],
            (col("payload.timestamp") * 1000).cast("bigint").alias("epoch_ms"),
            *[f"payload.{name}" for name in extra_string_fields],
        )
    )


def add_audit_timestamp(
    df: DataFrame, name: str = "ingested_at", now: datetime | None = None
) -> DataFrame:
    """Add an audit column set to ``now``, defaulting to the query or micro-batch timestamp."""
    return df.withColumn(
        name, current_timestamp() if now is None else timestamp_literal(now)
    )


def filter_by_topic(messages: DataFrame, feed: Feed) -> DataFrame:
    """Filter messages to a feed's topic. On bronze, only that topic's partition is read."""
    return messages.filter(col("topic") == feed.topic)


def decode(messages: DataFrame, feed: Feed, unit: TimeUnit = "s") -> DataFrame:
    """Decode a feed's messages, adding typed payload fields, ``epoch_ms`` and ``event_time``.

    Messages with malformed payloads are kept, with nulls in the added columns.
    """
    parsed = with_payload(
        filter_by_topic(messages, feed), feed.texts, feed.sent_as(*feed.numbers)
    )
    return parsed.select(
        *messages.columns,
        *[_get_payload_field(feed, name).alias(name) for name in feed.fields],
        parse_epoch_millis(col("payload.timestamp"), unit).alias("epoch_ms"),
    ).withColumn("event_time", timestamp_millis("epoch_ms"))


def build_deduplicated_records(
    messages: DataFrame, feed: Feed, unit: TimeUnit = "s"
) -> DataFrame:
    """Build silver records in one batch, keeping the earliest message per entity and event time."""
    records = decode(messages, feed, unit).select(*feed.silver_columns, *LOG_ORDER)
    return get_first_per_key(records, ["event_time", *feed.entity], LOG_ORDER).drop(
        *LOG_ORDER
    )


def with_validation_columns(messages: DataFrame, unit: TimeUnit = "s") -> DataFrame:
    """Parse messages from any topic once and add the columns used to validate them for silver.

    Adds ``is_object``, the array ``entity``, ``has_entity``, ``has_measure`` and ``epoch_ms``.
    """

    def select_by_topic(values: Iterable[Column]) -> Column:
        pairs = zip(FEEDS, values, strict=True)
        return coalesce(
            *[when(col("topic") == feed.topic, value) for feed, value in pairs]
        )

    string_fields = [name for feed in FEEDS for name in feed.entity]
    numeric_fields = [name for feed in FEEDS for name in feed.sent_as(feed.measure)]
    entity_columns = [
        [_get_payload_field(feed, name) for name in feed.entity] for feed in FEEDS
    ]
    return with_payload(messages, string_fields, numeric_fields).select(
        *messages.columns,
        col("payload").isNotNull().alias("is_object"),
        select_by_topic(array(*entity) for entity in entity_columns).alias("entity"),
        select_by_topic(concat(*entity).isNotNull() for entity in entity_columns).alias(
            "has_entity"
        ),
        select_by_topic(
            _get_payload_field(feed, feed.measure).isNotNull() for feed in FEEDS
        ).alias("has_measure"),
        parse_epoch_millis(col("payload.timestamp"), unit).alias("epoch_ms"),
    )


def with_payload(
    messages: DataFrame, string_fields: Iterable[str], numeric_fields: Iterable[str]
) -> DataFrame:
    """Parse the given fields and ``timestamp`` into a ``payload`` struct.

    The struct is null if the message value is not a JSON object.
    """
    fields = [f"{name}:string" for name in string_fields] + [
        f"{name}:double" for name in numeric_fields
    ]
    schema = f"struct<{','.join(fields)},timestamp:variant>"
    return messages.withColumn(
        "payload", once(parse_json(decode_utf8("msg_value"), schema))
    )


def _get_payload_field(feed: Feed, name: str) -> Column:
    return coalesce(*[col(f"payload.{alias}") for alias in feed.sent_as(name)])
