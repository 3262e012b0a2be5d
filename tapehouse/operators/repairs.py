"""Repair quarantined messages whose errors have an unambiguous fix.

The silver layer parses payloads strictly, without coercion. This module unquotes quoted numbers,
converts timestamps sent as milliseconds or ISO-8601 strings, and fills in a missing ticker or base
currency from the message key and a missing article id from the URL.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, timestamp_millis, unix_millis, when

from tapehouse.feeds import FEEDS, NEWS, Feed
from tapehouse.functions import payloads
from tapehouse.functions.times import iso_to_timestamp, shift_time
from tapehouse.operators.messages import (
    LOG_POSITION,
    with_validation_columns,
    filter_by_topic,
    with_payload,
)
from tapehouse.operators.picking import drop_null_keys, union_all

# A timestamp converted from another format is accepted only this close to the message timestamp.
MAX_CLOCK_SKEW = timedelta(days=30)


def repair_messages(quarantined_df: DataFrame) -> DataFrame:
    """Return the messages that pass validation after repair, with ``msg_value`` rewritten."""
    normalized_df = union_all(
        _normalize_payloads(quarantined_df, feed) for feed in FEEDS
    )
    is_valid = col("has_entity") & col("has_measure") & col("epoch_ms").isNotNull()
    return (
        with_validation_columns(normalized_df)
        .filter(is_valid)
        .select(quarantined_df.columns)
    )


def apply_repairs(messages_df: DataFrame, repaired_df: DataFrame) -> DataFrame:
    """Return the message log with repaired payloads replacing the originals."""
    repaired_values_df = repaired_df.select(
        *LOG_POSITION, col("msg_value").alias("_repaired")
    )
    return (
        messages_df.join(repaired_values_df, list(LOG_POSITION), "left")
        .withColumn("msg_value", coalesce("_repaired", "msg_value"))
        .select(messages_df.columns)
    )


def _normalize_payloads(messages_df: DataFrame, feed: Feed) -> DataFrame:
    """Normalize one feed's JSON payloads to the field formats that the silver layer expects."""
    string_fields = [*feed.texts, *feed.sent_as(*feed.numbers)]
    parsed_df = drop_null_keys(
        with_payload(filter_by_topic(messages_df, feed), string_fields, []), "payload"
    )
    payload = col("payload")
    fields = {name: payload[name] for name in feed.texts}
    fallback_key = payload["url"] if feed is NEWS else payloads.decode_utf8("msg_key")
    fields[feed.entity[0]] = coalesce(payload[feed.entity[0]], fallback_key)
    for name in feed.numbers:
        candidates = [
            payloads.parse_json_number(payload[alias]) for alias in feed.sent_as(name)
        ]
        fields[name] = coalesce(*candidates)
    fields["timestamp"] = payloads.millis_to_epoch_seconds(_parse_poll_millis())
    encoded_payload = payloads.encode_json(
        *[field.alias(name) for name, field in fields.items()]
    )
    return parsed_df.withColumn("msg_value", encoded_payload).select(
        messages_df.columns
    )


def _parse_poll_millis() -> Column:
    raw_ts = col("payload.timestamp")
    converted_ts = coalesce(
        timestamp_millis(payloads.parse_epoch_millis(raw_ts, "ms")),
        iso_to_timestamp("try_cast(payload.timestamp AS STRING)"),
    )
    is_plausible = converted_ts.between(
        shift_time("msg_timestamp", -MAX_CLOCK_SKEW),
        shift_time("msg_timestamp", MAX_CLOCK_SKEW),
    )
    return coalesce(
        payloads.parse_epoch_millis(raw_ts),
        when(is_plausible, unix_millis(converted_ts)),
    )
