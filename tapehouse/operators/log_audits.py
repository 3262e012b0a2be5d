"""Audits of the raw message log: invalid messages, offset gaps, duplicates and partition skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lead,
    length,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from tapehouse.feeds import TOPICS
from tapehouse.functions.payloads import (
    describe_field,
    parse_object_fields,
    decode_utf8,
)
from tapehouse.functions.times import HOUR, TimeUnit, floor_time, to_utc_date
from tapehouse.operators.messages import with_validation_columns
from tapehouse.sources.workspace import materialize

LOG_PARTITION = ("topic", "msg_partition")
OFFSETS_PER_BLOCK_LOG2 = 14


def sum_bytes(column: str) -> Column:
    """Sum the byte lengths of a binary column, treating nulls as 0."""
    return coalesce(F.sum(length(column)), lit(0))


def find_invalid_messages(messages: DataFrame, unit: TimeUnit = "s") -> DataFrame:
    """Return the raw messages the silver layer cannot fully use, with the first failure ``reason``."""
    reason = (
        when(~col("topic").isin(*TOPICS), "unknown_topic")
        .when(coalesce(length("msg_value"), lit(0)) == 0, "empty")
        .when(~col("is_object"), "malformed")
        .when(~col("has_entity"), "missing_key")
        .when(col("epoch_ms").isNull(), "bad_time")
        .when(~col("has_measure"), "bad_measure")
    )
    classified = with_validation_columns(messages, unit).select(
        *messages.columns, reason.alias("reason")
    )
    return classified.filter(col("reason").isNotNull())


def profile_payload_schema(messages: DataFrame) -> DataFrame:
    """Report the frequency and first and last occurrence of each top-level field and JSON type per topic."""
    # Append a null sentinel field to each object so the same aggregation counts objects per topic.
    sentinel_field = lit(None).cast("struct<key:string,value:string>")
    fields = array_append(parse_object_fields(decode_utf8("msg_value")), sentinel_field)
    field_stats = (
        messages.select("topic", "msg_timestamp", explode(fields).alias("field"))
        .withColumn("field", describe_field(col("field")))
        .groupBy("topic", "field.field_name", "field.json_type")
        .agg(
            count("*").alias("message_count"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
    )
    field_stats = materialize(field_stats)
    is_field = col("field_name").isNotNull()
    object_counts = field_stats.filter(~is_field).select(
        "topic", col("message_count").alias("objects")
    )
    return (
        field_stats.filter(is_field)
        .join(object_counts, "topic")
        .select(
            "topic",
            "field_name",
            "json_type",
            "message_count",
            (col("message_count") / col("objects")).alias("share"),
            "first_seen",
            "last_seen",
        )
    )


def find_offset_gaps(
    messages: DataFrame, block_size_log2: int = OFFSETS_PER_BLOCK_LOG2
) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition.

    Offsets are sorted in blocks of ``2 ** block_size_log2`` to distribute a hot partition across many
    tasks. Gaps between blocks are detected from each block's minimum and maximum offsets.
    """
    offsets = messages.select(
        *LOG_PARTITION,
        shiftright("msg_offset", block_size_log2).alias("block"),
        "msg_offset",
        "msg_timestamp",
    )
    block_window = Window.partitionBy(*LOG_PARTITION, "block").orderBy("msg_offset")
    intra_block_pairs = offsets.select(
        *LOG_PARTITION,
        col("msg_offset").alias("before"),
        col("msg_timestamp").alias("before_time"),
        lead("msg_offset").over(block_window).alias("after"),
        lead("msg_timestamp").over(block_window).alias("after_time"),
    )
    block_bounds = offsets.groupBy(*LOG_PARTITION, "block").agg(
        F.min("msg_offset").alias("first"),
        min_by("msg_timestamp", "msg_offset").alias("first_time"),
        F.max("msg_offset").alias("before"),
        max_by("msg_timestamp", "msg_offset").alias("before_time"),
    )
    partition_window = Window.partitionBy(*LOG_PARTITION).orderBy("block")
    cross_block_pairs = block_bounds.select(
        *LOG_PARTITION,
        "before",
        "before_time",
        lead("first").over(partition_window).alias("after"),
        lead("first_time").over(partition_window).alias("after_time"),
    )
    missing_count = col("after") - col("before") - 1
    return (
        intra_block_pairs.unionByName(cross_block_pairs)
        .filter(missing_count > 0)
        .select(
            *LOG_PARTITION,
            (col("before") + 1).alias("first_missing"),
            (col("after") - 1).alias("last_missing"),
            missing_count.alias("missing_count"),
            "before_time",
            "after_time",
        )
    )


def reconcile_message_counts(messages: DataFrame, unit: TimeUnit = "s") -> DataFrame:
    """Count invalid, duplicate and kept messages per subscribed topic and day.

    A record counts as kept on the day of its first message; its other valid messages are duplicates.
    Grouping sets compute the daily counts and first-seen days with one parse and one shuffle.
    """
    error_conditions = {
        "malformed": ~col("is_object"),
        "timeless": col("epoch_ms").isNull(),
        "keyless": ~col("has_entity"),
    }
    error_reason = coalesce(
        *[when(condition, name) for name, condition in error_conditions.items()]
    )
    classified = with_validation_columns(
        messages.filter(col("topic").isin(*TOPICS)), unit
    ).select(
        "topic",
        error_reason.alias("fault"),
        to_utc_date("msg_timestamp").alias("day"),
        "entity",
        "epoch_ms",
    )
    grouped_counts = classified.groupingSets(
        [["topic", "fault", "day"], ["topic", "fault", "entity", "epoch_ms"]],
        *classified.columns,
    ).agg(
        (grouping("day") == 0).alias("is_tally"),
        F.min("day").alias("send_day"),
        count("*").alias("messages"),
    )

    def count_messages(condition: Column) -> Column:
        return F.sum(when(col("is_tally") & condition, col("messages")).otherwise(0))

    is_valid = col("fault").isNull()
    kept_count = count_if(~col("is_tally") & is_valid)
    return grouped_counts.groupBy("topic", "send_day").agg(
        count_messages(lit(True)).alias("message_count"),
        *[
            count_messages(col("fault") == name).alias(f"{name}_count")
            for name in error_conditions
        ],
        (count_messages(is_valid) - kept_count).alias("duplicate_count"),
        kept_count.alias("kept_count"),
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Compute each partition's hourly traffic, share of topic messages and most frequent key."""
    key_stats = messages.groupBy(
        *LOG_PARTITION, floor_time("msg_timestamp", HOUR).alias("hour_start"), "msg_key"
    ).agg(count("*").alias("messages"), sum_bytes("msg_value").alias("bytes"))
    ranked_key = struct((-col("messages")).alias("rank"), "msg_key", "messages")
    partition_load = key_stats.groupBy(*LOG_PARTITION, "hour_start").agg(
        F.sum("messages").alias("message_count"),
        F.sum("bytes").alias("value_bytes"),
        F.min(when(col("msg_key").isNotNull(), ranked_key)).alias("top"),
    )
    topic_total = F.sum("message_count").over(Window.partitionBy("topic", "hour_start"))
    return partition_load.select(
        *LOG_PARTITION,
        "hour_start",
        "message_count",
        "value_bytes",
        (col("message_count") / topic_total).alias("topic_share"),
        col("top.msg_key").alias("top_key"),
        coalesce("top.messages", lit(0)).alias("top_key_count"),
    )


def summarize_partition_offsets(messages: DataFrame) -> DataFrame:
    """Summarize offsets per topic partition. Fewer distinct offsets than messages indicates duplicates."""
    return messages.groupBy(*LOG_PARTITION).agg(
        count("*").alias("message_count"),
        count_distinct("msg_offset").alias("distinct_offsets"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        sum_bytes("msg_value").alias("value_bytes"),
    )
