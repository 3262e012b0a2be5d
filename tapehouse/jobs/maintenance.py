"""Bronze layer maintenance: quarantine and repair of invalid messages, compaction and retention."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, xxhash64

from tapehouse import schemas
from tapehouse.functions.times import TimeUnit, timestamp_literal, to_utc_date
from tapehouse.operators.log_audits import sum_bytes, find_invalid_messages
from tapehouse.operators.repairs import repair_messages
from tapehouse.session import scoped_settings
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.message_log import (
    COMPACTED_LAYOUT,
    COMPACTION_MANIFEST,
    MessageLog,
)
from tapehouse.sources.tables import Table
from tapehouse.streaming.runner import StreamJob, file_sink_job

TARGET_FILE_BYTES = 256 * 1024 * 1024


def get_quarantine_table(lake: Lakehouse) -> Table:
    """Return the table of raw messages that silver could not fully process, with the reason."""
    return lake.table("audits/quarantine", schemas.QUARANTINED)


def get_repaired_messages_table(lake: Lakehouse) -> Table:
    """Return the table of repaired quarantined messages, which keep their original offsets."""
    return lake.table("audits/repaired", schemas.QUARANTINED)


def build_quarantine_job(
    lake: Lakehouse, messages: DataFrame, unit: TimeUnit = "s"
) -> StreamJob:
    """Build a job that copies invalid messages to the quarantine table for repair and replay."""
    table = get_quarantine_table(lake)
    return file_sink_job(
        lake, find_invalid_messages(messages, unit).select(table.columns), table
    )


def build_repair_job(lake: Lakehouse) -> StreamJob:
    """Build a job that streams the quarantine table and writes the messages it can repair."""
    repaired = repair_messages(get_quarantine_table(lake).read_stream())
    return file_sink_job(lake, repaired, get_repaired_messages_table(lake))


def compact(
    log: MessageLog, cutoff: datetime, target_file_bytes: int = TARGET_FILE_BYTES
) -> Table:
    """Compact the messages sent since ``cutoff`` into large files, partitioned by topic and day.

    Adaptive query execution sizes tasks to about ``target_file_bytes`` of compressed rows,
    splitting skewed partitions and coalescing small ones. The new table is committed once its row
    count is verified. The log is then read from that table plus any files appended later, including
    those appended while this job ran.
    """
    appended_files = log.appended_files()
    retained = log.read_up_to(appended_files).filter(
        col("msg_timestamp") >= timestamp_literal(cutoff)
    )
    with_send_day = retained.withColumn("send_day", to_utc_date("msg_timestamp"))

    def verify_row_count(written: DataFrame) -> None:
        expected = retained.count()
        actual = written.count()
        if actual != expected:
            raise RuntimeError(f"compaction wrote {actual} of {expected} messages")

    aqe_settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_file_bytes),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    rebalanced = with_send_day.hint("rebalance", *COMPACTED_LAYOUT)
    manifest = "\n".join(appended_files)
    with scoped_settings(log.spark, aqe_settings):
        return log.compacted.replace(
            rebalanced, verify=verify_row_count, notes={COMPACTION_MANIFEST: manifest}
        )


def build_compaction_report(compacted: Table) -> DataFrame:
    """Return a compacted table's message, byte and file counts per topic and day."""
    # Partition directories do not distinguish empty strings from nulls, and topics are never null.
    topic = coalesce("topic", lit("")).alias("topic")
    return (
        compacted.read()
        .withColumn("file", xxhash64("_metadata.file_path"))
        .groupBy(topic, "send_day")
        .agg(
            count("*").alias("message_count"),
            count_distinct("msg_partition", "msg_offset").alias("distinct_positions"),
            sum_bytes("msg_key").alias("key_bytes"),
            sum_bytes("msg_value").alias("value_bytes"),
            count_distinct("file").alias("file_count"),
        )
    )
