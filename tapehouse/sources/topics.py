"""Message topics backed by Kafka or by a directory of message files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, Literal, Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, split

from tapehouse import schemas
from tapehouse.sources.tables import AppendTable, SnapshotTable, Table

StartingOffsets = Literal["earliest", "latest"]

FILE_TOPIC_PARTITIONS = 256

# Maps the columns of Spark's Kafka source to their names in our tables.
KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_timestamp",
    "timestampType": "timestamp_type",
}


class Broker(Protocol):
    """Publish/subscribe interface between the feed jobs and the bronze layer.

    ``can_seek`` indicates whether the broker natively supports starting from the latest offsets.
    """

    can_seek: ClassVar[bool]

    def subscribe(
        self, topics: Sequence[str], starting_offsets: StartingOffsets
    ) -> DataFrame: ...

    def publish(self, topic: str, messages_df: DataFrame, batch_id: int) -> None: ...


@dataclass(frozen=True)
class FolderBroker:
    """A file-based broker. Publishing a batch is idempotent.

    Messages are hash-partitioned by key and timestamp to avoid skew from hot keys. Within each
    partition, offsets are contiguous and follow response order.
    """

    log: Table
    partitions: int = FILE_TOPIC_PARTITIONS
    can_seek: ClassVar[bool] = False

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, format: str = "parquet"
    ) -> "FolderBroker":
        return cls(Table(spark, path, schemas.MESSAGES, format))

    def subscribe(
        self, topics: Sequence[str], starting_offsets: StartingOffsets = "earliest"
    ) -> DataFrame:
        messages_df = self.log.read_stream().select(*KAFKA_COLUMNS.values())
        return messages_df.filter(col("topic").isin(*topics))

    def publish(self, topic: str, messages_df: DataFrame, batch_id: int) -> None:
        log = self.log
        topic_table = AppendTable(
            log.spark, f"{log.path}/{topic}", schemas.PUBLISHED, log.format
        )
        partition_expr = pmod(F.hash("msg_key", "msg_timestamp"), lit(self.partitions))
        offset_window = Window.partitionBy("msg_partition").orderBy(
            "response_id", "position"
        )
        base_offset = lit(0).cast("bigint")
        if next_offsets := self._next_offsets(topic_table, batch_id):
            offsets_csv = ",".join(
                str(next_offsets.get(partition, 0))
                for partition in range(self.partitions)
            )
            base_offset = split(lit(offsets_csv), ",").cast("array<bigint>")[
                col("msg_partition")
            ]
        offset = base_offset + row_number().over(offset_window) - 1
        records_df = messages_df.withColumn("msg_partition", partition_expr).withColumn(
            "msg_offset", offset
        )
        topic_table.append(records_df, batch_id)

    @staticmethod
    def _next_offsets(table: AppendTable, batch_id: int) -> dict[int, int]:
        """Return a batch's start offset per partition. Offsets are persisted to avoid rescans."""
        schema = "msg_partition int, msg_offset bigint"
        offsets_table = SnapshotTable(table.spark, f"{table.path}/_offsets", schema)
        version_id = max(
            (v for v in offsets_table.versions() if v <= batch_id), default=-1
        )
        unread_batches = [
            batch for batch in table.batches() if version_id <= batch < batch_id
        ]
        if version_id < 0 and not unread_batches:
            return {}
        offsets_df = offsets_table.read(version_id).unionByName(
            table.read_batches(unread_batches).select(offsets_table.columns)
        )
        max_offsets_df = offsets_df.groupBy("msg_partition").agg(
            F.max("msg_offset").alias("msg_offset")
        )
        return {
            partition: max_offset + 1
            for partition, max_offset in offsets_table.replace(max_offsets_df, batch_id)
            .read()
            .collect()
        }


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka-backed broker. Requires Spark's ``spark-sql-kafka`` package.

    Replayed batches are republished and deduplicated in silver. ``options`` are passed to Spark's
    connector; for example, ``minPartitions`` lets several tasks read a hot ticker's partition.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    can_seek: ClassVar[bool] = True

    def subscribe(
        self, topics: Sequence[str], starting_offsets: StartingOffsets = "earliest"
    ) -> DataFrame:
        return (
            self.spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .options(
                subscribe=",".join(topics),
                startingOffsets=starting_offsets,
                **self.options,
            )
            .load()
            .select(
                [
                    col(kafka_col).alias(table_col)
                    for kafka_col, table_col in KAFKA_COLUMNS.items()
                ]
            )
        )

    def publish(self, topic: str, messages_df: DataFrame, batch_id: int) -> None:
        records_df = messages_df.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        writer = records_df.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        writer.options(topic=topic, **self.options).mode("append").save()
