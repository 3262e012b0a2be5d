"""Storage layout for all tables, checkpoints and models under a single root."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapehouse import schemas
from tapehouse.feeds import Feed
from tapehouse.sources import files
from tapehouse.sources.keyed import MergeTable
from tapehouse.sources.message_log import MessageLog
from tapehouse.sources.tables import (
    FILE_FORMATS,
    AppendTable,
    ManagedTable,
    SnapshotTable,
    Table,
    list_versions,
)
from tapehouse.sources.topics import FolderBroker
from tapehouse.sources.workspace import new_scratch_path

GOLD_TABLE = "stock_prices"


class Lakehouse:
    """Resolves storage paths so that upstream and downstream jobs use the same locations.

    ``format`` can be any format the session can read and write. A table format such as Delta
    applies only to silver and gold and handles its own commits; the other tables then use Parquet.
    """

    def __init__(self, spark: SparkSession, root: str, format: str = "parquet"):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.layer_format = format.lower()
        self.format = (
            self.layer_format if self.layer_format in FILE_FORMATS else "parquet"
        )

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None = None, format: str = "parquet"
    ) -> "Lakehouse":
        """Open the lakehouse at ``root``, defaulting to a new one in shared scratch storage."""
        return cls(spark, root or new_scratch_path(spark), format)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, table: Table | SnapshotTable | MergeTable) -> str:
        """Return the checkpoint location for the stream that writes to ``table``."""
        return self.path(f"checkpoints{table.path.removeprefix(self.root)}")

    def new_model_path(self, name: str) -> str:
        """Return the path for the next version of a model. Earlier versions are retained."""
        model_dir = self.path(f"models/{name}")
        return f"{model_dir}/version-{max(list_versions(self.spark, model_dir), default=-1) + 1}"

    def topics(self) -> FolderBroker:
        """Return a file-based broker in the lakehouse, for running without an external broker."""
        return FolderBroker(self.append_table("topics", schemas.PUBLISHED))

    def bronze(self) -> MessageLog:
        """Return the bronze table of raw messages, partitioned by topic."""
        log = MessageLog(self.spark, self.path("bronze"), schemas.BRONZE, self.format)
        log.create()
        return log

    def silver(self, feed: Feed) -> AppendTable:
        """Return a feed's silver table of typed, deduplicated records."""
        return self.append_table(
            f"silver/{feed.table}", feed.silver_schema, self.layer_format
        )

    def gold(self) -> AppendTable:
        """Return the gold table of finalized price and sentiment windows."""
        return self.append_table(f"gold/{GOLD_TABLE}", schemas.GOLD, self.layer_format)

    def table(
        self, name: str, schema: StructType | str, partition_by: tuple[str, ...] = ()
    ) -> Table:
        """Get or create a table to be written by Spark's file sink."""
        table = Table(self.spark, self.path(name), schema, self.format, partition_by)
        table.create()
        return table

    def append_table(
        self, name: str, schema: StructType | str, format: str | None = None
    ) -> AppendTable:
        """Get or create a table that supports atomic batch appends."""
        format = format or self.format
        table_cls = AppendTable if format in FILE_FORMATS else ManagedTable
        table = table_cls(self.spark, self.path(name), schema, format)
        table.create()
        return table

    def snapshot_table(
        self, name: str, schema: StructType | str, partition_by: tuple[str, ...] = ()
    ) -> SnapshotTable:
        """Return a versioned table in which each write is a full snapshot."""
        return SnapshotTable(
            self.spark, self.path(name), schema, self.format, partition_by
        )

    def merge_table(
        self,
        name: str,
        schema: StructType | str,
        key_cols: Sequence[str],
        partition_expr: Column,
    ) -> MergeTable:
        """Return a keyed table for upserts or for tracking deduplication keys."""
        path = self.path(name)
        return MergeTable(
            self.spark,
            path,
            schema,
            self.format,
            key=tuple(key_cols),
            part=partition_expr,
        )

    def publish(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> Table:
        """Write ``df`` as a new snapshot of the table ``name`` and return that version."""
        return self.snapshot_table(name, df.schema, partition_by).replace(df)
