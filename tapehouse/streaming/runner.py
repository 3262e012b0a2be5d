"""Utilities for starting, running and monitoring streaming queries."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapehouse.functions.times import to_interval_string
from tapehouse.session import is_local, scoped_settings
from tapehouse.sources.keyed import MergeTable
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.tables import SnapshotTable, Table

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Keep state off-heap and checkpoint only the changes from each batch.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk, the default checkpoint file manager spawns several processes per file rename.
LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# Without a final no-data micro-batch, windows and the watermark would lag the data by one run.
REQUIRED_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}

_POLL_SECONDS = 0.2

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes to ``table`` and resumes from its checkpoint on each start."""

    writer: DataStreamWriter
    table: Table | SnapshotTable | MergeTable
    settings: Mapping[str, str] = field(default_factory=dict)

    def with_settings(self, settings: Mapping[str, str]) -> "StreamJob":
        """Return a copy with additional SQL settings scoped to this job."""
        return replace(self, settings={**self.settings, **settings})

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if omitted."""
        spark = self.table.spark
        if every is None:
            writer = self.writer.trigger(availableNow=True)
        else:
            writer = self.writer.trigger(processingTime=to_interval_string(every))
        with scoped_settings(
            spark,
            {**_get_default_settings(spark), **REQUIRED_SETTINGS, **self.settings},
        ):
            return writer.start()

    def run(self) -> None:
        """Process all available data."""
        run_concurrently([self])

    def follow(self, deliveries: Iterable[str]) -> None:
        """Process all available data, then fully process each delivery before requesting the next.

        The query stays running, since each restart would reload its state and recompile its plan.
        """
        query = self.start(every=timedelta(0))
        try:
            query.processAllAvailable()
            for _ in deliveries:
                query.processAllAvailable()
        finally:
            _stop_query(self, query)

    def drain(self) -> DataFrame:
        """Process all available data and return the contents of the output table."""
        self.run()
        return self.table.read()


def file_sink_job(lake: Lakehouse, stream: DataFrame, table: Table) -> StreamJob:
    """Create a job that appends each row to ``table`` exactly once using Spark's file sink."""
    options = {"path": table.path, **table.format_options}
    writer = stream.writeStream.format(table.format).options(**options)
    if table.partition_by:
        writer = writer.partitionBy(*table.partition_by)
    return StreamJob(writer.option("checkpointLocation", lake.checkpoint(table)), table)


def append_job(lake: Lakehouse, stream: DataFrame, table_name: str) -> StreamJob:
    """Create a ``file_sink_job`` that writes to ``table_name`` using the stream's schema."""
    return file_sink_job(lake, stream, lake.table(table_name, stream.schema))


def foreach_batch_job(
    lake: Lakehouse,
    stream: DataFrame,
    table: Table | SnapshotTable | MergeTable,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
    checkpoint: str | None = None,
) -> StreamJob:
    """Create a job that passes each batch and its ID to ``process_batch``, which must be idempotent."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    checkpoint_path = checkpoint or lake.checkpoint(table)
    return StreamJob(writer.option("checkpointLocation", checkpoint_path), table)


def update_job(lake: Lakehouse, stream: DataFrame, table_name: str) -> StreamJob:
    """Create a job like ``append_job`` for ``update`` mode, which the file sink does not support."""
    table = lake.append_table(table_name, stream.schema)
    return foreach_batch_job(lake, stream, table, table.append, mode="update")


def run_concurrently(jobs: Sequence[StreamJob], every: timedelta | None = None) -> None:
    """Run jobs concurrently until all finish. On the first failure, stop the rest and raise it."""
    with ExitStack() as stack:
        active_queries = []
        for job in jobs:
            active_queries.append(job.start(every))
            stack.callback(_stop_query, job, active_queries[-1])
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]


def _stop_query(job: StreamJob, query: StreamingQuery) -> None:
    """Stop a query and log its recent progress. This is the only record of dropped late rows."""
    query.stop()
    if logger.isEnabledFor(logging.INFO):
        recent_progress = query.recentProgress
        input_count = sum(progress.numInputRows for progress in recent_progress)
        operators = [
            operator
            for progress in recent_progress
            for operator in progress.stateOperators
        ]
        late_count = sum(operator.numRowsDroppedByWatermark for operator in operators)
        logger.info(
            "%s: read %d rows, dropped %d keys as late",
            job.table.path,
            input_count,
            late_count,
        )


def _get_default_settings(spark: SparkSession) -> dict[str, str]:
    """Return the local or cluster defaults for settings the session has not configured."""
    if is_local(spark):
        parallelism = str(spark.sparkContext.defaultParallelism)
        defaults = {**LOCAL_DEFAULTS, "spark.sql.shuffle.partitions": parallelism}
    else:
        defaults = CLUSTER_DEFAULTS
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
