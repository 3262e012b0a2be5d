"""Backfills that replay historical data through a job one day at a time, in arrival order."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tapehouse.functions.times import to_utc_date
from tapehouse.sources import files
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.tables import AppendTable, Table
from tapehouse.streaming.runner import StreamJob, foreach_batch_job

_ARRIVAL_DAY_COLUMN = "arrival_day"
_DELIVERY_PREFIX = "delivery-"


class DailyReplaySource:
    """Stages a historical stream in one pass, partitioned by the UTC date of its ``arrival`` column.

    ``replay`` moves the daily partitions into the inbox ``name`` one at a time. Streaming jobs
    consume the inbox through ``stream``, and batch jobs ``read`` one delivery at a time. The
    checkpoint tracks processed files, so rerunning a backfill delivers exactly the rows from new
    files, regardless of their timestamps.
    """

    def __init__(
        self,
        lake: Lakehouse,
        name: str,
        history_df: DataFrame,
        arrival: str = "ingested_at",
    ):
        self.spark = lake.spark
        self.inbox = Table(
            self.spark, lake.path(f"deliveries/{name}"), history_df.schema
        )
        self.inbox.create()
        dated_df = history_df.withColumn(_ARRIVAL_DAY_COLUMN, to_utc_date(arrival))
        staging_table = AppendTable(
            self.spark,
            lake.path(f"waiting/{name}"),
            dated_df.schema,
            partition_by=(_ARRIVAL_DAY_COLUMN,),
        )
        foreach_batch_job(lake, dated_df, staging_table, staging_table.append).run()
        self.waiting = defaultdict(list)
        for batch_path in map(staging_table.batch_path, staging_table.batches()):
            for partition in files.list_directory(
                self.spark, batch_path, _ARRIVAL_DAY_COLUMN
            ):
                self.waiting[
                    unquote(partition).removeprefix(f"{_ARRIVAL_DAY_COLUMN}=")
                ].append(f"{batch_path}/{partition}")

    def delivered(self) -> list[str]:
        """List the delivery names in the inbox, oldest first."""
        return files.list_directory(self.spark, self.inbox.path, _DELIVERY_PREFIX)

    def deliver(self, day: str, delivery_name: str) -> None:
        """Move the day's oldest staged partition, if any, into the inbox as ``delivery_name``."""
        if self.waiting[day]:
            files.rename(
                self.spark,
                self.waiting[day].pop(0),
                f"{self.inbox.path}/{delivery_name}",
            )

    def read(self, delivery_name: str) -> DataFrame:
        """Read this source's rows for a delivery. The result may be empty."""
        path = f"{self.inbox.path}/{delivery_name}"
        paths = [path] if files.exists(self.spark, path) else []
        return self.spark.read.load(paths, self.inbox.format, self.inbox.schema)

    def stream(self) -> DataFrame:
        return self.inbox.read_stream()


def replay(*sources: DailyReplaySource) -> Iterator[str]:
    """Deliver one day at a time from all sources, yielding each delivery's name before continuing.

    The previous run's last delivery is yielded first, since it may not have been fully processed.
    """
    delivered = sorted({name for source in sources for name in source.delivered()})
    yield from delivered[-1:]
    for sequence_number in count(len(delivered)):
        pending_days = [
            day for source in sources for day, paths in source.waiting.items() if paths
        ]
        if not pending_days:
            return
        delivery_name = f"{_DELIVERY_PREFIX}{sequence_number:06d}-{min(pending_days)}"
        for source in sources:
            source.deliver(min(pending_days), delivery_name)
        yield delivery_name


def backfill(
    job: StreamJob, *sources: DailyReplaySource, restart: bool = True
) -> DataFrame:
    """Replay all days through a job that reads the sources' inboxes, and return its output table.

    With ``restart=False``, the query keeps running between days. This supports only one source:
    with several, the query could read a day from one before the others have delivered it.
    """
    if restart:
        for _ in replay(*sources):
            job.run()
    elif len(sources) == 1:
        job.follow(replay(*sources))
    else:
        raise ValueError("a backfill without restarts takes exactly one history")
    return job.table.read()
