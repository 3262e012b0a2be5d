"""Streaming jobs that persist their state in a table between micro-batches.

Spark's arbitrary stateful operators send all rows for a key to one task, so hot tickers cause skew.
With state stored in a table, each step is a regular batch query that can split a key across tasks.
"""

from typing import Protocol

from pyspark.sql import DataFrame

from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.tables import SnapshotTable
from tapehouse.sources.workspace import cached
from tapehouse.streaming.runner import StreamJob, foreach_batch_job


class StatefulStep(Protocol):
    """A stateful transformation of one micro-batch. Its results must depend only on its inputs."""

    state_schema: str
    output_schema: str

    def absorb(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Combine the previous state and the new batch into an intermediate DataFrame."""

    def output(self, intermediate_df: DataFrame) -> DataFrame:
        """Return the rows to append to the output table."""

    def next_state(self, intermediate_df: DataFrame) -> DataFrame:
        """Return the state to persist for the next micro-batch."""


def get_state_table(
    lake: Lakehouse, table_name: str, step: StatefulStep
) -> SnapshotTable:
    """Return the state table of the job that writes ``table_name``, versioned by micro-batch."""
    return lake.snapshot_table(f"state/{table_name}", step.state_schema)


def create_stateful_job(
    lake: Lakehouse, stream_df: DataFrame, table_name: str, step: StatefulStep
) -> StreamJob:
    """Create a streaming job that appends a step's output to ``table_name``.

    Batch ``n`` reads version ``n - 1`` of the state, so replays are deterministic.
    """
    output_table = lake.append_table(table_name, step.output_schema)
    state_table = get_state_table(lake, table_name, step)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            step.absorb(state_table.read(batch_id - 1), batch_df)
        ) as intermediate_df:
            output_table.append(step.output(intermediate_df), batch_id)
            state_table.replace(step.next_state(intermediate_df), batch_id)

    return foreach_batch_job(lake, stream_df, output_table, process_batch)
