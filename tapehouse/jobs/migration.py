"""Migrate silver and gold to a lakehouse with a different table format."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, lit, xxhash64

from tapehouse.feeds import FEEDS, NEWS, STOCKS, Feed
from tapehouse.functions.columns import finite_or_null
from tapehouse.functions.times import to_utc_date
from tapehouse.jobs.layers import BACKFILL_BATCH_ID, rebuild_gold
from tapehouse.operators.picking import union_all
from tapehouse.sources.lakehouse import GOLD_TABLE, Lakehouse
from tapehouse.sources.tables import AppendTable, ManagedTable, Table
from tapehouse.sources.workspace import materialize
from tapehouse.streaming.runner import StreamJob, foreach_batch_job, run_concurrently


def migrate(
    source: Lakehouse,
    target: Lakehouse,
    totals_by_path: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Migrate silver, rebuild gold from it, and return the target's totals per table and day.

    The first run copies all existing data, and later runs append only new source rows. Pass the
    result of an earlier ``migrate_silver`` call as ``totals_by_path`` to avoid rereading those
    batches for the report. They must not have been rewritten since that call.
    """
    totals_by_path = {**(totals_by_path or {}), **migrate_silver(source, target)}
    gold = rebuild_gold(
        target, target.silver(STOCKS).read(), target.silver(NEWS).read()
    ).read()
    gold_totals = gold.groupBy(*_daily_grouping_keys(GOLD_TABLE, "window_start")).agg(
        *_count_and_sum_aggregates("avg_close")
    )
    silver_totals = union_all(
        _load_daily_totals(feed, target.silver(feed), totals_by_path) for feed in FEEDS
    )
    daily_totals = union_all([_merge_daily_totals(silver_totals), gold_totals])
    return daily_totals.select(lit(target.layer_format).alias("table_format"), "*")


def migrate_silver(source: Lakehouse, target: Lakehouse) -> dict[str, DataFrame]:
    """Copy new silver rows to the target and return each new batch's daily totals, keyed by path."""
    totals_by_path = {}
    run_concurrently(
        [
            build_copy_job(target, feed, source.silver(feed), totals_by_path)
            for feed in FEEDS
        ]
    )
    return totals_by_path


def build_copy_job(
    lake: Lakehouse, feed: Feed, source: Table, totals_by_path: dict[str, DataFrame]
) -> StreamJob:
    """Build a job that appends ``source`` to silver, committing a batch only if checksums match.

    The source checksum is computed during the copy. The pass that checksums the written rows also
    produces the daily totals stored in ``totals_by_path``. The job has its own checkpoint and batch
    IDs, so the target's regular job can write to the same table.
    """
    target = lake.silver(feed)

    def copy_batch(batch: DataFrame, batch_id: int) -> None:
        target_batch_id = BACKFILL_BATCH_ID - 1 - batch_id
        source_metrics = Observation()

        def verify_checksum(written: DataFrame) -> None:
            if isinstance(target, ManagedTable):
                # A managed format's writer is not guaranteed to report observed metrics.
                expected = batch.agg(*_checksum_aggregates(batch)).first().asDict()
            else:
                expected = source_metrics.get
            target_metrics = Observation()
            sum_exprs = [F.sum(name).alias(name) for name in expected]
            daily_totals = materialize(
                _compute_daily_totals(feed, written).observe(target_metrics, *sum_exprs)
            )
            if target_metrics.get != expected:
                raise RuntimeError(
                    f"{target.format} does not keep the rows of {source.path}"
                )
            totals_by_path[target.batch_path(target_batch_id)] = daily_totals

        target.append(
            batch.observe(source_metrics, *_checksum_aggregates(batch)),
            target_batch_id,
            verify_checksum,
        )

    checkpoint = f"{lake.checkpoint(target)}_migration"
    return foreach_batch_job(
        lake, source.read_stream(), target, copy_batch, checkpoint=checkpoint
    )


def _checksum_aggregates(df: DataFrame) -> list[Column]:
    """Return row count and hash sum aggregates. Null flags are hashed too, as xxhash64 skips nulls.

    Both aggregates are additive, so partial checksums sum to the checksum of the whole table.
    """
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    hash_sum = F.sum(row_hash.cast("decimal(38,0)"))
    return [F.sum(lit(1)).alias("hash_count"), hash_sum.alias("hash_sum")]


def _load_daily_totals(
    feed: Feed, table: AppendTable, totals_by_path: Mapping[str, DataFrame]
) -> DataFrame:
    """Return a table's partial daily totals, reading only batches missing from ``totals_by_path``."""
    # Managed formats are verified on a trial copy and do not store batches separately.
    if isinstance(table, ManagedTable):
        return _compute_daily_totals(feed, table.read())
    batch_paths = {batch_id: table.batch_path(batch_id) for batch_id in table.batches()}
    partial_totals = [
        totals_by_path[path] for path in batch_paths.values() if path in totals_by_path
    ]
    missing_batch_ids = [
        batch_id for batch_id, path in batch_paths.items() if path not in totals_by_path
    ]
    if missing_batch_ids or not partial_totals:
        partial_totals.append(
            _compute_daily_totals(feed, table.read_batches(missing_batch_ids))
        )
    return union_all(partial_totals)


def _compute_daily_totals(feed: Feed, records: DataFrame) -> DataFrame:
    nulls_per_row = sum(isnull(name).cast("int") for name in records.columns)
    return records.groupBy(*_daily_grouping_keys(feed.table, "event_time")).agg(
        *_count_and_sum_aggregates(feed.measure),
        F.sum(nulls_per_row).alias("null_cells"),
        F.max("ingested_at").alias("last_ingested_at"),
        *_checksum_aggregates(records),
    )


def _merge_daily_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("table_name", "event_day").agg(
        *[
            F.sum(name).alias(name)
            for name in ("row_count", "measure_sum", "null_cells")
        ],
        F.max("last_ingested_at").alias("last_ingested_at"),
    )


def _daily_grouping_keys(table_name: str, time_column: str) -> list[Column]:
    return [
        lit(table_name).alias("table_name"),
        to_utc_date(time_column).alias("event_day"),
    ]


def _count_and_sum_aggregates(measure: str) -> list[Column]:
    total = coalesce(F.sum(finite_or_null(measure)), lit(0.0))
    return [count("*").alias("row_count"), total.alias("measure_sum")]
