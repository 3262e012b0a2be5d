"""Delete stored articles from withdrawn or blocked news outlets."""

import json
from collections.abc import Sequence
from datetime import timedelta
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from tapehouse.feeds import NEWS, WINDOW_DURATION
from tapehouse.operators.picking import union_all, null_safe_semi_join
from tapehouse.operators.windows import SENTIMENT_AVERAGES, window_start
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.workspace import materialize

_WINDOW_KEYS = ["window_start"]


def retract_outlets(
    lake: Lakehouse, outlets: Sequence[str], size: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Delete the outlets' rows from silver, recompute gold, and report on each affected window.

    Only files containing affected rows or windows are rewritten. Each step is recorded, so a
    repeated or resumed run produces the same tables and report. A run after new batches are
    appended to silver counts as a new retraction. Windows still open in the gold stream are only
    corrected by a later run, after they close.
    """
    silver, gold = lake.silver(NEWS), lake.gold()
    retraction_id = uuid5(
        NAMESPACE_URL, json.dumps([sorted(set(outlets)), len(silver.batches())])
    ).hex
    is_retracted = coalesce(col("source").isin(*outlets), lit(False))

    def snapshot_step(step: str, df: DataFrame) -> DataFrame:
        table = lake.snapshot_table(f"retractions/{retraction_id}/{step}", df.schema)
        return table.replace(df, 0).read()

    def aggregate_sentiment(prefix: str, count_expr: Column) -> DataFrame:
        avg_exprs = [
            avg(score_column).alias(_replace_avg_prefix(avg_column, prefix))
            for avg_column, score_column in SENTIMENT_AVERAGES.items()
        ]
        return silver.read().groupBy(window_start(size)).agg(count_expr, *avg_exprs)

    window_stats = aggregate_sentiment(
        "old", count_if(is_retracted).alias("erased_articles")
    )
    stats_before = snapshot_step(
        "before", window_stats.filter(col("erased_articles") > 0)
    )
    silver.rewrite(
        retraction_id,
        lambda df: df.filter(is_retracted),
        lambda df: df.filter(~is_retracted),
    )
    affected_windows = stats_before.select(
        *_WINDOW_KEYS, lit(True).alias("is_restated")
    )
    stats_after = materialize(
        null_safe_semi_join(
            aggregate_sentiment("new", count("*").alias("kept")),
            affected_windows,
            _WINDOW_KEYS,
        )
    )

    def update_sentiment(df: DataFrame) -> DataFrame:
        updated_scores = {
            avg_column: when(
                col("is_restated"), col(_replace_avg_prefix(avg_column, "new"))
            ).otherwise(col(avg_column))
            for avg_column in SENTIMENT_AVERAGES
        }
        return df.join(
            affected_windows.join(stats_after, _WINDOW_KEYS, "left"),
            _WINDOW_KEYS,
            "left",
        ).withColumns(updated_scores)

    def filter_affected_rows(df: DataFrame) -> DataFrame:
        return df.join(affected_windows, _WINDOW_KEYS, "left_semi")

    gold.rewrite(
        f"{retraction_id}-{len(gold.batches())}", filter_affected_rows, update_sentiment
    )
    gold_counts = (
        filter_affected_rows(gold.read())
        .groupBy(*_WINDOW_KEYS)
        .agg(count("*").alias("in_gold"))
    )
    score_columns = [
        _replace_avg_prefix(avg_column, prefix)
        for avg_column in SENTIMENT_AVERAGES
        for prefix in ("old", "new")
    ]
    report = (
        union_all([stats_before, stats_after, gold_counts])
        .groupBy(*_WINDOW_KEYS)
        .agg(
            F.max("erased_articles").alias("erased_articles"),
            coalesce(F.max("kept"), lit(0)).alias("kept_articles"),
            *[
                F.max(score_column).alias(score_column)
                for score_column in score_columns
            ],
            coalesce(F.max("in_gold"), lit(0)).alias("gold_rows"),
        )
    )
    return lake.publish(f"retractions/{retraction_id}/report", report).read()


def _replace_avg_prefix(avg_column: str, prefix: str) -> str:
    return prefix + avg_column.removeprefix("avg")
