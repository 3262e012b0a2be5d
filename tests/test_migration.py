"""Tests for migration reads and report totals. All test records are synthetic."""

import pytest

from tapehouse.feeds import FX, NEWS, STOCKS
from tapehouse.jobs.migration import migrate_silver, migrate
from tapehouse.sources.lakehouse import Lakehouse
from tests.building import (
    START,
    at,
    bar,
    bars,
    make_post,
    make_posts_df,
    make_quotes_df,
    rows,
)

DAY = START.date()
TOTALS_COLUMNS = (
    "table_name",
    "event_day",
    "row_count",
    "measure_sum",
    "null_cells",
    "last_ingested_at",
)


# The fully qualified Parquet name exercises the code path for formats that manage their own commits.
@pytest.mark.parametrize("format", ["orc", "json", "org.apache.spark.sql.parquet"])
def test_report_counts_edge_case_rows_from_all_steps_and_writers(
    spark, lake, tmp_path, format
):
    target = Lakehouse(spark, str(tmp_path / "new"), format)
    lake.silver(STOCKS).append(
        bars(spark, *[bar("A", 1, 2.0)] * 2, bar(None, None, None)), 0
    )
    lake.silver(FX).append(make_quotes_df(spark), 0)
    converted = migrate_silver(lake, target)
    lake.silver(STOCKS).append(
        bars(spark, bar("A", 1, 2.0), bar("", 9, float("nan"))), 1
    )
    lake.silver(NEWS).append(make_posts_df(spark, make_post("", 5, 0.5)), 0)
    target.silver(STOCKS).append(bars(spark, bar(None, 3, 10.0)), 0)
    expected = [
        ("news_posts", DAY, 1, 0.5, 10, at(5)),
        ("stock_prices", DAY, 3, 12.0, None, None),
        ("stocks", None, 1, 0.0, 8, at(0)),
        ("stocks", DAY, 5, 16.0, 26, at(9)),
    ]
    assert rows(migrate(lake, target, converted), *TOTALS_COLUMNS) == expected
    assert rows(migrate(lake, target), *TOTALS_COLUMNS) == expected


def test_migration_reads_source_once(spark, lake, tmp_path, caplog):
    lake.silver(STOCKS).append(
        bars(spark, *[bar("A", second, 1.0) for second in range(3)]), 0
    )
    with caplog.at_level("INFO", logger="tapehouse"):
        migrate(lake, Lakehouse(spark, str(tmp_path / "new"), "orc"))
    assert "silver/stocks: read 3 rows" in caplog.text


def test_gold_is_built_once_and_report_does_not_rescan_silver(spark, lake, tmp_path):
    target = Lakehouse(spark, str(tmp_path / "new"), "orc")
    lake.silver(STOCKS).append(bars(spark, bar("A", 0, 1.0)), 0)
    converted = migrate_silver(lake, target)
    lake.silver(STOCKS).append(bars(spark, bar("A", 1, 3.0)), 1)
    report = migrate(lake, target, converted)
    assert not [path for path in report.inputFiles() if "/silver/" in path]
    assert len(list(tmp_path.glob("new/gold/*/version-*"))) == 1
    assert rows(report, "table_name", "measure_sum") == [
        ("stock_prices", 2.0),
        ("stocks", 4.0),
    ]
