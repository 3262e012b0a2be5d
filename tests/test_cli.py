"""End-to-end CLI tests, from ingesting raw responses to reporting on the resulting lakehouse."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tapehouse import cli
from tapehouse.feeds import FEEDS, NEWS, STOCKS
from tapehouse.jobs.monitors import MONITORS
from tapehouse.jobs.upserts import BarHistory, CorrectedBars, IncrementalGold
from tapehouse.models.lexicon import get_tuned_lexicons_table
from tapehouse.plans import discover_queries, layers
from tapehouse.sources.lakehouse import Lakehouse
from tests.comparing import assert_matches_sql, assert_same_table


def run(lake, *args):
    return cli.main([*args, "--root", lake.root], lake.spark)


def feed_options(data_dir):
    response_args = ["--responses", f"{data_dir}/feed_responses.parquet"]
    return [*response_args, "--lexicon", f"{data_dir}/sentiment_lexicon.parquet"]


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory, small_dir):
    lake = Lakehouse(spark, str(tmp_path_factory.mktemp("filled lake")))
    assert (
        run(
            lake,
            "messages-to-gold",
            "--messages",
            f"{small_dir}/topic_messages.parquet",
        )
        == 0
    )
    return lake


def test_stages_run_individually_and_full_rerun_is_idempotent(lake, small_dir):
    def get_row_counts():
        tables = [
            lake.topics().log,
            lake.bronze(),
            *map(lake.silver, FEEDS),
            lake.gold(),
        ]
        return [table.read().count() for table in tables]

    for stage in (
        ["publish", *feed_options(small_dir)],
        ["bronze"],
        ["silver"],
        ["gold"],
    ):
        assert run(lake, *stage) == 0
    assert_matches_sql(lake.gold().read(), layers.GOLD_FROM_RESPONSES_SQL, small_dir)
    counts_before = get_row_counts()
    assert run(lake, "responses-to-gold", *feed_options(small_dir)) == 0
    assert get_row_counts() == counts_before and all(counts_before)


def test_checks_report_status_via_exit_codes(filled, capsys):
    assert run(filled, "register", "--database", "from_cli") == 0
    assert "stock_prices" in capsys.readouterr().out
    assert (
        run(filled, "freshness", "--database", "from_cli", "--now", "2024-03-01") == 0
    )
    assert run(filled, "freshness", "--database", "from_cli") == 1
    capsys.readouterr()
    exit_code = run(filled, "staging", "--database", "from_cli")
    assert exit_code == int("|fail " in capsys.readouterr().out)


@pytest.mark.parametrize(
    "name", ["latest_bars", "layer_reconciliation", "conflicting_duplicates"]
)
def test_builtin_queries_read_from_lakehouse(spark, filled, capsys, name):
    assert run(filled, "query", name) == 0
    assert not spark.read.parquet(capsys.readouterr().out.splitlines()[0]).isEmpty()


def test_maintenance_commands_run_from_bronze(spark, filled, small_dir, capsys):
    assert run(filled, "compact", "--cutoff", "2000-01-01") == 0
    compacted_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert compacted_df.count() == filled.bronze().read().count()
    assert run(filled, "rebuild-gold") == 0
    rebuilt_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert run(filled, "quarantine") == 0
    assert not spark.read.parquet(filled.path("audits/quarantine")).isEmpty()

    assert run(filled, "restate") == 0
    bars_df = filled.silver(STOCKS).read().dropna(subset=["ticker", "event_time"])
    assert CorrectedBars(filled).read().count() == bars_df.count()
    assert_same_table(
        IncrementalGold(filled).read().drop("bar_count").toArrow(), rebuilt_df.toArrow()
    )

    responses_path = f"{small_dir}/feed_responses.parquet"
    assert run(filled, "bar-history", "--responses", responses_path) == 0
    assert not BarHistory(filled).read().isEmpty()


def test_tune_sentiment_migrate_and_retract_commands(spark, filled, tmp_path):
    assert run(filled, "tune-sentiment", "--cutoff", "2024-03-04") == 0
    assert get_tuned_lexicons_table(filled).versions() == [0]
    target_lake = Lakehouse(spark, str(tmp_path / "moved"), "orc")
    assert (
        run(filled, "migrate", "--to-root", target_lake.root, "--to-format", "orc") == 0
    )
    outlet = target_lake.silver(NEWS).read().dropna(subset="source").first().source
    assert run(target_lake, "retract", "--format", "orc", "--outlets", outlet) == 0
    expected_df = filled.silver(NEWS).read().filter(~col("source").eqNullSafe(outlet))
    assert_same_table(target_lake.silver(NEWS).read().toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("name", MONITORS)
def test_every_monitor_runs_on_silver(filled, name):
    assert run(filled, "monitor", name) == 0


def test_silver_rebuild_recovers_repaired_messages(spark, filled, capsys):
    for job in ("quarantine", "repair", "rebuild-silver"):
        assert run(filled, job) == 0
    rebuilt_df = spark.read.parquet(capsys.readouterr().out.splitlines()[0])
    required = ["ticker", "close", "event_time", "ingested_at"]
    streamed_df = filled.silver(STOCKS).read()
    assert (
        rebuilt_df.dropna(subset=required).count()
        > streamed_df.dropna(subset=required).count()
    )


def test_query_accepts_named_parameters(spark, lake, small_dir, capsys):
    query_args = ["query", "prices_in_euro", "--data", small_dir]
    assert run(lake, *query_args, "--set", "currency=GBP", "max_age=600") == 0
    converted_df = spark.read.parquet(capsys.readouterr().out.splitlines()[0])
    max_rate_age = converted_df.selectExpr(
        "max(double(event_time) - double(rate_time))"
    ).first()[0]
    assert "close_gbp" in converted_df.columns and 0 < max_rate_age <= 600
    with pytest.raises(SystemExit, match="no parameter 'age'"):
        run(lake, *query_args, "--set", "age=600")


def test_queries_command_lists_every_query(capsys):
    assert cli.main(["queries"]) == 0
    output = capsys.readouterr().out
    assert all(f"{name}(" in output for name in discover_queries())
    assert "filter_news(terms, language)" in output


def test_package_runs_as_module():
    command = [sys.executable, "-m", "tapehouse", "--help"]
    result = subprocess.run(command, cwd=Path(__file__).parents[1], capture_output=True)
    assert result.returncode == 0 and b"responses-to-gold" in result.stdout
