"""CLI subcommands. Each runs a job against the lakehouse tables and may return an exit code."""

import inspect
import textwrap
from argparse import Namespace
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapehouse import schemas
from tapehouse.cli.options import parse_settings, get_setting_parsers
from tapehouse.feeds import FEEDS, NEWS, STOCKS
from tapehouse.jobs import feeds, layers, maintenance, migration, retraction, upserts
from tapehouse.jobs.monitors import MONITORS
from tapehouse.jobs.warehouse import Warehouse
from tapehouse.models.lexicon import ENGLISH_MODIFIERS, load_lexicon
from tapehouse.operators.freshness import FreshnessLimits
from tapehouse.operators.repairs import apply_repairs
from tapehouse.operators.sentiment import SentimentModifiers
from tapehouse.plans import discover_queries
from tapehouse.sources.catalog import list_databases
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.tables import Table
from tapehouse.sources.topics import Broker, FolderBroker, KafkaBroker
from tapehouse.streaming.runner import StreamJob, run_concurrently


def publish(lake: Lakehouse, args: Namespace) -> None:
    """Convert landed responses to messages and publish them to the topics."""
    run_concurrently(_build_feed_jobs(lake, args, _get_broker(lake, args)), args.every)


def bronze(lake: Lakehouse, args: Namespace) -> None:
    """Append the topics' messages to bronze."""
    job = layers.build_bronze_job(
        lake, _get_broker(lake, args), args.topics, args.starting
    )
    run_concurrently([job], args.every)


def silver(lake: Lakehouse, args: Namespace) -> None:
    """Parse and deduplicate bronze into the three silver tables."""
    jobs = layers.build_silver_jobs(lake, lake.bronze(), args.lateness, args.time_unit)
    run_concurrently(jobs, args.every)


def gold(lake: Lakehouse, args: Namespace) -> None:
    """Append finalized price and sentiment window aggregates to gold."""
    bars, news = (lake.silver(feed).read_stream() for feed in (STOCKS, NEWS))
    job = layers.build_gold_job(
        lake, bars, news, args.window, args.lateness, args.close_by
    )
    run_concurrently([job], args.every)


def messages_to_gold(lake: Lakehouse, args: Namespace) -> None:
    """Run the bronze, silver and gold jobs."""
    stages = layers.build_layer_stages(
        lake, _get_broker(lake, args), args.window, args.lateness
    )
    layers.run_stages(stages, args.every)


def responses_to_gold(lake: Lakehouse, args: Namespace) -> None:
    """Run the feed, bronze, silver and gold jobs."""
    broker = _get_broker(lake, args)
    stages = layers.build_layer_stages(lake, broker, args.window, args.lateness)
    layers.run_stages(chain([_build_feed_jobs(lake, args, broker)], stages), args.every)


def rebuild_silver(lake: Lakehouse, args: Namespace) -> None:
    """Rebuild silver from all of bronze in one batch, including late and repaired messages."""
    messages = apply_repairs(
        lake.bronze().read(), maintenance.get_repaired_messages_table(lake).read()
    )
    for feed in FEEDS:
        print(layers.rebuild_silver(lake, feed, messages).path)


def rebuild_gold(lake: Lakehouse, args: Namespace) -> None:
    """Rebuild gold from all of silver in one batch."""
    bars, news = (lake.silver(feed).read() for feed in (STOCKS, NEWS))
    print(layers.rebuild_gold(lake, bars, news, args.window).path)


def register(lake: Lakehouse, args: Namespace) -> None:
    """Register silver and gold in the catalog and list its contents."""
    warehouse = _build_warehouse(lake, args)
    print("Databases:", ", ".join(list_databases(lake.spark)))
    warehouse.describe().show(truncate=False)


def staging(lake: Lakehouse, args: Namespace) -> int:
    """Build the staging views and test their keys. Exits with 1 if a test fails."""
    return _report_outcomes(
        _build_warehouse(lake, args).build_and_test(), bad_status="fail"
    )


def freshness(lake: Lakehouse, args: Namespace) -> int:
    """Check the data freshness of silver and gold. Exits with 1 on an error status."""
    thresholds = FreshnessLimits(args.warn_after, args.error_after)
    results = _build_warehouse(lake, args).freshness(
        args.now or datetime.now(UTC), thresholds
    )
    return _report_outcomes(
        lake.publish("audits/freshness", results).read(), bad_status="error"
    )


def quarantine(lake: Lakehouse, args: Namespace) -> None:
    """Quarantine bronze messages that cannot be fully parsed into silver."""
    job = maintenance.build_quarantine_job(
        lake, lake.bronze().read_stream(), args.time_unit
    )
    run_concurrently([job], args.every)


def repair(lake: Lakehouse, args: Namespace) -> None:
    """Repair what can be repaired in the quarantine, for rebuild-silver to replay."""
    run_concurrently([maintenance.build_repair_job(lake)], args.every)


def compact(lake: Lakehouse, args: Namespace) -> None:
    """Compact the bronze messages sent since the cutoff into large files and expire the rest."""
    print(maintenance.compact(lake.bronze(), args.cutoff, args.file_bytes).path)


def tune_sentiment(lake: Lakehouse, args: Namespace) -> None:
    """Tune the sentiment analyser on silver news before the cutoff and show its holdout errors."""
    feeds.tune_analyser(lake, lake.silver(NEWS).read(), args.cutoff).show()


def retract(lake: Lakehouse, args: Namespace) -> None:
    """Delete the given outlets' articles from silver and restate gold without them."""
    retraction.retract_outlets(lake, args.outlets, args.window).show()


def migrate(lake: Lakehouse, args: Namespace) -> None:
    """Migrate silver and gold to a lakehouse in another format. Reruns are incremental."""
    migration.migrate(lake, Lakehouse(lake.spark, args.to_root, args.to_format)).show()


def monitor(lake: Lakehouse, args: Namespace) -> None:
    """Run a streaming monitor on silver."""
    build_job, input_feeds = MONITORS[args.monitor]
    streams = [lake.silver(feed).read_stream() for feed in input_feeds]
    run_concurrently(
        [build_job(lake, *streams, **parse_settings(build_job, args.set))], args.every
    )


def restate(lake: Lakehouse, args: Namespace) -> None:
    """Upsert new bronze rows, including late arrivals, into corrected bars and restated gold."""
    upserts.restate(lake, lake.bronze().read_stream(), args.time_unit)


def bar_history(lake: Lakehouse, args: Namespace) -> None:
    """Upsert newly landed stock responses into the one-minute bar history."""
    upserts.upsert_bar_history(lake, _get_responses_table(lake, args).read_stream())


def query(lake: Lakehouse, args: Namespace) -> None:
    """Run a predefined query, write its result under reports/ and show the first rows."""
    query_func = discover_queries()[args.query]
    kwargs = parse_settings(query_func, args.set)
    if "root" in inspect.signature(query_func).parameters:
        kwargs["root"] = lake.path(f"queries/{args.query}")
    result = query_func(lake.spark, args.data or lake.root, **kwargs)
    report_table = lake.publish(f"reports/{args.query}", result)
    print(report_table.path)
    report_table.read().show()


def describe_queries() -> str:
    """Describe the predefined queries and their parameters."""
    return "\n\n".join(
        f"{name}({', '.join(get_setting_parsers(query_func))})\n"
        + textwrap.indent(inspect.getdoc(query_func), "    ")
        for name, query_func in discover_queries().items()
    )


_BROKER_OPTIONS = ["--messages", "--kafka", "--kafka-options"]
_FEED_OPTIONS = ["--responses", "--lexicon", "--topics"]
_WINDOW_OPTIONS = ["--window", "--lateness"]

# Options for each subcommand, in addition to the shared --root and --format.
COMMANDS = {
    publish: [*_FEED_OPTIONS, *_BROKER_OPTIONS, "--every"],
    bronze: [*_BROKER_OPTIONS, "--topics", "--starting", "--every"],
    silver: ["--lateness", "--time-unit", "--every"],
    gold: [*_WINDOW_OPTIONS, "--close-by", "--every"],
    messages_to_gold: [*_BROKER_OPTIONS, *_WINDOW_OPTIONS, "--every"],
    responses_to_gold: [*_FEED_OPTIONS, *_BROKER_OPTIONS, *_WINDOW_OPTIONS, "--every"],
    rebuild_silver: [],
    rebuild_gold: ["--window"],
    register: ["--database"],
    staging: ["--database"],
    freshness: ["--database", "--now", "--warn-after", "--error-after"],
    quarantine: ["--time-unit", "--every"],
    repair: ["--every"],
    compact: ["--cutoff", "--file-bytes"],
    tune_sentiment: ["--cutoff"],
    retract: ["--outlets", "--window"],
    migrate: ["--to-root", "--to-format"],
    monitor: ["monitor", "--set", "--every"],
    restate: ["--time-unit"],
    bar_history: ["--responses"],
    query: ["query", "--data", "--set"],
}


def _get_broker(lake: Lakehouse, args: Namespace) -> Broker:
    if args.kafka:
        options = dict(option.split("=", 1) for option in args.kafka_options)
        return KafkaBroker(lake.spark, args.kafka, options)
    return (
        FolderBroker.at(lake.spark, args.messages) if args.messages else lake.topics()
    )


def _get_responses_table(lake: Lakehouse, args: Namespace) -> Table:
    return Table(lake.spark, args.responses, schemas.RESPONSES)


def _build_feed_jobs(
    lake: Lakehouse, args: Namespace, broker: Broker
) -> list[StreamJob]:
    if args.lexicon:
        lexicon = Table(lake.spark, args.lexicon, schemas.LEXICON).read()
        modifiers = SentimentModifiers()
    else:
        lexicon = load_lexicon(lake)
        modifiers = ENGLISH_MODIFIERS
    responses = _get_responses_table(lake, args).read_stream()
    return feeds.build_feed_jobs(
        lake, responses, broker, lexicon, args.topics, modifiers
    )


def _build_warehouse(lake: Lakehouse, args: Namespace) -> Warehouse:
    warehouse = Warehouse(lake, args.database)
    warehouse.register_silver({feed: lake.silver(feed) for feed in FEEDS})
    warehouse.register_gold(lake.gold())
    return warehouse


def _report_outcomes(outcomes: DataFrame, bad_status: str) -> int:
    outcomes.show(truncate=False)
    return 0 if outcomes.filter(col("status") == bad_status).isEmpty() else 1
