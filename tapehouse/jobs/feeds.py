"""Feed jobs that convert landed responses to keyed messages and publish them to topics."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tapehouse import schemas
from tapehouse.feeds import FX, NEWS, STOCKS, TOPICS, Feed
from tapehouse.functions.times import timestamp_literal
from tapehouse.models import lexicon as analyser
from tapehouse.operators import responses as bodies
from tapehouse.operators.messages import to_messages
from tapehouse.operators.sentiment import SentimentModifiers, score_sentiment
from tapehouse.sources.keyed import MergeTable, partition_by_day, partition_by_hash
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.tables import AppendTable
from tapehouse.sources.topics import Broker
from tapehouse.sources.workspace import cached
from tapehouse.streaming.runner import StreamJob, foreach_batch_job


def stock_feed(lake: Lakehouse, responses: DataFrame, broker: Broker) -> StreamJob:
    """Build a job that publishes the latest bar from each stock response."""

    def extract_records(inspected_df: DataFrame, delivery_id: str) -> DataFrame:
        return bodies.normalize_stock_bars(inspected_df).distinct()

    return _build_feed_job(lake, STOCKS, responses, broker, extract_records)


def fx_feed(lake: Lakehouse, responses: DataFrame, broker: Broker) -> StreamJob:
    """Build a job that publishes every quote from each FX response."""

    def extract_records(inspected_df: DataFrame, delivery_id: str) -> DataFrame:
        return bodies.normalize_fx_rates(inspected_df).distinct()

    return _build_feed_job(lake, FX, responses, broker, extract_records)


def news_feed(
    lake: Lakehouse,
    responses: DataFrame,
    broker: Broker,
    lexicon: DataFrame,
    modifiers: SentimentModifiers = SentimentModifiers(),
) -> StreamJob:
    """Build a job that publishes the first occurrence of each article with its sentiment scores.

    Only new articles are scored, one micro-batch at a time, so the lexicon can be any size.
    """
    ledger = lake.merge_table(
        f"feeds/{NEWS.topic}/articles", "id string", ["id"], partition_by_hash("id")
    )

    def extract_records(inspected_df: DataFrame, delivery_id: str) -> DataFrame:
        new_df = bodies.first_seen_articles(
            ledger.claim(delivery_id, bodies.normalize_news(inspected_df))
        )
        return score_sentiment(new_df, lexicon, modifiers).drop("matched_words")

    return _build_feed_job(lake, NEWS, responses, broker, extract_records)


def build_feed_jobs(
    lake: Lakehouse,
    responses: DataFrame,
    broker: Broker,
    lexicon: DataFrame,
    topics: Sequence[str] = TOPICS,
    modifiers: SentimentModifiers = SentimentModifiers(),
) -> list[StreamJob]:
    """Build one feed job per topic, all reading the same stream of landed responses."""
    builders = {
        STOCKS.topic: stock_feed,
        NEWS.topic: partial(news_feed, lexicon=lexicon, modifiers=modifiers),
        FX.topic: fx_feed,
    }
    return [builders[topic](lake, responses, broker) for topic in topics]


def tune_analyser(lake: Lakehouse, news: DataFrame, cutoff: datetime) -> DataFrame:
    """Tune the general lexicon on news before ``cutoff`` and save it for the news feed.

    Also saves and returns the scoring errors on the holdout set (news at or after the cutoff).
    """
    is_training = col("event_time") < timestamp_literal(cutoff)
    analyser.get_tuned_lexicons_table(lake).replace(
        analyser.tune_lexicon(news.filter(is_training))
    )
    holdout_df = analyser.add_general_scores(
        news.filter(~is_training), analyser.load_lexicon(lake)
    )
    return lake.publish(
        "audits/sentiment_errors", analyser.compute_scoring_errors(holdout_df)
    ).read()


def get_rejected_responses_table(lake: Lakehouse, feed: Feed) -> AppendTable:
    """Return a feed's table of rejected responses, with their raw body and rejection reason."""
    return lake.append_table(f"feeds/{feed.topic}/rejected", schemas.REJECTED_RESPONSES)


def get_response_ledger(lake: Lakehouse, feed: Feed) -> MergeTable:
    """Return the deduplication ledger of responses that a feed job has claimed.

    Duplicates share the same ``fetched_at``, so they fall in the same daily partition.
    """
    schema = "response_id bigint, fetched_at timestamp"
    keys = ["response_id", "fetched_at"]
    return lake.merge_table(
        f"feeds/{feed.topic}/published", schema, keys, partition_by_day("fetched_at")
    )


def partition_responses_by_outcome(lake: Lakehouse, responses: DataFrame) -> DataFrame:
    """Store each response once, in the folder ``outcome=accepted`` or ``outcome=rejected``."""
    outcome = when(col("reject_reason").isNull(), "accepted").otherwise("rejected")
    classified_df = bodies.validate_responses(responses.distinct()).withColumn(
        "outcome", outcome
    )
    return lake.publish("feeds/validated", classified_df, ("outcome",)).read()


def _build_feed_job(
    lake: Lakehouse,
    feed: Feed,
    responses: DataFrame,
    broker: Broker,
    extract_records: Callable[[DataFrame, str], DataFrame],
) -> StreamJob:
    """Build a streaming job that routes a feed's responses to its topic or its rejects table.

    Duplicates can arrive days later, so each batch first claims its new responses in a
    deduplication ledger. An interrupted batch gets the same claims when it is retried.
    """
    rejects_table = get_rejected_responses_table(lake, feed)
    ledger = get_response_ledger(lake, feed)
    is_rejected = col("reject_reason").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_df = ledger.claim(str(batch_id), batch_df)
            rejects_table.append(
                new_df.filter(is_rejected).select(rejects_table.columns).distinct(),
                batch_id,
            )
            broker.publish(
                feed.topic,
                to_messages(extract_records(new_df, str(batch_id)), feed),
                batch_id,
            )

    inspected_df = bodies.inspect_responses(responses, feed)
    # Only rejected responses need their raw body downstream.
    pruned_df = inspected_df.withColumn("body", when(is_rejected, col("body")))
    return foreach_batch_job(lake, pruned_df, ledger, process_batch)
