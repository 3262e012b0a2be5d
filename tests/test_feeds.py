"""Tests for feed jobs across runs. All responses are synthetic, some intentionally malformed."""

import json

import pytest

from tapehouse import schemas
from tapehouse.feeds import FX, NEWS, STOCKS
from tapehouse.jobs import feeds
from tapehouse.operators.log_audits import summarize_partition_offsets, find_offset_gaps
from tapehouse.operators.messages import decode, parse_published_records
from tapehouse.sources.topics import FolderBroker
from tests.building import Inbox, at, make_df, make_response, responses, rows

BAR_PAYLOAD = json.dumps({"values": [dict.fromkeys(STOCKS.numbers, "1.5"), "broken"]})


def articles(*entries):
    records = [{"url": url, "title": title, "source": None} for url, title in entries]
    return json.dumps({"status": "ok", "articles": records})


@pytest.fixture
def landed(lake):
    return Inbox(lake, "responses", schemas.RESPONSES)


def test_redelivered_response_is_published_or_rejected_only_once(lake, landed):
    job = feeds.stock_feed(lake, landed.stream(), lake.topics())
    valid = make_response(1, STOCKS.topic, BAR_PAYLOAD, http_status=500)
    invalid = make_response(2, STOCKS.topic, "<html>")
    for batch in (
        [valid, invalid, invalid],
        [valid, invalid, make_response(3, STOCKS.topic, BAR_PAYLOAD)],
    ):
        landed.add(*batch)
        job.run()
    assert rows(lake.topics().log.read(), "response_id") == [(1,), (3,)]
    rejected_df = feeds.get_rejected_responses_table(lake, STOCKS).read()
    assert rows(rejected_df, "response_id", "body", "reject_reason") == [
        (2, "<html>", "bad_body")
    ]


@pytest.mark.parametrize("failing_table", ["rejected", "topics", "published"])
def test_output_is_exactly_once_after_crash_at_any_write(
    lake, landed, crash_at, failing_table
):
    landed.add(
        make_response(1, STOCKS.topic, BAR_PAYLOAD),
        make_response(2, STOCKS.topic, "{}"),
    )
    job = feeds.stock_feed(lake, landed.stream(), lake.topics())
    with crash_at(failing_table):
        job.run()
    job.run()
    assert rows(lake.topics().log.read(), "response_id") == [(1,)]
    assert rows(
        feeds.get_rejected_responses_table(lake, STOCKS).read(), "reject_reason"
    ) == [("no_bar",)]


def test_published_offsets_are_contiguous_across_runs(lake, landed, crash_at):
    broker = FolderBroker(lake.topics().log, partitions=2)
    job = feeds.stock_feed(lake, landed.stream(), broker)
    for response_ids in ([10, 70, 300], [], [5, 900], range(1000, 1100, 10)):
        landed.add(
            make_response(1, FX.topic, "[]"),
            *[make_response(n, STOCKS.topic, BAR_PAYLOAD) for n in response_ids],
        )
        with crash_at("topics"):
            job.run()
        job.run()
    actual = rows(
        summarize_partition_offsets(broker.log.read()),
        "message_count",
        "first_offset",
        "last_offset",
    )
    assert (
        find_offset_gaps(broker.log.read()).isEmpty()
        and sum(row[0] for row in actual) == 15
    )
    assert [(first, last + 1 - count) for count, first, last in actual] == [(0, 0)] * 2


@pytest.mark.parametrize("other_words", [0, 5000])
def test_only_first_version_of_article_is_published(spark, lake, landed, other_words):
    filler_entries = [(f"word{n}", -1.0, 1.0) for n in range(other_words)]
    lexicon_df = make_df(spark, schemas.LEXICON, [*filler_entries, ("good", 0.5, 0.5)])
    job = feeds.news_feed(lake, landed.stream(), lake.topics(), lexicon_df)
    bodies = [articles(("a", "good"), ("", "x")), articles(("a", "edit"), ("b", None))]
    for response_id, body in enumerate(bodies):
        landed.add(make_response(response_id, NEWS.topic, body))
        job.run()
    published_df = parse_published_records(lake.topics().log.read(), NEWS)
    assert rows(published_df, "id", "msg_key", "title", "sentiment_polarity") == [
        ("a", "news", "good", 0.5),
        ("b", "news", None, 0.0),
    ]


def test_messages_preserve_null_fields_and_round_trip(lake, landed):
    body = json.dumps([{"base": "USD", "quote": "円", "rate": 0.1}, {"rate": "2"}])
    landed.add(make_response(1, FX.topic, body, fetched_at=at(7.179999)))
    feeds.fx_feed(lake, landed.stream(), lake.topics()).run()
    log_df = lake.topics().log.read()
    assert [
        json.loads(value) for _, value in rows(log_df, "position", "msg_value")
    ] == [
        {"base": "USD", "target": "円", "rate": 0.1, "timestamp": 1704067207.179},
        {"base": None, "target": None, "rate": None, "timestamp": 1704067207.179},
    ]
    assert rows(decode(log_df, FX), "msg_key", "target", "rate", "event_time") == [
        (None, None, None, at(7.179)),
        (b"USD", "円", 0.1, at(7.179)),
    ]


def test_accepted_and_rejected_responses_are_stored_in_separate_partitions(spark, lake):
    responses_df = responses(
        spark, make_response(1, FX.topic, "[]"), make_response(2, "weather", "sunny")
    )
    partitioned_df = feeds.partition_responses_by_outcome(lake, responses_df)
    [rejected_path] = [
        path for path in partitioned_df.inputFiles() if "outcome=rejected" in path
    ]
    rejected_rows = rows(spark.read.parquet(rejected_path), "body", "reject_reason")
    assert rejected_rows == [("sunny", "unknown_feed")]
