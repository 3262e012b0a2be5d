"""Tests for reprocessing quarantined messages into silver, using synthetic malformed payloads."""

import json

from tapehouse import schemas
from tapehouse.feeds import FX, NEWS, STOCKS
from tapehouse.jobs import layers, maintenance
from tapehouse.operators.messages import decode
from tapehouse.operators.repairs import repair_messages, apply_repairs
from tests.building import START, Inbox, at, make_message, messages, rows

START_EPOCH_SECONDS = int(START.timestamp())


def make_stock_message(offset, key=None, **overrides):
    payload = {
        "ticker": "A",
        "price": 1.0,
        "timestamp": START_EPOCH_SECONDS + offset,
        **overrides,
    }
    return make_message(offset, json.dumps(payload), msg_key=key)


def test_only_unambiguous_errors_are_repaired(spark):
    repairable = [
        make_stock_message(1, price="2.5", volume="7"),
        make_stock_message(2, timestamp=(START_EPOCH_SECONDS + 2) * 1000 + 5),
        make_stock_message(3, timestamp="2024-01-01T01:00:03+01:00"),
        make_stock_message(4, key=b"B", ticker=None),
    ]
    unrepairable = [
        make_stock_message(5, price="1,204.50"),
        make_stock_message(6, timestamp=10**10),
        make_stock_message(7, timestamp=None),
        make_stock_message(8, key=b"\xff", ticker=None),
        make_message(9, '{"ticker": "A", "price": 1'),
    ]
    repaired = decode(
        repair_messages(messages(spark, *repairable, *unrepairable)), STOCKS
    )
    assert rows(repaired, "event_time", "ticker", "close", "volume") == [
        (at(1), "A", 2.5, 7.0),
        (at(2.005), "A", 1.0, None),
        (at(3), "A", 1.0, None),
        (at(4), "B", 1.0, None),
    ]


def test_missing_key_is_recovered_only_from_equivalent_field(spark):
    article = {
        "url": "https://news.example/1",
        "sentiment_polarity": 0,
        "timestamp": START_EPOCH_SECONDS,
    }
    quote = {"rate": 0.9, "timestamp": START_EPOCH_SECONDS}
    repaired = repair_messages(
        messages(
            spark,
            make_message(1, json.dumps(article), NEWS.topic, msg_key=b"Wire"),
            make_message(
                2, json.dumps({**quote, "target": "EUR"}), FX.topic, msg_key=b"USD"
            ),
            make_message(
                3, json.dumps({**quote, "base": "USD"}), FX.topic, msg_key=b"USD"
            ),
        )
    )
    assert rows(decode(repaired, NEWS), "id") == [("https://news.example/1",)]
    assert rows(decode(repaired, FX), "base", "target") == [("USD", "EUR")]


def test_rebuild_includes_late_and_repaired_messages_once(lake):
    bronze = Inbox(lake, "bronze", schemas.BRONZE)
    jobs = [
        maintenance.build_quarantine_job(lake, bronze.stream()),
        maintenance.build_repair_job(lake),
    ]
    duplicate = make_stock_message(
        9001, price=9.0, timestamp=START_EPOCH_SECONDS + 9000
    )
    late = make_stock_message(9002, price=3.0, timestamp=START_EPOCH_SECONDS)
    for batch in ([make_stock_message(9000, price="2")], [duplicate, late]):
        bronze.add(*batch)
        for job in jobs:
            job.run()
    log = apply_repairs(
        bronze.table.read(), maintenance.get_repaired_messages_table(lake).read()
    )
    rebuilt = layers.rebuild_silver(lake, STOCKS, log).read()
    assert rows(rebuilt, "event_time", "close", "ingested_at") == [
        (at(0), 3.0, at(9002)),
        (at(9000), 2.0, at(9000)),
    ]
