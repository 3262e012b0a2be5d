"""Synthetic market test data with ties, boundary values, nulls and malformed payloads."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tapehouse import schemas
from tapehouse.feeds import FX, NEWS, STOCKS

SCHEMAS = {
    "feed_responses": schemas.RESPONSES,
    "topic_messages": schemas.MESSAGES,
    "stock_bars": STOCKS.silver_schema,
    "news_posts": NEWS.silver_schema,
    "fx_rates": FX.silver_schema,
    "sentiment_lexicon": schemas.LEXICON,
    "exchange_calendar": schemas.CALENDAR,
    "ticker_listings": schemas.LISTINGS,
}
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

SESSION_STARTS = [
    datetime(2024, 2, 28, 23, 10, tzinfo=UTC),
    datetime(2024, 2, 29, 23, 10, tzinfo=UTC),
    datetime(2024, 3, 1, 16, 20, tzinfo=UTC),
    datetime(2024, 3, 3, 23, 10, tzinfo=UTC),
]
TICKERS = (
    ["HOT"] * 8 + ["AA", "BB", "CC"] * 3 + ["FLAT"] * 3 + ["", " AA", "aa", "É", None]
)
CURRENCY_CODES = [
    "EUR",
    "EUR",
    "GBP",
    "JPY",
    "CHF",
    "PLN",
    "XAU",
    "USD",
    "usd",
    "",
    None,
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
WORDS = (
    "good bad very not GOOD don't fine market shares $HOT $HOT $AA $BB $CCx $abc $40m $ZED "
    "NYSE-listed refinance Apple tesla2 financeé 市況 stock"
).split()
DATES = [
    "2024-02-28T10:00:00Z",
    "2024-02-28T19:00:00+09:00",
    " 2024-02-29T10:00:00.250Z ",
    "2024-03-01T10:00:00",
    "2031-01-01",
    "1970-01-01T00:00:00Z",
    "2024-02-30T10:00:00Z",
    "28/02/2024 07:35",
    "2024",
    "",
    None,
]
MALFORMED_JSON = [
    "",
    " ",
    "null",
    "5",
    '"text"',
    "<html>",
    '{"a":',
    "{} {}",
    "{'a':1}",
    "[]",
    "{}",
]
LEXICON = [
    ("good", 0.5, 0.5),
    ("bad", -0.75, 0.75),
    ("don't", -0.125, 0.25),
    ("fine", 0.875, 0.0),
    ("very", 0.25, 0.25),
]
CALENDAR = [
    *[
        (start.date(), start + timedelta(seconds=30), start + timedelta(minutes=70))
        for start in SESSION_STARTS
    ],
    (date(2024, 3, 2), None, None),
    (date(2024, 3, 4), datetime(2024, 3, 4, tzinfo=UTC), None),
    (
        date(2024, 3, 6),
        datetime(2024, 3, 6, tzinfo=UTC),
        datetime(2024, 3, 6, 9, tzinfo=UTC),
    ),
]
LISTINGS = [
    (1, "HOT", None, None),
    (2, "AA", date(2024, 2, 29), date(2024, 3, 3)),
    (3, "AA", date(2024, 3, 1), None),
    (4, "BB", date(2024, 3, 3), date(2024, 2, 1)),
    (5, "NEVER", date(1990, 1, 1), date(2024, 3, 1)),
    (6, None, None, None),
]


def make_arrow_table(ddl: str, rows: list[dict] | list[tuple]) -> pa.Table:
    fields = [field.split() for field in ddl.split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write(output_dir: Path, tables: dict[str, list]) -> str:
    """Write the tables as a Parquet dataset. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        table = make_arrow_table(ddl, tables.get(name, []))
        # Parquet statistics exclude NaN, which would mislead DuckDB's optimizer.
        pq.write_table(table, output_dir / f"{name}.parquet", write_statistics=False)
    return str(output_dir)


class EdgeCaseMarketGenerator:
    """Generates rows from low-cardinality values to force duplicate keys and boundary times."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "feed_responses": self._with_copies(
                [self._response(n) for n in range(-5, 400)]
            ),
            "topic_messages": [self._message(n) for n in range(900)],
            "stock_bars": self._with_copies([self._bar() for _ in range(1500)]),
            "news_posts": self._with_copies([self._post() for _ in range(500)]),
            "fx_rates": self._with_copies([self._quote() for _ in range(400)]),
            "sentiment_lexicon": LEXICON,
            "exchange_calendar": CALENDAR,
            "ticker_listings": LISTINGS,
        }

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def _mostly(self, default: object, edge_cases: list) -> object:
        return self.pick(edge_cases) if self.random.random() < 0.08 else default

    def _time(self) -> datetime:
        jitter_ms = self.pick([0, 0, 0, 0, 1, -1, 30_000])
        minutes = self.random.randrange(100)
        return self.pick(SESSION_STARTS) + timedelta(
            minutes=minutes, milliseconds=jitter_ms
        )

    def _arrival(self, time: datetime) -> datetime:
        return time + timedelta(
            minutes=self._mostly(self.pick([0, 1]), [-1, 2, 10, 60, 1440])
        )

    def _times(self) -> tuple:
        time = self._time()
        millis = self._mostly(
            int(time.timestamp() * 1000), [None, -1, 2**62, 253402300800000]
        )
        return millis, self._mostly(time, [None]), self._arrival(time)

    def _price(self) -> float:
        return self._mostly(
            self.pick([48.0, 49.0, 50.0, 51.0, 64.0]), EDGE_CASE_NUMBERS
        )

    def _score(self) -> float:
        return self._mostly(self.random.randrange(-8, 9) / 8, EDGE_CASE_NUMBERS)

    def _text(self) -> str:
        words = self.random.choices(WORDS, k=self.random.randrange(1, 7))
        return self._mostly(self.pick([" ", " ", ", ", "\n"]).join(words), [None, ""])

    def _url(self) -> str:
        article_id = self.pick(
            [0, self.random.randrange(120), self.random.randrange(120)]
        )
        return self._mostly(f"https://news.example/{article_id}", [None, ""])

    def _outlet(self) -> str:
        return self.pick(["Wire", "Wire", "Ledger", "news", "", None])

    def _bar(self) -> tuple:
        ticker = self.pick(TICKERS)
        if ticker == "FLAT":
            return (
                ticker,
                7.0,
                7.0,
                None,
                7.0,
                self._mostly(math.nan, [1.0]),
                *self._times(),
            )
        volume = self._mostly(
            self.pick([0.0, 64.0, 128.0, 128.0]), [*EDGE_CASE_NUMBERS, 8192.0]
        )
        return (ticker, *(self._price() for _ in range(4)), volume, *self._times())

    def _post(self) -> tuple:
        url = self._url()
        texts = [self._text() for _ in range(3)]
        scores = (self._score(), self._score())
        metadata = ("A", self._outlet(), url, None, self.pick(DATES))
        return (url, *texts, *metadata, *scores, *self._times())

    def _quote(self) -> tuple:
        base = self.pick(["USD", self.pick(CURRENCY_CODES)])
        return (base, self.pick(CURRENCY_CODES), self._price(), *self._times())

    def _spoiled(self, fields: dict) -> dict:
        edge_cases = [
            None,
            "",
            "n/a",
            "1.5",
            "NaN",
            7,
            True,
            [1, {"a": 2}],
            {"close": 1},
        ]
        retained_names = [name for name in fields if self.random.random() > 0.02]
        shuffled_names = self.random.sample(retained_names, len(retained_names))
        return {name: self._mostly(fields[name], edge_cases) for name in shuffled_names}

    def _json(self, document: object) -> str:
        text = json.dumps(document)
        return self._mostly(
            text, [*MALFORMED_JSON, text[:-1], text + "]", text + " x", f" {text}\n"]
        )

    def _message(self, index: int) -> tuple:
        feed = self.pick([STOCKS, STOCKS, NEWS, FX])
        topic = self._mostly(feed.topic, ["Stock-Prices", "", "a/b"])
        time = self._time()
        amount = self.pick([1, 2.0, 2.5, 1e21])
        seconds = self._mostly(
            time.timestamp(), [0, -0.0005, 1e10, int(time.timestamp() * 1000)]
        )
        fields = {
            NEWS.topic: {
                "id": self._url(),
                "title": self._text(),
                "sentiment_polarity": 0.5,
            },
            FX.topic: {
                "base": self.pick(CURRENCY_CODES),
                "target": self.pick(CURRENCY_CODES),
                "rate": amount,
            },
        }.get(
            topic,
            {
                "ticker": self.pick(TICKERS),
                "price": 3,
                "close": amount,
                "volume": amount,
            },
        )
        value = self._json(self._spoiled({**fields, "timestamp": seconds})).encode()
        key = self.pick([b"HOT", b"HOT", b"\xff", b"\x01", b"", None])
        offset = (index // 300 - 1) * 2**40 + index * 2**9
        value = self._mostly(value, [value, value, None, b'{"ticker": "\xff"}'])
        return (
            key,
            value,
            topic,
            self.random.randrange(2),
            offset,
            self._arrival(time),
            0,
        )

    def _response(self, response_id: int) -> tuple:
        feed = self.pick([STOCKS, STOCKS, NEWS, FX])
        time = self._time()
        malformed_items = [
            None,
            5,
            "text",
            '{"url": "inner", "base": "USD"}',
            [{"rate": 1}],
        ]
        items = [
            self._mostly(self._spoiled(self._item(feed, time)), malformed_items)
            for _ in range(self.pick([0, 1, 2, 3, 5, 5]))
        ]
        envelope = {"status": "ok", "values" if feed is STOCKS else "articles": items}
        body = self._json(items if feed is FX else self._spoiled(envelope))
        return (
            response_id,
            self._mostly(feed.topic, [feed.topic, "weather"]),
            self.pick(TICKERS),
            self._mostly("en", ["EN", "fr", None]),
            self._mostly(200, [None, 399, 400, 503]),
            time + timedelta(microseconds=self.pick([0, 999])),
            self._mostly(body, [body, None]),
        )

    def _item(self, feed, time: datetime) -> dict:
        if feed is FX:
            pair = {
                "base": self.pick(CURRENCY_CODES),
                "quote": self.pick(CURRENCY_CODES),
            }
            return {**pair, "rate": self.pick([1, 0.5])}
        if feed is NEWS:
            return {
                "source": {"name": self._outlet()},
                "url": self._url(),
                "title": self.pick(["very good stock market"] * 2 + [self._text()]),
                "description": self.pick([None, None, ""]),
                "publishedAt": self.pick(DATES),
            }
        minute = (
            f"{time - timedelta(minutes=self.random.randrange(3)):%Y-%m-%d %H:%M:00}"
        )
        raw_values = ["1.50", "2", 3, 4.5, "-1", "1e2"] * 8 + [
            "1,204.50",
            "1e999",
            "1d",
            "0x10",
        ]
        numbers = {name: self.pick(raw_values) for name in STOCKS.numbers}
        return {
            "datetime": self._mostly(minute, ["2024-02-30 10:00:00", minute[:10]]),
            **numbers,
        }
