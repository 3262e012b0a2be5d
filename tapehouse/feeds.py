"""The three market feeds and the settings that all layers share."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

WINDOW_DURATION = timedelta(minutes=5)
ALLOWED_LATENESS = timedelta(minutes=2)
STOCK_CURRENCY = "USD"


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed's topic name, table name and record schema.

    ``entity`` lists the entity key fields, and ``measure`` is the numeric field required for a
    record to be usable. ``fallbacks`` maps a numeric field to an alternative payload field name
    used by some producers.
    """

    topic: str
    table: str
    entity: tuple[str, ...]
    measure: str
    texts: tuple[str, ...]
    numbers: tuple[str, ...]
    fallbacks: Mapping[str, str] = field(default_factory=dict)

    @property
    def fields(self) -> tuple[str, ...]:
        return self.texts + self.numbers

    @property
    def field_schema(self) -> str:
        string_fields = [f"{name} string" for name in self.texts]
        numeric_fields = [f"{name} double" for name in self.numbers]
        return ", ".join(string_fields + numeric_fields)

    @property
    def silver_columns(self) -> tuple[str, ...]:
        return (*self.fields, "epoch_ms", "event_time", "ingested_at")

    @property
    def silver_schema(self) -> str:
        return f"{self.field_schema}, epoch_ms bigint, event_time timestamp, ingested_at timestamp"

    def sent_as(self, *names: str) -> list[str]:
        """Return the given payload field names followed by their fallbacks, in priority order."""
        return [
            *names,
            *[self.fallbacks[name] for name in names if name in self.fallbacks],
        ]


STOCKS = Feed(
    topic="stock-prices",
    table="stocks",
    entity=("ticker",),
    measure="close",
    texts=("ticker",),
    numbers=("open", "high", "low", "close", "volume"),
    fallbacks={"close": "price"},
)
NEWS = Feed(
    topic="news-posts",
    table="news_posts",
    entity=("id",),
    measure="sentiment_polarity",
    texts=(
        "id",
        "title",
        "description",
        "content",
        "author",
        "source",
        "url",
        "image_url",
        "published_at",
    ),
    numbers=("sentiment_polarity", "sentiment_subjectivity"),
)
FX = Feed(
    topic="fx-rates",
    table="fx_rates",
    entity=("base", "target"),
    measure="rate",
    texts=("base", "target"),
    numbers=("rate",),
)

FEEDS = (STOCKS, NEWS, FX)
TOPICS = tuple(feed.topic for feed in FEEDS)
