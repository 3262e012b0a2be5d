"""Table and column descriptions for the catalog, keyed by table name."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableDescription:
    """A table description with optional per-column descriptions."""

    text: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)


# Descriptions for the silver and gold tables and the news staging view.
TABLE_DESCRIPTIONS = {
    "stocks": TableDescription("Parsed, typed and deduplicated stock price events"),
    "news_posts": TableDescription("Parsed news posts enriched with sentiment scores"),
    "fx_rates": TableDescription("Parsed foreign exchange rate events"),
    "stock_prices": TableDescription(
        "5-minute aggregated stock metrics with sentiment",
        {
            "ticker": "Stock ticker symbol",
            "window_start": "Start of the 5-minute window",
            "window_end": "End of the 5-minute window",
            "avg_close": "Average closing price",
            "avg_volume": "Average trading volume",
            "avg_sentiment": "Average news sentiment polarity",
            "avg_subjectivity": "Average news sentiment subjectivity",
        },
    ),
    "stg_news_posts": TableDescription(
        "Typed news articles with their sentiment and a surrogate key",
        {"id": "The article's address, which identifies it"},
    ),
}
