"""Staging models: silver records with explicit types, final column names and a surrogate key."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tapehouse.feeds import FX, NEWS, STOCKS, Feed
from tapehouse.functions.text import surrogate_key_sql
from tapehouse.functions.times import iso_to_timestamp_sql, millis_to_timestamp_sql
from tapehouse.operators.picking import drop_null_keys, union_all


@dataclass(frozen=True)
class StagingModel:
    """A model defined as SQL expressions, so it can be built as a stored view or a DataFrame."""

    name: str
    feed: Feed
    key: str
    key_fields: tuple[str, ...]
    columns: Mapping[str, str]
    natural_keys: tuple[str, ...] = ()

    @property
    def tested_columns(self) -> tuple[str, ...]:
        return (self.key, *self.natural_keys)

    def apply(self, silver_df: DataFrame) -> DataFrame:
        """Apply the model to a DataFrame of silver records."""
        return drop_null_keys(silver_df, *self.feed.entity).selectExpr(
            *self._expressions()
        )

    def sql(self, relation: str) -> str:
        """Render the model as a SQL query against a table name or path."""
        select_list = ", ".join(self._expressions())
        has_keys = " AND ".join(f"{name} IS NOT NULL" for name in self.feed.entity)
        return f"SELECT {select_list} FROM {relation} WHERE {has_keys}"

    def _expressions(self) -> list[str]:
        columns = {
            self.key: surrogate_key_sql(self.key_fields),
            **self.columns,
            "loaded_at": "current_timestamp()",
        }
        return [f"{expression} AS `{name}`" for name, expression in columns.items()]


def build_cast_expressions(
    data_type: str, *names: str, **aliases: str
) -> dict[str, str]:
    """Build SQL expressions that cast columns to ``data_type``, giving null if a cast fails."""
    source_cols = {**{name: name for name in names}, **aliases}
    return {
        name: f"try_cast({source_col} AS {data_type})"
        for name, source_col in source_cols.items()
    }


STAGED_STOCKS = StagingModel(
    name="stg_stock_prices",
    feed=STOCKS,
    key="stock_id",
    key_fields=("ticker", "epoch_ms"),
    columns={
        **build_cast_expressions("STRING", "ticker"),
        **build_cast_expressions("DOUBLE", *STOCKS.numbers),
        "timestamp": millis_to_timestamp_sql("epoch_ms"),
    },
)
STAGED_NEWS = StagingModel(
    name="stg_news_posts",
    feed=NEWS,
    key="news_id",
    key_fields=("id", "published_at"),
    columns={
        **build_cast_expressions(
            "STRING", "id", "title", "description", "content", "author", "source", "url"
        ),
        **build_cast_expressions("STRING", url_to_image="image_url"),
        "published_at": iso_to_timestamp_sql("published_at"),
        **build_cast_expressions("DOUBLE", sentiment_score="sentiment_polarity"),
        **build_cast_expressions("DOUBLE", "sentiment_subjectivity"),
    },
    natural_keys=("id",),
)
STAGED_FX = StagingModel(
    name="stg_fx_rates",
    feed=FX,
    key="fx_rate_id",
    key_fields=("base", "target", "epoch_ms"),
    columns={
        **build_cast_expressions(
            "STRING", base_currency="base", target_currency="target"
        ),
        **build_cast_expressions("DOUBLE", "rate"),
        "timestamp": millis_to_timestamp_sql("epoch_ms"),
    },
)
STAGING_MODELS = (STAGED_STOCKS, STAGED_NEWS, STAGED_FX)


def feed_events(records_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the three feeds into one events table, with nulls for columns that a feed lacks."""

    def to_events(feed: Feed, df: DataFrame) -> DataFrame:
        names = {
            **dict(zip(feed.entity, ("entity", "counterpart"))),
            feed.measure: "measure",
        }
        return df.withColumnsRenamed(names).withColumn("feed", lit(feed.topic))

    events_df = union_all(to_events(feed, df) for feed, df in records_by_feed.items())
    return events_df.select(
        "feed", "entity", "counterpart", "measure", "volume", "event_time"
    )
