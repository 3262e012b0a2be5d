"""Input tables for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from tapehouse import schemas
from tapehouse.feeds import FEEDS, FX, NEWS, STOCKS, Feed
from tapehouse.operators.messages import decode
from tapehouse.sources import files
from tapehouse.sources.lakehouse import GOLD_TABLE
from tapehouse.sources.message_log import MessageLog
from tapehouse.sources.tables import Table

RECORD_TABLES = {STOCKS: "stock_bars", NEWS: "news_posts", FX: "fx_rates"}


class Dataset:
    """A directory of Parquet tables, each named ``<table>.parquet``.

    Also accepts a lakehouse root, in which case messages are read from bronze and decoded
    records from silver.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)

    def responses(self) -> Table:
        return self._table("feed_responses", schemas.RESPONSES)

    def messages(self) -> Table:
        bronze_path = f"{self.folder}/bronze"
        if files.exists(self.spark, bronze_path):
            return MessageLog(self.spark, bronze_path, schemas.MESSAGES)
        return self._table("topic_messages", schemas.MESSAGES)

    def records(self, feed: Feed) -> Table:
        silver_path = f"{self.folder}/silver/{feed.table}"
        if files.exists(self.spark, silver_path):
            return Table(self.spark, silver_path, feed.silver_schema)
        return self._table(RECORD_TABLES[feed], feed.silver_schema)

    def arrivals(self, feed: Feed) -> DataFrame:
        """Return records as ingested, including the duplicates and late rows that silver drops."""
        bronze_path = f"{self.folder}/bronze"
        if not files.exists(self.spark, bronze_path):
            return self.records(feed).read()
        messages_df = MessageLog(self.spark, bronze_path, schemas.BRONZE).read()
        return decode(messages_df, feed).select(*feed.silver_columns)

    def record_tables(self) -> dict[Feed, Table]:
        return {feed: self.records(feed) for feed in FEEDS}

    def all_records(self) -> dict[Feed, DataFrame]:
        return {feed: self.records(feed).read() for feed in FEEDS}

    def named(self, table_name: str) -> DataFrame:
        """Read decoded records by table name: ``stock_bars``, ``news_posts`` or ``fx_rates``."""
        feeds_by_table = {name: feed for feed, name in RECORD_TABLES.items()}
        if table_name not in feeds_by_table:
            raise ValueError(
                f"unknown table {table_name!r}, expected one of {sorted(feeds_by_table)}"
            )
        return self.records(feeds_by_table[table_name]).read()

    def bars(self) -> DataFrame:
        return self.records(STOCKS).read()

    def news(self) -> DataFrame:
        return self.records(NEWS).read()

    def rates(self) -> DataFrame:
        return self.records(FX).read()

    def gold(self) -> Table | None:
        """Return the gold table, or ``None`` if it does not exist. Only a lakehouse has one."""
        path = f"{self.folder}/gold/{GOLD_TABLE}"
        return (
            Table(self.spark, path, schemas.GOLD)
            if files.exists(self.spark, path)
            else None
        )

    def lexicon(self) -> DataFrame:
        return self._table("sentiment_lexicon", schemas.LEXICON).read()

    def calendar(self) -> DataFrame:
        return self._table("exchange_calendar", schemas.CALENDAR).read()

    def listings(self) -> DataFrame:
        return self._table("ticker_listings", schemas.LISTINGS).read()

    def _table(self, name: str, schema: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}.parquet", schema)
