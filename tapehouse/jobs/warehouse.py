"""Catalog operations: source registration, staging views, data tests and freshness checks."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import cached_property
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.catalog import Table as CatalogEntry

from tapehouse.feeds import FEEDS, Feed
from tapehouse.functions.text import sql_name, to_sql_literal
from tapehouse.operators.checks import check_primary_key
from tapehouse.operators.freshness import FreshnessLimits, check_table_freshness
from tapehouse.operators.picking import union_all
from tapehouse.operators.staging import STAGING_MODELS, StagingModel
from tapehouse.sources.catalog import Database, list_databases
from tapehouse.sources.lakehouse import GOLD_TABLE, Lakehouse
from tapehouse.sources.tables import Table

logger = logging.getLogger(__name__)


class Warehouse:
    """SQL interface to a lakehouse, exposed as the databases ``name`` and ``name_staging``."""

    def __init__(self, lake: Lakehouse, name: str):
        self.lake = lake
        self.database = Database(lake, name)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Return the warehouse for ``Lakehouse.at``, with a database name unique to its root."""
        lake = Lakehouse.at(spark, root)
        return cls(lake, f"tapehouse_{uuid5(NAMESPACE_URL, lake.root).hex}")

    @cached_property
    def staging(self) -> Database:
        return Database(self.lake, f"{self.database.name}_staging")

    def register_silver(self, tables: Mapping[Feed, Table]) -> None:
        """Register each feed's silver table in the catalog. This is idempotent."""
        for feed, table in tables.items():
            self.database.register(feed.table, table)

    def register_gold(self, table: Table) -> None:
        """Point the gold catalog entry at the given streaming or rebuilt table."""
        self.database.repoint(GOLD_TABLE, table)

    def describe(self) -> DataFrame:
        """Return one summary row per catalog table, computed by reading the table by name."""

        def summarize_table(name: str, table_type: str) -> DataFrame:
            df = self.database.read(name)
            event_time = col("event_time") if "event_time" in df.columns else lit(None)
            return df.agg(
                lit(name).alias("table_name"),
                lit(table_type == "EXTERNAL").alias("is_external"),
                lit(",".join(df.columns)).alias("column_names"),
                count("*").alias("row_count"),
                F.max(event_time.cast("timestamp")).alias("newest_event_time"),
            )

        logger.info(
            "databases in the catalog: %s", ", ".join(list_databases(self.lake.spark))
        )
        return union_all(
            summarize_table(entry.name, entry.tableType)
            for entry in self.database.entries()
        )

    def dictionary(self) -> DataFrame:
        """Return a data dictionary with the catalog metadata and null count of every column."""
        catalog = self.lake.spark.catalog

        def describe_columns(table: CatalogEntry) -> DataFrame:
            column_structs = [
                struct(
                    lit(table.name).alias("table_name"),
                    lit(column.name).alias("column_name"),
                    lit(column.dataType).alias("data_type"),
                    lit(table.description).cast("string").alias("table_description"),
                    lit(column.description).cast("string").alias("column_description"),
                    count("*").alias("row_count"),
                    count_if(isnull(sql_name(column.name))).alias("null_count"),
                )
                for column in catalog.listColumns(self.database.qualified(table.name))
            ]
            column_stats = self.database.read(table.name).agg(
                array(*column_structs).alias("columns")
            )
            return column_stats.select(inline("columns"))

        return union_all(map(describe_columns, self.database.entries()))

    def stage(self, model: StagingModel, by_path: Table | None = None) -> DataFrame:
        """Create a model's staging view over its registered source, or over ``by_path`` if given."""
        relation = self.database.qualified(model.feed.table)
        if by_path is not None:
            # A view over a raw path relies on schema inference, which fails on an empty directory.
            self.staging.repoint(f"{model.name}_files", by_path)
            relation = self.staging.qualified(f"{model.name}_files")
        return self.staging.materialize_view(model.name, model.sql(relation))

    def derive_view(
        self, name: str, source_table: str, column: str, value: str
    ) -> DataFrame:
        """Create a view of the rows in ``source_table`` where ``column`` equals ``value``."""
        relation = self.database.qualified(source_table)
        query = f"SELECT * FROM {relation} WHERE {sql_name(column)} = {to_sql_literal(value)}"
        return self.database.materialize_view(name, query)

    def build_and_test(self) -> DataFrame:
        """Create all staging views, run their primary key tests, and store the results."""
        views = [(model, self.stage(model)) for model in STAGING_MODELS]
        test_results = union_all(
            check_primary_key(view, column).select(
                lit(model.name).alias("model_name"), "*"
            )
            for model, view in views
            for column in model.tested_columns
        )
        return self.lake.publish("audits/staging_tests", test_results).read()

    def freshness(
        self, now: datetime, limits: FreshnessLimits = FreshnessLimits()
    ) -> DataFrame:
        """Check the freshness of the registered silver and gold tables against ``limits``."""
        sources = [("silver", feed.table, "event_time") for feed in FEEDS]
        return union_all(
            check_table_freshness(
                self.database.read(name), time_column, now, limits
            ).select(lit(layer).alias("layer"), lit(name).alias("table_name"), "*")
            for layer, name, time_column in [
                *sources,
                ("gold", GOLD_TABLE, "window_end"),
            ]
        )
