"""Spark catalog registration for external tables and views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.catalog import Table as CatalogEntry

from tapehouse.descriptions import TABLE_DESCRIPTIONS, TableDescription
from tapehouse.functions.text import sql_name, to_sql_literal
from tapehouse.sources.lakehouse import Lakehouse
from tapehouse.sources.tables import Table


def list_databases(spark: SparkSession) -> list[str]:
    return [row.namespace for row in spark.sql("SHOW DATABASES").collect()]


class Database:
    """A catalog database, created if it does not exist. All of its tables are external.

    Tables and views are created with the comments declared for them in ``TABLE_DESCRIPTIONS``.
    """

    def __init__(self, lake: Lakehouse, name: str):
        self.lake = lake
        self.spark = lake.spark
        self.name = name
        location = to_sql_literal(lake.path(f"catalog/{name}"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_name(name)} LOCATION {location}"
        )

    def qualified(self, table_name: str) -> str:
        return sql_name(self.name, table_name)

    def read(self, table_name: str) -> DataFrame:
        return self.spark.table(self.qualified(table_name))

    def entries(self) -> list[CatalogEntry]:
        """List the database's tables and views, excluding temporary views."""
        catalog_entries = self.spark.catalog.listTables(sql_name(self.name))
        return [entry for entry in catalog_entries if not entry.isTemporary]

    def register(self, name: str, table: Table) -> None:
        """Register an external table, or refresh it if it exists. No data is read or written."""
        qualified_name = self.qualified(name)
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.catalog.refreshTable(qualified_name)
        else:
            self._create(name, table)
        if table.partition_by:
            self.spark.catalog.recoverPartitions(qualified_name)

    def repoint(self, name: str, table: Table) -> None:
        """Point an external table at a new location, leaving its old data files in place."""
        qualified_name = self.qualified(name)
        if self.spark.catalog.tableExists(qualified_name):
            if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(f"{qualified_name} is not an external table")
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self.register(name, table)

    def materialize_table(self, name: str, df: DataFrame) -> DataFrame:
        """Rebuild a model as a table and read it back through the catalog."""
        self.repoint(name, self.lake.publish(f"catalog/{self.name}/{name}", df))
        return self.read(name)

    def materialize_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a model's view and read it back through the catalog."""
        metadata_ddl = ""
        if description := TABLE_DESCRIPTIONS.get(name):
            columns = self.spark.sql(query).columns
            columns_ddl = ", ".join(
                sql_name(c) + _build_comment_clause(description.columns.get(c))
                for c in columns
            )
            metadata_ddl = f"({columns_ddl}){_build_comment_clause(description.text)}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} {metadata_ddl} AS {query}"
        )
        return self.read(name)

    def _create(self, name: str, table: Table) -> None:
        description = TABLE_DESCRIPTIONS.get(name, TableDescription())
        columns_ddl = ", ".join(
            f"{sql_name(field.name)} {field.dataType.simpleString()}"
            + _build_comment_clause(description.columns.get(field.name))
            for field in table.struct
        )
        clauses = [f"USING {table.format}", f"LOCATION {to_sql_literal(table.path)}"]
        if table.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(sql_name, table.partition_by))})"
            )
        if table.options:
            options = ", ".join(
                f"{key} {to_sql_literal(value)}" for key, value in table.options.items()
            )
            clauses.append(f"OPTIONS ({options})")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({columns_ddl}) "
            f"{' '.join(clauses)}{_build_comment_clause(description.text)}"
        )


def _build_comment_clause(text: str | None) -> str:
    return f" COMMENT {to_sql_literal(text)}" if text else ""
