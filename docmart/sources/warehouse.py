"""Warehouse tables in the session catalog: full-replace loads and declared tables.

Tables are external. Each load writes its rows to a folder of its own and then
points the table there, so a load that fails leaves the table as it was. Folders
of earlier loads stay for readers that are still on them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def qualified(database: str, table: str) -> str:
    """Quoted ``database.table`` name."""
    return f"`{database}`.`{table}`"


def write_load(df: DataFrame, location: str) -> str:
    """Write a load's rows to a new folder under ``location`` and return it. No table
    shows them yet."""
    folder = f"{location}/load-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return folder


def show_load(spark: SparkSession, folder: str, schema: T.StructType, database: str, table: str) -> None:
    """Let a table have the rows and types of a written load, in place of its own."""
    name = qualified(database, table)
    stored = spark.read.schema(schema).parquet(folder).schema
    if spark.catalog.tableExists(name) and spark.table(name).schema == stored:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, folder, "parquet", stored)


def truncate_load(df: DataFrame, database: str, table: str, location: str) -> None:
    """Replace a table's rows and schema with ``df`` (the staged file's types win).

    The rows go to a new folder under ``location``.
    """
    show_load(df.sparkSession, write_load(df, location), df.schema, database, table)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order columns to a declared schema (bigint to decimal text, etc.)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_declared(df: DataFrame, database: str, table: str, schema: T.StructType, location: str) -> None:
    """Replace the rows of a table with a declared schema, and create it if absent.

    The table keeps its declared types: input columns are cast to them.
    """
    truncate_load(conform(df, schema), database, table, location)


def row_counts(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """(table_name, row_count) of each table, as one union of aggregates."""
    parts = [
        spark.table(qualified(database, t)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
