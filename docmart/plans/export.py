"""Jobs over Extended JSON export lines (``bucket_export``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmart import schemas, session
from docmart.plans.etl import Warehouse, run_etl
from docmart.sources import export, warehouse

TABLE = "bucket_export"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session.read_table(spark, tables_dir, TABLE)


def parse_bucket_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed documents from the export, one per id, from its first line."""
    return export.parse_export(_lines(spark, tables_dir))


def quarantine_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken lines, written to their own quarantine table and read back."""
    path = session.job_path(spark, "quarantine_export_lines", tables_dir, "quarantine")
    export.quarantine(_lines(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stringify_object_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain hex object id of every export line holding a document."""
    return export.object_ids(_lines(spark, tables_dir))


def export_etl_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the export, quarantine broken lines, then run the full-refresh ETL
    on the parsed documents; return the fact table as loaded."""
    wh = Warehouse.for_job(spark, "export_etl", tables_dir)
    lines = export.parse_lines(_lines(spark, tables_dir))
    lines.where("not is_document").select("line_id", "file_name", "line").write.mode("overwrite").parquet(
        session.job_path(spark, "export_etl", tables_dir, "quarantine")
    )
    run_etl(spark, export.first_per_id(export.typed_documents(lines)), wh)
    return spark.table(warehouse.qualified(wh.database, schemas.FACT_TABLE))


def infer_document_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field the exported documents hold and the kinds of its values, found
    from the documents alone; also writes them as a table with a column per key."""
    found = export.document_fields(_lines(spark, tables_dir))
    path = session.job_path(spark, "infer_document_schema", tables_dir, "documents")
    export.wide_documents(found).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return export.field_kinds(found)


def export_path_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of the exported documents, at any depth, with its path."""
    return export.path_values(_lines(spark, tables_dir))
