"""Streaming ingest of Extended JSON export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docmart import schemas
from docmart.sources import export
from docmart.streaming import tables
from docmart.streaming.source import job_home, table_stream

DOCUMENT = T.StructType([T.StructField("line_id", T.LongType())] + schemas.BUCKET.fields)


def start_export_ingest(
    spark: SparkSession, line_stream: DataFrame, home: str, available_now: bool = True
) -> StreamingQuery:
    """Store parsed documents, of which readers take one per ``_id`` (smallest line
    wins), and set broken lines aside."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = export.parse_lines(batch).persist()
        broken = parsed.where(~F.col("is_document")).select("line_id", "file_name", "line")
        tables.write_batch(broken, f"{home}/quarantine", batch_id)
        tables.write_batch(export.typed_documents(parsed), f"{home}/documents", batch_id)
        parsed.unpersist()

    writer = line_stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{home}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the export ingest over the lines available now; read the stored documents."""
    home = job_home(spark, "export_ingest", tables_dir, "bucket_export")
    start_export_ingest(spark, table_stream(spark, tables_dir, "bucket_export"), home).awaitTermination()
    return ingested_documents(spark, home)


def ingested_documents(spark: SparkSession, home: str) -> DataFrame:
    """One document per ``_id``, from the first line that holds it."""
    stored = tables.read_batches(spark, f"{home}/documents", DOCUMENT)
    return tables.newest(stored, ["_id"], -F.col("line_id")).select(*DOCUMENT.fieldNames())


def quarantined_lines(spark: SparkSession, home: str) -> DataFrame:
    """Every line the ingest set aside so far."""
    return tables.read_batches(spark, f"{home}/quarantine", schemas.EXPORT_LINE).select("line_id", "file_name", "line")
