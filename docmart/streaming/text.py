"""Streaming sanitizer: process text files as they arrive, each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docmart import storage
from docmart.plans.text import sanitize_documents
from docmart.sources.text import txt_files
from docmart.streaming.source import job_home, table_stream

SANITIZED = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("sanitized_text", T.StringType()),
        T.StructField("alphabet_count", T.LongType()),
    ]
)


def start_sanitize_stream(
    spark: SparkSession, file_stream: DataFrame, home: str, available_now: bool = True
) -> StreamingQuery:
    """Sanitize and count each arriving .txt file; append results to a Parquet table.

    The map is stateless and the file sink commits each batch exactly once
    with the checkpoint, so a restarted job neither skips nor repeats a file.
    """
    out = sanitize_documents(txt_files(file_stream)).select("source_id", "path", "sanitized_text", "alphabet_count")
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{home}/results")
        .option("checkpointLocation", f"{home}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_sanitize_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming sanitizer over the files available now; read its results."""
    home = job_home(spark, "sanitize_text_files", tables_dir, "text_sources")
    start_sanitize_stream(spark, table_stream(spark, tables_dir, "text_sources"), home).awaitTermination()
    results = f"{home}/results"
    if not storage.exists(spark, results):
        return spark.createDataFrame([], SANITIZED)
    return spark.read.schema(SANITIZED).parquet(results)
