"""Streaming sources over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from docmart import schemas, session, storage


def table_stream(
    spark: SparkSession,
    tables_dir: str,
    table: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream the files of one table of a tables folder.

    A table stored as a folder is streamed as it is; a table stored as one
    file is streamed from the tables folder filtered to that file name. New
    files are picked up as they arrive. A backlog is taken in batches of
    ``max_files_per_trigger`` files, which bounds what a merge holds at a time.
    """
    schema = schema or schemas.TABLES[table]
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    path = session.table_path(tables_dir, table)
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(tables_dir)


# Layout version of stream checkpoints and stored tables; a new layout starts
# from fresh folders instead of reading state written by an older one.
STATE_LAYOUT = "v5"


def job_home(spark: SparkSession, job: str, tables_dir: str, table: str) -> str:
    """Work folder of a streaming job reading one table of a tables folder.

    Keyed by the input folder so two inputs never share a checkpoint. A stream
    never rereads a file it has seen, so a table stored as one file is also keyed
    by that file's length and time: once it is replaced, the job starts anew.
    """
    keep_state_on_disk(spark)
    path = session.table_path(tables_dir, table)
    version = "" if storage.is_dir(spark, path) else storage.version_of(spark, path)
    return session.work_path(spark, "streams", STATE_LAYOUT, job, session.input_tag(tables_dir), version).rstrip("/")


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams started from now on keep their state in RocksDB: sets of seen
    ids grow with the input and would fill the executors' memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(name, session.DEFAULT_CONF[name])
