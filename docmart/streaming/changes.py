"""Streaming jobs over the change feed of the bucket collection.

Change events apply per document key in (cluster_time, change_id) order whatever
their arrival order. Each stored row remembers the event that set it, so a late
event only wins when it is newer, and a replayed event changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docmart import schemas, session
from docmart.operators import changes
from docmart.streaming import tables
from docmart.streaming.source import job_home, table_stream

def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


# ---------------------------------------------------------------- hourly counts


def start_hourly_change_counts(
    spark: SparkSession, change_stream: DataFrame, home: str, available_now: bool = True
) -> StreamingQuery:
    """Distinct events per UTC hour of cluster_time and operation, late events included.

    Copies of an event are dropped in the state store by ``change_id``; only
    the three fields the counts need are kept there, never whole documents. No
    watermark is set: arrival order is not guaranteed, and a watermark would
    drop events that arrive out of order. The dedup state therefore grows
    with the number of events; use the RocksDB state store provider at scale.
    Each batch stores the hours whose counts it changed, so a late event updates
    its own hour.
    """
    counts = (
        change_stream.select("change_id", "cluster_time", "operation_type")
        .dropDuplicates(["change_id"])
        .groupBy(F.window("cluster_time", "1 hour").alias("w"), "operation_type")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "operation_type", "events")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(batch, f"{home}/table", batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", f"{home}/checkpoint")
    return _trigger(writer, available_now).start()


HOURLY = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("operation_type", T.StringType()),
        T.StructField("events", T.LongType()),
    ]
)


def stored_hourly_counts(spark: SparkSession, home: str) -> DataFrame:
    """The latest count of every hour and operation."""
    stored = tables.read_batches(spark, f"{home}/table", HOURLY)
    return tables.newest(stored, ["window_start", "operation_type"]).select(*HOURLY.fieldNames())


def hourly_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the hourly-counts stream over the events available now; read the stored counts."""
    home = job_home(spark, "hourly_change_counts", tables_dir, "bucket_changes")
    start_hourly_change_counts(spark, table_stream(spark, tables_dir, "bucket_changes"), home).awaitTermination()
    return stored_hourly_counts(spark, home)


# ------------------------------------------------------------ collection upsert

_DOC_COLS = schemas.BUCKET.fieldNames()

# The event that set a row; null for rows from before the first event.
_EVENT = [T.StructField("event_time", T.TimestampType()), T.StructField("event_id", T.LongType())]
COLLECTION_STORED = T.StructType(schemas.BUCKET.fields + _EVENT + [T.StructField("deleted", T.BooleanType())])
# Fact rows, and one row without a trade for each document that has none.
FACTS_STORED = T.StructType(schemas.FACT_DECLARED.fields + _EVENT + [T.StructField("is_empty", T.BooleanType())])


def collection_rows(docs: DataFrame) -> DataFrame:
    """Stored collection rows for documents not set by any event yet."""
    return docs.select(
        *_DOC_COLS, *[F.lit(None).cast(f.dataType).alias(f.name) for f in _EVENT], F.lit(False).alias("deleted")
    )


def event_rows(events: DataFrame) -> DataFrame:
    """Stored collection rows for each key's last effective event in ``events``."""
    return changes.last_effective_events(events).select(
        *changes.document_columns(F.col("doc"), F.col("document_key")),
        F.col("event_at.cluster_time").alias("event_time"),
        F.col("event_at.change_id").alias("event_id"),
        "deleted",
    )


def _seed(spark: SparkSession, rows: DataFrame, path: str) -> None:
    if not tables.is_seeded(spark, path):
        tables.write_batch(rows, path, tables.SEED)


def start_bucket_change_upsert(
    spark: SparkSession, change_stream: DataFrame, docs: DataFrame, home: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the collection current by merging the change stream into it by ``_id``.

    Each batch stores the documents it changes. Readers take a document's last event
    by source time, so one that arrives late, or twice, undoes nothing.
    """
    _seed(spark, collection_rows(docs), f"{home}/collection")

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(event_rows(batch), f"{home}/collection", batch_id)

    writer = change_stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{home}/checkpoint")
    return _trigger(writer, available_now).start()


def current_collection(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored collection: documents as their last event left them."""
    stored = tables.read_batches(spark, table_path, COLLECTION_STORED)
    changed = tables.newest(stored.where(F.col(tables.BATCH) > tables.SEED), ["_id"], F.struct("event_time", "event_id"))
    unchanged = stored.where(F.col(tables.BATCH) == tables.SEED).join(changed.select("_id"), "_id", "left_anti")
    return unchanged.unionByName(changed.where("NOT deleted")).select(*_DOC_COLS)


def bucket_change_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the change upsert over the events available now; read the current collection."""
    home = job_home(spark, "bucket_change_upsert", tables_dir, "bucket_changes")
    start_bucket_change_upsert(
        spark,
        table_stream(spark, tables_dir, "bucket_changes"),
        session.read_table(spark, tables_dir, "txn_buckets"),
        home,
    ).awaitTermination()
    return current_collection(spark, f"{home}/collection")


# ---------------------------------------------------------------- fact merge


def fact_rows(documents: DataFrame) -> DataFrame:
    """Stored fact rows of stored collection rows: one per trade, and one for a document
    that is deleted or has none, which tells readers that its earlier rows are gone."""
    trades = F.when(~F.col("deleted"), F.col(schemas.RECORD_PATH))
    is_empty = F.coalesce(F.size(trades), F.lit(0)) <= 0
    rows = documents.select(
        "_id", "event_time", "event_id", F.explode_outer(trades).alias("t"), is_empty.alias("is_empty")
    )
    return rows.select("_id", "t.*", "event_time", "event_id", "is_empty").select(*FACTS_STORED.fieldNames())


def start_fact_incremental_merge(
    spark: SparkSession, change_stream: DataFrame, docs: DataFrame, home: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the collection and its fact table in step with the change stream.

    Each batch stores the fact rows of the documents it changes, and no others.
    """
    _seed(spark, collection_rows(docs), f"{home}/collection")
    _seed(spark, fact_rows(collection_rows(docs)), f"{home}/facts")

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = event_rows(batch).persist()
        tables.write_batch(rows, f"{home}/collection", batch_id)
        tables.write_batch(fact_rows(rows), f"{home}/facts", batch_id)
        rows.unpersist()

    writer = change_stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{home}/checkpoint")
    return _trigger(writer, available_now).start()


def current_facts(spark: SparkSession, fact_path: str) -> DataFrame:
    """The stored fact rows of every document's last event."""
    stored = tables.read_batches(spark, fact_path, FACTS_STORED)
    changed = stored.where(F.col(tables.BATCH) > tables.SEED)
    # An event that was delivered twice may stand in two batches.
    version = ["event_time", "event_id", tables.BATCH]
    last = changed.groupBy("_id").agg(F.max(F.struct(*version)).alias("last")).select("_id", "last.*")
    unchanged = stored.where(F.col(tables.BATCH) == tables.SEED).join(last.select("_id"), "_id", "left_anti")
    now = unchanged.unionByName(changed.join(last, ["_id", *version], "left_semi"))
    return now.where("NOT is_empty").select(*schemas.FACT_COLUMNS)


def fact_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the fact merge over the events available now; read the current fact table."""
    home = job_home(spark, "fact_incremental_merge", tables_dir, "bucket_changes")
    start_fact_incremental_merge(
        spark,
        table_stream(spark, tables_dir, "bucket_changes"),
        session.read_table(spark, tables_dir, "txn_buckets"),
        home,
    ).awaitTermination()
    return current_facts(spark, f"{home}/facts")


# ------------------------------------------------------------ version history

VERSION = T.StructType(
    [
        T.StructField("document_key", T.StringType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("transaction_count", T.LongType()),
    ]
)
_OPENED = ["document_key", "change_id", "valid_from", "account_id", "transaction_count"]
EVENTS_STORED = T.StructType([VERSION[c] for c in _OPENED] + [T.StructField("is_delete", T.BooleanType())])
MINUTE_US = 60_000_000


def start_bucket_version_history(
    spark: SparkSession, change_stream: DataFrame, home: str, available_now: bool = True
) -> StreamingQuery:
    """Keep a history of document versions.

    Each batch stores the versions that its events open, and its deletes. A version
    ends where the document's next one begins, which readers work out, so a batch costs
    the same however long a document's history is.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        op, doc = F.col("operation_type"), F.col("full_document")
        opened = batch.where(changes.is_effective(op, doc)).select(
            "document_key", "change_id", F.col("cluster_time").alias("valid_from"), doc["account_id"].alias("account_id"),
            doc["transaction_count"].alias("transaction_count"), (op == "delete").alias("is_delete"),
        )
        tables.write_batch(opened.distinct(), f"{home}/events", batch_id)

    writer = change_stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{home}/checkpoint")
    return _trigger(writer, available_now).start()


def stored_versions(spark: SparkSession, home: str) -> DataFrame:
    """Every version with its validity interval; events delivered twice count once."""
    events = tables.read_batches(spark, f"{home}/events", EVENTS_STORED).drop(tables.BATCH).distinct()
    # By minutes: a document whose changes crowd into a few hours still spreads over tasks.
    closed = changes.next_time_within_key(events, "document_key", "valid_from", "change_id", "valid_to", slot_us=MINUTE_US)
    return closed.where("NOT is_delete").withColumn("is_current", F.col("valid_to").isNull()).select(*VERSION.fieldNames())


def bucket_version_history(spark: SparkSession, tables_dir: str, table: str = "bucket_changes") -> DataFrame:
    """Run the version-history stream over the events available now; read the versions."""
    home = job_home(spark, f"version_history_{table}", tables_dir, table)
    start_bucket_version_history(spark, table_stream(spark, tables_dir, table), home).awaitTermination()
    return stored_versions(spark, home)


def bucket_version_history_burst(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version history over a feed in which one document's changes crowd into a day."""
    return bucket_version_history(spark, tables_dir, "bucket_changes_burst")
