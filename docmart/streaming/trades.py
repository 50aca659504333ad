"""Streaming jobs over the trades of the bucket collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docmart.operators import alerts
from docmart.operators.trading import trades
from docmart.streaming import tables
from docmart.streaming.source import job_home, table_stream

AMOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("at", T.LongType()),
        T.StructField("amount", T.LongType()),
    ]
)


def start_traded_amounts(
    spark: SparkSession, bucket_stream: DataFrame, home: str, available_now: bool = True
) -> StreamingQuery:
    """Store what each batch of buckets adds to an account's trades of a symbol at an instant.

    A batch that is run again after a stop replaces what it stored, so no trade is lost
    or counted twice.
    """
    dated = trades(bucket_stream, ["symbol", "date", "amount"], ["account_id"]).dropna()

    def merge(batch: DataFrame, batch_id: int) -> None:
        amounts = batch.groupBy("account_id", "symbol", F.unix_micros("date").alias("at"))
        tables.write_batch(amounts.agg(F.sum("amount").alias("amount")), f"{home}/amounts", batch_id)

    writer = dated.writeStream.foreachBatch(merge).option("checkpointLocation", f"{home}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stored_alerts(spark: SparkSession, home: str) -> DataFrame:
    """Every time a symbol entered or left its account's two most traded ones for a day
    or more, from all trades stored so far: one that arrives late corrects earlier alerts."""
    stored = tables.read_batches(spark, f"{home}/amounts", AMOUNTS)
    amounts = stored.groupBy("account_id", "symbol", "at").agg(F.sum("amount").alias("amount"))
    found = alerts.lasting_changes(alerts.top_changes(amounts))
    return found.select("account_id", "symbol", F.timestamp_micros("at").alias("changed_at"), "entered")


def top_symbol_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the stream of traded amounts over the buckets available now; report the alerts."""
    home = job_home(spark, "top_symbol_alerts", tables_dir, "txn_buckets")
    start_traded_amounts(spark, table_stream(spark, tables_dir, "txn_buckets"), home).awaitTermination()
    return stored_alerts(spark, home)
