"""Streaming jobs over sale lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from docmart import session, storage
from docmart.operators import ranking
from docmart.operators.trading import utc_day
from docmart.streaming import tables
from docmart.streaming.source import job_home, table_stream


TOP_PRODUCTS = T.StructType(
    [
        T.StructField("product_class_name", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("sales_value", ranking.VALUE),
    ]
)


def start_top_products(
    spark: SparkSession,
    sales_stream: DataFrame,
    product: DataFrame,
    product_class: DataFrame,
    home: str,
    k: int = 2,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the top ``k`` products per class current as sale lines stream in.

    The stream keeps one running unit sum per product id in the state store
    (bounded by the number of products, not lines). After each batch the
    ranking over the static product tables is recomputed and written as a
    new version of the result (``result/batch=<id>``); readers take the
    newest committed version, so they never see a half-written one. Older
    versions written by this run are then removed.
    """
    units = ranking.units_by_product(sales_stream)
    written: list[str] = []

    def rewrite(batch: DataFrame, batch_id: int) -> None:
        path = f"{home}/result/batch={batch_id}"
        ranking.top_products_from_units(batch, product, product_class, k).write.mode("overwrite").parquet(path)
        for old in [p for p in written if p != path]:
            storage.delete(spark, old)
            written.remove(old)
        if path not in written:
            written.append(path)

    writer = (
        units.writeStream.outputMode("complete")
        .foreachBatch(rewrite)
        .option("checkpointLocation", f"{home}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_top_products_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the top-products stream over the sale lines available now; read the stored result."""
    home = job_home(spark, "top_products_by_class", tables_dir, "sale_transaction")
    q = start_top_products(
        spark,
        table_stream(spark, tables_dir, "sale_transaction"),
        session.read_table(spark, tables_dir, "product"),
        session.read_table(spark, tables_dir, "product_class"),
        home,
    )
    q.awaitTermination()
    return latest_result(spark, home).orderBy(F.asc_nulls_first("product_class_name"), F.desc_nulls_last("sales_value"))


def latest_result(spark: SparkSession, home: str) -> DataFrame:
    """The newest committed result version of a top-products stream."""
    versions = sorted(
        (int(n.split("=", 1)[1]) for n in storage.child_names(spark, f"{home}/result") if n.startswith("batch=")),
        reverse=True,
    )
    for v in versions:
        path = f"{home}/result/batch={v}"
        if storage.exists(spark, f"{path}/_SUCCESS"):
            return spark.read.parquet(path)
    return spark.createDataFrame([], TOP_PRODUCTS)


DAILY_UNITS = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("units", T.LongType()),
    ]
)


def start_daily_product_units(
    spark: SparkSession, sales_stream: DataFrame, home: str, available_now: bool = True
) -> StreamingQuery:
    """Running lines and units per UTC day and product, resent lines counted once.

    Lines are deduplicated by ``sale_id`` in the state store with no
    watermark, so no line is ever dropped for lateness; a late line updates
    its own day. Each batch stores the rows that it changed.
    """
    daily = (
        sales_stream.dropDuplicates(["sale_id"])
        .where(F.col("sold_at").isNotNull())
        .groupBy(utc_day(F.col("sold_at")).alias("sale_date"), "product_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(batch, f"{home}/table", batch_id)

    writer = daily.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", f"{home}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_product_units_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily units stream over the sale lines available now; read the stored table."""
    home = job_home(spark, "daily_product_units", tables_dir, "sale_transaction")
    start_daily_product_units(spark, table_stream(spark, tables_dir, "sale_transaction"), home).awaitTermination()
    return stored_daily_units(spark, home)


def stored_daily_units(spark: SparkSession, home: str) -> DataFrame:
    """The latest row of every day and product."""
    stored = tables.read_batches(spark, f"{home}/table", DAILY_UNITS)
    return tables.newest(stored, ["sale_date", "product_id"]).select(*DAILY_UNITS.fieldNames())
