"""Data checks and cleanup for the bucket collection and the sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart import schemas
from docmart.functions.numeric import is_plain_decimal, parse_plain_decimal
from docmart.operators.nested import record_count


def transaction_count_check(docs: DataFrame) -> DataFrame:
    """Documents whose stated count is null or differs from their array size."""
    actual = F.coalesce(record_count(), F.lit(0)).cast(T.LongType())
    return (
        docs.select("_id", "account_id", "transaction_count", actual.alias("actual_count"))
        .where(F.col("transaction_count").isNull() | (F.col("transaction_count") != F.col("actual_count")))
    )


def positioned_records(docs: DataFrame, columns: list[str], fields: list[str]) -> DataFrame:
    """Each element's ``fields`` (as ``_record``) with its 1-based ``position``
    and the parent ``columns``; only those element fields are read."""
    narrowed = F.arrays_zip(*[F.col(f"{schemas.RECORD_PATH}.{f}").alias(f) for f in fields])
    return docs.select(*columns, F.posexplode(narrowed).alias("_pos", "_record")).select(
        *columns, (F.col("_pos") + 1).cast(T.IntegerType()).alias("position"), "_record"
    )


def bucket_date_check(docs: DataFrame) -> DataFrame:
    """Elements whose date is null or outside the bucket, or whose bucket has bad bounds.

    ``reason`` is the first that applies: no_bounds, reversed, no_date, outside.
    """
    start, end = F.col("bucket_start_date"), F.col("bucket_end_date")
    date = F.col("_record.date")
    reason = (
        F.when(start.isNull() | end.isNull(), "no_bounds")
        .when(end < start, "reversed")
        .when(date.isNull(), "no_date")
        .when((date < start) | (date > end), "outside")
    )
    return (
        positioned_records(docs, ["_id", "bucket_start_date", "bucket_end_date"], ["date"])
        .select("_id", "position", date.alias("date"), "bucket_start_date", "bucket_end_date", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def unparseable_prices(docs: DataFrame) -> DataFrame:
    """Elements whose non-null price or total is not a plain decimal."""
    price, total = F.col("_record.price"), F.col("_record.total")
    bad = (price.isNotNull() & ~is_plain_decimal(price)) | (total.isNotNull() & ~is_plain_decimal(total))
    return positioned_records(docs, ["_id"], ["price", "total"]).where(bad).select(
        "_id", "position", price.alias("price"), total.alias("total")
    )


def typed_facts(facts: DataFrame) -> DataFrame:
    """Fact rows with exact ``price_value`` and ``total_value`` parsed from text."""
    return facts.withColumns(
        {
            "price_value": parse_plain_decimal(F.col("price")),
            "total_value": parse_plain_decimal(F.col("total")),
        }
    )


def product_key_conflicts(product: DataFrame) -> DataFrame:
    """Product ids held by two or more rows, with how the copies differ.

    Rows are first collapsed per (id, whole row), null-safe, so the second
    aggregate sees one row per distinct product row.
    """
    cols = ["product_id", "product_name", "retail_price", "product_class_id"]
    per_row = product.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("product_id")
        .agg(
            F.sum("n").cast(T.LongType()).alias("copies"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("retail_price").alias("distinct_prices"),
        )
        .where(F.col("copies") >= 2)
    )


def unmatched_sales(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Sale lines whose product id is null or unknown, summarized per product id.

    Sales are aggregated per id first (a hot id collapses map-side), and only
    the per-id summaries meet the product ids in an anti join.
    """
    per_id = sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.min("sold_at").alias("first_sold"),
        F.max("sold_at").alias("last_sold"),
    )
    known = product.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return per_id.join(known, "product_id", "left_anti").select(
        "product_id", "lines", "units", "first_sold", "last_sold"
    )


def dedupe_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key, for tables where rows sharing a key are identical copies."""
    return df.dropDuplicates([key])
