"""Declared schemas of the bucket collection and the warehouse tables."""

from pyspark.sql import types as T

# One trade inside a bucket document.
TRANSACTION = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("amount", T.LongType()),
        T.StructField("transaction_code", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("total", T.StringType()),
    ]
)

# One account time bucket: five parent fields and the array of trades.
BUCKET = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("bucket_start_date", T.TimestampType()),
        T.StructField("bucket_end_date", T.TimestampType()),
        T.StructField("transactions", T.ArrayType(TRANSACTION)),
    ]
)

PARENT_COLUMNS = ["_id", "account_id", "transaction_count", "bucket_start_date", "bucket_end_date"]
RECORD_PATH = "transactions"
CHILD_COLUMNS = [f.name for f in TRANSACTION.fields]
FLAT_COLUMNS = PARENT_COLUMNS + CHILD_COLUMNS

# Dimension and fact projections of the flat table.
DIM_COLUMNS = list(PARENT_COLUMNS)
FACT_COLUMNS = ["_id"] + CHILD_COLUMNS

# Declared warehouse schema of the dimension: account id is text there.
DIM_DECLARED = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("bucket_start_date", T.TimestampType()),
        T.StructField("bucket_end_date", T.TimestampType()),
    ]
)

FACT_DECLARED = T.StructType(
    [T.StructField("_id", T.StringType())] + [T.StructField(f.name, f.dataType) for f in TRANSACTION.fields]
)

DIM_TABLE = "transactions_DIM"
FACT_TABLE = "transactions_FACT"

# Change feed of the bucket collection.
BUCKET_CHANGE = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("cluster_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("operation_type", T.StringType()),
        T.StructField("document_key", T.StringType()),
        T.StructField("full_document", BUCKET),
    ]
)

EXPORT_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

SALE = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("sold_at", T.TimestampType()),
    ]
)

PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("retail_price", T.DecimalType(18, 2)),
        T.StructField("product_class_id", T.LongType()),
    ]
)

PRODUCT_CLASS = T.StructType(
    [
        T.StructField("product_class_id", T.LongType()),
        T.StructField("product_class_name", T.StringType()),
    ]
)

TEXT_SOURCE = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

# Declared schema of every table in a tables folder, by table name.
TABLES = {
    "txn_buckets": BUCKET,
    "bucket_export": EXPORT_LINE,
    "bucket_changes": BUCKET_CHANGE,
    "bucket_changes_burst": BUCKET_CHANGE,
    "sale_transaction": SALE,
    "product": PRODUCT,
    "product_class": PRODUCT_CLASS,
    "text_sources": TEXT_SOURCE,
}
