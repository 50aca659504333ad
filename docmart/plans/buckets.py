"""Jobs over the bucket collection (``txn_buckets``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart import schemas, session, storage
from docmart.operators import checks, nested, overlaps, portfolio, prices, trading
from docmart.plans.etl import Warehouse, load_dim_fact, run_etl
from docmart.sources import documents, warehouse

TABLE = "txn_buckets"


def buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bucket collection under its declared schema (fails on a type mismatch)."""
    return documents.read_documents(spark, session.table_path(tables_dir, TABLE))


def flat_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat table: one row per transaction with its five bucket fields."""
    return nested.flatten_records(buckets(spark, tables_dir))


def read_bucket_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's parent fields and array size (null for a null array)."""
    return buckets(spark, tables_dir).select(*schemas.PARENT_COLUMNS, nested.record_count().alias("n_transactions"))


def flatten_bucket_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction with its five bucket fields."""
    return flat_transactions(spark, tables_dir)


def align_flat_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows in the fixed column list, ``currency`` added as a null string."""
    return nested.align_columns(flat_transactions(spark, tables_dir), schemas.FLAT_COLUMNS + ["currency"])


def flat_lake_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flat table to the lake, replacing the old copy, and read it back."""
    path = session.job_path(spark, "flat_lake_roundtrip", tables_dir, "lake")
    documents.write_lake(flat_transactions(spark, tables_dir), path)
    return documents.read_lake(spark, path)


def dim_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension rows, one per transaction (not deduplicated)."""
    return nested.dimension_rows(buckets(spark, tables_dir))


def dim_table_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dimension row per bucket holding a transaction (bucket ids are unique)."""
    return nested.distinct_dimension(buckets(spark, tables_dir), unique_ids=True)


def fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows: bucket id and the six transaction fields, unchanged."""
    return nested.fact(flat_transactions(spark, tables_dir))


def first_three_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bucket with its first three transactions in stored order."""
    return nested.first_records(buckets(spark, tables_dir), 3)


def first_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bucket with its first transaction and that element's field names."""
    return nested.first_record(buckets(spark, tables_dir))


def collection_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per column of the collection: type, position, row and column counts."""
    return nested.shape(buckets(spark, tables_dir))


def preview_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five buckets with the smallest ids, in id order."""
    return nested.preview(buckets(spark, tables_dir), ["_id"], 5)


def stage_dim_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage table_DIM and table_FACT in a new run folder; report rows and ids read back."""
    flat = flat_transactions(spark, tables_dir)
    staged = documents.stage_tables(
        {"table_DIM": nested.dimension(flat), "table_FACT": nested.fact(flat)},
        session.new_run_path(spark, "jobs", "stage_dim_fact", session.input_tag(tables_dir), "staging"),
    )
    parts = [
        spark.read.parquet(path).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct("_id").alias("distinct_ids")
        ).select(F.lit(name).alias("table_name"), "row_count", "distinct_ids")
        for name, path in staged.items()
    ]
    return parts[0].unionByName(parts[1])


def truncate_load_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace transactions_FACT with staged fact rows; return the table as loaded."""
    wh = Warehouse.for_job(spark, "fact_load", tables_dir)
    staging = f"{wh.staging_root}/run-{uuid.uuid4().hex}"
    staged = documents.stage_tables({"table_FACT": nested.fact(flat_transactions(spark, tables_dir))}, staging)
    warehouse.ensure_database(spark, wh.database, wh.database_path)
    warehouse.truncate_load(
        spark.read.parquet(staged["table_FACT"]), wh.database, schemas.FACT_TABLE, wh.table_path(schemas.FACT_TABLE)
    )
    storage.delete(spark, staging)
    return spark.table(warehouse.qualified(wh.database, schemas.FACT_TABLE))


def declared_schema_load_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load transactions_DIM under its declared schema (account id as text)."""
    wh = Warehouse.for_job(spark, "declared_load", tables_dir)
    warehouse.ensure_database(spark, wh.database, wh.database_path)
    warehouse.load_declared(
        nested.dimension_rows(buckets(spark, tables_dir)),
        wh.database,
        schemas.DIM_TABLE,
        schemas.DIM_DECLARED,
        wh.table_path(schemas.DIM_TABLE),
    )
    return spark.table(warehouse.qualified(wh.database, schemas.DIM_TABLE))


def load_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both tables, then count each one as stored."""
    wh = Warehouse.for_job(spark, "audit_load", tables_dir)
    staging = f"{wh.staging_root}/run-{uuid.uuid4().hex}"
    load_dim_fact(spark, flat_transactions(spark, tables_dir), wh, staging)
    storage.delete(spark, staging)
    return warehouse.row_counts(spark, wh.database, [schemas.DIM_TABLE, schemas.FACT_TABLE])


def bucket_etl_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full-refresh ETL of the bucket collection; loaded row counts."""
    return run_etl(spark, buckets(spark, tables_dir), Warehouse.for_job(spark, "bucket_etl", tables_dir))


def transaction_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets whose stated transaction count is missing or wrong."""
    return checks.transaction_count_check(buckets(spark, tables_dir))


def bucket_date_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions dated outside their bucket, undated, or in a bucket with bad bounds."""
    return checks.bucket_date_check(buckets(spark, tables_dir))


def unparseable_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose price or total text is not a plain decimal."""
    return checks.unparseable_prices(buckets(spark, tables_dir))


def typed_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with price and total also parsed into exact decimals."""
    return checks.typed_facts(nested.fact(flat_transactions(spark, tables_dir)))


def daily_symbol_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades and buy and sell amounts per UTC day and symbol."""
    return trading.daily_symbol_volume(buckets(spark, tables_dir))


def account_symbol_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units bought, sold and net per account and symbol."""
    return trading.account_symbol_positions(buckets(spark, tables_dir))


def account_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets, transactions and first and last trade per account."""
    return trading.account_activity_summary(buckets(spark, tables_dir))


def top_symbols_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's two most traded symbols, ties kept."""
    return trading.top_symbols_per_account(buckets(spark, tables_dir))


def approx_accounts_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct accounts and exact trade count per symbol."""
    return trading.approx_accounts_per_symbol(buckets(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per symbol."""
    return trading.approx_amount_quantiles(buckets(spark, tables_dir))


def yearly_realized_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and proceeds of units bought and sold, first in, first out, per account, symbol and year."""
    return portfolio.realized_gains(buckets(spark, tables_dir))


def monthly_account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end value of each account's holdings at latest traded prices."""
    return portfolio.monthly_statements(buckets(spark, tables_dir))


def trade_price_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade's price beside the latest earlier price of its symbol in any account."""
    return prices.price_moves(buckets(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades whose price lies far from the median of their symbol."""
    return prices.price_outliers(buckets(spark, tables_dir))


def overlapping_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets whose date range overlaps others of the same account."""
    return overlaps.overlapping_buckets(buckets(spark, tables_dir))


def symbols_traded_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of symbols that at least half of the accounts trade."""
    return trading.symbols_together(buckets(spark, tables_dir))


def misplaced_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades dated outside their own bucket, each with the bucket it belongs in."""
    return overlaps.misplaced_trades(buckets(spark, tables_dir))


def symbol_return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the monthly returns of every two symbols move together."""
    return prices.return_correlation(buckets(spark, tables_dir))
