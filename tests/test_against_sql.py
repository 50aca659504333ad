"""Each job with expected-result SQL gives the same rows as that SQL run in DuckDB."""

import pytest

from docmart.plans import buckets, changes, sales, text
from docmart.streaming import changes as change_streams
from docmart.streaming import sales as sales_streams
from docmart.plans.sql import oracle_queries
from tests.conftest import assert_same_rows, data_dir, duck

JOBS = {
    "top_products_by_class": sales.top_products_by_class,
    "line_revenue": sales.line_revenue,
    "product_sales": sales.product_sales,
    "product_sales_with_class": sales.product_sales_with_class,
    "rank_products": sales.rank_products,
    "unmatched_sales": sales.unmatched_sales,
    "dedupe_sale_transaction": sales.dedupe_sale_transaction,
    "product_key_conflicts": sales.product_key_conflicts,
    "read_bucket_documents": buckets.read_bucket_documents,
    "flatten_bucket_transactions": buckets.flatten_bucket_transactions,
    "align_flat_columns": buckets.align_flat_columns,
    "flat_lake_roundtrip": buckets.flat_lake_roundtrip,
    "dim_table": buckets.dim_table,
    "dim_table_distinct": buckets.dim_table_distinct,
    "fact_table": buckets.fact_table,
    "truncate_load_fact": buckets.truncate_load_fact,
    "declared_schema_load_dim": buckets.declared_schema_load_dim,
    "first_three_transactions": buckets.first_three_transactions,
    "preview_buckets": buckets.preview_buckets,
    "transaction_count_check": buckets.transaction_count_check,
    "bucket_date_check": buckets.bucket_date_check,
    "unparseable_prices": buckets.unparseable_prices,
    "daily_symbol_volume": buckets.daily_symbol_volume,
    "account_symbol_positions": buckets.account_symbol_positions,
    "account_activity_summary": buckets.account_activity_summary,
    "top_symbols_per_account": buckets.top_symbols_per_account,
    "stage_dim_fact": buckets.stage_dim_fact,
    "load_audit_counts": buckets.load_audit_counts,
    "bucket_etl_full_refresh": buckets.bucket_etl_full_refresh,
    "late_change_events": changes.late_change_events,
    "read_text_files": text.read_text_files,
    "text_tabs_to_marker": text.text_tabs_to_marker,
    "text_space_runs": text.text_space_runs,
    "text_remove_spaces": text.text_remove_spaces,
    "text_length": text.text_length,
    "text_strip": text.text_strip,
    "count_non_space": text.count_non_space,
    "text_interleave_marker": text.text_interleave_marker,
    "frequent_products": sales.frequent_products,
    "collection_shape": buckets.collection_shape,
    "first_transaction": buckets.first_transaction,
    "stream_top_products_by_class": sales_streams.stream_top_products_by_class,
    "daily_product_units_stream": sales_streams.daily_product_units_stream,
    "hourly_change_counts": change_streams.hourly_change_counts,
    "bucket_change_upsert": change_streams.bucket_change_upsert,
    "fact_incremental_merge": change_streams.fact_incremental_merge,
    "trade_price_moves": buckets.trade_price_moves,
    "overlapping_buckets": buckets.overlapping_buckets,
    "misplaced_trades": buckets.misplaced_trades,
    "product_value_grades": sales.product_value_grades,
    "bucket_version_history": change_streams.bucket_version_history,
}

SQL = oracle_queries()


def test_every_sql_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(set(SQL) & set(JOBS)))
def test_job_matches_sql(spark, name, tables):
    folder = data_dir(tables)
    expected = duck(folder).execute(SQL[name]).fetchall()
    df = JOBS[name](spark, folder)
    actual = df.collect()
    assert_same_rows(actual, expected, name)
