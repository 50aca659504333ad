"""Jobs over the sales tables (``sale_transaction``, ``product``, ``product_class``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart import session
from docmart.operators import checks, profiles, ranking, trading
from docmart.session import read_table


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sale_transaction")


def _product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product")


def _product_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_class")


def top_products_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top two products by sales value per class name, ties kept."""
    return ranking.top_products(
        _sales(spark, tables_dir), _product(spark, tables_dir), _product_class(spark, tables_dir), k=2
    )


def line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale line with its product rows and price x quantity."""
    return ranking.line_revenue(_sales(spark, tables_dir), _product(spark, tables_dir))


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales value per product class id and exact product name."""
    return ranking.product_sales(_sales(spark, tables_dir), _product(spark, tables_dir))


def product_sales_with_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product sales values with every matching class row's name."""
    return ranking.attach_class(product_sales(spark, tables_dir), _product_class(spark, tables_dir))


def rank_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product name ranked within its class name by sales value."""
    return ranking.rank_products(product_sales_with_class(spark, tables_dir))


def unmatched_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale lines with a null or unknown product id, summarized per id."""
    return checks.unmatched_sales(_sales(spark, tables_dir), _product(spark, tables_dir))


def dedupe_sale_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sale id (resent lines are identical copies)."""
    return checks.dedupe_by_key(_sales(spark, tables_dir), "sale_id")


def product_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids held by more than one product row."""
    return checks.product_key_conflicts(_product(spark, tables_dir))


def frequent_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least one percent of all sale lines."""
    return trading.frequent_products(_sales(spark, tables_dir))


def monthly_class_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales value per class name and month, with the change from the month before."""
    return trading.monthly_trend(_sales(spark, tables_dir), _product(spark, tables_dir), _product_class(spark, tables_dir))


def product_value_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products graded by their part in total sales value."""
    return ranking.value_grades(_sales(spark, tables_dir), _product(spark, tables_dir))


def sales_value_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sample of sale lines per product class that estimates sales totals."""
    return ranking.value_sample(_sales(spark, tables_dir), _product(spark, tables_dir))


def yearly_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every column of the sale lines per year and overall, merged from the
    stored profiles of the monthly loads."""
    sales = _sales(spark, tables_dir)
    values = {c: F.unix_micros(c) if c == "sold_at" else F.col(c) for c in ["sale_id", "product_id", "quantity", "sold_at"]}
    path = session.new_run_path(spark, "sales-profiles")
    profiles.store_profiles(sales, values, F.trunc(trading.utc_day(F.col("sold_at")), "month"), path)
    return profiles.yearly_profiles(profiles.read_profiles(spark, path), {"p50": 0.5, "p90": 0.9, "p99": 0.99})
