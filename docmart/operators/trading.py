"""Trading aggregates over the flattened transactions of the bucket collection.

All are grouped aggregates with partial (map-side) combining, so a hot
account or symbol is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart import schemas
from docmart.functions.times import slot_of
from docmart.functions.trades import trade_side
from docmart.operators.nested import record_count
from docmart.operators.ranking import top_k_per_group

# Relative standard deviation of the distinct-count sketch; 10% is 5 sigma.
DISTINCT_RSD = 0.02
# Rank accuracy of the quantile sketch: error at most 1/accuracy of the count
# (0.1%, ten times inside the 1% asked for). Sketch memory per group grows
# with the accuracy, so it is kept no finer than needed.
QUANTILE_ACCURACY = 1_000


def trades(docs: DataFrame, fields: list[str], parent: list[str] = ()) -> DataFrame:
    """Each array element as a row (repeats kept): the given element ``fields``
    and ``parent`` fields.

    The element fields are taken as separate arrays and zipped back, which lets
    the Parquet scan read only those fields of the nested records.
    """
    return docs.select(*parent, F.explode(child_fields(fields)).alias("t")).select(*parent, "t.*")


def child_fields(fields: list[str], record_path: str = schemas.RECORD_PATH) -> Column:
    """The array of records narrowed to ``fields`` (null for a null array)."""
    return F.arrays_zip(*[F.col(f"{record_path}.{f}").alias(f) for f in fields])


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(slot_of(ts).cast(T.IntegerType()))


def _side_sum(side: str) -> Column:
    return F.coalesce(
        F.sum(F.when(trade_side(F.col("transaction_code")) == side, F.col("amount"))), F.lit(0).cast(T.LongType())
    )


def daily_symbol_volume(docs: DataFrame) -> DataFrame:
    """Trades and buy and sell amounts per UTC day and symbol (dated elements only)."""
    return (
        trades(docs, ["date", "symbol", "amount", "transaction_code"])
        .where(F.col("date").isNotNull())
        .groupBy(utc_day(F.col("date")).alias("trade_date"), "symbol")
        .agg(F.count(F.lit(1)).alias("trades"), _side_sum("buy").alias("buy_amount"), _side_sum("sell").alias("sell_amount"))
    )


def account_symbol_positions(docs: DataFrame) -> DataFrame:
    """Units bought, sold and net per account and symbol."""
    return (
        trades(docs, ["symbol", "amount", "transaction_code"], ["account_id"])
        .groupBy("account_id", "symbol")
        .agg(_side_sum("buy").alias("bought"), _side_sum("sell").alias("sold"))
        .withColumn("net", F.col("bought") - F.col("sold"))
    )


def account_activity_summary(docs: DataFrame) -> DataFrame:
    """Per account: buckets, held and stated transactions, first and last trade.

    Works on whole documents: array sizes and per-array date bounds are
    computed in place, so nothing is exploded.
    """
    dates = F.col(f"{schemas.RECORD_PATH}.date")
    return docs.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("buckets"),
        F.sum(F.coalesce(record_count(), F.lit(0))).cast(T.LongType()).alias("transactions"),
        F.sum("transaction_count").alias("stated_transactions"),
        F.min(F.array_min(dates)).alias("first_trade"),
        F.max(F.array_max(dates)).alias("last_trade"),
    )


def top_symbols_per_account(docs: DataFrame, k: int = 2) -> DataFrame:
    """Each account's ``k`` symbols with the largest traded amount, ties kept."""
    traded = (
        trades(docs, ["symbol", "amount"], ["account_id"])
        .where(F.col("account_id").isNotNull() & F.col("symbol").isNotNull())
        .groupBy("account_id", "symbol")
        .agg(F.sum("amount").alias("traded"))
    )
    return top_k_per_group(traded, ["account_id"], [F.desc_nulls_last("traded")], k).select(
        "account_id", "symbol", "traded", "rank"
    )


def approx_accounts_per_symbol(docs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct accounts (HyperLogLog++) and exact trade count per symbol."""
    return (
        trades(docs, ["symbol"], ["account_id"])
        .where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            F.approx_count_distinct("account_id", rsd).alias("approx_accounts"),
            F.count(F.lit(1)).alias("n_trades"),
        )
    )


def approx_amount_quantiles(docs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of amount per symbol."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        trades(docs, ["symbol", "amount"])
        .where(F.col("symbol").isNotNull() & F.col("amount").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_trades"), q.alias("q"))
        .select("symbol", "n_trades", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def frequent_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product ids holding at least ``min_share`` of all sale lines, with line counts.

    Counts are exact: a grouped count combines map-side, so it costs about
    as much as a sketch. The total line count (null ids included) is a scalar
    subquery over the same per-id counts, which Spark computes once and reuses.
    """
    counts = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = counts.select(F.sum("approx_lines")).scalar()
    return counts.where(F.col("product_id").isNotNull() & (F.col("approx_lines") >= F.lit(min_share) * total))


def monthly_trend(sales: DataFrame, product: DataFrame, product_class: DataFrame) -> DataFrame:
    """Lines and sales value per class name and UTC month, months without lines
    included, with the change from the calendar month before.

    Lines are summed per product and month before any join.
    """
    value = T.DecimalType(38, 2)
    month = F.trunc(utc_day(F.col("sold_at")), "month").alias("month")
    units = sales.where(F.col("sold_at").isNotNull()).groupBy("product_id", month).agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units")
    )
    monthly = (
        units.join(product.select("product_id", "retail_price", "product_class_id"), "product_id", "left")
        .join(product_class, "product_class_id", "left")
        .groupBy("product_class_name", "month")
        .agg(
            F.sum("lines").alias("lines"),
            F.coalesce(F.sum(F.col("retail_price") * F.col("units")), F.lit(0)).cast(value).alias("sales_value"),
        )
    )
    by_name = Window.partitionBy("product_class_name").orderBy("month")
    # A row per class and month: each one also gives the empty months up to the next.
    following = F.coalesce(F.lead("month").over(by_name), F.add_months("month", 1))
    months = monthly.withColumn("following", following).select(
        "product_class_name", "lines", "sales_value", F.col("month").alias("own"),
        F.explode(F.sequence("month", F.add_months("following", -1), F.expr("interval 1 month"))).alias("month"),
    )
    filled = months.select(
        "product_class_name",
        "month",
        F.when(F.col("month") == F.col("own"), F.col("lines")).otherwise(0).alias("lines"),
        F.when(F.col("month") == F.col("own"), F.col("sales_value")).otherwise(F.lit(0).cast(value)).alias("sales_value"),
    )
    return filled.withColumn("change", (F.col("sales_value") - F.lag("sales_value").over(by_name)).cast(value))


def symbols_together(docs: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Sets of two or more symbols that at least ``min_share`` of all accounts trade.

    Frequent-pattern trees find them. ``lift`` compares the share of accounts that hold
    the set with what it would be if they chose each symbol by itself.
    """
    baskets = (
        trades(docs, ["symbol"], ["account_id"]).where("account_id IS NOT NULL AND symbol IS NOT NULL")
        .groupBy("account_id").agg(F.collect_set("symbol").alias("items"))
    )
    model = FPGrowth(minSupport=min_share).fit(baskets)
    found = model.freqItemsets.select(F.sort_array("items").alias("symbols"), F.col("freq").alias("accounts"))
    n = baskets.select(F.count("*")).scalar()
    single = found.where("size(symbols) = 1").select(F.col("symbols")[0].alias("symbol"), (F.col("accounts") / n).alias("share"))
    members = found.where("size(symbols) > 1").select("symbols", "accounts", F.explode("symbols").alias("symbol"))
    return members.join(single, "symbol").groupBy("symbols", "accounts").agg(
        (F.first("accounts") / n / F.product("share")).alias("lift")
    )
