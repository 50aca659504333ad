"""Compare trades' prices across all accounts: moves, outliers, and symbols that move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmart.functions.numeric import parse_price
from docmart.operators.running import MAX, PART, SUM, in_parts, running, strictly_before
from docmart.operators.trading import child_fields, utc_day


def priced_trades(docs: DataFrame) -> DataFrame:
    """``_id, position, symbol, date, price`` of every trade with a symbol and a price;
    ``position`` counts from 1 in the stored array."""
    trades = docs.select("_id", F.posexplode(child_fields(["symbol", "date", "price"])).alias("at", "t"))
    return trades.select(
        "_id", (F.col("at") + 1).alias("position"), "t.symbol", "t.date", parse_price(F.col("t.price")).alias("price")
    ).where("symbol IS NOT NULL AND price IS NOT NULL")


def price_moves(docs: DataFrame) -> DataFrame:
    """Each dated trade with the latest earlier price of its symbol in any account.

    Of several trades at that earlier instant the highest price counts. Trades are
    sorted by symbol and time across tasks, and the last price is carried from one
    to the next, so a symbol with a large share of all trades is split.
    """
    trades = priced_trades(docs).where("date IS NOT NULL").withColumn("at", F.unix_micros("date"))
    latest = {"previous": F.struct("date", "price")}
    moves = running(in_parts(trades, ["symbol"], ["at"]), ["symbol"], ["at"], latest, MAX, strictly_before)
    before = F.col("previous.price")
    return moves.select(
        "_id", "position", "price", F.col("previous.date").alias("previous_date"), before.alias("previous_price"),
        F.when(before != 0, F.col("price") / before).alias("ratio"),
    )


def group_medians(counts: DataFrame, group: list[str], name: str) -> DataFrame:
    """``group, name``: the exact median of each group's values, the mean of the middle
    two if their number is even.

    ``counts`` comes from ``in_parts`` by ``group`` and ``v``; a row stands for ``n``
    values ``v``. Running counts tell which values stand in the middle, so no task sorts
    a whole group. The result is checkpointed, so that a join on it can split a large group.
    """
    # A group has one row per part here: few for any group.
    sizes = counts.groupBy(*group, PART).agg(F.sum("n").alias("size")).withColumn(
        "size", F.sum("size").over(Window.partitionBy(*group))
    )
    placed = running(counts, group, ["v"], {"end": F.col("n")}, SUM).join(sizes, [*group, PART])
    # The middle places are equal where the size is odd.
    low, high = F.expr("(size + 1) DIV 2"), F.expr("size DIV 2 + 1")
    holds = lambda place: (place <= F.col("end")) & (place > F.col("end") - F.col("n"))
    middle = placed.where(holds(low) | holds(high))
    return middle.groupBy(*group).agg(((F.min("v") + F.max("v")) / 2).alias(name)).checkpoint()


def price_outliers(docs: DataFrame, factor: float = 5.0) -> DataFrame:
    """Trades whose price differs from their symbol's median by more than ``factor``
    times the median difference.

    Equal prices are counted first. Their differences are not grouped again: after the
    join, that would put all prices of a symbol into one task.
    """
    trades = priced_trades(docs).drop("date")
    counts = in_parts(trades.groupBy("symbol", F.col("price").alias("v")).agg(F.count("*").alias("n")), ["symbol"], ["v"])
    centred = counts.join(group_medians(counts, ["symbol"], "median"), "symbol")
    apart = centred.select("symbol", "median", F.abs(F.col("v") - F.col("median")).alias("v"), "n")
    usual = group_medians(in_parts(apart, ["symbol", "median"], ["v"]), ["symbol", "median"], "deviation")
    far = F.abs(F.col("price") - F.col("median")) > factor * F.col("deviation")
    return trades.join(usual, "symbol").where(far).select("_id", "position", "symbol", "price", "median", "deviation")


def monthly_returns(docs: DataFrame) -> DataFrame:
    """``symbol, month, return``: the change of each symbol's last price from one UTC
    month to the next. ``month`` counts months; one without trades has no return, and
    neither has the one after it."""
    day = utc_day(F.col("date"))
    last = F.max(F.struct("date", "price"))["price"]
    closing = priced_trades(docs).where("date IS NOT NULL AND price > 0").groupBy(
        "symbol", (F.year(day) * 12 + F.month(day)).alias("month")
    ).agg(last.alias("price"))
    # One row per symbol and month: few for any symbol.
    by_month = Window.partitionBy("symbol").orderBy("month")
    before = F.when(F.lag("month").over(by_month) == F.col("month") - 1, F.lag("price").over(by_month))
    return closing.select("symbol", "month", (F.col("price") / before - 1).alias("return")).where("return IS NOT NULL")


def return_correlation(docs: DataFrame, min_months: int = 12) -> DataFrame:
    """``symbol_a, symbol_b, months, correlation`` of the monthly returns of every two
    symbols with at least ``min_months`` months in common.

    Null if one of them had the same return in all these months. Trades are reduced to
    one row per symbol and month first, so only these are paired.
    """
    returns = monthly_returns(docs)
    a = returns.select("month", F.col("symbol").alias("symbol_a"), F.col("return").alias("a"))
    b = returns.select("month", F.col("symbol").alias("symbol_b"), F.col("return").alias("b"))
    pairs = a.join(b, "month").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count("*").alias("months"), F.covar_pop("a", "b").alias("both"),
        *[f(c).alias(f"{name}_{c}") for c in "ab" for name, f in (("min", F.min), ("max", F.max), ("sd", F.stddev_pop))],
    )
    varied = F.expr("min_a < max_a AND min_b < max_b AND sd_a * sd_b > 0")
    share = F.when(varied, F.try_divide("both", F.col("sd_a") * F.col("sd_b")))
    # Rounding can lead just beyond 1.
    bounded = F.when(share.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), share)))
    return pairs.where(F.col("months") >= min_months).select("symbol_a", "symbol_b", "months", bounded.alias("correlation"))
