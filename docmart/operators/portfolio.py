"""Values of the holdings that trades build up: realized gains and statements.

Trades are summed per day or month before anything is put in order, so a hot
account or symbol leaves at most one row per day or month for a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.functions.numeric import parse_price
from docmart.functions.trades import trade_side
from docmart.operators.trading import child_fields, trades, utc_day

HOLDING = ["account_id", "symbol"]


def _sum_where(condition: Column, value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(condition, value).otherwise(0))


def _matchable_trades(docs: DataFrame) -> DataFrame:
    """Complete buys and sells with a price, and their place in the collection."""
    fields = child_fields(["date", "symbol", "amount", "transaction_code", "price"])
    return (
        docs.where("account_id IS NOT NULL")
        .select("_id", "account_id", F.posexplode(fields).alias("place", "t"))
        .select(
            *HOLDING[:1], F.col("t.symbol").alias("symbol"), trade_side(F.col("t.transaction_code")).alias("side"),
            utc_day(F.col("t.date")).alias("day"), F.col("t.date").alias("date"), "_id", "place",
            F.col("t.amount").alias("amount"), parse_price(F.col("t.price")).alias("price"),
        )
        .where("symbol IS NOT NULL AND date IS NOT NULL AND side IS NOT NULL AND price IS NOT NULL AND amount > 0")
    )


def _overlapping(years: Column) -> Column:
    """The years whose matched units lie partly or wholly in units ``start`` to ``end``."""
    return F.filter(years, lambda y: F.greatest(y["first"], "start") < F.least(y["last"], "end"))


def realized_gains(docs: DataFrame) -> DataFrame:
    """Units, cost and proceeds of matched buys and sells per account, symbol and year.

    The k-th unit sold is matched with the k-th unit bought, in the year of the
    later of both. So by the end of a year as many units are matched as were
    both bought and sold, and each year's matches are one run of units on either
    side. A day whose units all fall into one year's run counts as a whole; only
    days that a run cuts through are looked at trade by trade.
    """
    traded = _matchable_trades(docs)
    bought, value = F.col("side") == "buy", F.col("amount") * F.col("price")
    days = traded.groupBy(*HOLDING, "day").agg(
        _sum_where(bought, "amount").alias("bought"), _sum_where(~bought, "amount").alias("sold"),
        _sum_where(bought, value).alias("cost"), _sum_where(~bought, value).alias("proceeds"),
    )
    holding = Window.partitionBy(*HOLDING)
    by_day, by_year = holding.orderBy("day"), holding.orderBy(F.year("day")).rangeBetween(Window.unboundedPreceding, 0)
    matched = F.least(F.sum("bought").over(by_year), F.sum("sold").over(by_year))
    ends = days.select(
        "*", F.sum("bought").over(by_day).alias("bought_end"), F.sum("sold").over(by_day).alias("sold_end"),
        F.struct(F.year("day").alias("year"), matched.alias("last")).alias("matched"),
    ).withColumn("ends", F.sort_array(F.collect_set("matched").over(holding)))
    years = F.transform("ends", lambda y, i: F.named_struct(
        F.lit("year"), y["year"],
        F.lit("first"), F.coalesce(F.get("ends", i - 1)["last"], F.lit(0)),
        F.lit("last"), y["last"],
    ))
    sides = F.array(*[
        F.struct(F.lit(side).alias("side"), (F.col(f"{units}_end") - F.col(units)).alias("start"),
                 F.col(f"{units}_end").alias("end"), F.col(total).alias("value"))
        for side, units, total in (("buy", "bought", "cost"), ("sell", "sold", "proceeds"))
    ])
    runs = (
        ends.select(*HOLDING, "day", years.alias("years"), F.explode(sides).alias("s"))
        .select(*HOLDING, "day", "years", "s.*")
        .withColumn("years", _overlapping(F.col("years")))
        .where("start < end AND size(years) > 0")
    )
    only = F.get("years", F.lit(0))
    is_whole = (only["first"] <= F.col("start")) & (only["last"] >= F.col("end"))
    whole = runs.where(is_whole).select(
        *HOLDING, "side", only["year"].alias("year"), (F.col("end") - F.col("start")).alias("units"), "value"
    )
    in_order = Window.partitionBy(*HOLDING, "side", "day").orderBy("date", "_id", "place")
    end = F.col("day_start") + F.sum("amount").over(in_order)
    units = F.least("end", "y.last") - F.greatest("start", "y.first")
    cut = (
        traded.join(runs.where(~is_whole).select(*HOLDING, "side", "day", "years", F.col("start").alias("day_start")),
                    [*HOLDING, "side", "day"])
        .select(*HOLDING, "side", "price", "years", (end - F.col("amount")).alias("start"), end.alias("end"))
        .select("*", F.explode(_overlapping(F.col("years"))).alias("y"))
        .select(*HOLDING, "side", "y.year", units.alias("units"), (units * F.col("price")).alias("value"))
    )
    return whole.unionByName(cut).groupBy(*HOLDING, "year").agg(
        _sum_where(bought, "units").alias("units"),
        _sum_where(bought, "value").alias("cost"),
        _sum_where(~bought, "value").alias("proceeds"),
    )


def monthly_statements(docs: DataFrame) -> DataFrame:
    """Value of what each account holds and owes at the end of every month it trades in.

    A symbol counts at the price of its latest trade up to then, in any account.
    """
    month = F.trunc(utc_day(F.col("date")), "month").alias("month")
    dated = F.col("symbol").isNotNull() & F.col("date").isNotNull()
    side = trade_side(F.col("transaction_code"))
    change = F.when(side == "buy", F.col("amount")).when(side == "sell", -F.col("amount"))
    changes = (
        trades(docs, ["date", "symbol", "amount", "transaction_code"], ["account_id"])
        .where(dated & F.col("account_id").isNotNull())
        .groupBy(*HOLDING, month)
        .agg(F.coalesce(F.sum(change), F.lit(0)).alias("change"))
    )
    months = changes.groupBy("account_id").agg(F.collect_set("month").alias("months"))
    by_month = Window.partitionBy(*HOLDING).orderBy("month")
    held = changes.select(
        *HOLDING, F.col("month").alias("since"), F.lead("month").over(by_month).alias("until"),
        F.sum("change").over(by_month).alias("units"),
    )
    prices = (
        trades(docs, ["date", "symbol", "price"])
        .withColumn("price", parse_price(F.col("price")))
        .where(dated & F.col("price").isNotNull())
        .groupBy("symbol", month)
        .agg(F.max(F.struct("date", "price")).alias("latest"))
        .groupBy("symbol")
        .agg(F.collect_list(F.struct("month", "latest.price")).alias("prices"))
    )
    # An unchanged holding counts in each of its account's months up to its next change.
    own = F.filter("months", lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    price = F.array_max(F.filter("prices", lambda p: p["month"] <= F.col("month")))["price"]
    value = F.coalesce(F.col("units") * price, F.lit(0.0))
    return (
        held.join(months, "account_id")
        .select(*HOLDING, "units", F.explode(own).alias("month"))
        .join(prices, "symbol", "left")
        .select("account_id", "month", value.alias("value"))
        .groupBy("account_id", "month")
        .agg(
            F.sum(F.greatest("value", F.lit(0.0))).alias("long_value"),
            F.sum(F.greatest(-F.col("value"), F.lit(0.0))).alias("short_value"),
        )
    )
