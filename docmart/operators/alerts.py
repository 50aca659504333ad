"""When symbols enter and leave their account's most traded ones."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.functions.times import DAY_US
from docmart.operators.running import MAX, PART, in_parts, running, strictly_before

GROUP = ["account_id", "symbol"]
ORDER = [PART, "account_id", "is_own", "at"]


def _follow(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Read amounts in ``ORDER`` and note which symbols enter or leave their account's
    top ``k`` at each instant. Memory holds the symbols of one account."""

    def top(traded: dict[str, int]) -> set[str]:
        if len(traded) <= k:
            return set(traded)
        least = heapq.nlargest(k, traded.values())[-1]
        return {symbol for symbol, amount in traded.items() if amount >= least}

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        instant, traded, before, found = None, defaultdict(int), set(), []

        def end_instant() -> set[str]:
            now = top(traded)
            if instant is not None:
                _, account, is_own, at = instant
                # What an earlier part has found is no change here.
                found.extend((account, symbol, at, symbol in now) for symbol in (now ^ before if is_own else ()))
            return now

        def changes() -> pd.DataFrame:
            rows = pd.DataFrame(found, columns=[*GROUP, "at", "entered"])
            found.clear()
            return rows

        for batch in batches:
            for *row, symbol, amount in zip(*(batch[c].tolist() for c in (*ORDER, "symbol", "amount"))):
                if row != instant:
                    before = end_instant()
                    if instant is None or row[:2] != instant[:2]:
                        traded.clear()
                        before = set()
                    instant = row
                traded[symbol] += amount
            yield changes()
        end_instant()
        yield changes()

    return follow


def top_changes(amounts: DataFrame, k: int = 2) -> DataFrame:
    """``account_id, symbol, at, entered``: each instant, in microseconds, at which a
    symbol becomes one of the ``k`` most traded of its account so far, or ceases to be.

    ``amounts`` has one row per ``account_id, symbol, at``. An account with a large share
    of them is cut by time, and each part starts from the sums of the parts before it.
    """
    parts = in_parts(amounts, ["account_id"], ["at"])
    # Accounts that are cut: at most one for each border between parts.
    cut = parts.groupBy("account_id").agg(F.collect_set(PART).alias("parts")).where("size(parts) > 1")
    sums = parts.join(F.broadcast(cut), "account_id").groupBy(*GROUP, "parts", PART).agg(F.sum("amount").alias("amount"))
    by_symbol = sums.groupBy(*GROUP, "parts").agg(F.collect_list(F.struct(PART, "amount")).alias("sums"))
    earlier = F.filter("sums", lambda s: s[PART] < F.col(PART))
    carried = by_symbol.select(*GROUP, "sums", F.explode("parts").alias(PART)).where(F.size(earlier) > 0).select(
        *GROUP, PART, F.lit(False).alias("is_own"), F.lit(0).cast("long").alias("at"),
        F.aggregate(earlier, F.lit(0).cast("long"), lambda total, s: total + s["amount"]).alias("amount"),
    )
    rows = parts.withColumn("is_own", F.lit(True)).unionByName(carried)
    in_order = rows.select(*ORDER, "symbol", "amount").repartition(PART).sortWithinPartitions(*ORDER)
    return in_order.mapInPandas(_follow(k), "account_id long, symbol string, at long, entered boolean")


def lasting_changes(changes: DataFrame, least_us: int = DAY_US) -> DataFrame:
    """The changes of ``top_changes`` that last for ``least_us`` and differ from the last
    such one of their symbol. The first of each symbol is an entry."""
    backwards = in_parts(changes.withColumn("back", -F.col("at")), GROUP, ["back"])
    followed = running(backwards, GROUP, ["back"], {"next": F.col("back")}, MAX, strictly_before)
    lasting = followed.where(F.col("next").isNull() | (-F.col("next") - F.col("at") >= least_us)).select(*GROUP, "at", "entered")
    last = {"last": F.struct("at", "entered")}
    reported = running(in_parts(lasting, GROUP, ["at"]), GROUP, ["at"], last, MAX, strictly_before)
    return reported.where(F.col("entered") != F.coalesce("last.entered", F.lit(False))).select(*GROUP, "at", "entered")
