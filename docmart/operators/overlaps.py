"""Find date ranges of one account that overlap, and those that hold a trade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docmart.operators.running import SUM, in_parts, running
from docmart.operators.trading import child_fields


def overlapping_buckets(docs: DataFrame) -> DataFrame:
    """``_id, account_id, overlaps``: buckets with the number of others whose range
    shares an instant with theirs.

    The others are counted, not paired: those that start no later than a bucket ends,
    less those that end before it starts. Both are running counts over the starts and
    ends of an account in order, so the work grows with the buckets and not with the
    pairs, and an account with very many buckets is split.
    """
    ranges = docs.where("account_id IS NOT NULL AND bucket_start_date <= bucket_end_date")
    # At one instant starts come before ends, since ranges that touch overlap.
    bounds = F.array(
        F.struct(F.col("bucket_start_date").alias("at"), F.lit(0).alias("is_end")),
        F.struct(F.col("bucket_end_date").alias("at"), F.lit(1).alias("is_end")),
    )
    events = ranges.select("_id", "account_id", F.explode(bounds).alias("e")).select("_id", "account_id", "e.*")
    order = ["at", "is_end"]
    counts = {"starts": 1 - F.col("is_end"), "ends": F.col("is_end")}
    counted = running(in_parts(events, ["account_id"], order), ["account_id"], order, counts, SUM)
    overlaps = F.sum(F.when(F.col("is_end") == 1, F.col("starts")).otherwise(-F.col("ends"))) - 1
    return counted.groupBy("_id", "account_id").agg(overlaps.alias("overlaps")).where("overlaps > 0")


def _cover(start: str, end: str) -> Column:
    """The aligned stretches of time that make up ``start`` to ``end`` (exclusive, in
    microseconds): at most two of each length, a power of two. ``level`` is a column."""
    first, last = f"-shiftright(-{start}, level)", f"shiftright({end}, level)"
    return F.expr(
        f"CASE WHEN {first} < {last} THEN array_compact(array("
        f"CASE WHEN ({first} & 1) = 1 THEN {first} END, CASE WHEN ({last} & 1) = 1 THEN {last} - 1 END)) END"
    )


def misplaced_trades(docs: DataFrame) -> DataFrame:
    """``_id, position, date, candidates, home_id``: trades dated outside their own
    bucket, with the buckets of the same account whose range holds the date.

    ``home_id`` is the candidate that starts last; of several the one that ends first,
    and then the least id. Buckets and trades are not paired. Each range is cut into
    aligned stretches of time, and per stretch only the number of buckets and the best
    one are kept. A trade then looks up the one stretch of each length that holds it,
    so the work grows with the rows however many ranges overlap.
    """
    ranged = docs.where("account_id IS NOT NULL AND bucket_start_date <= bucket_end_date")
    trades = ranged.select(
        "_id", "account_id", "bucket_start_date", "bucket_end_date", F.posexplode(child_fields(["date"])).alias("at", "t")
    )
    misplaced = trades.where("t.date < bucket_start_date OR t.date > bucket_end_date").select(
        "_id", "account_id", (F.col("at") + 1).alias("position"), F.col("t.date").alias("date")
    ).checkpoint()
    levels = F.explode(F.sequence(F.lit(0), F.lit(62))).alias("level")
    # Ranges that start last, end first and have the least id come first.
    order = F.struct((-F.col("lo")).alias("back"), "hi", "_id")
    stretches = (
        ranged.join(misplaced.select("account_id").distinct(), "account_id", "left_semi")
        .select("account_id", "_id", F.unix_micros("bucket_start_date").alias("lo"), (F.unix_micros("bucket_end_date") + 1).alias("hi"))
        .select("*", levels)
        .select("account_id", "level", order.alias("bucket"), F.explode(_cover("lo", "hi")).alias("stretch"))
        .groupBy("account_id", "level", "stretch").agg(F.count("*").alias("n"), F.min("bucket").alias("best"))
        .checkpoint()  # read from storage, so that Spark can split an account with very many trades
    )
    looked_up = misplaced.select("*", levels).withColumn("stretch", F.expr("shiftright(unix_micros(date), level)"))
    return looked_up.join(stretches, ["account_id", "level", "stretch"], "left").groupBy("_id", "position", "date").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("candidates"), F.min("best")["_id"].alias("home_id")
    )
