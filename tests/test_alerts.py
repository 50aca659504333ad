"""Alerts on most traded symbols, and misplaced trades, against plain Python."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from docmart.operators import overlaps
from docmart.streaming import trades
from docmart.streaming.source import table_stream
from tests import brute
from tests.conftest import data_dir
from tests.test_streams import arrive, split_table

DAY = dt.timedelta(days=1)


def plain_alerts(folder):
    amounts = defaultdict(lambda: defaultdict(list))
    for doc in brute.load(folder, "txn_buckets"):
        for t in doc["transactions"] or []:
            if None not in (doc["account_id"], t["symbol"], t["date"], t["amount"]):
                amounts[doc["account_id"]][t["date"]].append((t["symbol"], t["amount"]))
    alerts = set()
    for account, by_date in amounts.items():
        traded, top, changes = defaultdict(int), set(), defaultdict(list)
        for date in sorted(by_date):
            for symbol, amount in by_date[date]:
                traded[symbol] += amount
            now = {s for s in traded if sum(other > traded[s] for other in traded.values()) < 2}
            for symbol in now ^ top:
                changes[symbol].append((date, symbol in now))
            top = now
        for symbol, own in changes.items():
            reported = False
            for (date, entered), (following, _) in zip(own, [*own[1:], (None, None)]):
                if entered != reported and (following is None or following - date >= DAY):
                    alerts.add((account, symbol, date.replace(tzinfo=None), entered))
                    reported = entered
    return alerts


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_alerts_on_all_trades(spark, many_parts, tables):
    got = [tuple(r) for r in trades.top_symbol_alerts(spark, data_dir(tables)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_alerts(data_dir(tables))


def test_late_trades_correct_alerts_after_a_stop(spark, tmp_dir):
    source = data_dir("odd")
    for path in [*reversed(split_table(source, "txn_buckets", tmp_dir, 3)), None]:
        if path:
            arrive(path, tmp_dir, "txn_buckets")
        trades.start_traded_amounts(spark, table_stream(spark, tmp_dir, "txn_buckets"), f"{tmp_dir}/home").awaitTermination()
    assert {tuple(r) for r in trades.stored_alerts(spark, f"{tmp_dir}/home").collect()} == plain_alerts(source)


def test_misplaced_trades_among_many_nested_ranges(spark):
    rng, start = random.Random(3), dt.datetime(1969, 12, 1)
    moment = lambda: start + dt.timedelta(seconds=rng.randrange(60) * 86_400 // 7, microseconds=rng.randrange(2))
    docs = [(f"b{i}", i % 2, *sorted((moment(), moment())), [(moment(),) for _ in range(3)]) for i in range(150)]
    docs += [("none", None, start, start, [(moment(),)]), ("back", 1, start + DAY, start, [(moment(),)]), ("empty", 1, start, start, None)]
    schema = "_id string, account_id long, bucket_start_date timestamp, bucket_end_date timestamp, transactions array<struct<date:timestamp>>"
    want = {}
    for name, account, low, high, own in docs:
        for at, (date,) in enumerate(own or [], 1):
            if account is not None and low <= high and not low <= date <= high:
                homes = sorted((start - lo, hi, i) for i, a, lo, hi, _ in docs if a == account and lo <= date <= hi)
                want[name, at] = (date, len(homes), homes[0][2] if homes else None)
    got = {(r._id, r.position): (r.date, r.candidates, r.home_id) for r in overlaps.misplaced_trades(spark.createDataFrame(docs, schema)).collect()}
    assert got == want and len(want) > 100
