"""Realized gains and month-end statements, against plain Python that goes unit by unit."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from docmart.operators import portfolio
from docmart.plans import buckets
from docmart.schemas import BUCKET
from tests import brute
from tests.conftest import data_dir


def price_of(trade):
    text = trade["price"]
    return float(text) if text is not None and re.fullmatch(r"[0-9]+(\.[0-9]+)?", text, re.ASCII) else None


def side_of(trade):
    return (trade["transaction_code"] or "").strip(" ").lower()


def elements(docs):
    for doc in docs:
        for place, trade in enumerate(doc["transactions"] or []):
            if trade is not None and trade["date"] is not None and trade["symbol"] is not None:
                yield doc, place, trade


def gains(docs):
    queues = defaultdict(lambda: {"buy": [], "sell": []})
    for doc, place, t in elements(docs):
        if doc["account_id"] is not None and side_of(t) in ("buy", "sell") and price_of(t) is not None and (t["amount"] or 0) > 0:
            queues[doc["account_id"], t["symbol"]][side_of(t)].append([t["date"], doc["_id"], place, t["amount"], price_of(t)])
    out = defaultdict(lambda: [0, 0.0, 0.0])
    for key, q in queues.items():
        buys, sells = sorted(q["buy"]), sorted(q["sell"])
        while buys and sells:
            n = min(buys[0][3], sells[0][3])
            row = out[*key, max(buys[0][0], sells[0][0]).year]
            row[0] += n
            row[1] += n * buys[0][4]
            row[2] += n * sells[0][4]
            for trades in (buys, sells):
                trades[0][3] -= n
                if not trades[0][3]:
                    trades.pop(0)
    return dict(out)


def statements(docs):
    units, months, latest = Counter(), defaultdict(set), {}
    every = sorted(elements(docs), key=lambda e: e[2]["date"])
    month = lambda t: dt.date(t["date"].year, t["date"].month, 1)
    for doc, _, t in every:
        if doc["account_id"] is not None:
            months[month(t)].add(doc["account_id"])
    out, at = {}, 0
    for m in sorted(months):
        while at < len(every) and month(every[at][2]) <= m:
            doc, _, t = every[at]
            sign = {"buy": 1, "sell": -1}.get(side_of(t), 0)
            units[doc["account_id"], t["symbol"]] += sign * (t["amount"] or 0)
            if price_of(t) is not None:
                latest[t["symbol"]] = max(latest.get(t["symbol"], (t["date"], 0.0)), (t["date"], price_of(t)))
            at += 1
        values = defaultdict(lambda: [0.0, 0.0])
        for (account, symbol), n in units.items():
            values[account][n < 0] += abs(n) * latest.get(symbol, (None, 0.0))[1]
        out |= {(account, m): values[account] for account in months[m]}
    return out


def assert_close(rows, keys, want):
    got = {tuple(r)[:keys]: list(r)[keys:] for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-9, abs=1e-6), key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_equal_plain_python(spark, folder):
    docs = brute.load(data_dir(folder), "txn_buckets")
    assert_close(buckets.yearly_realized_gains(spark, data_dir(folder)).collect(), 3, gains(docs))
    assert_close(buckets.monthly_account_statements(spark, data_dir(folder)).collect(), 2, statements(docs))


def test_units_matched_across_years(spark):
    """Made-up trades: one day's purchase is sold over several years, and sales come before purchases."""
    def trade(day, code, amount, price, symbol="a"):
        date = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
        return {"date": date, "amount": amount, "transaction_code": code, "symbol": symbol, "price": price, "total": None}

    trades = [
        trade("2020-05-01", "buy", 5, "1"), trade("2020-05-01", " BUY", 10, "2.5"), trade("2020-05-01", "buy", 1, "-3"),
        trade("2021-01-01", "sell", 7, "4"), trade("2022-01-01", "sell", 2, "5"), trade("2023-01-01", "sell", 90, "6"),
        trade("2024-01-01", "buy", 3, "7"), trade("2021-06-01", "sell", 4, "1", "b"), trade("2022-06-01", "hold", 4, "9", "b"),
    ]
    row = {"_id": "x", "account_id": 1, "transaction_count": 1, "bucket_start_date": None, "bucket_end_date": None}
    docs = spark.createDataFrame([{**row, "transactions": trades}, {**row, "transactions": None}], BUCKET)
    plain = [{"_id": "x", "account_id": 1, "transactions": trades}]
    assert_close(portfolio.realized_gains(docs).collect(), 3, gains(plain))
    assert gains(plain)[1, "a", 2021] == [7, 5 + 2 * 2.5, 28]
    assert_close(portfolio.monthly_statements(docs).collect(), 2, statements(plain))
    assert portfolio.realized_gains(docs.limit(0)).count() == portfolio.monthly_statements(docs.limit(0)).count() == 0
