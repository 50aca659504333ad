"""Price outliers, symbol sets and value samples against plain Python."""

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from statistics import correlation, median

import pytest

from docmart.operators import prices, ranking
from docmart.plans import buckets, sales
from tests import brute
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_outliers(spark, many_parts, folder):
    found = defaultdict(list)
    for doc in brute.load(data_dir(folder), "txn_buckets"):
        for at, t in enumerate(doc["transactions"] or [], 1):
            if t["symbol"] is not None and re.fullmatch(r"[0-9]+(\.[0-9]+)?", t["price"] or ""):
                found[t["symbol"]].append((doc["_id"], at, float(t["price"])))
    want = {}
    for symbol, own in found.items():
        middle = median(p for *_, p in own)
        spread = median(abs(p - middle) for *_, p in own)
        want |= {(i, at): (symbol, p, middle, spread) for i, at, p in own if abs(p - middle) > 5 * spread}
    got = {(r._id, r.position): tuple(r)[2:] for r in buckets.price_outliers(spark, data_dir(folder)).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and got[k][1:] == pytest.approx(want[k][1:]) for k in want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_symbol_return_correlation(spark, folder):
    closing = defaultdict(dict)
    for doc in brute.load(data_dir(folder), "txn_buckets"):
        for t in doc["transactions"] or []:
            if t["symbol"] is not None and t["date"] and re.fullmatch(r"[0-9]+(\.[0-9]+)?", t["price"] or "") and float(t["price"]):
                month = t["date"].year * 12 + t["date"].month
                latest = closing[t["symbol"]].get(month)
                closing[t["symbol"]][month] = max(filter(None, (latest, (t["date"], float(t["price"])))))
    returns = {s: {m: p[m][1] / p[m - 1][1] - 1 for m in p if m - 1 in p} for s, p in closing.items()}
    want = {}
    for a, b in combinations(sorted(returns), 2):
        months = sorted(returns[a].keys() & returns[b].keys())
        if len(months) >= 12:
            want[a, b] = (len(months), correlation([returns[a][m] for m in months], [returns[b][m] for m in months]))
    got = {(r.symbol_a, r.symbol_b): (r.months, r.correlation) for r in buckets.symbol_return_correlation(spark, data_dir(folder)).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_equal_returns_have_no_correlation(spark):
    days = [dt.datetime(2020 + m // 12, m % 12 + 1, 3) for m in range(14)]
    trades = [(day, s, str(price)) for m, day in enumerate(days) for s, price in (("up", 2 ** m), ("a", 5 + m % 3), ("b", 10 + 2 * (m % 3)))]
    docs = spark.createDataFrame([("x", trades)], "_id string, transactions array<struct<date:timestamp,symbol:string,price:string>>")
    got = {(r.symbol_a, r.symbol_b): r.correlation for r in prices.return_correlation(docs).collect()}
    assert got == {("a", "up"): None, ("b", "up"): None, ("a", "b"): pytest.approx(1)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_symbols_traded_together(spark, folder):
    held = defaultdict(set)
    for doc in brute.load(data_dir(folder), "txn_buckets"):
        held[doc["account_id"]] |= {t["symbol"] for t in doc["transactions"] or []} - {None}
    accounts = [s for a, s in held.items() if a is not None and s]
    single = Counter(x for s in accounts for x in s)
    common, want, size = sorted(x for x in single if 2 * single[x] >= len(accounts)), {}, 2
    while found := {c: n for c in combinations(common, size) if 2 * (n := sum(s.issuperset(c) for s in accounts)) >= len(accounts)}:
        want |= found
        size += 1
    got = {tuple(r.symbols): r for r in buckets.symbols_traded_together(spark, data_dir(folder)).collect()}
    assert {k: r.accounts for k, r in got.items()} == want
    for symbols, r in got.items():
        chance = 1.0
        for x in symbols:
            chance *= single[x] / len(accounts)
        assert r.lift == pytest.approx(r.accounts / len(accounts) / chance)


@pytest.mark.parametrize("folder", FOLDERS)
def test_value_sample(spark, folder):
    products, lines = defaultdict(list), set()
    for p in brute.load(data_dir(folder), "product"):
        products[p["product_id"]].append(p)
    for s in brute.load(data_dir(folder), "sale_transaction"):
        for p in products[s["product_id"]]:
            if p["retail_price"] is not None and s["quantity"] is not None and p["retail_price"] * s["quantity"] > 0:
                lines.add((s["sale_id"], p["product_class_id"], p["retail_price"] * s["quantity"]))
    total, n = Counter(), Counter()
    for _, c, value in lines:
        total[c] += value
        n[c] += 1
    source = [spark.read.parquet(f"{data_dir(folder)}/{t}.parquet") for t in ("sale_transaction", "product")]
    for size, bound in ((1000, 0.15), (50, 0.6)):
        got = ranking.value_sample(*source, size=size).collect()
        assert {(r.sale_id, r.product_class_id, r.value) for r in got} <= lines and len(got) == len(set(got))
        assert Counter(r.product_class_id for r in got) == {c: min(size, k) for c, k in n.items()}
        estimate = Counter()
        for r in got:
            estimate[r.product_class_id] += Decimal(r.estimate)
        assert all(abs(estimate[c] - total[c]) <= Decimal(bound) * total[c] for c in total)
    again = ranking.value_sample(source[0].union(source[0]).repartition(3), source[1], size=50).collect()
    assert sorted(again, key=str) == sorted(got, key=str)
    assert sales.sales_value_sample(spark, data_dir(folder)).count() == sum(min(1000, k) for k in n.values())
