"""Reports over documents, sales and texts, against plain Python."""

import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from docmart.plans import changes, export, sales, text
from docmart.streaming import changes as change_streams
from tests import brute
from tests.conftest import assert_same_rows, data_dir

FOLDERS = ["sf0.01", "odd"]


def kind_of(v):
    if isinstance(v, dict):
        names = {"$oid": "objectId", "$date": "date", "$numberInt": "integer", "$numberLong": "integer"}
        return names.get(next(iter(v)), "object") if len(v) == 1 else "object"
    return {str: "string", bool: "boolean", int: "integer", float: "double", list: "array", type(None): "null"}[type(v)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_inferred_schema(spark, folder):
    found, documents = Counter(), defaultdict(set)
    for row in brute.load(data_dir(folder), "bucket_export"):
        try:
            doc = json.loads(row["line"].strip())
        except ValueError:
            continue
        pairs = list(doc.items())
        for key, value in doc.items():
            if isinstance(value, list):
                pairs += [(f"{key}.{k}", v) for e in value if kind_of(e) == "object" for k, v in e.items()]
        for key, value in pairs:
            found[key, kind_of(value)] += 1
            documents[key, kind_of(value)].add(row["line_id"])
    want = [(*key, n, len(documents[key])) for key, n in found.items()]
    assert_same_rows(export.infer_document_schema(spark, data_dir(folder)).collect(), want, "fields")


@pytest.mark.parametrize("folder", FOLDERS)
def test_character_profile(spark, folder):
    total, files = Counter(), Counter()
    for row in brute.load(data_dir(folder), "text_sources"):
        if row["path"].endswith(".txt") and row["text"] is not None:
            own = Counter(row["text"].replace("\r\n", "\n").replace("\r", "\n"))
            total += own
            files.update(own.keys())
    want = [(ord(c), n, files[c]) for c, n in total.items()]
    assert_same_rows(text.corpus_character_profile(spark, data_dir(folder)).collect(), want, "characters")


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_trend(spark, folder):
    products, classes, value, lines = defaultdict(list), defaultdict(list), defaultdict(Decimal), Counter()
    for p in brute.load(data_dir(folder), "product"):
        products[p["product_id"]].append(p)
    for c in brute.load(data_dir(folder), "product_class"):
        classes[c["product_class_id"]].append(c["product_class_name"])
    for s in brute.load(data_dir(folder), "sale_transaction"):
        if s["sold_at"] is not None:
            month = s["sold_at"].year * 12 + s["sold_at"].month - 1
            for p in products.get(s["product_id"], [{"retail_price": None, "product_class_id": None}]):
                for name in classes.get(p["product_class_id"], [None]):
                    lines[name, month] += 1
                    if p["retail_price"] is not None and s["quantity"] is not None:
                        value[name, month] += p["retail_price"] * s["quantity"]
    want = []
    for name in {n for n, _ in lines}:
        months = [m for n, m in lines if n == name]
        for m in range(min(months), max(months) + 1):
            change = None if m == min(months) else value[name, m] - value[name, m - 1]
            want.append((name, f"{m // 12}-{m % 12 + 1:02}-01", lines[name, m], value[name, m], change))
    got = [(r[0], str(r[1]), *r[2:]) for r in sales.monthly_class_sales_trend(spark, data_dir(folder)).collect()]
    assert_same_rows(got, want, "months")


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh_differences(spark, folder):
    before = {d["_id"]: d for d in brute.load(data_dir(folder), "txn_buckets")}
    after = brute.apply_changes(list(before.values()), brute.load(data_dir(folder), "bucket_changes"))
    want = []
    for key in {*before, *after}:
        old, new = (
            Counter(tuple((e or {}).values()) for e in (state.get(key) or {}).get("transactions") or []) for state in (before, after)
        )
        if old != new:
            want.append((key, old.total(), new.total(), (new - old).total(), (old - new).total()))
    assert_same_rows(changes.refresh_difference_report(spark, data_dir(folder)).collect(), want, "differences")


def test_version_history_of_a_burst(spark):
    folder = data_dir("sf0.01")
    got = change_streams.bucket_version_history_burst(spark, folder).collect()
    assert_same_rows(got, brute.version_history(brute.load(folder, "bucket_changes_burst")), "versions")
