"""Bucket documents: flatten rules, loads, checks, sketches and export parsing."""

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docmart import schemas
from docmart.operators import nested
from docmart.plans import buckets, export
from docmart.plans.etl import Warehouse, run_etl
from docmart.sources import documents, warehouse
from tests import brute
from tests.conftest import assert_same_rows, data_dir

T0 = dt.datetime(2024, 1, 1)


def tx(amount, code="buy", price="1.50"):
    return (T0, amount, code, "abc", price, str(amount))


def docs_df(spark, rows):
    return spark.createDataFrame(rows, schemas.BUCKET)


def test_flatten_edge_cases(spark):
    rows = [
        ("a", 1, 3, T0, T0, [tx(1), tx(2), tx(2)]),
        ("b", 1, 0, T0, T0, []),
        ("c", 2, None, T0, T0, None),
        ("d", None, 1, None, None, [(None, None, None, None, "1" * 40 + ".5", None)]),
    ]
    docs = docs_df(spark, rows)
    flat = nested.flatten_records(docs)
    assert flat.columns == schemas.FLAT_COLUMNS
    assert flat.count() == 4
    assert flat.where("_id = 'a' and amount = 2").count() == 2
    assert flat.where("_id = 'd'").first().price == "1" * 40 + ".5"
    dim, fact = nested.dimension(flat), nested.fact(flat)
    assert dim.where("_id = 'a'").join(fact, "_id").count() == 9
    distinct = nested.distinct_dimension(docs)
    assert distinct.where("_id = 'a'").join(fact, "_id").count() == 3
    assert sorted(r._id for r in distinct.collect()) == ["a", "d"]


def test_flatten_rejects_shared_names(spark):
    df = spark.createDataFrame([("x", [("y",)])], "_id string, transactions array<struct<_id: string>>")
    with pytest.raises(ValueError, match="_id"):
        nested.flatten_records(df, meta=["_id"])


def test_flatten_spreads_nested_records(spark):
    df = spark.createDataFrame(
        [("x", [(1, (2, "z"))])], "_id string, transactions array<struct<a: int, b: struct<c: int, d: string>>>"
    )
    flat = nested.flatten_records(df, meta=["_id"])
    assert flat.columns == ["_id", "a", "b.c", "b.d"]
    assert tuple(flat.first()) == ("x", 1, 2, "z")


def test_align_columns_adds_typed_nulls(spark):
    df = spark.createDataFrame([(1, "x", 2.0)], "a int, b string, c double")
    out = nested.align_columns(df, ["b", "missing", "a"])
    assert out.columns == ["b", "missing", "a"]
    assert tuple(out.first()) == ("x", None, 1)


def test_declared_schema_mismatch_fails(spark, tmp_dir):
    df = spark.createDataFrame([("x", "not a number")], "_id string, account_id string")
    df.write.parquet(f"{tmp_dir}/docs")
    with pytest.raises(documents.SchemaMismatchError, match="account_id"):
        documents.read_documents(spark, f"{tmp_dir}/docs")


def test_truncate_load_keeps_only_last_input(spark, tmp_dir):
    docs = docs_df(spark, [("a", 1, 2, T0, T0, [tx(1), tx(2)]), ("b", 1, 1, T0, T0, [tx(5)])])
    warehouse.ensure_database(spark, "t_load", f"{tmp_dir}/wh")
    facts = nested.fact(nested.flatten_records(docs))
    warehouse.truncate_load(facts, "t_load", "transactions_FACT", f"{tmp_dir}/wh/f")
    warehouse.truncate_load(facts.where("amount = 5"), "t_load", "transactions_FACT", f"{tmp_dir}/wh/f")
    assert [r.amount for r in spark.table("t_load.transactions_FACT").collect()] == [5]


def test_failed_load_keeps_the_table(spark, tmp_dir):
    warehouse.ensure_database(spark, "t_failed", f"{tmp_dir}/wh")
    rows = spark.range(3).selectExpr("id", "cast(id as string) AS name")
    warehouse.truncate_load(rows, "t_failed", "t", f"{tmp_dir}/wh/t")
    broken = rows.withColumn("name", F.when(F.col("id") == 2, F.raise_error(F.lit("stopped"))).otherwise("new"))
    with pytest.raises(Exception, match="stopped"):
        warehouse.truncate_load(broken, "t_failed", "t", f"{tmp_dir}/wh/t")
    assert sorted(r.name for r in spark.table("t_failed.t").collect()) == ["0", "1", "2"]
    declared = StructType.fromDDL("name string, id string")
    warehouse.load_declared(rows, "t_failed", "t", declared, f"{tmp_dir}/wh/t")
    assert spark.table("t_failed.t").dtypes == [("name", "string"), ("id", "string")]


def test_etl_rerun_and_staging(spark, tmp_dir):
    docs = docs_df(spark, [("a", 1, 2, T0, T0, [tx(1), tx(2)]), ("b", 1, 0, T0, T0, [])])
    wh = Warehouse.under(tmp_dir, "t_etl")
    os.makedirs(f"{tmp_dir}/staging_old")
    first = {r.table_name: r.row_count for r in run_etl(spark, docs, wh).collect()}
    second = {r.table_name: r.row_count for r in run_etl(spark, docs, wh).collect()}
    assert first == second == {"transactions_DIM": 2, "transactions_FACT": 2}
    assert os.path.isdir(f"{tmp_dir}/staging_old")
    assert os.listdir(f"{tmp_dir}/staging") == []
    assert spark.read.parquet(wh.lake_path).count() == 2


def test_etl_failure_keeps_staging(spark, tmp_dir):
    docs = docs_df(spark, [("a", 1, 1, T0, T0, [tx(1)])])
    wh = Warehouse.under(tmp_dir, "t_fail")
    # a file where the database folder should be makes the load fail
    os.makedirs(os.path.dirname(wh.database_path), exist_ok=True)
    with open(wh.database_path, "w") as f:
        f.write("not a folder")
    with pytest.raises(Exception):
        run_etl(spark, docs, wh)
    runs = os.listdir(f"{tmp_dir}/staging")
    assert len(runs) == 1
    assert sorted(os.listdir(f"{tmp_dir}/staging/{runs[0]}")) == ["table_DIM", "table_FACT"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_first_transaction_and_shape(spark, tables):
    folder = data_dir(tables)
    rows = brute.load(folder, "txn_buckets")
    names = ["date", "amount", "transaction_code", "symbol", "price", "total"]
    expected = [
        (r["_id"], tuple(r["transactions"][0].values()) if r["transactions"] else None,
         names if r["transactions"] else None)
        for r in rows
    ]
    assert_same_rows(buckets.first_transaction(spark, folder).collect(), expected, "first")
    shape = buckets.collection_shape(spark, folder).orderBy("column_position").collect()
    assert [r.column_name for r in shape] == schemas.BUCKET.fieldNames()
    assert shape[5].column_type == schemas.BUCKET["transactions"].dataType.simpleString()
    assert {(r.row_count, r.column_count) for r in shape} == {(len(rows), 6)}


def _plain(s):
    import re

    return s is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s) is not None


def _to_decimal(s):
    if not _plain(s):
        return None
    v = Decimal(s).quantize(Decimal(1).scaleb(-18), rounding=ROUND_HALF_UP)
    return None if abs(v) >= Decimal(10) ** 20 else v


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_typed_fact_table_matches_python_decimal(spark, tables):
    folder = data_dir(tables)
    expected = [
        (r["_id"], *t.values(), _to_decimal(t["price"]), _to_decimal(t["total"]))
        for r in brute.load(folder, "txn_buckets")
        for t in (r["transactions"] or [])
    ]
    assert_same_rows(buckets.typed_fact_table(spark, folder).collect(), expected, "typed facts")


def test_decimal_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [("0.0000000000000000005",), ("-0.0000000000000000005",), ("1" * 21,), ("1,2",), ("+1",), ("",)], "s string"
    )
    from docmart.functions.numeric import parse_plain_decimal

    got = [r[0] for r in df.select(parse_plain_decimal(F.col("s"))).collect()]
    assert got == [Decimal("0.000000000000000001"), Decimal("-0.000000000000000001"), None, None, None, None]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sketches_within_bounds(spark, tables):
    folder = data_dir(tables)
    accounts, amounts = defaultdict(set), defaultdict(list)
    trades = defaultdict(int)
    for r in brute.load(folder, "txn_buckets"):
        for t in r["transactions"] or []:
            if t["symbol"] is None:
                continue
            trades[t["symbol"]] += 1
            if r["account_id"] is not None:
                accounts[t["symbol"]].add(r["account_id"])
            if t["amount"] is not None:
                amounts[t["symbol"]].append(t["amount"])
    got = {r.symbol: r for r in buckets.approx_accounts_per_symbol(spark, folder).collect()}
    assert set(got) == set(trades)
    for sym, row in got.items():
        exact = len(accounts[sym])
        assert row.n_trades == trades[sym]
        assert abs(row.approx_accounts - exact) <= round(0.1 * exact)
    quant = {r.symbol: r for r in buckets.approx_amount_quantiles(spark, folder).collect()}
    assert set(quant) == {s for s, v in amounts.items() if v}
    for sym, row in quant.items():
        vals = sorted(amounts[sym])
        n = len(vals)
        assert row.n_trades == n
        for q, got_v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_pos = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got_v]
            assert positions and min(abs(p - exact_pos) for p in positions) <= 0.01 * n, (sym, q)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_frequent_products_bounds(spark, tables):
    from docmart.plans import sales

    folder = data_dir(tables)
    rows = brute.load(folder, "sale_transaction")
    n = len(rows)
    counts = defaultdict(int)
    for r in rows:
        if r["product_id"] is not None:
            counts[r["product_id"]] += 1
    got = {r.product_id: r.approx_lines for r in sales.frequent_products(spark, folder).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, approx in got.items():
        assert abs(approx - counts[pid]) <= 0.001 * n


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_export_parsing_matches_python(spark, tables):
    folder = data_dir(tables)
    lines = brute.load(folder, "bucket_export")
    parsed = [(r, brute.parse_line(r["line"])) for r in lines]
    bad = [(r["line_id"], r["file_name"], r["line"]) for r, d in parsed if d is None]
    assert_same_rows(export.quarantine_export_lines(spark, folder).collect(), bad, "quarantine")
    ids = [(r["line_id"], d["_id"]) for r, d in parsed if d is not None]
    assert_same_rows(export.stringify_object_id(spark, folder).collect(), ids, "object ids")
    best = {}
    for r, d in parsed:
        if d is not None and (d["_id"] not in best or r["line_id"] < best[d["_id"]][0]):
            best[d["_id"]] = (r["line_id"], d)
    docs = [(lid, *d.values()) for lid, d in best.values()]
    assert_same_rows(export.parse_bucket_export(spark, folder).collect(), docs, "documents")
    facts = [(d["_id"], *t) for _, d in best.values() for t in (d["transactions"] or [])]
    assert_same_rows(export.export_etl_full_refresh(spark, folder).collect(), facts, "export facts")


def test_extended_json_forms(spark):
    from docmart.sources import export as ex

    # made-up export lines for the test
    lines = [
        (1, "f", '{"_id": {"$oid": "aa"}, "account_id": {"$numberLong": "7"}, "bucket_start_date": {"$date": "2020-01-02T03:04:05.678Z"},'
                 ' "transactions": [{"date": {"$date": {"$numberLong": "1000"}}, "amount": {"$numberInt": "-3"}, "price": "1.10"}]}'),
        (2, "f", ' {"_id": "bb", "account_id": 5, "extra": [1], "transactions": null}\r'),
        (3, "f", '{"_id": {"$oid": "aa"}}'),
        (4, "f", '{"_id": {"$oid": "cc"}, "account_id": 1'),
        (5, "f", "   "),
        (6, "f", '{"_id": "dd"} trailing'),
    ]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line string")
    docs = {r._id: r for r in ex.parse_export(df).collect()}
    assert set(docs) == {"aa", "bb"}
    a = docs["aa"]
    assert (a.line_id, a.account_id, a.bucket_start_date) == (1, 7, dt.datetime(2020, 1, 2, 3, 4, 5, 678000))
    assert tuple(a.transactions[0]) == (dt.datetime(1970, 1, 1, 0, 0, 1), -3, None, None, "1.10", None)
    assert (docs["bb"].account_id, docs["bb"].transactions) == (5, None)
    assert sorted(r.line_id for r in ex.quarantine(df).collect()) == [4, 5, 6]


def test_json_documents_with_and_without_a_schema(spark, tmp_dir):
    # made-up documents for the test
    lines = [
        '{"_id": {"$oid": "00ab"}, "account_id": 5, "transactions": [{"amount": 1, "symbol": "x"}]}',
        '{"_id": {"$oid": "00cd"}, "transaction_count": 2, "transactions": [{"amount": 2, "note": "n"}]}',
    ]
    with open(f"{tmp_dir}/docs.json", "w") as f:
        f.write("\n".join(lines))
    inferred = documents.read_documents(spark, f"{tmp_dir}/docs.json", fmt="json", schema=None)
    assert sorted(inferred.columns) == ["_id", "account_id", "transaction_count", "transactions"]
    ids = inferred.select(nested.stringify_id(F.col("_id"), inferred.schema["_id"].dataType).alias("_id"))
    assert sorted(r._id for r in ids.collect()) == ["00ab", "00cd"]
    flat = nested.flatten_records(inferred.select("_id", "transactions"), meta=["_id"])
    assert sorted(flat.columns) == ["_id", "amount", "note", "symbol"]
    assert flat.count() == 2
    bad = documents.read_documents(
        spark, f"{tmp_dir}/docs.json", fmt="json", schema=spark.createDataFrame([], "_id long").schema
    )
    with pytest.raises(Exception):
        bad.collect()


def test_stringify_plain_ids(spark):
    df = spark.createDataFrame([(12,), (None,)], "_id long")
    out = df.select(nested.stringify_id(F.col("_id"), df.schema["_id"].dataType).alias("s"))
    assert [r.s for r in out.collect()] == ["12", None]


def test_flat_rows_equal_sum_of_array_sizes(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    arrays = st.one_of(st.none(), st.lists(st.tuples(st.integers(0, 3)), max_size=6))

    @settings(max_examples=20, deadline=None)
    @given(st.lists(arrays, max_size=8))
    def check(docs):
        rows = [(str(i), None, None, None, None, None if a is None else [tx(x) for (x,) in a]) for i, a in enumerate(docs)]
        df = spark.createDataFrame(rows, schemas.BUCKET)
        expected = sum(len(a) for a in docs if a)
        assert nested.flatten_records(df).count() == expected
        assert nested.dimension_rows(df).count() == expected

    check()


def test_export_files_on_storage(spark, tmp_dir):
    from docmart.sources import export as ex

    # made-up export files for the test
    with open(f"{tmp_dir}/a.json", "w") as f:
        f.write('{"_id": {"$oid": "aa"}, "account_id": 1}\n{"_id": {"$oid": "aa"}, "account_id": 2}\n{"_id": \n')
    with open(f"{tmp_dir}/b.json", "w") as f:
        f.write('{"_id": {"$oid": "bb"}, "account_id": 3}\n')
    lines = ex.read_export_files(spark, tmp_dir)
    docs = {r._id: r.account_id for r in ex.parse_export(lines).collect()}
    assert docs == {"aa": 1, "bb": 3}
    assert [(r.file_name, r.line) for r in ex.quarantine(lines).collect()] == [("a.json", '{"_id": ')]


# Lines made up for the test: text, and whether it is one JSON object.
EXPORT_LINES = [
    ('{"_id":"a"}', True),
    ('  {"_id":"a"}\r', True),
    ('{}', True),
    ('{"_id":"a"} {"_id":"b"}', False),
    ('{"_id":"dd"} trailing}', False),
    ("{'_id':'sq'}", False),
    ('{"_id":"a"},{"_id":"b"}', False),
    ('{"_id":"a"}],"z":"x"}', False),
    ('{"_id":"a"', False),
    ('[{"_id":"a"}]', False),
    ("", False),
    ("null", False),
    ('{"_id":"t1","transactions":"none"}', True),
    ('{"_id":"t2","transactions":{}}', True),
    ('{"_id":"t3","transactions":[1,2]}', True),
]


def test_one_object_rule(spark):
    from docmart.sources import export

    lines = spark.createDataFrame([(i, "f", t) for i, (t, _) in enumerate(EXPORT_LINES)], "line_id long, file_name string, line string")
    got = {r.line_id: r.is_document for r in export.parse_lines(lines).collect()}
    assert got == {i: ok for i, (_, ok) in enumerate(EXPORT_LINES)}
    assert {r._id for r in export.parse_export(lines).collect()} >= {"a", "t1", "t2", "t3"}


def test_unquoted_amounts_keep_their_text(spark):
    from docmart.sources import export

    text = '{"_id":"a","transactions":[{"price":1.10,"total" : 1e3},{"price":"2.50","total":null}]}'
    lines = spark.createDataFrame([(1, "f", text)], "line_id long, file_name string, line string")
    got = export.parse_export(lines).first().transactions
    assert [(t.price, t.total) for t in got] == [("1.10", "1e3"), ("2.50", None)]


def test_line_break_is_no_plain_decimal(spark):
    from docmart.functions.numeric import is_plain_decimal

    df = spark.createDataFrame([("12.50",), ("12.50\n",), ("1.5\r\n",)], "t string")
    assert [r[0] for r in df.select(is_plain_decimal(df.t)).collect()] == [True, False, False]


def test_far_dates_keep_their_day(spark):
    from docmart.operators.trading import utc_day

    df = spark.sql("SELECT timestamp'9999-12-31 23:59:59.999999' AS t UNION ALL SELECT timestamp'1969-12-31 23:59:59.999999'")
    assert [str(r[0]) for r in df.select(utc_day(df.t)).collect()] == ["9999-12-31", "1969-12-31"]


def test_type_mismatch_in_one_of_many_files(spark, tmp_dir):
    from docmart.sources.documents import SchemaMismatchError, read_documents

    docs = spark.read.parquet(f"{data_dir('odd')}/txn_buckets.parquet")
    docs.coalesce(1).write.parquet(f"{tmp_dir}/docs")
    docs.withColumn("account_id", docs.account_id.cast("int")).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/docs")
    with pytest.raises(SchemaMismatchError):
        read_documents(spark, f"{tmp_dir}/docs")


def test_a_failed_fact_load_leaves_both_tables_as_they_were(spark, tmp_dir, monkeypatch):
    from docmart import schemas
    from docmart.operators.nested import flatten_records
    from docmart.plans.etl import Warehouse, load_dim_fact
    from docmart.sources import warehouse

    wh = Warehouse.under(tmp_dir, "t_both")
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/txn_buckets.parquet")
    counts = load_dim_fact(spark, flatten_records(docs), wh, f"{tmp_dir}/staging-1")
    write = warehouse.write_load

    def fail_on_facts(rows, location):
        if schemas.FACT_TABLE.lower() in location:
            raise OSError("made up for the test: no space left")
        return write(rows, location)

    monkeypatch.setattr(warehouse, "write_load", fail_on_facts)
    with pytest.raises(OSError):
        load_dim_fact(spark, flatten_records(docs.limit(3)), wh, f"{tmp_dir}/staging-2")
    tables = [schemas.DIM_TABLE, schemas.FACT_TABLE]
    assert {r.table_name: r.row_count for r in warehouse.row_counts(spark, wh.database, tables).collect()} == counts
