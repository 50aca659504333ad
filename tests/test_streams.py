"""Streaming jobs: final results equal the batch rules, across stops and restarts."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docmart import session
from docmart.plans import sales, text
from docmart.plans.sql import oracle_queries
from docmart.streaming import changes as cs
from docmart.streaming import export as es
from docmart.streaming import sales as ss
from docmart.streaming import tables as stored_tables
from docmart.streaming import text as ts
from docmart.streaming.source import table_stream
from tests import brute
from tests.conftest import assert_same_rows, data_dir, duck

SQL = oracle_queries()


def split_table(src_dir: str, table: str, dst_dir: str, parts: int) -> list[str]:
    """Write a table as ``parts`` row-range files, returned in arrival order."""
    t = pq.read_table(f"{src_dir}/{table}.parquet")
    folder = f"{dst_dir}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    n = t.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        p = f"{dst_dir}/staged-{table}-{i}.parquet"
        pq.write_table(t.slice(lo, hi - lo), p)
        paths.append(p)
    return paths


def arrive(path: str, dst_dir: str, table: str) -> None:
    shutil.move(path, f"{dst_dir}/{table}.parquet/{os.path.basename(path)}")


def copy_static(src_dir: str, dst_dir: str, *tables: str) -> None:
    for t in tables:
        shutil.copy(f"{src_dir}/{t}.parquet", f"{dst_dir}/{t}.parquet")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_top_products_stream_equals_batch(spark, tables):
    folder = data_dir(tables)
    got = ss.stream_top_products_by_class(spark, folder).collect()
    assert_same_rows(got, sales.top_products_by_class(spark, folder).collect(), "stream top products")


def test_top_products_stream_resumes_without_double_counting(spark, tmp_dir):
    src = data_dir("odd")
    copy_static(src, tmp_dir, "product", "product_class")
    files = split_table(src, "sale_transaction", tmp_dir, 3)
    home = f"{tmp_dir}/home"
    product = session.read_table(spark, tmp_dir, "product")
    klass = session.read_table(spark, tmp_dir, "product_class")
    for f in files:
        arrive(f, tmp_dir, "sale_transaction")
        # a fresh query each time: a stop and a restart from the checkpoint
        ss.start_top_products(spark, table_stream(spark, tmp_dir, "sale_transaction"), product, klass, home).awaitTermination()
    ss.start_top_products(spark, table_stream(spark, tmp_dir, "sale_transaction"), product, klass, home).awaitTermination()
    got = ss.latest_result(spark, home).collect()
    expected = duck(src).execute(SQL["top_products_by_class"]).fetchall()
    assert_same_rows(got, expected, "resumed top products")


DAILY_SQL = """
SELECT CAST(timezone('UTC', sold_at) AS DATE) AS sale_date, product_id,
       count(DISTINCT sale_id) AS lines, CAST(sum(quantity) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM sale_transaction) WHERE sold_at IS NOT NULL GROUP BY 1, 2
"""


def test_daily_units_stream_resumes(spark, tmp_dir):
    src = data_dir("odd")
    files = split_table(src, "sale_transaction", tmp_dir, 3)
    home = f"{tmp_dir}/home"
    for f in files + [None]:
        if f:
            arrive(f, tmp_dir, "sale_transaction")
        ss.start_daily_product_units(spark, table_stream(spark, tmp_dir, "sale_transaction"), home).awaitTermination()
    got = ss.stored_daily_units(spark, home).collect()
    assert_same_rows(got, duck(src).execute(DAILY_SQL).fetchall(), "daily units")


def test_hourly_counts_stream_resumes(spark, tmp_dir):
    src = data_dir("odd")
    files = split_table(src, "bucket_changes", tmp_dir, 4)
    home = f"{tmp_dir}/home"
    for f in files + [None]:
        if f:
            arrive(f, tmp_dir, "bucket_changes")
        cs.start_hourly_change_counts(spark, table_stream(spark, tmp_dir, "bucket_changes"), home).awaitTermination()
    got = cs.stored_hourly_counts(spark, home).collect()
    assert_same_rows(got, duck(src).execute(SQL["hourly_change_counts"]).fetchall(), "hourly counts")


def _collection_rows(coll):
    return [
        (
            k,
            d["account_id"],
            d["transaction_count"],
            d["bucket_start_date"],
            d["bucket_end_date"],
            None if d["transactions"] is None else [tuple(t.values()) for t in d["transactions"]],
        )
        for k, d in coll.items()
    ]


@pytest.mark.parametrize("parts", [1, 4])
def test_change_upsert_and_fact_merge(spark, tmp_dir, parts):
    src = data_dir("odd")
    copy_static(src, tmp_dir, "txn_buckets")
    files = split_table(src, "bucket_changes", tmp_dir, parts)
    home = f"{tmp_dir}/home"
    docs = session.read_table(spark, tmp_dir, "txn_buckets")
    for f in files + [None]:
        if f:
            arrive(f, tmp_dir, "bucket_changes")
        cs.start_fact_incremental_merge(
            spark, table_stream(spark, tmp_dir, "bucket_changes"), docs, home
        ).awaitTermination()
    coll = brute.apply_changes(brute.load(src, "txn_buckets"), brute.load(src, "bucket_changes"))
    got = cs.current_collection(spark, f"{home}/collection").collect()
    assert_same_rows(got, _collection_rows(coll), "collection")
    facts = [
        (k, *t.values()) for k, d in coll.items() for t in (d["transactions"] or [])
    ]
    assert_same_rows(cs.current_facts(spark, f"{home}/facts").collect(), facts, "facts")


@pytest.mark.parametrize("tables, parts", [("odd", 4), ("sf0.1", 5)])
def test_version_history_resumes(spark, tmp_dir, tables, parts):
    src = data_dir(tables)
    files = split_table(src, "bucket_changes", tmp_dir, parts)
    home = f"{tmp_dir}/home"
    for f in files + [None]:
        if f:
            arrive(f, tmp_dir, "bucket_changes")
        cs.start_bucket_version_history(spark, table_stream(spark, tmp_dir, "bucket_changes"), home).awaitTermination()
    got = cs.stored_versions(spark, home).collect()
    assert_same_rows(got, brute.version_history(brute.load(src, "bucket_changes")), "versions")


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_export_ingest_matches_python_parse(spark, tmp_dir, tables):
    src = data_dir(tables)
    files = split_table(src, "bucket_export", tmp_dir, 3)
    home = f"{tmp_dir}/home"
    for f in files + [None]:
        if f:
            arrive(f, tmp_dir, "bucket_export")
        es.start_export_ingest(spark, table_stream(spark, tmp_dir, "bucket_export"), home).awaitTermination()
    got = es.ingested_documents(spark, home).collect()
    best = {}
    bad = []
    for row in brute.load(src, "bucket_export"):
        doc = brute.parse_line(row["line"])
        if doc is None:
            bad.append((row["line_id"], row["file_name"], row["line"]))
            continue
        if doc["_id"] not in best or row["line_id"] < best[doc["_id"]][0]:
            best[doc["_id"]] = (row["line_id"], doc)
    expected = [(lid, *d.values()) for lid, d in best.values()]
    assert_same_rows(got, expected, "export documents")
    quarantined = es.quarantined_lines(spark, home).collect()
    assert_same_rows(quarantined, bad, "quarantine")


def test_sanitize_stream_equals_batch_job(spark, tmp_dir):
    src = data_dir("odd")
    files = split_table(src, "text_sources", tmp_dir, 3)
    home = f"{tmp_dir}/home"
    for f in files + [None]:
        if f:
            arrive(f, tmp_dir, "text_sources")
        ts.start_sanitize_stream(spark, table_stream(spark, tmp_dir, "text_sources"), home).awaitTermination()
    got = spark.read.parquet(f"{home}/results").collect()
    assert_same_rows(got, text.text_sanitizer_job(spark, src).collect(), "sanitize stream")


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_batch_change_rules_match_python(spark, tables):
    from docmart.plans import changes as batch

    src = data_dir(tables)
    evs = brute.load(src, "bucket_changes")
    assert_same_rows(batch.version_history(spark, src).collect(), brute.version_history(evs), "versions")
    coll = brute.apply_changes(brute.load(src, "txn_buckets"), evs)
    assert_same_rows(batch.apply_changes(spark, src).collect(), _collection_rows(coll), "collection")


def test_next_time_crosses_slots(spark):
    from docmart.operators.changes import next_time_within_key
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    d = dt.timedelta
    rows = [("k", 1, t), ("k", 2, t), ("k", 3, t + d(hours=1)), ("k", 4, t + d(days=3)), ("j", 5, t)]
    df = spark.createDataFrame(rows, "key string, id long, ts timestamp")
    got = {r.id: r.next_time for r in next_time_within_key(df, "key", "ts", "id").collect()}
    assert got == {1: t, 2: t + d(hours=1), 3: t + d(days=3), 4: None, 5: None}


def test_streams_over_empty_tables(spark, tmp_dir):
    src = data_dir("odd")
    for t in ("sale_transaction", "text_sources", "bucket_changes", "bucket_export"):
        empty = pq.read_table(f"{src}/{t}.parquet").slice(0, 0)
        pq.write_table(empty, f"{tmp_dir}/{t}.parquet")
    copy_static(src, tmp_dir, "product", "product_class", "txn_buckets")
    assert ss.daily_product_units_stream(spark, tmp_dir).count() == 0
    assert ss.stream_top_products_by_class(spark, tmp_dir).count() == 0
    assert ts.stream_sanitize_text_files(spark, tmp_dir).count() == 0
    assert es.stream_export_ingest(spark, tmp_dir).count() == 0
    assert cs.hourly_change_counts(spark, tmp_dir).count() == 0
    assert cs.bucket_version_history(spark, tmp_dir).count() == 0
    assert cs.bucket_change_upsert(spark, tmp_dir).count() == pq.read_metadata(f"{src}/txn_buckets.parquet").num_rows


class Stopped(Exception):
    """Stands for a job that is killed."""


@pytest.mark.parametrize("stored", [False, True])
def test_a_stop_between_writes_loses_and_repeats_nothing(spark, tmp_dir, monkeypatch, stored):
    """A job that ends before or after a write is finished by the next run."""
    src = data_dir("odd")
    copy_static(src, tmp_dir, "txn_buckets")
    files = split_table(src, "bucket_changes", tmp_dir, 2)
    home, docs = f"{tmp_dir}/home", session.read_table(spark, tmp_dir, "txn_buckets")

    def run():
        stream = table_stream(spark, tmp_dir, "bucket_changes")
        cs.start_fact_incremental_merge(spark, stream, docs, home).awaitTermination()

    write, calls = stored_tables.write_batch, []

    def stop_at(n):
        def write_or_stop(*args):
            calls.append(args)
            if len(calls) < n or stored:
                write(*args)
            if len(calls) == n:
                raise Stopped

        calls.clear()
        monkeypatch.setattr(stored_tables, "write_batch", write_or_stop)

    arrive(files[0], tmp_dir, "bucket_changes")
    stop_at(1)  # half-way through the first seed
    with pytest.raises(Stopped):
        run()
    stop_at(3 if stored else 4)  # at the facts of the first batch
    with pytest.raises(Exception):
        run()
    monkeypatch.setattr(stored_tables, "write_batch", write)
    arrive(files[1], tmp_dir, "bucket_changes")
    run()
    coll = brute.apply_changes(brute.load(src, "txn_buckets"), brute.load(src, "bucket_changes"))
    assert_same_rows(cs.current_collection(spark, f"{home}/collection").collect(), _collection_rows(coll), "collection")
    facts = [(k, *t.values()) for k, d in coll.items() for t in (d["transactions"] or [])]
    assert_same_rows(cs.current_facts(spark, f"{home}/facts").collect(), facts, "facts")


def test_a_batch_that_is_run_again_replaces_only_itself(spark, tmp_dir):
    path, rows = f"{tmp_dir}/table", spark.range(1000).withColumn("n", F.lit(0))
    for batch_id, n in ((0, 0), (1, 5), (1, 6)):
        stored_tables.write_batch(rows.where("id = 7 OR n < 1 - %d" % batch_id).withColumn("n", F.lit(n)), path, batch_id)
    stored = stored_tables.read_batches(spark, path, rows.schema)
    assert stored.count() == 1001
    latest = {r.id: r.n for r in stored_tables.newest(stored, ["id"]).collect()}
    assert latest == {i: 6 if i == 7 else 0 for i in range(1000)}


def test_replaced_file_starts_anew(spark, tmp_dir):
    sales_table = pq.read_table(f"{data_dir('sf0.001')}/sale_transaction.parquet")
    pq.write_table(sales_table.slice(0, 9), f"{tmp_dir}/sale_transaction.parquet")
    ss.daily_product_units_stream(spark, tmp_dir).collect()
    pq.write_table(sales_table, f"{tmp_dir}/sale_transaction.parquet")
    got = ss.daily_product_units_stream(spark, tmp_dir).collect()
    assert_same_rows(got, duck(data_dir("sf0.001")).execute(DAILY_SQL).fetchall(), "after replacement")
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
