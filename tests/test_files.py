"""One exact text file per row."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from docmart.plans import text
from docmart.sources import files
from tests import brute
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sanitized_files_hold_exactly_their_text(spark, tables):
    want = {}
    for row in brute.load(data_dir(tables), "text_sources"):
        if row["text"] is not None and row["path"].endswith(".txt"):
            content = brute.py_sanitize(brute.py_newlines(row["text"])).encode()
            want[row["source_id"]] = (len(content), hashlib.sha256(content).hexdigest())
    for _ in range(2):
        got = text.export_sanitized_files(spark, data_dir(tables)).collect()
        assert len(got) == len(want) and {r.source_id: (r.bytes, r.sha256) for r in got} == want


def test_files_are_written_as_they_are(spark, tmp_dir):
    texts = {"a": "", "b": "no end", "c.gz": "é\r\n\n😀", "d": "﻿x\n"}
    df = spark.createDataFrame(list(texts.items()), "name string, text string")
    files.write_files(df, f"{tmp_dir}/out")
    assert {n: open(f"{tmp_dir}/out/{n}", "rb").read().decode() for n in os.listdir(f"{tmp_dir}/out")} == texts
    assert {r.name: r.bytes for r in files.file_digests(df, f"{tmp_dir}/out").collect()} == {n: len(t.encode()) for n, t in texts.items()}
    with pytest.raises(Exception, match="exists already"):
        files.write_files(df, f"{tmp_dir}/out")
    assert len(os.listdir(f"{tmp_dir}/out")) == 4 and os.listdir(tmp_dir) == ["out"]


def test_a_failed_write_leaves_no_file(spark, tmp_dir):
    rows = spark.range(100, numPartitions=4).select(
        F.col("id").cast("string").alias("name"),
        F.when(F.col("id") == 60, F.raise_error(F.lit("broken row"))).otherwise(F.lit("text")).alias("text"),
    )
    with pytest.raises(Exception, match="broken row|abort"):
        files.write_files(rows, f"{tmp_dir}/out")
    assert os.listdir(tmp_dir) == []
