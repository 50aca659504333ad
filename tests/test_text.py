"""Text rules: edge cases, and every text job against plain Python over the tables."""

import os

import pytest
from pyspark.sql import functions as F

from docmart.functions import text as tf
from docmart.plans import text
from docmart.sources import text as ts
from tests import brute
from tests.conftest import assert_same_rows, data_dir

# (input, sanitized, count)
CASES = [
    ("Hi my name is   Ken :)", "hi my name is____ken :)", 15),
    ("a b", "a b", 2),
    ("a  b", "a____b", 2),
    ("a    b", "a____ b", 2),
    ("a     b", "a____b", 2),
    ("a      b", "a____ b", 2),
    ("a       b", "a________b", 2),
    ("a         b", "a________ b", 2),
    ("A\t\tB", "a________b", 4),
    ("\t A1! \n", "____ a1! \n", 3),
    ("a\nb", "a\nb", 3),
    (" a b　", " a b　", 3),
    ("ΟΔΟΣ", "οδος", 4),
    ("İ", "i̇", 1),
    ("😀", "😀", 1),
    ("", "", 0),
    (None, None, None),
]


def test_sanitize_and_count_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id int, text string")
    got = {
        r.id: (r.s, r.n)
        for r in df.select("id", tf.sanitize("text").alias("s"), tf.count_non_space("text").alias("n")).collect()
    }
    for i, (_, sanitized, count) in enumerate(CASES):
        assert got[i] == (sanitized, count), CASES[i]


def test_final_sigma_and_python_lower_agree(spark):
    words = ["ΟΔΟΣ ΟΔΟΣ.", "ΣΑΣ", "Σ", "İstanbul", "ıI", "ǅ"]
    df = spark.createDataFrame([(w,) for w in words], "t string")
    assert [r[0] for r in df.select(tf.lower_text("t")).collect()] == [w.lower() for w in words]


def test_interleave_cases(spark):
    df = spark.createDataFrame([("ab",), ("",), ("😀x",), (None,)], "t string")
    got = [r[0] for r in df.select(tf.interleave_marker("t")).collect()]
    assert got == ["____a____b____", "____", "____😀____x____", None]


def test_strip_uses_python_whitespace(spark):
    s = tf.WHITESPACE + "a b" + tf.WHITESPACE
    df = spark.createDataFrame([(s,), (tf.WHITESPACE,)], "t string")
    assert [r[0] for r in df.select(tf.strip_whitespace("t")).collect()] == ["a b", ""]


def test_space_law_no_tab_no_double_space(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from([" ", "\t", "a", "B", "\n", " "])

    @settings(max_examples=25, deadline=None)
    @given(st.lists(st.text(alphabet, max_size=40), min_size=1, max_size=30))
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        for (out,) in df.select(tf.sanitize("t")).collect():
            assert "\t" not in out and "  " not in out
        got = [r[0] for r in df.select(tf.sanitize("t")).collect()]
        assert got == [brute.py_sanitize(t) for t in texts]

    check()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_text_jobs_match_python(spark, tables):
    folder = data_dir(tables)
    rows = brute.load(folder, "text_sources")
    checks = {
        text.text_lower: lambda t: None if t is None else t.lower(),
        text.text_tabs_to_marker: lambda t: None if t is None else t.replace("\t", "____"),
        text.text_strip: lambda t: None if t is None else t.strip(),
        text.text_remove_spaces: lambda t: None if t is None else t.replace(" ", ""),
        text.text_length: lambda t: None if t is None else len(t),
        text.text_interleave_marker: lambda t: None if t is None else "____" + "".join(c + "____" for c in t),
        text.sanitize_text: brute.py_sanitize,
        text.count_non_space: brute.py_count,
    }
    for job, fn in checks.items():
        expected = [(r["source_id"], fn(r["text"])) for r in rows]
        assert_same_rows(job(spark, folder).collect(), expected, job.__name__)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sanitizer_jobs_match_python(spark, tables):
    folder = data_dir(tables)
    rows = brute.load(folder, "text_sources")
    every = [(r["source_id"], brute.py_sanitize(r["text"]), brute.py_count(r["text"])) for r in rows]
    assert_same_rows(text.sanitize_table_column(spark, folder).collect(), every, "table column")
    hooked = [
        (i, None if s is None else s.replace(" ", " "), n) for i, s, n in every
    ]
    assert_same_rows(text.sanitize_with_hook(spark, folder).collect(), hooked, "hook")
    txt = [r for r in rows if r["path"].endswith(".txt")]
    job = [
        (r["source_id"], r["path"], brute.py_sanitize(brute.py_newlines(r["text"])), brute.py_count(brute.py_newlines(r["text"])))
        for r in txt
    ]
    assert_same_rows(text.text_sanitizer_job(spark, folder).collect(), job, "sanitizer job")
    assert_same_rows(
        text.write_sanitized_text(spark, folder).collect(), [(i, s) for i, _, s, _ in job], "written texts"
    )
    assert_same_rows(
        text.read_text_files(spark, folder).collect(),
        [(r["source_id"], r["path"], brute.py_newlines(r["text"])) for r in txt],
        "read files",
    )


def test_python_hook_runs_after_rules_and_leaves_count(spark):
    df = spark.createDataFrame([(1, "A  B"), (2, None)], "source_id long, text string")
    out = text.sanitize_documents(df, extra_steps=[tf.python_step(lambda s: s.replace("_", "-"))])
    got = {r.source_id: (r.sanitized_text, r.alphabet_count) for r in out.collect()}
    assert got == {1: ("a----b", 2), 2: (None, None)}


def test_missing_text_column_fails(spark):
    df = spark.createDataFrame([(1, "x")], "source_id long, body string")
    with pytest.raises(ValueError, match="text"):
        text.sanitize_documents(df)


def test_invalid_utf8_fails(spark):
    # made-up bytes for the test: 0xff is never valid UTF-8
    df = spark.createDataFrame([(1, "a.txt", bytearray(b"ok \xff"))], "source_id long, path string, raw binary")
    files = df.select("source_id", "path", F.col("raw").cast("string").alias("text"))
    with pytest.raises(Exception, match="UTF-8"):
        ts.txt_files(files).collect()


def test_read_text_files_from_storage(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "a.txt"), "wb") as f:
        f.write(b"A\r\nB\rC")
    with open(os.path.join(tmp_dir, "b.md"), "wb") as f:
        f.write(b"skip me")
    with open(os.path.join(tmp_dir, "c.txt"), "wb") as f:
        f.write("Tab\there  é".encode())
    got = {os.path.basename(r.path): r.text for r in ts.read_text_files(spark, tmp_dir).collect()}
    assert got == {"a.txt": "A\nB\nC", "c.txt": "Tab\there  é"}


def test_text_writer_keeps_boundaries(spark, tmp_dir):
    df = spark.createDataFrame([(1, "x\n"), (2, ""), (3, None)], "source_id long, text string")
    ts.write_texts(df, f"{tmp_dir}/out")
    ts.write_texts(df.where("source_id = 1"), f"{tmp_dir}/out")
    assert [tuple(r) for r in ts.read_texts(spark, f"{tmp_dir}/out").collect()] == [(1, "x\n")]


def test_text_sources_fail_when_missing(spark, tmp_dir):
    with pytest.raises(ValueError, match="not found"):
        ts.open_text_source(spark, f"{tmp_dir}/nothing-here")
    with pytest.raises(ValueError, match="not found"):
        text.sanitize_table_column(spark, data_dir("odd"), table="no_such_table")
    with pytest.raises(ValueError, match="body"):
        text.sanitize_table_column(spark, data_dir("odd"), column="body")


def test_sanitize_files_on_storage(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in")
    with open(f"{tmp_dir}/in/a.txt", "wb") as f:
        f.write("Hi my name is   Ken :)\r\n".encode())
    out = text.sanitize_files(spark, f"{tmp_dir}/in", output_path=f"{tmp_dir}/out")
    assert [(r.sanitized_text, r.alphabet_count) for r in out.collect()] == [("hi my name is____ken :)\n", 15)]
    assert [r.sanitized_text for r in ts.read_texts(spark, f"{tmp_dir}/out").collect()] == ["hi my name is____ken :)\n"]
