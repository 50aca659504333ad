"""Documents of any shape, text spans and stored profiles, against plain Python."""

import json
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from docmart.operators import profiles
from docmart.plans import export, sales, text
from docmart.sources import export as lines_of
from tests import brute
from tests.conftest import assert_same_rows, data_dir

FOLDERS = ["sf0.01", "odd"]


def lines(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")


def test_fields_of_odd_documents(spark):
    """Made-up documents with repeated keys and numbers that no type holds."""
    found = lines_of.document_fields(lines(
        spark, '{"a":1,"a":2}', '{"b":{"c":1,"c":2},"d":"x"}', '{"e":123456789012345678901234567890123456789012}',
        '{"f":12345678901234567890.0,"g":1e3}', '{"a":NaN}', "[1]", '{"h":[{"i":null},{"$oid":"0"},3]}', " {} ", "{} {}",
    ))
    assert_same_rows(lines_of.field_kinds(found).collect(), [
        ("a", "integer", 1, 1), ("b", "object", 1, 1), ("d", "string", 1, 1), ("e", "integer", 1, 1), ("f", "double", 1, 1),
        ("g", "double", 1, 1), ("h", "array", 1, 1), ("h.i", "null", 1, 1),
    ])
    wide = {r.line_id: r for r in lines_of.wide_documents(found).collect()}
    assert (wide[1].b, wide[1].d, wide[1].a, wide[3].f) == ('{"c":2}', '"x"', None, "12345678901234567890.0")


def below(value, path=""):
    if isinstance(value, (dict, list)) and value:
        for key, inner in value.items() if isinstance(value, dict) else enumerate(value):
            yield from below(inner, path + "/" + str(key).replace("~", "~0").replace("/", "~1"))
    else:
        yield path, value


@pytest.mark.parametrize("folder", FOLDERS)
def test_path_values(spark, folder):
    want = []
    names = {str: "string", bool: "boolean", int: "number", float: "number", list: "array", dict: "object", type(None): "null"}
    for row in brute.load(data_dir(folder), "bucket_export"):
        try:
            document = json.loads(row["line"].strip())
        except ValueError:
            continue
        for path, value in below(document):
            kind = names[type(value)]
            shown = value if kind == "string" else json.dumps(value) if kind in ("number", "boolean") else None
            want.append((row["line_id"], path, kind, shown))
    assert_same_rows(export.export_path_values(spark, data_dir(folder)).collect(), want)


def test_path_values_keep_keys_and_numbers_as_they_stand(spark):
    got = lines_of.path_values(lines(spark, r'{"a/b~c":[1.50,-0,1E+2,{}],"":"\ud83d\ude00\ud800","t":true}')).drop("line_id")
    assert_same_rows(got.collect(), [
        ("/a~1b~0c/0", "number", "1.50"), ("/a~1b~0c/1", "number", "-0"), ("/a~1b~0c/2", "number", "1E+2"),
        ("/a~1b~0c/3", "object", None), ("/", "string", "\U0001f600\ufffd"), ("/t", "boolean", "true"),
    ])


@pytest.mark.parametrize("folder", FOLDERS)
def test_text_spans(spark, folder):
    want = [
        (row["source_id"], m.start(), m.group())
        for row in brute.load(data_dir(folder), "text_sources") for m in re.finditer("[0-9]+", row["text"] or "")
    ]
    assert_same_rows(text.find_text_spans(spark, data_dir(folder)).collect(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_yearly_profiles_keep_their_bounds(spark, folder):
    groups = defaultdict(list)
    for row in brute.load(data_dir(folder), "sale_transaction"):
        at = row["sold_at"]
        row["sold_at"] = at and round(at.timestamp() * 1_000_000)
        for year in {None, at and at.year}:
            for name, value in row.items():
                groups[name, year].append(value)
    got = {(r.column_name, r.year): r for r in sales.yearly_sales_profile(spark, data_dir(folder)).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        r, held = got[key], sorted(v for v in values if v is not None)
        assert (r.n_rows, r.n_nulls) == (len(values), len(values) - len(held))
        distinct = len(set(held))
        assert abs(r.approx_distinct - distinct) <= -(-distinct * 5 // 100)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            first, last, n = bisect_left(held, value) + 1, bisect_right(held, value), len(held)
            assert first <= last and first - 0.01 * n - 1 <= q * n <= last + 0.01 * n + 1


def test_a_load_that_is_stored_again_replaces_its_profile_only(spark, tmp_dir):
    from pyspark.sql import functions as F

    rows = spark.sql("SELECT * FROM VALUES (DATE'2024-01-01', 1), (DATE'2024-02-01', 2), (DATE'2025-02-01', NULL) AS t(day, v)")
    for df in (rows, rows.where("v = 2").union(rows.where("v = 2"))):
        profiles.store_profiles(df, {"v": F.col("v")}, F.col("day"), f"{tmp_dir}/profiles")
    merged = profiles.yearly_profiles(profiles.read_profiles(spark, f"{tmp_dir}/profiles"), {"p50": 0.5})
    assert_same_rows(merged.collect(), [("v", 2024, 3, 0, 2, 2), ("v", 2025, 1, 1, 0, None), ("v", None, 4, 1, 2, 2)])
