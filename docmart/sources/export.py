"""Extended JSON export lines: parse documents, set aside broken lines.

A line holds one document when, trimmed of surrounding whitespace, it is a
single JSON object. Extended JSON wraps values: ``{"$oid": h}`` for object
ids, ``{"$numberInt": s}`` / ``{"$numberLong": s}`` for integers, and
``{"$date": iso}`` or ``{"$date": {"$numberLong": ms}}`` for instants.

Parsing is one ``from_json`` whose leaves are strings: Spark keeps the raw
JSON text of any object found where a string is expected, so wrapped and
plain values are told apart afterwards with JVM string functions. Whether a line
is one JSON object is asked apart from that: odd values give nulls, not a refusal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart import schemas
from docmart.functions import json_values
from docmart.functions.json_values import fields, parse_object
from docmart.functions.text import strip_whitespace

_RAW_TRANSACTION = T.StructType([T.StructField(n, T.StringType()) for n in schemas.CHILD_COLUMNS])
RAW_DOCUMENT = T.StructType(
    [T.StructField(n, T.StringType()) for n in schemas.PARENT_COLUMNS]
    + [T.StructField(schemas.RECORD_PATH, T.ArrayType(_RAW_TRANSACTION))]
)


_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_UNQUOTED_AMOUNT = r'"(price|total)"\s*:\s*(-?[0-9][0-9.eE+-]*)'


def _is_one_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object, whatever its fields hold.

    The text is parsed as the only element of an array, followed by a field that
    holds its hash: a text that ends the array itself, is cut short or holds more
    than one value gives another number of elements or loses the hash.
    """
    mark = F.xxhash64(text).cast("string")
    around = F.from_json(
        F.concat(F.lit('{"d":['), text, F.lit('],"z":"'), mark, F.lit('"}')), "d array<string>, z string", _STRICT
    )
    return (F.size(around["d"]) == 1) & F.startswith(around["d"][0], F.lit("{")) & (around["z"] == mark) & F.startswith(
        text, F.lit("{")
    )


def _wrapped(raw: Column) -> Column:
    return F.startswith(raw, F.lit("{"))


def _field(raw: Column, key: str) -> Column:
    return F.get_json_object(raw, f"$['{key}']")


def unwrap_oid(raw: Column) -> Column:
    """``{"$oid": h}`` gives h; a plain string stays."""
    return F.when(_wrapped(raw), _field(raw, "$oid")).otherwise(raw)


def unwrap_long(raw: Column) -> Column:
    """``{"$numberInt": s}`` or ``{"$numberLong": s}`` gives the integer; plain integers stay."""
    wrapped = F.coalesce(_field(raw, "$numberInt"), _field(raw, "$numberLong"))
    return F.when(_wrapped(raw), wrapped).otherwise(raw).try_cast(T.LongType())


def unwrap_instant(raw: Column) -> Column:
    """``{"$date": iso}`` or ``{"$date": {"$numberLong": ms}}`` gives the UTC instant."""
    inner = F.when(_wrapped(raw), _field(raw, "$date")).otherwise(raw)
    millis = _field(inner, "$numberLong").try_cast(T.LongType())
    return F.when(_wrapped(inner), F.timestamp_millis(millis)).otherwise(F.try_to_timestamp(inner))


def _typed_transaction(t: Column) -> Column:
    return F.struct(
        unwrap_instant(t["date"]).alias("date"),
        unwrap_long(t["amount"]).alias("amount"),
        t["transaction_code"].alias("transaction_code"),
        t["symbol"].alias("symbol"),
        t["price"].alias("price"),
        t["total"].alias("total"),
    )


def read_export_files(spark: SparkSession, path: str, pattern: str = "*.json") -> DataFrame:
    """Export files on storage as (line_id, file_name, line), one row per line.

    ``line_id`` grows with the position of a line within its file and with the
    file's place in the listing (a monotonically increasing id over file
    splits read in order), so "the smallest line_id" is the first occurrence.
    """
    raw = spark.read.text(path, pathGlobFilter=pattern, recursiveFileLookup=True)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
    )


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_doc`` (the raw parsed document) and ``is_document`` to each line.

    The parse sits in a one-element ``explode`` (a Generate node): filters on
    its result cannot be pushed below it, so each line is parsed once rather
    than once per reference.
    """
    trimmed = strip_whitespace(F.col(line_col))
    # Numbers given for price and total keep their digits as they stand.
    quoted = F.regexp_replace(trimmed, _UNQUOTED_AMOUNT, r'"$1":"$2"')
    parsed = F.struct(
        F.coalesce(_is_one_object(trimmed), F.lit(False)).alias("is_document"),
        F.from_json(quoted, RAW_DOCUMENT, _STRICT).alias("doc"),
    )
    once = lines.select("*", F.explode(F.array(parsed)).alias("_parsed"))
    return once.select(*lines.columns, F.col("_parsed.doc").alias("_doc"), F.col("_parsed.is_document"))


def typed_documents(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed bucket documents from parsed document lines (one row per line)."""
    d = F.col("_doc")
    return parsed.where("is_document").select(
        *keep,
        unwrap_oid(d["_id"]).alias("_id"),
        unwrap_long(d["account_id"]).alias("account_id"),
        unwrap_long(d["transaction_count"]).alias("transaction_count"),
        unwrap_instant(d["bucket_start_date"]).alias("bucket_start_date"),
        unwrap_instant(d["bucket_end_date"]).alias("bucket_end_date"),
        F.transform(d[schemas.RECORD_PATH], _typed_transaction).alias(schemas.RECORD_PATH),
    )


def object_ids(lines: DataFrame) -> DataFrame:
    """``line_id`` and plain ``_id`` of every line holding a document."""
    return parse_lines(lines).where("is_document").select("line_id", unwrap_oid(F.col("_doc._id")).alias("_id"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are blank, truncated or otherwise not one JSON object, unchanged."""
    return parse_lines(lines).where(~F.col("is_document")).select("line_id", "file_name", "line")


def first_per_id(docs: DataFrame) -> DataFrame:
    """One document per ``_id``: the one on the smallest ``line_id``."""
    cols = [c for c in docs.columns if c != "_id"]
    return docs.groupBy("_id").agg(F.min_by(F.struct(*cols), "line_id").alias("d")).select(
        "d.line_id", "_id", *[f"d.{c}" for c in cols if c != "line_id"]
    )


def parse_export(lines: DataFrame) -> DataFrame:
    """Typed documents, one per ``_id`` from its first line; broken lines left out."""
    return first_per_id(typed_documents(parse_lines(lines)))


def _from_documents(lines: DataFrame, read: Callable[[dict], Iterable[tuple]], schema: str) -> DataFrame:
    """``line_id`` and the rows that ``read`` gives for each line's document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            documents = ((i, parse_object(text)) for i, text in zip(batch["line_id"], batch["text"]))
            rows = ((i, *row) for i, document in documents if document is not None for row in read(document))
            while some := list(islice(rows, 10_000)):
                yield pd.DataFrame(some, columns=names)

    names = ["line_id", *(column.split()[0] for column in schema.split(", "))]
    return lines.select("line_id", strip_whitespace(F.col("line")).alias("text")).mapInPandas(run, f"line_id long, {schema}")


def document_fields(lines: DataFrame) -> DataFrame:
    """``line_id, field, kind, value`` of every top-level key of every document, read
    without a declared schema, and of the keys of objects in its arrays, which have
    no ``value``. Of a repeated key one value counts."""
    return _from_documents(lines, fields, "field string, kind string, value string")


def path_values(lines: DataFrame) -> DataFrame:
    """``line_id, path, kind, value``: everything that documents of any shape hold, one
    row per value, with the keys and places that lead to it."""
    return _from_documents(lines, json_values.path_values, "path string, kind string, value string")


def wide_documents(found: DataFrame) -> DataFrame:
    """One row per document with a column per top-level key found, as JSON text; keys
    that a document lacks are null. The keys become columns, so the driver lists them;
    Spark refuses more than ``spark.sql.pivotMaxValues``."""
    return found.where("value IS NOT NULL").groupBy("line_id").pivot("field").agg(F.first("value"))


def field_kinds(found: DataFrame) -> DataFrame:
    """``field, kind, occurrences, documents``: how often each field holds each
    kind of value. Fields of objects inside arrays are named ``array.field``."""
    # First per document, so that documents are counted without keeping their ids.
    by_document = found.groupBy("line_id", "field", "kind").agg(F.count("*").alias("n"))
    return by_document.groupBy("field", "kind").agg(F.sum("n").alias("occurrences"), F.count("*").alias("documents"))
