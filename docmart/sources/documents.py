"""Document collections, the Parquet lake and the staging area."""

from __future__ import annotations

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from docmart import schemas


class SchemaMismatchError(ValueError):
    """A stored field has another type than the declared one."""


def _type_mismatches(found: T.StructType, declared: T.StructType, prefix: str = "") -> list[str]:
    found_by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        name = prefix + field.name
        if field.name not in found_by_name:
            continue
        have = found_by_name[field.name]
        if isinstance(have, T.StructType) and isinstance(field.dataType, T.StructType):
            problems += _type_mismatches(have, field.dataType, name + ".")
        elif (
            isinstance(have, T.ArrayType)
            and isinstance(field.dataType, T.ArrayType)
            and isinstance(have.elementType, T.StructType)
            and isinstance(field.dataType.elementType, T.StructType)
        ):
            problems += _type_mismatches(have.elementType, field.dataType.elementType, name + "[].")
        elif have != field.dataType:
            problems.append(f"{name}: stored {have.simpleString()}, declared {field.dataType.simpleString()}")
    return problems


def check_schema(found: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatchError`` when a field's stored type differs from the declared one."""
    problems = _type_mismatches(found, declared)
    if problems:
        raise SchemaMismatchError("; ".join(problems))


def _stored_schema(spark: SparkSession, path: str, options: Mapping[str, str]) -> T.StructType:
    """The schema of all files of a Parquet collection together."""
    try:
        return spark.read.options(**{**options, "mergeSchema": "true"}).parquet(path).schema
    except AnalysisException:
        raise
    except (PySparkException, Py4JJavaError) as error:
        raise SchemaMismatchError(f"files of {path} store a field under different types") from error


def read_documents(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = schemas.BUCKET,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a whole document collection under a declared schema.

    Parquet sources are checked against the declared schema first (a footer
    read, no data scan) and fail on a type mismatch. JSON is read with
    ``mode=FAILFAST`` so a value of another type fails the read. With
    ``schema=None`` the schema is inferred: columns are the union of keys.
    Any other format name is passed to Spark as is, so a connector on the
    classpath reads the same way.
    """
    opts = dict(options or {})
    if fmt == "json":
        opts.setdefault("mode", "FAILFAST")
    if schema is not None and fmt == "parquet":
        check_schema(_stored_schema(spark, path, opts), schema)
    reader = spark.read.format(fmt).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_lake(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table to a lake folder as Parquet, replacing whatever it held.

    Overwrite is static even when the session defaults to dynamic partition
    overwrite, so partitions absent from ``df`` do not survive.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read a lake folder."""
    return spark.read.parquet(path)


def stage_tables(tables: Mapping[str, DataFrame], staging_dir: str) -> dict[str, str]:
    """Write each named table as Parquet under ``staging_dir``; return name -> path."""
    paths = {}
    for name, df in tables.items():
        path = f"{staging_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
        paths[name] = path
    return paths
