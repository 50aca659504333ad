"""Nested documents: flatten arrays of records, align columns, inspect shape.

A bucket document carries parent fields and an array of child records.
Flattening gives one row per child with the parent fields repeated; it is a
``Generate`` inside one stage, so it needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart import schemas


def stringify_id(c: Column, dtype: T.DataType) -> Column:
    """Object id as plain text: the ``$oid`` field of a struct, else a string cast."""
    if isinstance(dtype, T.StructType) and "$oid" in dtype.fieldNames():
        return c.getField("$oid")
    return c.cast(T.StringType())


def _child_columns(elem: T.StructType, source: Column, prefix: str = "") -> list[tuple[str, Column]]:
    """(name, value) of child fields, spreading nested records into dotted names."""
    cols = []
    for field in elem.fields:
        name = f"{prefix}{field.name}"
        value = source.getField(field.name)
        if isinstance(field.dataType, T.StructType):
            cols.extend(_child_columns(field.dataType, value, name + "."))
        else:
            cols.append((name, value))
    return cols


def flatten_records(
    df: DataFrame,
    record_path: str = schemas.RECORD_PATH,
    meta: Sequence[str] = schemas.PARENT_COLUMNS,
) -> DataFrame:
    """One row per element of ``record_path``, parent ``meta`` fields first.

    Null and empty arrays give no row; identical elements each give a row.
    Raises ``ValueError`` when a parent and a child column share a name.
    """
    array_type = df.schema[record_path].dataType
    if not isinstance(array_type, T.ArrayType) or not isinstance(array_type.elementType, T.StructType):
        raise ValueError(f"{record_path} is not an array of records")
    children = _child_columns(array_type.elementType, F.col("_record"))
    clash = set(meta) & {name for name, _ in children}
    if clash:
        raise ValueError(f"parent and child share column names: {sorted(clash)}")
    return df.select(*meta, F.explode(record_path).alias("_record")).select(
        *meta, *[value.alias(name) for name, value in children]
    )


def align_columns(
    df: DataFrame,
    columns: Sequence[str],
    types: dict[str, T.DataType] | None = None,
) -> DataFrame:
    """Select exactly ``columns`` in order; absent ones become typed nulls.

    Columns not listed are dropped. Absent columns are strings unless
    ``types`` names another type.
    """
    present = set(df.columns)
    types = types or {}
    out = []
    for name in columns:
        if name in present:
            out.append(F.col(f"`{name}`"))
        else:
            out.append(F.lit(None).cast(types.get(name, T.StringType())).alias(name))
    return df.select(*out)


def first_records(df: DataFrame, n: int = 3, record_path: str = schemas.RECORD_PATH, key: str = "_id") -> DataFrame:
    """The first ``n`` elements of each array in stored order (null stays null)."""
    return df.select(key, F.slice(record_path, 1, n).alias(f"first_{record_path}"))


def first_record(df: DataFrame, record_path: str = schemas.RECORD_PATH, key: str = "_id") -> DataFrame:
    """The first element of each array and that element's field names.

    Empty and null arrays give nulls rather than an error.
    """
    elem = df.schema[record_path].dataType.elementType
    first = F.get(F.col(record_path), 0)
    names = F.array(*[F.lit(n) for n in elem.fieldNames()])
    singular = record_path[:-1] if record_path.endswith("s") else record_path
    return df.select(
        key,
        first.alias(f"first_{singular}"),
        F.when(first.isNotNull(), names).alias("field_names"),
    )


def shape(df: DataFrame) -> DataFrame:
    """One row per column: name, simple type, position, row and column counts.

    The row count is one aggregate; the per-column rows are generated from it
    with ``inline``, so no join is needed.
    """
    fields = df.schema.fields
    meta = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("column_type"),
                F.lit(i).alias("column_position"),
            )
            for i, f in enumerate(fields, start=1)
        ]
    )
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.inline(meta),
        "row_count",
        F.lit(len(fields)).alias("column_count"),
    )


def preview(df: DataFrame, keys: Sequence[str] = ("_id",), n: int = 5) -> DataFrame:
    """First ``n`` rows by ``keys``: a repeatable head (a top-k, not a full sort)."""
    return df.orderBy(*keys).limit(n)


def dimension(flat: DataFrame, columns: Sequence[str] = schemas.DIM_COLUMNS) -> DataFrame:
    """Dimension projection of the flat table, one row per child as the source has it."""
    return flat.select(*columns)


def dimension_rows(
    docs: DataFrame,
    record_path: str = schemas.RECORD_PATH,
    columns: Sequence[str] = schemas.DIM_COLUMNS,
    probe: str = "amount",
) -> DataFrame:
    """Dimension rows straight from documents: the parent ``columns`` once per element.

    Equal to ``dimension(flatten_records(docs))``, but explodes one narrow
    child field, so the scan reads no other field of the records.
    """
    return docs.select(*columns, F.explode(F.col(f"{record_path}.{probe}")).alias("_e")).drop("_e")


def fact(flat: DataFrame, columns: Sequence[str] = schemas.FACT_COLUMNS) -> DataFrame:
    """Fact projection of the flat table."""
    return flat.select(*columns)


def distinct_dimension(
    docs: DataFrame,
    record_path: str = schemas.RECORD_PATH,
    columns: Sequence[str] = schemas.DIM_COLUMNS,
    unique_ids: bool = False,
) -> DataFrame:
    """One dimension row per document holding at least one child.

    Works on the documents, not the flat rows, so nothing is exploded. With
    ``unique_ids`` (ids are known to be unique) the projection is already
    distinct and no shuffle is needed.
    """
    out = docs.where(record_count(record_path) > 0).select(*columns)
    return out if unique_ids else out.dropDuplicates()



def record_count(record_path: str = schemas.RECORD_PATH, probe: str = "amount") -> Column:
    """Elements of an array of records, null for a null array.

    Counted on one narrow field's array (same length), so a Parquet scan
    reads that field only rather than every field of the records.
    """
    c = F.col(f"{record_path}.{probe}")
    return F.when(c.isNotNull(), F.size(c)).cast(T.LongType())
