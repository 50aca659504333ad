"""Text corpora: whole files from storage, text columns of tables, text sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart import storage
from docmart.functions.text import normalize_newlines, require_valid_utf8


def read_text_files(spark: SparkSession, path: str, pattern: str = "*.txt") -> DataFrame:
    """One row per file under ``path`` matching ``pattern``: (path, text).

    Each file is read whole, fails the job on invalid UTF-8, and has CRLF and
    lone CR turned into LF as text-mode reading does. Spark skips zero-byte
    files and names starting with ``_`` or ``.``. A whole file is one task.
    """
    raw = spark.read.text(path, wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True)
    text = normalize_newlines(require_valid_utf8(F.col("value"), "file text"))
    return raw.select(F.col("_metadata.file_path").alias("path"), text.alias("text"))


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` naming any column that is missing."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing column(s): {', '.join(missing)}")


def text_column(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A text column of any table as (id, text); fails when a column is missing."""
    require_columns(df, id_col, text_col)
    return df.select(id_col, text_col)


def open_text_source(
    spark: SparkSession,
    source: str,
    fmt: str = "files",
    id_col: str = "path",
    text_col: str = "text",
    options: dict | None = None,
) -> DataFrame:
    """Texts from a folder of .txt files (``fmt='files'``) or a text column of a table.

    Any other ``fmt`` is read with Spark's reader of that name (``parquet``,
    ``json``, a connector ...). Raises ``ValueError`` when the source does
    not exist or lacks the id or text column.
    """
    if not storage.exists(spark, source):
        raise ValueError(f"text source not found: {source}")
    if fmt == "files":
        return read_text_files(spark, source)
    return text_column(spark.read.format(fmt).options(**(options or {})).load(source), id_col, text_col)


def txt_files(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """Rows whose path ends in exactly '.txt', text normalized as a text-mode read.

    Invalid UTF-8 fails the job.
    """
    text = normalize_newlines(require_valid_utf8(F.col(text_col), "file text"))
    return files.where(F.endswith(F.col(path_col), F.lit(".txt"))).withColumn(text_col, text)


def write_texts(
    df: DataFrame, path: str, key: str = "source_id", text_col: str = "text", extra: tuple[str, ...] = ()
) -> None:
    """Write one text per key to ``path``, replacing the previous output.

    Parquet keeps each text whole and exact (no added newline, nulls kept),
    which line-oriented text files cannot do. ``extra`` columns (such as the
    source path a text belongs to) are written alongside.
    """
    df.select(key, *extra, text_col).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read texts written by ``write_texts``."""
    return spark.read.parquet(path)
