"""Jobs over the text corpus (``text_sources``: one row per file)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart import session
from docmart.functions import text as tf
from docmart.sources import files
from docmart.sources import text as ts

TABLE = "text_sources"


def _sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session.read_table(spark, tables_dir, TABLE)


def _per_row(spark: SparkSession, tables_dir: str, expr: Column, name: str) -> DataFrame:
    return _sources(spark, tables_dir).select("source_id", expr.alias(name))


def sanitize_documents(
    df: DataFrame, key: str = "source_id", text_col: str = "text", extra_steps: Iterable[tf.TextStep] = ()
) -> DataFrame:
    """Sanitized text (then any extra steps) and the non-space count of the original.

    The count always reads the original text; extra steps only touch the
    sanitized text.
    """
    ts.require_columns(df, key, text_col)
    text = F.col(text_col)
    return df.withColumns(
        {
            "sanitized_text": tf.apply_steps(tf.sanitize(text), extra_steps),
            "alphabet_count": tf.count_non_space(text),
        }
    )


def read_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus's .txt files, whole, with line endings normalized."""
    return ts.txt_files(_sources(spark, tables_dir)).select("source_id", "path", "text")


def text_lower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text lowercased with full Unicode rules."""
    return _per_row(spark, tables_dir, tf.lower_text("text"), "lower_text")


def text_tabs_to_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text with every tab replaced by the marker."""
    return _per_row(spark, tables_dir, tf.tabs_to_marker("text"), "out_text")


def text_space_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text with space runs replaced by the five, three, two cascade."""
    return _per_row(spark, tables_dir, tf.space_runs_to_marker("text"), "out_text")


def text_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text stripped of edge whitespace (the full whitespace set)."""
    return _per_row(spark, tables_dir, tf.strip_whitespace("text"), "stripped_text")


def text_remove_spaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text without plain spaces."""
    return _per_row(spark, tables_dir, tf.remove_spaces("text"), "out_text")


def text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of each text in code points."""
    return _per_row(spark, tables_dir, tf.code_point_length("text"), "n_chars")


def text_interleave_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text with the marker around every code point."""
    return _per_row(spark, tables_dir, tf.interleave_marker("text"), "out_text")


def sanitize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text sanitized: lowercase, tabs to markers, space-run cascade."""
    return _per_row(spark, tables_dir, tf.sanitize("text"), "sanitized_text")


def count_non_space(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code points of each text other than edge whitespace and plain spaces."""
    return _per_row(spark, tables_dir, tf.count_non_space("text"), "alphabet_count")


def no_break_to_space(c: Column) -> Column:
    """Example extra step: U+00A0 becomes a plain space."""
    return F.replace(c, F.lit("\u00a0"), F.lit(" "))


def sanitize_with_hook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sanitize with one extra step (no-break space to space) after the rules."""
    return sanitize_documents(_sources(spark, tables_dir), extra_steps=[no_break_to_space]).select(
        "source_id", "sanitized_text", "alphabet_count"
    )


def sanitize_table_column(spark: SparkSession, tables_dir: str, table: str = TABLE, column: str = "text") -> DataFrame:
    """Sanitize a text column of any table (no line-ending change).

    Raises ``ValueError`` when the table or the column does not exist.
    """
    df = ts.open_text_source(spark, session.table_path(tables_dir, table), "parquet", "source_id", column)
    return sanitize_documents(df, text_col=column).select("source_id", "sanitized_text", "alphabet_count")


def text_sanitizer_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Sanitize and count every .txt file; optionally write sanitized texts to ``output_path``."""
    out = sanitize_documents(ts.txt_files(_sources(spark, tables_dir))).select(
        "source_id", "path", "sanitized_text", "alphabet_count"
    )
    if output_path:
        ts.write_texts(out, output_path, text_col="sanitized_text", extra=("path",))
    return out


def sanitize_files(spark: SparkSession, path: str, output_path: str | None = None) -> DataFrame:
    """The sanitizer over .txt files on storage: (path, sanitized_text, alphabet_count).

    Files are read whole with line endings normalized; with ``output_path``
    the sanitized texts are also written there, replacing earlier output.
    """
    out = sanitize_documents(ts.open_text_source(spark, path), key="path").select(
        "path", "sanitized_text", "alphabet_count"
    )
    if output_path:
        ts.write_texts(out, output_path, key="path", text_col="sanitized_text")
    return out


def write_sanitized_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each .txt file's sanitized text, replacing earlier output; read it back."""
    path = session.job_path(spark, "write_sanitized_text", tables_dir, "sanitized")
    sanitized = ts.txt_files(_sources(spark, tables_dir)).select(
        "source_id", tf.sanitize("text").alias("sanitized_text")
    )
    ts.write_texts(sanitized, path, text_col="sanitized_text")
    return ts.read_texts(spark, path)


def export_sanitized_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each .txt file's sanitized text to a file of its own; report size and digest.

    Every run fills a new folder, so its files never mix with those of an earlier run.
    """
    path = session.new_run_path(spark, "sanitized-files")
    named = ts.txt_files(_sources(spark, tables_dir)).where(F.col("text").isNotNull()).select(
        F.concat(F.col("source_id").cast("string"), F.lit(".txt")).alias("name"), tf.sanitize("text").alias("text")
    )
    files.write_files(named, path)
    return files.file_digests(named, path).select(
        F.substring_index("name", ".", 1).cast("long").alias("source_id"), "bytes", "sha256"
    )


def corpus_character_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which characters the .txt files hold, how often, and in how many files.

    Fails on text that is not valid UTF-8. Characters are summed per file before
    they are shuffled.
    """
    texts = ts.txt_files(_sources(spark, tables_dir)).where(F.col("text").isNotNull())
    characters = texts.select("source_id", F.explode(F.split(F.validate_utf8("text"), "")).alias("c")).where("c <> ''")
    by_file = characters.groupBy("source_id", "c").agg(F.count("*").alias("n"))
    return by_file.groupBy(F.ascii("c").alias("code_point")).agg(
        F.sum("n").alias("occurrences"), F.count("*").alias("files")
    )


def find_text_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of digits in the corpus's files, to check before texts are passed on."""
    return tf.find_spans(_sources(spark, tables_dir).select("source_id", "text"), tf.digit_runs).drop("text")
