"""Batch jobs over the change feed (``bucket_changes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmart import session
from docmart.operators import changes

TABLE = "bucket_changes"


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session.read_table(spark, tables_dir, TABLE)


def late_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events that arrived more than an hour after they happened."""
    return changes.late_events(_changes(spark, tables_dir))


def version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the version history (the streaming job keeps it current)."""
    return changes.version_history(_changes(spark, tables_dir))


def apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch form of the change upsert: the collection after every event."""
    return changes.apply_changes(session.read_table(spark, tables_dir, "txn_buckets"), _changes(spark, tables_dir))


def refresh_difference_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows that the change feed adds to and removes from each document."""
    before = session.read_table(spark, tables_dir, "txn_buckets")
    return changes.fact_differences(before, apply_changes(spark, tables_dir))
