"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.session import new_run_path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage where a result is used more than once, survives lost
    executors, and gives Spark the table's true size for its join choices.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_path(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def if_small(table: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Ask for a broadcast of a stored table of a few narrow columns if it has at
    most ``max_rows`` rows, so that the texts it is joined to stay where they
    are. Spark joins a larger one by a shuffle."""
    return F.broadcast(table) if table.count() <= max_rows else table


def column_type(df: DataFrame, name: str) -> str:
    """A column's type as DDL text."""
    return df.schema[name].dataType.simpleString()


def map_rows(df: DataFrame, make: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]], schema: str) -> DataFrame:
    """Apply a pandas function batch by batch; ``make`` runs once per task to
    load what the function needs (a model, an automaton)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        apply = make()
        for batch in batches:
            yield apply(batch)

    return df.mapInPandas(run, schema)


def in_fold(id_col: str, folds: int, fold: int) -> F.Column:
    """Whether a row's id falls into one fold, by the CRC-32 of the id as text.
    Rows without an id count as fold 0 of their own."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0)) == fold


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The ``rows`` rows with the lowest hash of ``key``: a repeatable sample
    whose size does not grow with the table."""
    return df.orderBy(F.xxhash64(F.col(key)), F.col(key)).limit(rows)


def leave_out(docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` that ``dropped``, a table of ``id, text_hash``, does not
    list; null ids are compared like others."""
    dropped = if_small(store(dropped, "dropped"))
    same_id = docs[f"`{id_col}`"].eqNullSafe(dropped["id"])
    return docs.join(dropped, same_id & (F.xxhash64(docs[f"`{text_col}`"]) == dropped["text_hash"]), "left_anti")
