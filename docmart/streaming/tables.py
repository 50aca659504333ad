"""Stored results of streams: one Parquet partition per micro-batch.

A batch writes the rows it changes to a partition of its own, and a batch that is
run again after a stop replaces just that one. Nothing stored before is read or
rewritten. Readers take the newest row of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart import storage

BATCH = "batch_id"
# Rows that were there before the first event.
SEED = -1


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of one batch in place of what an earlier try of it stored."""
    stored = rows.withColumn(BATCH, F.lit(batch_id).cast("long")).hint("rebalance")
    stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def is_seeded(spark: SparkSession, path: str) -> bool:
    """Whether the rows from before the first event are stored."""
    return storage.exists(spark, f"{path}/{BATCH}={SEED}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All stored rows and their ``batch_id``; none if nothing was stored yet."""
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    if not storage.exists(spark, path):
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(path)


def newest(rows: DataFrame, keys: Sequence[str], order: Column | str = BATCH) -> DataFrame:
    """Of each key the row with the largest ``order``. A null key is a key.

    An aggregate, so a key that very many batches changed is combined in each task.
    """
    rest = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in rest]
    )
