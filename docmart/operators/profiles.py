"""Column profiles that are stored once per load and merged later.

A profile holds exact counts and two sketches: a theta sketch for distinct values and
a KLL sketch for quantiles. Both merge, so any set of loads is profiled from a few
stored rows, without reading the loads again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Distinct counts deviate by 0.8% (one standard deviation), quantiles by 0.3% of the rows.
THETA_SIZE_LOG = 14
KLL_SIZE = 1_000


def store_profiles(df: DataFrame, values: dict[str, Column], load: Column, path: str) -> None:
    """Store one profile per load and column in ``path``.

    ``values`` gives each column as whole numbers, ``load`` the date of a row's load. Loads
    stored before are replaced, others stay.
    """
    columns = [F.struct(F.lit(name).alias("column_name"), value.cast("long").alias("value")) for name, value in values.items()]
    rows = df.select(load.cast("date").alias("load"), F.explode(F.array(*columns)).alias("c")).select("load", "c.*")
    profiles = rows.groupBy("load", "column_name").agg(
        F.count("*").alias("n_rows"),
        F.count("value").alias("n_values"),
        F.theta_sketch_agg("value", THETA_SIZE_LOG).alias("distinct"),
        F.kll_sketch_agg_bigint("value", KLL_SIZE).alias("quantiles"),
    )
    profiles.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(path)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The stored profiles; ``load`` is null for rows without a date."""
    schema = "column_name string, n_rows long, n_values long, distinct binary, quantiles binary, load date"
    return spark.read.schema(schema).parquet(path)


def merge_profiles(profiles: DataFrame, by: list[str], quantiles: dict[str, float]) -> DataFrame:
    """``column_name``, ``by``, counts, distinct values and ``quantiles`` of each group of loads."""
    merged = profiles.groupBy("column_name", *by).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_values").alias("n_values"),
        F.theta_union_agg("distinct", THETA_SIZE_LOG).alias("distinct"),
        # A sketch without values has no quantiles, and nothing to merge.
        F.kll_merge_agg_bigint(F.when(F.col("n_values") > 0, F.col("quantiles")), KLL_SIZE).alias("quantiles"),
    )
    has_values = F.col("n_values") > 0
    return merged.select(
        "column_name", *by, "n_rows", (F.col("n_rows") - F.col("n_values")).alias("n_nulls"),
        F.coalesce(F.theta_sketch_estimate("distinct"), F.lit(0)).cast(T.LongType()).alias("approx_distinct"),
        *[
            F.when(has_values, F.kll_sketch_get_quantile_bigint("quantiles", F.lit(q))).alias(name)
            for name, q in quantiles.items()
        ],
    )


def yearly_profiles(profiles: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """``merge_profiles`` per year of the loads, and with a null year over all of them."""
    years = F.array_distinct(F.array(F.year("load"), F.lit(None).cast("int")))
    return merge_profiles(profiles.withColumn("year", F.explode(years)), ["year"], quantiles)
