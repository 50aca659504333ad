"""Sales ranking: line revenue, product sales, and top products per class.

Revenue is summed per product before the product join. Summation is exact
in decimals, so price x (sum of quantities) equals the sum of per-line
revenues, and the partial (map-side) aggregate collapses a hot product to
one row per task before anything is shuffled or joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.operators.running import PART, SUM, in_parts, running

VALUE = T.DecimalType(38, 2)
UNITS = T.DecimalType(38, 0)


def line_revenue(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Every sale line left-joined to every product row with its id, plus ``total``.

    Unknown or null product ids keep the line with null product fields.
    """
    p = product.select("product_id", "product_name", "retail_price", "product_class_id")
    return sales.select("sale_id", "product_id", "quantity", "sold_at").join(p, "product_id", "left").select(
        "sale_id",
        "product_id",
        "quantity",
        "sold_at",
        "product_name",
        "retail_price",
        "product_class_id",
        (F.col("retail_price") * F.col("quantity")).cast(VALUE).alias("total"),
    )


def units_by_product(sales: DataFrame) -> DataFrame:
    """Sum of non-null quantities per product id (null id is a group).

    ``units`` is null when every quantity of the product is null.
    """
    return sales.groupBy("product_id").agg(F.sum(F.col("quantity").cast(UNITS)).alias("units"))


def product_sales(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Sales value per product class id and exact product name.

    Equivalent to summing price x quantity over every (sale, product) pair of
    the left join; null keys are group values and a group with no non-null
    revenue has a null value.
    """
    return product_sales_from_units(units_by_product(sales), product)


def product_sales_from_units(units: DataFrame, product: DataFrame) -> DataFrame:
    """``product_sales`` from per-product unit sums."""
    p = product.select("product_id", "product_name", "retail_price", "product_class_id")
    joined = units.join(p, "product_id", "left")
    value = (F.col("retail_price") * F.col("units")).cast(VALUE)
    return joined.groupBy("product_class_id", "product_name").agg(F.sum(value).cast(VALUE).alias("sales_value"))


def attach_class(sales_values: DataFrame, product_class: DataFrame) -> DataFrame:
    """Left-join class names; repeated class ids give one row per class row."""
    return sales_values.join(
        product_class.select("product_class_id", "product_class_name"), "product_class_id", "left"
    ).select("product_class_id", "product_class_name", "product_name", "sales_value")


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``rank()`` (gaps after ties) within ``partition`` by ``order``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.rank().over(w))


def top_k_per_group(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int = 2, name: str = "rank"
) -> DataFrame:
    """Rows ranked ``<= k`` within each group, ties kept.

    Spark plans the rank filter as a ``WindowGroupLimit`` before the shuffle,
    so each task forwards at most its own top rows per group.
    """
    return rank_within(df, partition, order, name).where(F.col(name) <= k)


def split_rank_desc(df: DataFrame, partition: str, value: str, name: str = "rank", splits: int | None = None) -> DataFrame:
    """``rank()`` within ``partition`` by ``value`` descending (nulls last), without
    putting a whole partition in one task.

    Rows are range-partitioned by (partition, value desc): a large partition
    spreads over several tasks, and equal keys never straddle two of them.
    Each row is ranked within its (partition, task); the sizes of the same
    partition's rows in earlier tasks, a table of at most one row per
    (partition, task), give the offset to add. Null partition values form one
    partition, as in a window.

    Both passes must see the same range split, but range bounds come from a
    sample that can differ between two computations. The range-partitioned
    rows are therefore checkpointed once (to ``spark.checkpoint.dir``) and
    both passes read that copy.
    """
    n = splits or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, F.col(partition).asc_nulls_first(), F.col(value).desc_nulls_last())
    with_task = ordered.checkpoint().withColumn("_task", F.spark_partition_id())
    local = with_task.withColumn(
        "_local", F.rank().over(Window.partitionBy(partition, "_task").orderBy(F.desc_nulls_last(value)))
    )
    sizes = with_task.groupBy(partition, "_task").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(partition).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(partition).alias("_p"), F.col("_task").alias("_t"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    joined = local.join(offsets, local[partition].eqNullSafe(offsets["_p"]) & (local["_task"] == offsets["_t"]), "left")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast(T.IntegerType())).drop(
        "_task", "_local", "_p", "_t", "_offset"
    )


def rank_products(with_class: DataFrame, splits: int | None = None) -> DataFrame:
    """Rank product names within each class name by sales value, nulls last.

    Every row is returned, so no top-k limit applies; the split rank keeps a
    class holding a large share of products from landing in one task.
    """
    return split_rank_desc(with_class, "product_class_name", "sales_value", splits=splits).select(
        "product_class_name", "product_name", "sales_value", "rank"
    )


def top_products(
    sales: DataFrame, product: DataFrame, product_class: DataFrame, k: int = 2
) -> DataFrame:
    """Top ``k`` products by sales value within each class name, ties kept.

    Ordered by class name (nulls first), then sales value descending (nulls last).
    """
    return top_products_from_units(units_by_product(sales), product, product_class, k)


def top_products_from_units(units: DataFrame, product: DataFrame, product_class: DataFrame, k: int = 2) -> DataFrame:
    """``top_products`` from per-product unit sums (shared with the streaming job)."""
    with_class = attach_class(product_sales_from_units(units, product), product_class)
    ranked = top_k_per_group(with_class, ["product_class_name"], [F.desc_nulls_last("sales_value")], k)
    return ranked.select("product_class_name", "rank", "product_name", "sales_value").orderBy(
        F.asc_nulls_first("product_class_name"), F.desc_nulls_last("sales_value")
    )


def value_grades(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Products by their part in total sales value: 'A' brings the first 80%, 'B' the
    next 15%, 'C' the rest and whatever has no positive value.

    ``value_before`` sums the larger values. It is a running sum over all products
    in order of value, which are split over tasks.
    """
    order = [F.desc_nulls_last("sales_value")]
    gain = F.greatest(F.coalesce("sales_value", F.lit(0)), F.lit(0)).cast(VALUE)
    graded = product_sales(sales, product).withColumn("gain", gain).withColumn("all", F.lit(0))
    parts = in_parts(graded, ["all"], order)
    total = parts.select(F.sum("gain")).scalar()
    with_equals = lambda w: w.rangeBetween(Window.unboundedPreceding, 0)
    summed = running(parts, ["all"], order, {"through": F.col("gain")}, SUM, with_equals)
    equals = F.sum("gain").over(Window.partitionBy(PART, "sales_value"))
    before = summed.withColumn("value_before", (F.col("through") - equals).cast(VALUE))
    grade = F.when(F.col("value_before") * 5 < total * 4, "A").when(F.col("value_before") * 20 < total * 19, "B")
    return before.select(
        "product_class_id", "product_name", "sales_value", "value_before", grade.otherwise("C").alias("grade")
    )


def value_sample(sales: DataFrame, product: DataFrame, size: int = 1_000, seed: int = 0) -> DataFrame:
    """A repeatable sample of ``size`` sale lines per class, larger values likelier,
    whose ``estimate`` sums to the sales value of any part of a class without bias.

    Priority sampling: a line's priority is its value divided by a random number in
    (0, 1] that only depends on the line and the seed. The highest stay, and each stands for
    at least the highest priority that did not. Tasks keep ``size + 1`` lines a class.
    """
    lines = line_revenue(sales, product).where("total > 0").select("sale_id", "product_class_id", F.col("total").alias("value")).distinct()
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "sale_id", "product_class_id", "value"), 11) + 1) / F.lit(float(1 << 53))
    by_class = Window.partitionBy("product_class_id")
    order = by_class.orderBy(F.desc("priority"), "sale_id", "value")
    first = (
        lines.withColumn("priority", F.col("value").cast("double") / chance)
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= size + 1)
    )
    threshold = F.coalesce(F.max(F.when(F.col("place") > size, F.col("priority"))).over(by_class), F.lit(0.0))
    estimate = F.greatest(F.col("value").cast("double"), threshold).alias("estimate")
    return first.select("sale_id", "product_class_id", "value", estimate, "place").where(F.col("place") <= size).drop("place")
