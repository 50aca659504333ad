"""Sales ranking: ties, nulls, unknown keys, and the plans Spark chooses."""

from decimal import Decimal

import pytest

from docmart import schemas
from docmart.operators import ranking


def run(spark, sales, products, classes):
    s = spark.createDataFrame(sales, "sale_id long, product_id long, quantity long, sold_at timestamp")
    p = spark.createDataFrame(products, schemas.PRODUCT)
    c = spark.createDataFrame(classes, schemas.PRODUCT_CLASS)
    return [
        (r.product_class_name, r.rank, r.product_name, r.sales_value)
        for r in ranking.top_products(s, p, c, k=2).collect()
    ]


def one_class(spark, prices):
    """One sale of quantity 1 per product, one product per price, all in class 1."""
    products = [(i, f"p{i}", None if v is None else Decimal(v), 1) for i, v in enumerate(prices)]
    sales = [(i, i, 1, None) for i in range(len(prices))]
    out = run(spark, sales, products, [(1, "C")])
    return [r[1] for r in out]


@pytest.mark.parametrize(
    "values, ranks",
    [
        ([30, 20, 10], [1, 2]),
        ([30, 30, 10], [1, 1]),
        ([30, 20, 20], [1, 2, 2]),
        ([30, 30, 30], [1, 1, 1]),
        ([30, None], [1, 2]),
        ([30, 20, None], [1, 2]),
    ],
)
def test_tie_cases(spark, values, ranks):
    assert one_class(spark, values) == ranks


def test_unknown_keys_and_shared_names(spark):
    products = [
        (1, "x", Decimal("2.00"), 1),
        (2, "x", Decimal("3.00"), 1),  # same name in one class: summed
        (3, "y", Decimal("1.00"), 9),  # unknown class: competes in the null class
        (4, "unsold", Decimal("100.00"), 1),
        (5, "z", Decimal("1.00"), 2),
    ]
    classes = [(1, "A"), (2, "A")]  # two ids, one name: ranked together
    sales = [(1, 1, 1, None), (2, 2, 2, None), (3, 3, 5, None), (4, 99, 7, None), (5, 5, 1, None)]
    out = run(spark, sales, products, classes)
    assert out == [
        (None, 1, "y", Decimal("5.00")),
        (None, 2, None, None),
        ("A", 1, "x", Decimal("8.00")),
        ("A", 2, "z", Decimal("1.00")),
    ]


def test_no_sales_gives_no_rows(spark):
    assert run(spark, [], [(1, "x", Decimal("1.00"), 1)], [(1, "A")]) == []


def test_line_revenue_keeps_unmatched_and_multiplies_duplicates(spark):
    s = spark.createDataFrame([(1, 1, 2, None), (2, None, 1, None), (3, 7, 1, None)], schemas.SALE)
    p = spark.createDataFrame([(1, "x", Decimal("1.25"), 1), (1, "x2", Decimal("2.00"), 1)], schemas.PRODUCT)
    got = sorted((r.sale_id, r.product_name, r.total) for r in ranking.line_revenue(s, p).collect())
    assert got == [(1, "x", Decimal("2.50")), (1, "x2", Decimal("4.00")), (2, None, None), (3, None, None)]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_planned_as_window_group_limit(spark):
    s = spark.createDataFrame([(1, 1, 1, None)], schemas.SALE)
    p = spark.createDataFrame([(1, "x", Decimal("1"), 1)], schemas.PRODUCT)
    c = spark.createDataFrame([(1, "A")], schemas.PRODUCT_CLASS)
    optimized = ranking.top_products(s, p, c)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_sales_are_aggregated_before_the_product_join(spark):
    s = spark.createDataFrame([(1, 1, 1, None)], schemas.SALE)
    p = spark.createDataFrame([(1, "x", Decimal("1"), 1)], schemas.PRODUCT)
    plan = ranking.product_sales(s, p)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join LeftOuter")
    # the per-product aggregate sits below (after, in the tree text) the join
    assert "Aggregate [product_id" in plan[join_at:]


def test_flatten_and_sanitizer_need_no_shuffle_or_python(spark):
    from docmart.operators.nested import flatten_records
    from docmart.plans.text import sanitize_documents

    docs = spark.createDataFrame([], schemas.BUCKET)
    plan = plan_of(flatten_records(docs))
    assert "Exchange" not in plan
    texts = spark.createDataFrame([(1, "a")], "source_id long, text string")
    plan = plan_of(sanitize_documents(texts))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("splits", [1, 3, 16])
def test_split_rank_equals_window_rank(spark, splits):
    from pyspark.sql import functions as F

    # made-up values: one large class with ties and nulls, small ones, and a null class
    rows = [("big", v) for v in [5, 5, 4, None, 3, 3, 3, 2, 1, None, 9, 9, 0, 7, 7, 7, 7]]
    rows += [("small", 1), ("small", None), (None, 2), (None, 2), (None, None), ("one", None)]
    df = spark.createDataFrame(rows, "c string, v int")
    got = ranking.split_rank_desc(df, "c", "v", splits=splits).select("c", "v", "rank").collect()
    want = ranking.rank_within(df, ["c"], [F.desc_nulls_last("v")]).select("c", "v", "rank").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)
