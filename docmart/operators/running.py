"""Running aggregates over groups of any size.

A window puts each group into one task. Here rows are first sorted by group and
order across all tasks, so that a large group is cut wherever the sort cuts it.
Each task aggregates its own part of a group, and the totals of a group's earlier
parts are added. At most one group goes on from each task to the next, so these
totals are at most one row per task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

PART = "_part"


@dataclass(frozen=True)
class Running:
    """An aggregate whose results for parts of a group ``merge`` into that of the whole."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


SUM = Running(F.sum, lambda a, b: a + b)
MAX = Running(F.max, F.greatest)
XOR = Running(F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def up_to_here(window: WindowSpec) -> WindowSpec:
    """Rows up to and including the current one."""
    return window.rowsBetween(Window.unboundedPreceding, 0)


def strictly_before(window: WindowSpec) -> WindowSpec:
    """Rows whose order, a single whole number, is less than the current one's."""
    return window.rangeBetween(Window.unboundedPreceding, -1)


def in_parts(df: DataFrame, group: list[str], order: list[Column | str]) -> DataFrame:
    """Sort ``df`` by ``group`` and ``order`` across tasks and number the parts.

    Rows equal in all of these stay in one part. Bounds between parts come from a
    sample that can differ from run to run, so the rows are checkpointed once.
    """
    keys = [F.asc_nulls_first(c) for c in group]
    return df.repartitionByRange(*keys, *order).checkpoint().withColumn(PART, F.spark_partition_id())


def running(
    parts: DataFrame,
    group: list[str],
    order: list[Column | str],
    values: dict[str, Column],
    how: Running = SUM,
    frame: Callable[[WindowSpec], WindowSpec] = up_to_here,
) -> DataFrame:
    """Add running aggregates of ``values`` within ``group`` by ``order``.

    ``parts`` comes from ``in_parts`` with the same group and order; columns may have
    been added since. Null groups are one group. A row with nothing in its frame gets null.
    """
    own = frame(Window.partitionBy(*group, PART).orderBy(*order))
    # Only the last group of a part can go on in the next.
    last = parts.groupBy(PART).agg(F.max(F.struct(*group)).alias("g")).select(
        *[F.col("g")[c].alias(f"_last_{c}") for c in group]
    ).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_last_{c}")) for c in group]
    totals = parts.join(F.broadcast(last), same, "left_semi").groupBy(*group, PART).agg(
        *[how.aggregate(value).alias(name) for name, value in values.items()]
    )
    earlier = Window.partitionBy(*group).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *[F.col(c).alias(f"_last_{c}") for c in group], F.col(PART).alias("_last_part"),
        *[how.aggregate(name).over(earlier).alias(f"_carried_{name}") for name in values],
    ).where(reduce(or_, [F.col(f"_carried_{name}").isNotNull() for name in values]))
    with_own = parts.withColumns({name: how.aggregate(value).over(own) for name, value in values.items()})
    joined = with_own.join(F.broadcast(carried), [*same, F.col(PART) == F.col("_last_part")], "left")

    def merged(name: str) -> Column:
        here, before = F.col(name), F.col(f"_carried_{name}")
        return F.when(before.isNull(), here).when(here.isNull(), before).otherwise(how.merge(here, before))

    return joined.select(*[merged(c).alias(c) if c in values else F.col(c) for c in with_own.columns])
