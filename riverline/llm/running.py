"""Running totals within groups of any size, without one task holding a group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 50_000


def _same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[n].eqNullSafe(right[n]) for n in names])


def running_total(rows: DataFrame, keys: list[str], value: str, order: str, row_key: str, out: str) -> DataFrame:
    """Add ``out``: the sum of the integer ``value`` over earlier rows with the same ``keys``.

    Rows stand in the order of ``order`` (a column with few distinct values),
    then of a slice drawn from ``row_key``, then of ``row_key``. Slices are
    summed before they are ordered, so a group that holds a third of all rows
    is spread over all slices. The result is exact and the same in every run.
    Null keys form a group of their own. ``rows`` is read twice.
    """
    slices = max(64, -(-rows.count() // ROWS_PER_SLICE))
    sliced = rows.withColumn("_slice", F.pmod(F.col(row_key), F.lit(slices)).cast("int"))
    earlier = (Window.unboundedPreceding, -1)
    by_slice = Window.partitionBy(*keys, order).orderBy("_slice").rowsBetween(*earlier)
    by_order = Window.partitionBy(*keys).orderBy(order).rowsBetween(*earlier)
    sums = sliced.groupBy(*keys, order, "_slice").agg(F.sum(value).alias("_sum"))
    whole = sliced.groupBy(*keys, order).agg(F.sum(value).alias("_sum"))
    in_order = sums.withColumn("_slices_before", F.coalesce(F.sum("_sum").over(by_slice), F.lit(0))).drop("_sum")
    orders = whole.withColumn("_orders_before", F.coalesce(F.sum("_sum").over(by_order), F.lit(0))).drop("_sum")
    starts = in_order.join(orders, _same(in_order, orders, [*keys, order])).select(
        *[in_order[n].alias(f"_at_{i}") for i, n in enumerate([*keys, order, "_slice"])],
        (F.col("_slices_before") + F.col("_orders_before")).alias("_start"),
    )
    place = [*keys, order, "_slice"]
    met = reduce(lambda a, b: a & b, [sliced[n].eqNullSafe(starts[f"_at_{i}"]) for i, n in enumerate(place)])
    within = Window.partitionBy(*place).orderBy(row_key).rowsBetween(*earlier)
    return (
        sliced.join(starts, met)
        .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_slice", "_start", *[f"_at_{i}" for i in range(len(place))])
    )
