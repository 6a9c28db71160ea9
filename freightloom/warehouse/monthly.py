"""Join orders to prices and inventory using the same shuffle that partitions them by month."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.sources.layout import MONTH_PARTITION, with_month

ROWS_PER_TASK = 400_000
# Months twenty years apart share a bucket, which bounds the number of counts collected.
_MONTH_BUCKETS = 240
_MONTH_BUCKET_EXPR = (
    f"pmod(year(order_date) * 12 + month(order_date), {_MONTH_BUCKETS})"
)


class MonthlyPartitioner:
    """Distributes dated orders into evenly sized partitions by month, then by product.

    ``like`` should be cheap to scan and must include every order's ID, product and date. Orders for
    products matching the SQL predicate ``is_hot`` are salted across all partitions of their month.
    """

    def __init__(self, like: DataFrame, is_hot: str | None):
        self.like = like.filter("order_date IS NOT NULL")
        self.is_hot = is_hot or "false"
        counts = dict(
            self.like.groupBy(*named(slot=_MONTH_BUCKET_EXPR)).count().collect()
        )
        sizes = [counts.get(bucket, 0) for bucket in range(_MONTH_BUCKETS)]
        parallelism = like.sparkSession.sparkContext.defaultParallelism
        self.tasks = max(math.ceil(sum(sizes) / ROWS_PER_TASK), parallelism)
        self._task_rows = sum(sizes) // self.tasks + 1
        self._start = _lookup_by_bucket([0, *accumulate(sizes)])
        self._size = _lookup_by_bucket([max(size, 1) for size in sizes])

    def orders(self, orders: DataFrame) -> DataFrame:
        """Repartition the orders and add the month partition column."""
        return with_month(self._dealt(orders, self._task_of_order()), "order_date")

    def join_products(self, orders: DataFrame, products: DataFrame) -> DataFrame:
        """Left join repartitioned orders on ``product_id``, replicating products where needed."""
        assignments = self.like.select(
            "product_id", *named(_task=self._task_of_order())
        ).distinct()
        replicated = self._dealt(assignments.join(products, "product_id"), "_task")
        return orders.join(replicated, ["_task", "product_id"], "left")

    def join_days(self, orders: DataFrame, snapshots: DataFrame) -> DataFrame:
        """Left join repartitioned orders on ``product_id`` and ``order_date``."""
        month_partitions = f"sequence({self._task('0')}, {self._task('-1')})"
        partition_ids = f"if({self.is_hot}, {month_partitions}, array({self._task('xxhash64(product_id)')}))"
        replicated = with_month(
            self._dealt(snapshots, f"explode({partition_ids})"), "order_date"
        )
        return orders.join(
            replicated, [MONTH_PARTITION, "product_id", "order_date", "_task"], "left"
        )

    def _task_of_order(self) -> str:
        return self._task(f"xxhash64(if({self.is_hot}, order_id, product_id))")

    def _task(self, offset_expr: str) -> str:
        return f"int(({self._start} + pmod({offset_expr}, {self._size})) DIV {self._task_rows})"

    def _dealt(self, df: DataFrame, partition_expr: str) -> DataFrame:
        return with_columns(df, _task=partition_expr).repartitionById(
            self.tasks, "_task"
        )


def _lookup_by_bucket(values: list[int]) -> str:
    return f"CAST(split('{' '.join(map(str, values))}', ' ') AS ARRAY<BIGINT>)[{_MONTH_BUCKET_EXPR}]"
