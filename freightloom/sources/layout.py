"""Partitioning and clustering helpers that let date filters and key lookups skip data."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, expr, isnull, lit

from freightloom.functions.columns import with_columns, named
from freightloom.functions.dates import date_literal, format_year_month
from freightloom.operators.joins import fits_broadcast
from freightloom.sources.store import BLOOM_FILTER, PARTITION_PREFIX

MONTH_PARTITION = f"{PARTITION_PREFIX}month"
# Push down up to this many keys as equality predicates; above that, use a min/max range.
MAX_PUSHDOWN_KEYS = 64
# Minimum row count, and share of a task's rows, for one month in that task to get its own file.
MIN_RUN_ROWS = 20_000
MIN_RUN_SHARE = 0.1


def with_month(df: DataFrame, date_column: str) -> DataFrame:
    return df.drop(MONTH_PARTITION).selectExpr(
        "*", f"{format_year_month(date_column)} AS {MONTH_PARTITION}"
    )


def partition_by_month(
    df: DataFrame, date_column: str, cluster_columns: Sequence[str] = ()
) -> DataFrame:
    """Partition by the month of a date column. Rows with a null date get their own partition.

    Large months are split across as many tasks as needed; a small month produces a single file.
    """
    monthly_df = with_month(df, date_column)
    if cluster_columns:
        return cluster_by_range(monthly_df, [MONTH_PARTITION, *cluster_columns])
    return monthly_df.hint("rebalance", MONTH_PARTITION)


def month_grouped_predicate(
    df: DataFrame, date_column: str, position: str
) -> Column | None:
    """Return a predicate for the rows that are already grouped by month when scanned, if any.

    It depends only on the date and ``position``, a column that should follow file order. It thus
    selects the same rows in every scan, and a poorly ordered ``position`` only causes small files.
    """
    if fits_broadcast(df):
        return None
    month_expr = format_year_month(date_column)
    scanned_df = df.select(
        position, *named(task="spark_partition_id()", month=month_expr)
    )
    runs_df = scanned_df.groupBy("task", "month").agg(
        *named(size="count(*)", low=f"min({position})", high=f"max({position})")
    )
    long_runs_df = with_columns(
        runs_df, share="size / sum(size) OVER (PARTITION BY task)"
    ).filter(
        f"month IS NOT NULL AND size >= {MIN_RUN_ROWS} AND share >= {MIN_RUN_SHARE}"
    )
    month_ranges = (
        long_runs_df.groupBy("month")
        .agg(*named(low="min(low)", high="max(high)"))
        .collect()
    )
    if not month_ranges:
        return None
    lower_bounds, upper_bounds = (
        create_map(
            *(lit(value) for row in month_ranges for value in (row.month, row[bound]))
        )
        for bound in ("low", "high")
    )
    is_in_range = col(position).between(
        lower_bounds[expr(month_expr)], upper_bounds[expr(month_expr)]
    )
    return coalesce(is_in_range, lit(False))


def cluster_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort by ``columns`` so readers can skip files using Parquet statistics.

    End the list with a unique column to let a hot key spread over several files.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def with_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Mark a column for Parquet Bloom filters, so lookups skip row groups even if it is unsorted."""
    return df.withMetadata(column, {BLOOM_FILTER: True})


def month_of(day: date) -> str:
    return day.isoformat()[:7]


def months_between(first: date, last: date) -> list[str]:
    """Return the months that overlap an inclusive date range, as ``YYYY-MM`` strings."""
    month_indexes = range(
        first.year * 12 + first.month - 1, last.year * 12 + last.month
    )
    return [
        f"{year:04d}-{month + 1:02d}"
        for year, month in (divmod(n, 12) for n in month_indexes)
    ]


def is_between(date_column: str, first: date, last: date) -> str:
    return f"({date_column} BETWEEN {date_literal(first)} AND {date_literal(last)})"


def between_dates(
    table: DataFrame, date_column: str, first: date, last: date
) -> DataFrame:
    """Filter a month-partitioned table to a date range, pruning partitions outside it."""
    pruned_df = table.filter(
        f"{MONTH_PARTITION} BETWEEN '{month_of(first)}' AND '{month_of(last)}'"
    )
    return pruned_df.filter(is_between(date_column, first, last))


def collect_months(df: DataFrame, date_column: str) -> list[str | None]:
    """Collect the distinct months of a date column, with None for null dates."""
    return [
        month
        for (month,) in df.selectExpr(format_year_month(date_column))
        .distinct()
        .collect()
    ]


def filter_months(table: DataFrame, months: Collection[str | None]) -> DataFrame:
    """Filter a month-partitioned table to ``months``, pruning all other partitions."""
    predicate = col(MONTH_PARTITION).isin([month for month in months if month])
    return table.filter(
        predicate | isnull(MONTH_PARTITION) if None in months else predicate
    )


def prune_by_keys(table: DataFrame, probe_df: DataFrame, key: str) -> DataFrame:
    """Prune ``table`` to a superset of the rows matching ``probe_df`` on ``key``, keeping null keys.

    The keys are pushed down to the scan as literals. If the table is clustered by the key, Parquet
    statistics then skip non-matching files and pages. A small table is returned unfiltered.
    """
    if fits_broadcast(table):
        return table
    keys_df = probe_df.select(key).dropna().distinct()
    key_values = [value for (value,) in keys_df.take(MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) > MAX_PUSHDOWN_KEYS:
        predicates = [col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())]
    else:
        predicates = [col(key) == value for value in key_values]
    return table.filter(reduce(or_, predicates, isnull(key)))
