"""Deduplicate rows by key. Null keys form one group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DateType, NumericType

from freightloom.functions.columns import named
from freightloom.operators.joins import fits_broadcast
from freightloom.operators.sieve import BloomFilter

_FIXED_WIDTH_TYPES = (NumericType, DateType, BooleanType)


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order``, a list of SQL sort terms without ties or nulls.

    Both query plans deduplicate map-side before the shuffle, so heavily duplicated keys cause no
    skew. Fixed-width rows ordered by a single column are aggregated without a sort.
    """
    value_fields = [field for field in rows.schema if field.name not in keys]
    has_single_sort_column = len(order) == 1 and order[0] in rows.columns
    if has_single_sort_column and all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields
    ):
        agg_exprs = {
            field.name: f"min_by({field.name}, {order[0]})" for field in value_fields
        }
        return rows.groupBy(*keys).agg(*named(**agg_exprs)).selectExpr(*rows.columns)
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return (
        rows.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def keep_first_sifted(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``keep_first``, using a Bloom filter to reduce the shuffle.

    Only key hashes and possible duplicates are shuffled. Use this when the input is cheap to scan
    and the output does not need to be partitioned by key.
    """
    if fits_broadcast(rows):
        return keep_first(rows, keys, order)
    possible_duplicates, unique_rows = BloomFilter.of_repeats(rows, keys).split(rows)
    return unique_rows.union(keep_first(possible_duplicates, keys, order))
