"""Find a column's heavy hitters using a bounded-size frequent-items sketch."""

import math

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named

# A frequent-items sketch's count error is at most this factor * row count / number of counters.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCHES_PER_MERGE = 256


def heavy_values(rows: DataFrame, column: str, share: float, error: float) -> DataFrame:
    """Find the values that occur in at least ``share`` of the non-null rows, in a single pass.

    No value with a frequency below ``share - error`` is returned, and ``approx_rows`` is within
    ``error * total_rows`` of the exact count. Only sketches are shuffled, and they are merged in
    two stages.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and smaller than share")
    num_counters = math.ceil(2 * _SKETCH_ERROR_FACTOR / error)
    top_k = min(math.ceil(1 / (share - error)), num_counters)
    non_null_rows = rows.filter(f"{column} IS NOT NULL")
    partial_sketches = (
        with_columns(
            non_null_rows, merge=f"spark_partition_id() DIV {_SKETCHES_PER_MERGE}"
        )
        .groupBy("merge")
        .agg(
            *named(
                seen="count(*)",
                sketch=f"approx_top_k_accumulate({column}, {num_counters})",
            )
        )
    )
    # Group by a constant so that empty input, which has no sketch to combine, yields no rows.
    merged = partial_sketches.groupBy(*named(everything="true")).agg(
        *named(
            total_rows="sum(seen)",
            sketch=f"approx_top_k_combine(sketch, {num_counters})",
        )
    )
    candidates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows"
    )
    heavy_hitters = candidates.filter(f"count >= {share - error / 2} * total_rows")
    return heavy_hitters.selectExpr(
        f"item AS {column}", "count AS approx_rows", "total_rows"
    )
