"""Median imputation for integer columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from freightloom.functions.columns import named
from freightloom.operators.joins import SaltingStrategy, lookup_join


def impute_median(
    df: DataFrame, column: str, within: Sequence[str] = (), fallback: int | None = None
) -> DataFrame:
    """Fill nulls in an integer column with its exact median, rounded half to even.

    The median is computed per ``within`` group, or over all rows by default. Groups with only
    nulls get ``fallback``. Rows are first aggregated into a histogram, so this scales to tables
    of any size for low-cardinality columns such as day counts.
    """
    histogram = df.filter(f"{column} IS NOT NULL").groupBy(*within, column).count()
    medians = histogram.groupBy(*within).agg(
        *named(_median=f"int(bround(percentile({column}, 0.5, count)))")
    )
    if within:
        salting = SaltingStrategy(df, ", ".join(df.columns))
        df = lookup_join(df, medians, within, nulls_match=True, spread=salting)
    else:
        df = df.withColumn("_median", medians.scalar())
    return df.withColumn(column, coalesce(column, "_median", lit(fallback))).drop(
        "_median"
    )
