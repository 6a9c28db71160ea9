"""Deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from freightloom.functions.columns import with_columns, named
from freightloom.operators.joins import lookup_join


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows per stratum; add ``stratum_size`` and ``sample_weight``.

    Selects the rows with the lowest seeded hash of the unique ``id_col``, so the sample does not
    depend on the input's physical layout. For sizes up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in each task before
    the shuffle. Larger samples are pre-filtered in salted buckets to the same effect.
    """
    hashed = df.withColumn("_ticket", xxhash64(lit(seed), id_col))
    if sample_size > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        hashed = _take_lowest_hashes(
            hashed, [*strata, expr("_ticket & 1023")], id_col, sample_size
        )
    sampled = _take_lowest_hashes(hashed, strata, id_col, sample_size).drop("_ticket")
    stratum_sizes = df.groupBy(*strata).agg(*named(stratum_size="count(*)"))
    return with_columns(
        lookup_join(sampled, stratum_sizes, strata, nulls_match=True),
        sample_weight=f"stratum_size / least(stratum_size, {sample_size})",
    )


def _take_lowest_hashes(
    df: DataFrame, group_cols: Sequence, id_col: str, limit: int
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy("_ticket", id_col)
    )
    return (
        df.withColumn("_place", row_number).filter(f"_place <= {limit}").drop("_place")
    )
