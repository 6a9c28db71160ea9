"""Supplier segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from freightloom.functions.columns import with_columns, named
from freightloom.functions.numbers import share_of_rows
from freightloom.sources.scratch import materialize
from freightloom.warehouse.terms import HAS_DAMAGE, IS_HELD_IN_CUSTOMS, IS_ON_TIME

SEGMENT_FEATURES = ("on_time_share", "damage_share", "customs_share", "risk_score")
MAX_INIT_ATTEMPTS = 10


def supplier_traits(orders: DataFrame, min_orders: int = 10) -> DataFrame:
    """Compute ``SEGMENT_FEATURES`` for suppliers with at least ``min_orders`` dated orders.

    ``orders`` must include ``risk_score``. Suppliers with a null score are excluded.
    """
    suppliers = (
        orders.filter("risk_score IS NOT NULL")
        .groupBy("supplier_id", "risk_score")
        .agg(
            *named(
                orders="count(*)",
                on_time_share=share_of_rows(IS_ON_TIME),
                damage_share=share_of_rows(HAS_DAMAGE),
                customs_share=share_of_rows(IS_HELD_IN_CUSTOMS),
            )
        )
    )
    return suppliers.filter(f"orders >= {int(min_orders)}").select(
        "supplier_id", *SEGMENT_FEATURES
    )


def assign_segments(
    suppliers: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Add a ``segment`` column by running k-means on the standardized features.

    If any cluster is empty, retry with a different seed and more initialization steps.
    """
    suppliers = materialize(suppliers)
    feature_stats = suppliers.agg(
        *named(
            **{
                name: f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
                for name in SEGMENT_FEATURES
            },
            points=f"count(DISTINCT {', '.join(SEGMENT_FEATURES)})",
        )
    ).first()
    num_clusters = min(num_segments, feature_stats.points)
    if num_clusters < 2:
        return with_columns(suppliers, segment="0")

    def standardize(name: str) -> str:
        mean, stddev = feature_stats[name]
        return f"({name} - {mean}D) / {stddev}D" if stddev else "0D"

    feature_array = expr(f"array({', '.join(map(standardize, SEGMENT_FEATURES))})")
    features = suppliers.withColumn("features", array_to_vector(feature_array))
    for attempt in range(MAX_INIT_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=2 + 2 * attempt,
            maxIter=50,
            tol=0.01,
            predictionCol="segment",
        ).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(features).drop("features")
    raise RuntimeError(f"no start of k-means gave {num_clusters} non-empty segments")


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return the supplier count and feature means for each segment."""
    means = {name: f"avg({name})" for name in SEGMENT_FEATURES}
    return segmented.groupBy("segment").agg(*named(suppliers="count(*)", **means))
