"""Jobs that train a model and store it with its predictions and evaluation metrics."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from freightloom.inventory.stock import clean_snapshots_with_repair_flag
from freightloom.models import delivery, demand, segments, stockouts
from freightloom.models.linear import classifier_quality
from freightloom.sources.scratch import materialize
from freightloom.sources.store import Store
from freightloom.sources.tables import open_tables
from freightloom.warehouse.tables import Warehouse


def late_delivery_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cut_off: date = date(2025, 1, 1),
) -> DataFrame:
    """Train on deliveries before the cut-off and score later orders for late-delivery risk."""
    store = Store(spark, output_dir)
    train_df, test_df = delivery.train_test_split(
        _load_delivery_features(spark, input_dir), cut_off
    )
    delivery.LATENESS_MODEL.train(store, train_df)
    evaluate = partial(
        classifier_quality, label="is_late", probability="late_probability"
    )
    return _publish_with_summary(
        store,
        "late_probabilities",
        delivery.late_probabilities(store, test_df),
        evaluate,
    )


def transit_time_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cut_off: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict the transit time in days of each order placed on or after the cut-off."""
    store = Store(spark, output_dir)
    train_df, test_df = delivery.train_test_split(
        _load_delivery_features(spark, input_dir), cut_off
    )
    delivery.DELAY_MODEL.train(store, train_df.filter("actual_days IS NOT NULL"))
    predictions = delivery.transit_predictions(store, test_df)
    return _publish_with_summary(
        store, "transit_predictions", predictions, delivery.transit_errors
    )


def stockout_risk_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cut_off: date = date(2025, 1, 1),
) -> DataFrame:
    """Train on daily snapshots and score in-stock products for stockout risk within a week."""
    raw_tables = open_tables(spark, input_dir)
    store = Store(spark, output_dir)
    snapshots = clean_snapshots_with_repair_flag(
        raw_tables["raw_inventory"], raw_tables["raw_products"]
    )
    train_df, test_df = stockouts.split_at(
        materialize(stockouts.build_stockout_features(snapshots)), cut_off
    )
    stockouts.STOCKOUT_MODEL.train(store, train_df)
    evaluate = partial(
        classifier_quality, label="runs_out", probability="stockout_probability"
    )
    return _publish_with_summary(
        store,
        "stockout_probabilities",
        stockouts.stockout_probabilities(store, test_df),
        evaluate,
    )


def demand_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cut_off: date = date(2025, 12, 1),
    weeks: int = 4,
) -> DataFrame:
    """Forecast weekly ordered units for each active product, starting at the cut-off."""
    forecasts = demand.forecast(
        Warehouse.open(spark, input_dir).dated_orders(), cut_off, weeks
    )
    return _publish_with_summary(
        Store(spark, output_dir), "demand_forecasts", forecasts, demand.forecast_errors
    )


def supplier_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    count: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Segment suppliers by on-time rate, damage rate, customs hold rate and risk score."""
    features = segments.supplier_traits(
        Warehouse.open(spark, input_dir).dated_orders("risk_score")
    )
    segmented = segments.assign_segments(features, count, seed)
    return _publish_with_summary(
        Store(spark, output_dir),
        "supplier_segments",
        segmented,
        segments.segment_profiles,
    )


def _load_delivery_features(spark: SparkSession, input_dir: str) -> DataFrame:
    orders = Warehouse.open(spark, input_dir).dated_orders(*delivery.MASTER_ATTRIBUTES)
    return materialize(delivery.build_delivery_features(orders))


def _publish_with_summary(
    store: Store,
    name: str,
    results: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Publish ``results`` with a ``<name>_summary`` table computed from the written output."""
    written = store.write(name, results)
    store.publish(
        [written, store.write(f"{name}_summary", summarize(store.read(written)))]
    )
    return store[name]
