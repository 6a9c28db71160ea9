"""Model that predicts whether an in-stock product will have a stockout within a week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from freightloom.functions.dates import date_literal
from freightloom.inventory.stock import STOCK_COUNTS, compute_daily_usage
from freightloom.models.linear import LinearModel
from freightloom.sources.store import Store

HORIZON_DAYS = 7
HISTORY_DAYS = 28

STOCKOUT_MODEL = LinearModel(
    name="stockout",
    family="binomial",
    example_id="product_id",
    label="runs_out",
    without_examples=0.5,
    numbers={
        "stock": "log1p(stock_on_hand)",
        "usage": "log1p(coalesce(daily_usage, 0))",
        "supply": "log1p(greatest(coalesce(days_of_supply_remaining, 14), 0))",
        "allocated": "log1p(stock_allocated / stock_on_hand)",
        "inbound": "log1p(stock_in_transit / stock_on_hand)",
        "any_inbound": "sign(stock_in_transit)",
        "recently_out": "recently_out",
    },
)


def build_stockout_features(snapshots: DataFrame) -> DataFrame:
    """Build rolling features and the ``runs_out`` label for each in-stock daily snapshot.

    Expects the output of ``clean_snapshots_with_repair_flag``. Counts repaired to 0 are not real
    stockouts and are excluded. The label is null if the following week has no snapshots.
    """
    window_spec = "PARTITION BY product_id ORDER BY day_no"
    history_window = f"OVER ({window_spec} RANGE {HISTORY_DAYS - 1} PRECEDING)"
    horizon_window = (
        f"OVER ({window_spec} RANGE BETWEEN 1 FOLLOWING AND {HORIZON_DAYS} FOLLOWING)"
    )
    features = compute_daily_usage(snapshots).selectExpr(
        "product_id",
        "snapshot_date",
        *STOCK_COUNTS,
        "days_of_supply_remaining",
        f"avg(used) {history_window} AS daily_usage",
        f"avg(int(stock_on_hand = 0)) {history_window} AS recently_out",
        f"int(min(stock_on_hand) {horizon_window} = 0) AS runs_out",
    )
    return features.filter("stock_on_hand > 0")


def split_at(features: DataFrame, cut_off: date) -> tuple[DataFrame, DataFrame]:
    """Split snapshots into training and test sets at the cut-off.

    The training set has the labelled rows whose horizon ends before the cut-off. The test set
    has the rows dated on or after it.
    """
    train_end = date_literal(cut_off - timedelta(days=HORIZON_DAYS))
    train_df = features.filter(f"runs_out IS NOT NULL AND snapshot_date < {train_end}")
    return train_df, features.filter(f"snapshot_date >= {date_literal(cut_off)}")


def stockout_probabilities(store: Store, features: DataFrame) -> DataFrame:
    return STOCKOUT_MODEL.score(store, features).selectExpr(
        "product_id", "snapshot_date", "runs_out", "prediction AS stockout_probability"
    )
