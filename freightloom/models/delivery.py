"""Models that predict late delivery and transit time from features known at order time."""

from datetime import date

from pyspark.sql import DataFrame

from freightloom.functions.columns import named
from freightloom.functions.dates import date_literal
from freightloom.models.linear import LinearModel
from freightloom.sources.store import Store

MASTER_ATTRIBUTES = (
    "lead_time_days",
    "supplier_country",
    "supplier_tier",
    "supplier_rating",
    "risk_score",
    "lead_time_variance_days",
)

_NUMERIC_FEATURES = {
    "promise": "log1p(abs(contract_days))",
    "lead_time": "log1p(coalesce(lead_time_days, 7))",
    "variance": "log1p(greatest(lead_time_variance_days, 0))",
    "quantity": "log1p(greatest(quantity_ordered, 0))",
    "rating": "coalesce(supplier_rating, 3)",
    "risk": "coalesce(risk_score, 50) / 100",
}
_CATEGORICAL_FEATURES = {
    "supplier": ["supplier_id"],
    "tier": ["supplier_tier"],
    "carrier": ["carrier_name"],
    "lane": ["supplier_country", "shipping_mode"],
    "season": ["order_month"],
}

LATENESS_MODEL = LinearModel(
    name="lateness",
    family="binomial",
    example_id="order_id",
    label="is_late",
    without_examples=0.5,
    numbers=_NUMERIC_FEATURES,
    categories=_CATEGORICAL_FEATURES,
)
DELAY_MODEL = LinearModel(
    name="delay",
    family="huber",
    example_id="order_id",
    label="actual_days - contract_days",
    without_examples=0.0,
    numbers=_NUMERIC_FEATURES,
    categories=_CATEGORICAL_FEATURES,
)


def build_delivery_features(orders: DataFrame) -> DataFrame:
    """Build features and labels for dated orders that have a promised delivery date.

    ``orders`` must include the ``MASTER_ATTRIBUTES`` columns.
    """
    transit_days = "datediff(actual_delivery_date, order_date)"
    return orders.filter("promised_delivery_date IS NOT NULL").selectExpr(
        "order_id",
        "order_date",
        "actual_delivery_date",
        "supplier_id",
        "carrier_name",
        "shipping_mode",
        "quantity_ordered",
        *MASTER_ATTRIBUTES,
        "month(order_date) AS order_month",
        "datediff(promised_delivery_date, order_date) AS contract_days",
        f"CASE WHEN {transit_days} >= 0 THEN {transit_days} END AS actual_days",
        "int(actual_delivery_date > promised_delivery_date) AS is_late",
    )


def train_test_split(orders: DataFrame, cut_off: date) -> tuple[DataFrame, DataFrame]:
    """Split into orders delivered before the cut-off (train) and placed on or after it (test)."""
    cut_off_sql = date_literal(cut_off)
    train_df = orders.filter(
        f"order_date < {cut_off_sql} AND actual_delivery_date < {cut_off_sql}"
    )
    return train_df, orders.filter(f"order_date >= {cut_off_sql}")


def late_probabilities(store: Store, orders: DataFrame) -> DataFrame:
    scored = LATENESS_MODEL.score(store, orders)
    return scored.selectExpr("order_id", "is_late", "prediction AS late_probability")


def transit_predictions(store: Store, orders: DataFrame) -> DataFrame:
    return DELAY_MODEL.score(store, orders).selectExpr(
        "order_id",
        "contract_days",
        "actual_days",
        "greatest(contract_days + prediction, 0) AS predicted_days",
    )


def transit_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the MAE, in days, of the model and the promised-date baseline."""
    return predictions.agg(
        *named(
            examples="count(actual_days)",
            model_error_days="avg(abs(predicted_days - actual_days))",
            promise_error_days="avg(abs(contract_days - actual_days))",
        )
    )
