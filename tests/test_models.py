"""Test model quality on held-out data and check for data leakage."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from freightloom.models import jobs, segments
from freightloom.operators.frames import create_literal_df
from freightloom.sources.store import Store
from freightloom.statements import build_statement
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.rows import table, values


def area_under_roc(labels, scores):
    ranks = scores[labels.notna()].rank()
    n_pos = (labels == 1).sum()
    n_neg = (labels == 0).sum()
    return (ranks[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize(
    ("job", "stored", "floor"),
    [
        (jobs.late_delivery_model, "late_probabilities", 0.75),
        (jobs.stockout_risk_model, "stockout_probabilities", 0.95),
    ],
)
def test_classifiers_meet_minimum_holdout_auc(
    spark, medium_dir, tmp_path, job, stored, floor
):
    scored = job(spark, medium_dir, tmp_path).toPandas()
    labels = scored.iloc[:, -2]
    probabilities = scored.iloc[:, -1]
    auc = area_under_roc(labels, probabilities)
    assert auc >= floor
    assert probabilities.between(0, 1).all()
    assert Store(spark, tmp_path)[
        f"{stored}_summary"
    ].first().area_under_roc == pytest.approx(auc)


def test_transit_model_mae_beats_contract_baseline(spark, medium_dir, tmp_path):
    scored = jobs.transit_time_model(spark, medium_dir, tmp_path).toPandas()
    errors = [
        (scored[prediction_col] - scored.actual_days).abs().mean()
        for prediction_col in ("predicted_days", "contract_days")
    ]
    assert errors[0] <= 0.85 * errors[1]
    assert Store(spark, tmp_path)["transit_predictions_summary"].first()[
        1:
    ] == pytest.approx(errors)


def test_demand_forecast_beats_naive_baseline_with_bounded_bias(
    spark, medium_dir, tmp_path
):
    scored = jobs.demand_forecast(spark, medium_dir, tmp_path).toPandas()
    model_rmse, naive_rmse = (
        (
            ((scored[col] - scored.actual_units) ** 2).groupby(scored.product_id).mean()
            ** 0.5
        ).sum()
        for col in ("forecast_units", "naive_units")
    )
    assert model_rmse <= 0.95 * naive_rmse
    assert 0.75 <= scored.forecast_units.sum() / scored.actual_units.sum() <= 1.33
    assert Store(spark, tmp_path)["demand_forecasts_summary"].first()[
        1:3
    ] == pytest.approx((model_rmse, naive_rmse))


MASTER_TABLES = {
    "raw_products": table("product_id", *((f"P{number}",) for number in range(60))),
    "raw_suppliers": table("supplier_id", ("S",)),
}


def test_transit_model_predicts_consistent_lane_delay(spark, inputs_of):
    def make_shipment(index):
        mode, delay = ("sea", 30) if index % 5 == 0 else ("road", index % 3 - 1)
        dates = (
            date(2023, 1, 1) + timedelta(index // 2 + offset)
            for offset in (0, 9, 9 + delay)
        )
        return f"O{index}", "P0", "S", mode, *map(str, dates)

    columns = """order_id product_id supplier_id shipping_mode
                 order_date promised_delivery_date actual_delivery_date"""
    inputs = inputs_of(
        **MASTER_TABLES, raw_orders=table(columns, *map(make_shipment, range(1500)))
    )
    late_df = jobs.transit_time_model(spark, inputs.folder).where("actual_days = 39")
    assert [days for (days,) in values(late_df, "predicted_days")] == pytest.approx(
        [39] * 7, abs=2
    )


def test_demand_forecast_fully_reflects_historical_spike(spark, inputs_of):
    cutoff_date = date(2025, 12, 1)
    spike_date = cutoff_date - timedelta(weeks=120)
    demand = [("P0", cutoff_date - timedelta(weeks=1), 10)] + [
        (f"P{number}", spike_date + timedelta(weeks=week), units)
        for number in range(1, 60)
        for week, units in ((-1, 10), (0, 120))
    ]
    order_rows = [
        (f"O{n}", product, "S", str(day), units)
        for n, (product, day, units) in enumerate(demand)
    ]
    columns = "order_id product_id supplier_id order_date quantity_ordered"
    forecast_df = jobs.demand_forecast(
        spark, inputs_of(**MASTER_TABLES, raw_orders=table(columns, *order_rows)).folder
    )
    level, multiplier = 3, 1 + (10 - 1) * 59 / 64
    assert (
        values(forecast_df, "forecast_units")
        == [(pytest.approx(level * multiplier),)] * 4
    )


def test_segments_have_low_within_cluster_variance(spark, medium_dir, tmp_path):
    result = jobs.supplier_segments(spark, medium_dir, tmp_path).toPandas()
    features = result[list(segments.SEGMENT_FEATURES)]
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert distances[result.index, result.segment].sum() <= 0.5 * (points**2).sum()
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    sizes = values(
        Store(spark, tmp_path)["supplier_segments_summary"], "segment", "suppliers"
    )
    assert dict(sizes) == result.segment.value_counts().to_dict()


@pytest.mark.parametrize("risks", [[5], [5, 5, 9], [0] * 300 + [1, 2, 100]])
def test_identical_points_share_segment_and_no_segment_is_empty(spark, risks):
    records = table(
        " ".join(segments.SEGMENT_FEATURES), *((0.1, 0.0, 0.3, risk) for risk in risks)
    )
    suppliers_df = create_literal_df(
        spark,
        records,
        ", ".join(f"{name} double" for name in segments.SEGMENT_FEATURES),
    )
    assignments = set(
        values(segments.assign_segments(suppliers_df), "risk_score", "segment")
    )
    assert sorted(segment for _, segment in assignments) == list(range(len(set(risks))))


@pytest.mark.parametrize(
    ("job", "prediction", "top", "rows"),
    [
        (jobs.late_delivery_model, "late_probability", 1, "held_out_lateness"),
        (jobs.transit_time_model, "predicted_days", math.inf, "held_out_transit_times"),
        (jobs.stockout_risk_model, "stockout_probability", 1, "held_out_stockouts"),
        (jobs.demand_forecast, "forecast_units", math.inf, "held_out_demand"),
        (jobs.supplier_segments, "segment", 3, "supplier_traits"),
    ],
)
@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_eligible_rows_get_valid_predictions(
    spark, request, data, job, prediction, top, rows
):
    input_dir = request.getfixturevalue(data)
    df = job(spark, input_dir)
    assert_matches_sql(df.drop(prediction), build_statement(rows), input_dir)
    assert all(
        math.isfinite(value) and 0 <= value <= top
        for (value,) in values(df, prediction)
    )


@pytest.mark.parametrize(
    ("job", "name", "date_column", "since", "altered", "compared"),
    [
        (
            jobs.late_delivery_model,
            "raw_orders",
            "order_date",
            "2025",
            "actual_delivery_date",
            "true",
        ),
        (
            jobs.transit_time_model,
            "raw_orders",
            "order_date",
            "2025",
            "actual_delivery_date",
            "true",
        ),
        (
            jobs.demand_forecast,
            "raw_orders",
            "order_date",
            "2025-12",
            "quantity_ordered",
            "true",
        ),
        (
            jobs.stockout_risk_model,
            "raw_inventory",
            "snapshot_date",
            "2025-07",
            "stock_on_hand",
            "month(snapshot_date) < 7",
        ),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, medium_dir, tmp_path, job, name, date_column, since, altered, compared
):
    for other in {"raw_products", "raw_suppliers", "raw_orders", "raw_inventory"} - {
        name
    }:
        (tmp_path / f"{other}.parquet").symlink_to(f"{medium_dir}/{other}.parquet")
    df = spark.read.parquet(f"{medium_dir}/{name}.parquet")
    replacement = "'2024-06-01'" if altered.endswith("_date") else "0"
    override_expr = (
        f"if(trim({date_column}) >= '{since}', {replacement}, {altered}) AS {altered}"
    )
    df.selectExpr(
        *(override_expr if c == altered else c for c in df.columns)
    ).write.parquet(f"{tmp_path}/{name}.parquet")

    def collect_predictions(input_dir):
        predictions_df = job(spark, str(input_dir)).where(compared)
        return predictions_df.drop(
            "is_late", "actual_days", "actual_units", "runs_out"
        ).collect()

    assert_same_rows(collect_predictions(tmp_path), collect_predictions(medium_dir))
