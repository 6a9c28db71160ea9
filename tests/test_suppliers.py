"""Tests for supplier jobs that have no reference SQL statement."""

import numpy as np
import pytest

from freightloom.operators.frames import create_literal_df
from freightloom.suppliers import jobs, network, sourcing
from freightloom.warehouse.tables import Warehouse
from tests.rows import table, values


def solve_expected_exposure(links, contagion):
    """Compute the expected risk exposure per supplier by solving the linear system directly."""
    links = links.toPandas()
    units = links.pivot(
        index="supplier_id", columns="product_id", values="units"
    ).fillna(0)
    base_risk = (links.groupby("supplier_id").risk_score.max() / 100).fillna(0.5)[
        units.index
    ]
    transition_matrix = (
        units.div(units.sum(axis=1), axis=0).to_numpy()
        @ (units / units.sum()).to_numpy().T
    )
    return dict(
        zip(
            units.index,
            np.linalg.solve(
                np.eye(len(base_risk)) - contagion * transition_matrix,
                (1 - contagion) * base_risk,
            ),
        )
    )


def test_risk_exposure_matches_direct_solution(spark, awkward_dir):
    links_df = sourcing.build_supply_links(
        Warehouse.open(spark, awkward_dir).dated_orders("risk_score"), "risk_score"
    )
    actual = {
        row.supplier_id: row.exposure
        for row in jobs.network_risk_exposure(spark, awkward_dir).collect()
    }
    assert actual == pytest.approx(solve_expected_exposure(links_df, 0.5), abs=1e-6)


def test_risk_propagates_along_chain_but_not_to_isolated_supplier(spark):
    chain_links = [
        (f"S{n}", f"P{n + step}", 10**step, 100 if n == 0 else 0)
        for n in range(12)
        for step in (0, 1)
    ]
    records = table(
        "supplier_id product_id units risk_score",
        *chain_links,
        ("alone", "own", 5, None),
    )
    links_df = create_literal_df(
        spark,
        records,
        "supplier_id string, product_id string, units bigint, risk_score int",
    )
    actual = {
        row.supplier_id: row.exposure
        for row in network.compute_risk_exposure(links_df, contagion=0.8).collect()
    }
    assert actual == pytest.approx(solve_expected_exposure(links_df, 0.8), abs=1e-6)
    assert actual["alone"] == 0.5


@pytest.mark.parametrize(
    "job", [jobs.network_risk_exposure, jobs.supplier_resilience_features]
)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def make_delivery_orders(supplier_id, *deliveries):
    """Build orders dated 1 January from (promised day, actual day, customs status) tuples."""
    columns = """order_id product_id supplier_id order_date promised_delivery_date
                 actual_delivery_date customs_clearance_status"""
    rows = [
        (
            f"{supplier_id}{actual_day}",
            "P",
            supplier_id,
            *(f"2025-01-{day:02d}" for day in (1, promised_day, actual_day)),
            customs_status,
        )
        for promised_day, actual_day, customs_status in deliveries
    ]
    return table(columns, *rows)


def test_no_recovery_scores_lower_than_late_recovery(spark, inputs_of):
    disruptions = [(10, 10, "delayed"), (12, 12, "delayed")]
    inputs = inputs_of(
        raw_products=table("product_id", ("P",)),
        raw_suppliers=table("supplier_id", ("never",), ("late",), ("fresh",)),
        raw_orders=[
            *make_delivery_orders("never", *disruptions, (13, 14, None)),
            *make_delivery_orders("late", *disruptions, (20, 20, None)),
            *make_delivery_orders("fresh", (20, 20, "delayed")),
        ],
    )
    features_df = jobs.supplier_resilience_features(spark, inputs.folder)
    assert values(
        features_df,
        "supplier_id",
        "setbacks",
        "unrecovered_setbacks",
        "mean_recovery_days",
    ) == [("fresh", 1, 1, None), ("late", 2, 0, 9), ("never", 2, 2, None)]
    for score_col in ("recovery_score", "resilience_score"):
        scores = dict(values(features_df, "supplier_id", score_col))
        assert scores["never"] < scores["late"]


def test_resilience_score_rewards_disruption_tolerance_and_fast_recovery(
    spark, inputs_of
):
    inputs = inputs_of(
        raw_products=table("product_id", ("P",)),
        raw_suppliers=table(
            "supplier_id risk_score", ("firm", 40), ("frail", 40), ("new", 40)
        ),
        raw_orders=[
            *make_delivery_orders(
                "firm", (10, 10, "delayed"), (12, 12, None), (30, 30, None)
            ),
            *make_delivery_orders(
                "frail", (10, 16, None), (12, 18, None), (30, 30, None)
            ),
        ],
        raw_incidents=table(
            "incident_id order_id financial_loss_amount",
            ("1", "frail16", 70),
            ("2", "frail16", -5),
        ),
    )
    features = {
        row.supplier_id: row
        for row in jobs.supplier_resilience_features(spark, inputs.folder).collect()
    }
    feature_cols = (
        "order_count",
        "disrupted_orders",
        "incident_loss",
        "on_time_rate_when_disrupted",
        "mean_recovery_days",
    )
    assert {
        name: tuple(row[column] for column in feature_cols)
        for name, row in features.items()
    } == {
        "firm": (3, 1, 0, 1, 2),
        "frail": (3, 1, 70, 0, 14),
        "new": (0, 0, 0, None, None),
    }
    assert sorted(features, key=lambda name: features[name].resilience_score) == [
        "frail",
        "new",
        "firm",
    ]
    baseline_score = 0.25 * (2 / 3) + 0.3 * 0.5 + 0.3 * 0.5 ** (8 / 14) + 0.15 * 0.6
    assert features["new"].resilience_score == pytest.approx(100 * baseline_score)


def test_every_supplier_has_resilience_score(spark, awkward_dir):
    rows = jobs.supplier_resilience_features(spark, awkward_dir).collect()
    assert len(rows) == Warehouse.open(spark, awkward_dir).suppliers.count()
    assert all(0 <= row.resilience_score <= 100 for row in rows)
