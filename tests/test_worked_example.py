"""Tests against a small synthetic warehouse with hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from freightloom.kpis.measures import (
    MEASURES,
    RISK_INDEX,
    SAFETY_STATUS,
    evaluate_measures,
)
from freightloom.sources.store import Store
from freightloom.sources.tables import InputTables
from freightloom.warehouse import dimensions
from freightloom.warehouse.audit import orphan_audit
from freightloom.warehouse.order_repair import (
    repair_chronologically,
    repair_until_stable,
)
from freightloom.warehouse.star import write_star
from freightloom.warehouse.tables import Warehouse
from freightloom.warehouse.terms import IS_ACTIVE
from tests.rows import table, values, write_inputs


def january(day):
    return "" if day is None else f"2024-01-{day:02d}"


PRODUCTS = table(
    "product_id product_category unit_cost unit_price lead_time_days weight_kg storage_requirement",
    ("P1", " HOME ", 100, 140, None, 0, None),
    ("P1", "x", 1, 1, 1, 1, "x"),
    ("P2", "TV", 100, 250, 0, 8, ""),
    ("P3", "home", -5, 20, -1, None, " DRY"),
)
SUPPLIERS = table(
    """supplier_id supplier_country supplier_city supplier_rating risk_score
       lead_time_variance_days on_time_delivery_rate minimum_order_quantity""",
    ("V1", " ar", "kell's point", 6, 25, 2, 0.96, None),
    ("V2", "be", "MIRA", None, 120, 3, None, 0),
    ("V3", "AR", "tor", 5, None, None, 0.88, 10),
)
ORDERS = table(
    """order_id product_id supplier_id order_date promised_delivery_date actual_delivery_date
       quantity_ordered quantity_received quantity_damaged shipping_cost order_status
       customs_clearance_status""",
    ("O1", "P1", "V1", *map(january, (1, 5, 5)), 10, 10, 0, 10, "Delivered", None),
    ("O2", "P2", "V2", *map(january, (3, 1, 2)), 4, 3, 1, 20, "delivered", "Delayed"),
    (
        "O3",
        "P3",
        "V3",
        *map(january, (7, 9, None)),
        5,
        None,
        None,
        None,
        "Pending",
        None,
    ),
    ("O4", "P1", "V2", *map(january, (4, None, 2)), 2, 2, None, None, None, None),
    ("O5", "P9", "V1", *map(january, (20, 25, 25)), 1, 1, 0, 1, "delivered", None),
    ("O6", None, "V1", *map(january, (2, 4, 6)), 3, 3, 0, -5, "cancelled", None),
    ("O7", "P1", "V1", *map(january, (None, 5, 5)), 1, 1, 0, 1, "delivered", None),
)
INVENTORY = table(
    "snapshot_date product_id stock_on_hand",
    (january(1), "P1", -4),
    (january(1) + " 00:00:00", "P1", 99),
    (january(3), "P2", 50),
    (january(3), "P1", 7),
    (january(1), "P9", 1),
)
INCIDENTS = table(
    "incident_id order_id financial_loss_amount impact_level root_cause_category",
    ("I1", "O2", 100, "High", "weather"),
    ("I2", "O2", 50, None, None),
    ("I3", "O99", 10, "low", "customs"),
)


@pytest.fixture(scope="module")
def derived(spark, tmp_path_factory):
    input_dir = write_inputs(
        tmp_path_factory.mktemp("example"),
        raw_products=PRODUCTS,
        raw_suppliers=SUPPLIERS,
        raw_orders=ORDERS,
        raw_inventory=INVENTORY,
        raw_incidents=INCIDENTS,
    )
    return Warehouse(InputTables(spark, input_dir))


@pytest.fixture(scope="module", params=["derived", "stored"])
def warehouse(request, spark, derived):
    if request.param == "derived":
        return derived
    store = Store(spark).save(**derived.clean_tables())
    store.publish(write_star(store, Warehouse(store)).values())
    return Warehouse.open(spark, store.folder)


def test_product_dimension(warehouse):
    columns = (
        "product_id",
        "product_category",
        "unit_cost",
        "lead_time_days",
        "weight_kg",
    )
    category_cols = ("storage_requirement", "price_tier", "margin_category")
    assert values(warehouse.dim_products, *columns, *category_cols) == [
        ("P1", "home", 100, 7, 1, "ambient", "Mid-Range Tier", "Medium Margin Profile"),
        ("P2", "tv", 100, 0, 8, "", "Premium Tier", "High Margin Profile"),
        ("P3", "home", 0, 7, 1, "dry", "Budget Tier", "Low Margin Profile"),
    ]


def test_supplier_dimension(warehouse):
    columns = (
        "supplier_id",
        "supplier_country",
        "supplier_city",
        "supplier_rating",
        "risk_score",
    )
    derived_cols = (
        "lead_time_variance_days",
        "minimum_order_quantity",
        "left(risk_category, 3)",
        "supplier_tier",
    )
    assert values(warehouse.dim_suppliers, *columns, *derived_cols) == [
        ("V1", "AR", "Kell'S Point", 3, 25, 2, 100, "Low", "Elite Gold Vendor"),
        ("V2", "BE", "Mira", None, 50, 3, 0, "Med", "Restricted Bronze Vendor"),
        ("V3", "AR", "Tor", 5, None, 2, 10, "Hig", "Standard Silver Vendor"),
    ]


def test_fact_table(warehouse):
    actual = values(
        warehouse.fact,
        "order_id",
        "day(promised_delivery_date)",
        "day(actual_delivery_date)",
        "quantity_damaged",
        "shipping_cost",
        "cost_of_goods_sold",
        "gross_expected_revenue",
        "warehouse_backlog_volume",
        "net_perfect_fulfillment_volume",
        "actual_transit_duration_days",
        "contractual_transit_duration_days",
        "binary_is_on_time",
        "binary_contains_damage",
        "binary_customs_disrupted",
        "snapshot_stock_on_hand",
        "disruption_financial_loss",
        "disruption_severity_index",
    )
    assert actual == [
        ("O1", 5, 5, 0, 10, 1000, 1400, 0, 0, 4, 4, 1, 0, 0, 0, 0, "no_incident"),
        ("O2", 10, 1, 1, 20, 400, 1000, 1, 0, -2, 7, 1, 1, 1, 50, 50, "no_incident"),
        ("O2", 10, 1, 1, 20, 400, 1000, 1, 0, -2, 7, 1, 1, 1, 50, 100, "High"),
        (
            "O3",
            9,
            None,
            0,
            0,
            0,
            100,
            None,
            5,
            None,
            2,
            None,
            0,
            0,
            0,
            0,
            "no_incident",
        ),
        (
            "O4",
            None,
            2,
            None,
            None,
            200,
            280,
            0,
            0,
            -2,
            None,
            None,
            0,
            0,
            0,
            0,
            "no_incident",
        ),
        ("O6", 4, 6, 0, -5, None, None, 0, 0, 4, 2, 0, 0, 0, 0, 0, "no_incident"),
    ]


def test_order_grain_fact(warehouse):
    fact_df = warehouse.order_grain_fact()
    assert fact_df.count() == 5
    disruption_cols = (
        "incident_count",
        "disruption_financial_loss",
        "disruption_root_cause",
    )
    assert values(fact_df.filter("order_id = 'O2'"), *disruption_cols) == [
        (2, 150, "weather")
    ]


def test_date_dimension_orphan_audit_and_active_orders(warehouse):
    assert values(warehouse.dim_date, "date_sk") == [
        (date(2024, 1, day),) for day in range(1, 8)
    ]
    assert values(orphan_audit(warehouse.fact, warehouse.dimension_tables())) == [
        (6, 1, 0, 0, False)
    ]
    assert values(warehouse.orders.filter(IS_ACTIVE), "order_id") == [("O3",)]


def test_audit_detects_orphans_for_each_dimension(derived):
    filtered_dims = {
        "dim_products": derived.dim_products.filter("product_id != 'P2'"),
        "dim_suppliers": derived.dim_suppliers.filter("supplier_id != 'V3'"),
        "dim_date": derived.dim_date.filter("day(date_sk) != 3"),
    }
    assert values(orphan_audit(derived.fact, filtered_dims)) == [(6, 3, 1, 2, False)]


def test_default_measures(warehouse):
    assert evaluate_measures(warehouse).columns == list(MEASURES)
    assert values(evaluate_measures(warehouse)) == [
        (28, 2, 2045, 3780, 1735 / 3780, 3 / 6, 2 / 28, 1 / 6, 0.375, "🟢 STABLE")
    ]


@pytest.mark.parametrize(
    ("slicers", "expected"),
    [
        ({"supplier_country": ["AR"], "calendar_year": None}, (18, 0.25, "🟢 STABLE")),
        ({"supplier_country": ["BE"]}, (10, 0.5, "🔴 HIGH ALERT")),
        ({"supplier_country": []}, (None, None, "⚪ EXCELLENT OPTIMAL STATE")),
        (
            {"calendar_year": [2024], "order_status": ["pending"]},
            (5, 0.375, "🟢 STABLE"),
        ),
        (
            {"product_category": ["tv"], "disruption_root_cause": ["weather"]},
            (4, 0.375, "🟢 STABLE"),
        ),
    ],
)
def test_only_supplier_slicers_affect_risk_index(warehouse, slicers, expected):
    measure_names = ["total_quantity_ordered", RISK_INDEX, SAFETY_STATUS]
    assert values(evaluate_measures(warehouse, measure_names, slicers=slicers)) == [
        expected
    ]


def test_measures_grouped_by_business_key(warehouse):
    actual_df = evaluate_measures(
        warehouse, ["total_quantity_ordered", RISK_INDEX], by=["supplier_id"]
    )
    assert values(actual_df) == [("V1", 13, 0.25), ("V2", 10, 0.5), ("V3", 5, None)]


def test_date_repair_strategies(derived):
    orders_df = derived.unrepaired_orders().filter("order_id IN ('O2', 'O4')")
    columns = ("order_id", "day(promised_delivery_date)", "day(actual_delivery_date)")
    assert values(repair_chronologically(orders_df), *columns) == [
        ("O2", 10, 10),
        ("O4", None, None),
    ]
    assert values(
        repair_until_stable(orders_df), *columns, "passes", "still_early"
    ) == [
        ("O2", 10, 10, 2, False),
        ("O4", None, 2, 0, True),
    ]


def test_classification_boundaries_are_exact(spark):
    def get_label_initials(rule, *cases):
        return "".join(
            label[0]
            for label in spark.range(1)
            .selectExpr(*(rule(*args) for args in cases))
            .first()
        )

    def to_decimal_cases(*numbers):
        return [(Decimal(number),) for number in numbers]

    assert (
        get_label_initials(
            dimensions.price_tier, *to_decimal_cases("49.99", "50", "249.99", "250")
        )
        == "BMMP"
    )
    assert (
        get_label_initials(
            dimensions.risk_category, *to_decimal_cases(25, 26, 65, 66), ("NULL",)
        )
        == "LMMHH"
    )
    assert (
        get_label_initials(
            dimensions.supplier_tier, (24, 25), (959, 1000), (22, 25), (879, 1000)
        )
        == "ESSR"
    )
    markups = [
        ("0.14", "0.10"),
        ("0.1401", "0.10"),
        (115, 100),
        ("115.01", 100),
        (9, 0),
    ]
    assert get_label_initials(dimensions.margin_category, *markups) == "MHLML"
