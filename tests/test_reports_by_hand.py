"""Test each report against hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from freightloom import catalog
from tests.comparison import assert_same_rows
from tests.rows import table

GOLD = "Elite Gold Vendor"
SILVER = "Standard Silver Vendor"
BRONZE = "Restricted Bronze Vendor"
MASTER_TABLES = {
    "raw_products": table(
        "product_id product_category unit_cost unit_price weight_kg",
        ("P", " Tools", 2, 50, 2),
        ("Q", None, 10, 11, 1),
    ),
    "raw_suppliers": table(
        "supplier_id supplier_country risk_score on_time_delivery_rate",
        ("S", "north", 25, 0.96),
        ("T", None, 75, 0.88),
    ),
}
ORDER_DEFAULTS = {"product_id": "P", "supplier_id": "S", "order_date": "2025-01-01"}


def orders(columns, *rows):
    """Build orders with IDs O1, O2, etc. Integers in date columns are days of January 2025."""
    records = make_dated_records(columns, *rows)
    return [
        {"order_id": f"O{n}"} | ORDER_DEFAULTS | record
        for n, record in enumerate(records, 1)
    ]


def make_dated_records(columns, *rows):
    def format_value(name, value):
        return (
            str(jan(value))
            if name.endswith("_date") and isinstance(value, int)
            else value
        )

    return [
        {name: format_value(name, record[name]) for name in record}
        for record in table(columns, *rows)
    ]


def incidents(columns, *rows):
    return [
        {"incident_id": str(n)} | record
        for n, record in enumerate(table(columns, *rows))
    ]


def make_change_records(columns, *rows):
    return [record | {"received_at": at(59)} for record in table(columns, *rows)]


def jan(day):
    return date(2025, 1, day)


def at(minute):
    return datetime(2026, 1, 1, 0, minute)


@pytest.fixture
def check(spark, inputs_of):
    def as_floats(row):
        return [
            float(value) if type(value) in (int, Decimal) else value for value in row
        ]

    def assert_job_output(job, expected, columns="*", options=None, **tables):
        df = catalog.jobs()[job](
            spark, inputs_of(**MASTER_TABLES | tables).folder, **options or {}
        )
        rows = df.select(columns.split()).collect()
        assert_same_rows(map(as_floats, rows), map(as_floats, expected))

    return assert_job_output


def test_carriers_with_equal_costs_share_rank(check):
    raw_orders = orders(
        """carrier_name order_status quantity_ordered shipping_cost quantity_damaged
           promised_delivery_date actual_delivery_date""",
        ("a", "delivered", 5, 20, 1, 5, 5),
        ("A ", "delivered", 5, 0, 0, 5, 6),
        ("b", "delivered", 1, 4, None, 5, None),
        ("c", "delivered", 1, 6, 0, 5, 4),
        ("c", "cancelled", 1, 99, 1, 5, 9),
        (None, "delivered", 0, 6, 0, None, 4),
    )
    expected = [
        ("NORTH", None, "A", 2, 0.5, 0.5, 20, 10, 2, 1),
        ("NORTH", None, "B", 1, None, 0, 4, 2, 2, 1),
        ("NORTH", None, "C", 1, 1, 0, 6, 2, 3, 3),
        ("NORTH", None, None, 1, None, 0, None, None, None, None),
    ]
    check("carrier_lane_scorecard", expected, raw_orders=raw_orders)


def test_cost_outliers_require_minimum_group_size_and_use_exact_median(check):
    costs = [1, 1, 1, 1, 2, 4, 4, 4, 14, 16]
    raw_orders = orders(
        "shipping_mode quantity_ordered shipping_cost",
        *((None, 2, 2 * cost) for cost in costs),
        *(("", 1, cost) for cost in [1] * 8 + [100]),
        ("", 0, 1),
    )
    check(
        "freight_cost_outliers",
        [("O10", "P", None, None, 32, 16, 10, 3)],
        raw_orders=raw_orders,
    )


def test_freight_rates_use_least_squares_fit(check):
    raw_orders = orders(
        "carrier_name quantity_ordered shipping_cost",
        *[("a", 1, 2), ("a", 2, 6), ("a", 3, 4)],
        *[(None, 1, 7), (None, 2, 7), (None, 2, 7)],
        *[("one weight", 1, cost) for cost in (1, 2, 3)],
        *[("too few", 1, 1), ("too few", 2, 2), ("too few", 3, 0)],
    )
    expected = [(None, "A", 3, 2, 0.5, 0.25), (None, None, 3, 7, 0, None)]
    check(
        "freight_rate_fit", expected, options={"min_orders": 3}, raw_orders=raw_orders
    )


def test_transit_percentiles_are_interpolated(check):
    raw_orders = orders(
        "customs_clearance_status promised_delivery_date actual_delivery_date",
        *[(None, 3, 1), (None, 3, 3), ("cleared", 2, 3), (None, 3, 11)],
        *[(" Delayed", None, 6), ("delayed", 9, None), (None, None, "2024-12-31")],
    )
    expected = [
        (None, False, 4, 2, 7.6, 9.76, 10, 2, 4.5),
        (None, True, 1, 5, 5, 5, 5, 0, None),
    ]
    check("transit_time_percentiles", expected, raw_orders=raw_orders)


def test_partial_delivery_is_on_time_but_not_in_full(check):
    raw_orders = orders(
        """order_status promised_delivery_date actual_delivery_date
           quantity_ordered quantity_received""",
        *[
            ("delivered", 5, 5, 10, 10),
            ("delivered", 5, 5, 10, 9),
            ("delivered", 5, 6, 10, 12),
        ],
        *[("delivered", 5, 4, 10, None), ("cancelled", 5, 5, 10, 10)],
    )
    check(
        "on_time_in_full",
        [("NORTH", 2025, 1, 3, 2 / 3, 2 / 3, 1 / 3, 29 / 30)],
        raw_orders=raw_orders,
    )


def test_aging_buckets_have_inclusive_upper_bounds(check):
    raw_orders = orders(
        "order_status promised_delivery_date quantity_ordered quantity_received order_date",
        ("pending", "2025-12-31", 5, None, "2025-12-31"),
        ("pending", "2025-12-30", 5, 9, 2),
        ("on_hold", "2025-12-01", 5, 1, 3),
        ("pending", "2025-11-30", 1, 0, 4),
        ("pending", "2025-10-02", 1, 0, 4),
        ("pending", "2025-10-01", None, None, 5),
        ("pending", None, 7, 0, None),
        *[
            ("pending", None, 1, 0, "2026-01-01"),
            (None, None, 1, 0, 1),
            ("delivered", None, 1, 0, 1),
        ],
    )
    expected = [
        ("S", "not_due", 1, 5, 10, date(2025, 12, 31)),
        ("S", "1_30", 2, 4, 8, jan(2)),
        ("S", "31_90", 2, 2, 4, jan(4)),
        ("S", "over_90", 1, 0, 0, jan(5)),
        ("S", "no_promise", 1, 7, 14, None),
    ]
    check("open_order_aging", expected, raw_orders=raw_orders)


def test_status_history_is_ordered_by_timestamp_then_change_seq(check):
    changes = make_change_records(
        "change_seq order_id changed_at order_status",
        *[
            (9, "O", at(0), "Pending "),
            (2, "O", at(1), "pending"),
            (2, "O", at(1), "pending"),
        ],
        *[(4, "O", at(3), "pending"), (3, "O", at(3), None), (5, None, at(4), "lost")],
    )
    expected = [
        ("O", 1, "pending", 2, at(0), at(3), 180),
        ("O", 2, None, 1, at(3), at(3), 0),
        ("O", 3, "pending", 1, at(3), None, None),
    ]
    check("order_status_history", expected, order_changes=changes)


def test_margin_leakage_counts_orders_once_and_has_null_ratio_without_profit(check):
    raw_orders = orders(
        "product_id order_status quantity_ordered quantity_damaged shipping_cost",
        *[
            ("P", None, 2, 1, 10),
            ("Q", "pending", 0, None, None),
            ("P", "cancelled", 9, 9, 9),
        ],
    )
    raw_incidents = incidents(
        "order_id financial_loss_amount", ("O1", 15), ("O1", -3), ("O1", None)
    )
    expected = [
        ("tools", None, 0, 1, 96, 10, 2, 12, 72, 0.25),
        (None, None, 0, 1, 0, 0, 0, 0, 0, None),
    ]
    check(
        "margin_leakage", expected, raw_orders=raw_orders, raw_incidents=raw_incidents
    )


def test_causes_with_equal_losses_rank_by_name(check):
    raw_incidents = incidents(
        "order_id root_cause_category financial_loss_amount",
        *[
            ("O1", "Weather ", 10),
            ("O1", "weather", 20),
            ("O2", "weather", -5),
            ("O2", "theft", 30),
        ],
        *[("O1", " ", 15), ("O3", None, None), ("gone", "theft", 99)],
    )
    expected = [
        ("sea", "theft", 1, 1, 30, 1, 0.4),
        ("sea", "weather", 3, 2, 30, 2, 0.8),
        ("sea", "unknown", 1, 1, 15, 3, 1),
        (None, "unknown", 1, 1, 0, 1, None),
    ]
    raw_orders = orders("shipping_mode", ("sea",), ("sea",), (None,))
    check(
        "incident_cause_pareto",
        expected,
        raw_orders=raw_orders,
        raw_incidents=raw_incidents,
    )


def test_inventory_health_at_each_threshold(check):
    products = table(
        "product_id unit_cost safety_stock_level reorder_point",
        *((name, 2, 5, 8) for name in "ABCDE"),
        ("F", 2, None, None),
    )
    snapshots = make_dated_records(
        """product_id snapshot_date stock_on_hand stock_allocated stock_in_transit
           maximum_capacity_stock""",
        *[
            ("A", 9, 3, 3, 9, 9),
            ("B", 9, 4, 0, 0, 9),
            ("C", 9, 5, 0, 3, 9),
            ("D", 9, 10, 0, 0, 9),
        ],
        *[
            ("E", 9, 9, 0, 0, 9),
            ("F", 1, 9, 0, 0, 1),
            ("F", 2, 1, None, 0, None),
            ("F", 10, 0, 0, 0, 9),
        ],
    )
    expected = [
        ("A", jan(9), 0, 0, 9, 6, "stockout"),
        ("B", jan(9), 0, 4, 4, 8, "below_safety"),
        ("C", jan(9), 0, 5, 8, 10, "reorder"),
        ("D", jan(9), 0, 10, 10, 20, "overstock"),
        ("E", jan(9), 0, 9, 9, 18, "ok"),
        ("F", jan(2), 7, 1, 1, 2, "ok"),
    ]
    options = {"as_of": jan(9)}
    check(
        "inventory_health",
        expected,
        options=options,
        raw_products=products,
        raw_inventory=snapshots,
    )


def test_missing_days_are_forward_filled_with_entire_snapshot(check):
    snapshots = make_dated_records(
        "product_id snapshot_date stock_on_hand days_of_supply_remaining",
        *[
            ("P", 1, 5, 9),
            ("P", 2, 4, None),
            ("P", 2, 99, 99),
            ("P", 4, 1, 2),
            ("P", None, 7, 7),
        ],
    )
    expected = [
        ("P", jan(1), jan(1), 5, 0, 0, 9, False),
        ("P", jan(2), jan(2), 4, 0, 0, None, False),
        ("P", jan(3), jan(2), 4, 0, 0, None, True),
        ("P", jan(4), jan(4), 1, 0, 0, 2, False),
    ]
    check("inventory_daily_fill", expected, raw_inventory=snapshots)


def test_snapshot_gap_ends_stockout_episode(check):
    snapshots = make_dated_records(
        "product_id snapshot_date stock_on_hand",
        ("P", 1, 0),
        ("P", 2, None),
        ("P", 4, -1),
        ("P", 5, 3),
    )
    raw_orders = orders("order_date", (1,), (2,), (2,), (3,), (5,))
    expected = [
        ("P", jan(1), jan(2), 2, 1, False, 3),
        ("P", jan(4), jan(4), 1, 1, True, 0),
    ]
    check("stockout_episodes", expected, raw_inventory=snapshots, raw_orders=raw_orders)


def test_days_of_supply_error_is_reported_minus_actual(check):
    snapshots = make_dated_records(
        "product_id snapshot_date stock_on_hand days_of_supply_remaining",
        *[
            ("P", 1, 80, 90),
            ("P", 3, 76, None),
            ("P", 4, 500, None),
            ("P", 5, 498, None),
        ],
        *[("Q", 1, 5, 3), ("Q", 2, 5, 3), ("Q", 3, None, 3)],
    )
    check(
        "days_of_supply_accuracy", [("2025-01", 1, 2, 50, 50)], raw_inventory=snapshots
    )


def test_closing_stock_uses_latest_snapshot_in_month(check):
    snapshots = make_dated_records(
        "product_id snapshot_date stock_on_hand",
        *[("P", 30, 99), ("P", 31, 10), ("P", "2025-02-01", 0), ("Q", 1, 3)],
    )
    raw_orders = orders(
        "order_date quantity_ordered", (1, 2), (31, 3), (31, None), ("2025-03-01", 9)
    )
    expected = [
        ("2025-01", "tools", 1, 10, 20, 10, 0.5),
        ("2025-02", "tools", 1, 0, 0, 0, None),
        ("2025-01", None, 1, 3, 30, 0, 0),
    ]
    check(
        "month_end_stock_value",
        expected,
        raw_inventory=snapshots,
        raw_orders=raw_orders,
    )


def test_as_of_join_uses_latest_snapshot_on_or_before_order_date(check):
    snapshots = make_dated_records(
        "product_id snapshot_date stock_on_hand", ("P", 2, 5), ("P", 9, 7), (None, 1, 1)
    )
    raw_orders = orders(
        "product_id order_date", ("P", 1), ("P", 8), ("P", 9), (None, 9)
    )
    expected = [
        ("O1", "P", jan(1), None, None, None, None, None),
        ("O2", "P", jan(8), jan(2), 6, 5, 0, 0),
        ("O3", "P", jan(9), jan(9), 0, 7, 0, 0),
        ("O4", None, jan(9), None, None, None, None, None),
    ]
    check(
        "orders_with_latest_snapshot",
        expected,
        raw_inventory=snapshots,
        raw_orders=raw_orders,
    )


def test_in_transit_period_excludes_delivery_date(check):
    snapshots = make_dated_records(
        "product_id snapshot_date stock_in_transit", *(("P", n, 10) for n in (1, 2, 4))
    )
    raw_orders = orders(
        "order_date actual_delivery_date order_status quantity_ordered",
        *[(2, 4, "delivered", 1), (2, None, None, 20), (2, 2, "delivered", 300)],
        *[(2, None, "delivered", 4000), (2, None, "cancelled", 50_000)],
    )
    expected = [
        ("P", jan(1), 10, 0, 0, 10),
        ("P", jan(2), 10, 2, 21, -11),
        ("P", jan(4), 10, 1, 20, -10),
    ]
    check(
        "in_transit_reconciliation",
        expected,
        raw_inventory=snapshots,
        raw_orders=raw_orders,
    )


def test_stock_is_allocated_once_in_load_order(check):
    snapshots = make_dated_records(
        "product_id snapshot_date stock_on_hand stock_allocated",
        ("P", 1, 9, 2),
        ("P", 2, 1, 5),
    )
    raw_orders = orders(
        "order_date quantity_ordered order_status",
        *[
            (1, 4, None),
            (1, 9, "cancelled"),
            (1, 4, "pending"),
            (1, 4, None),
            (2, 1, None),
            (3, 1, None),
        ],
    )
    expected = [
        (1, "O1", "P", jan(1), 4, 7, 0, 4, 0),
        (3, "O3", "P", jan(1), 4, 7, 4, 3, 1),
        (4, "O4", "P", jan(1), 4, 7, 8, 0, 4),
        (5, "O5", "P", jan(2), 1, 0, 0, 0, 1),
    ]
    check(
        "order_stock_coverage", expected, raw_inventory=snapshots, raw_orders=raw_orders
    )


def test_safety_stock_counts_days_without_demand(check):
    products = table(
        "product_id lead_time_days supplier_id",
        ("P", 4, "S"),
        ("Q", 9, None),
        ("R", 1, "S"),
    )
    raw_orders = orders(
        "product_id order_date quantity_ordered",
        *[
            ("P", 1, 2),
            ("P", 3, 1),
            ("P", 3, 3),
            ("Q", 1, 5),
            ("Q", 2, 5),
            ("R", 1, 5),
            ("R", 2, 0),
        ],
    )
    check(
        "safety_stock_review",
        [("P", 3, 2, 2, 1.645 * (4 * 4 + 4 * 9) ** 0.5, None), ("Q", 2, 5, 0, 0, None)],
        raw_products=products,
        raw_suppliers=table("supplier_id lead_time_variance_days", ("S", 3)),
        raw_orders=raw_orders,
    )


def test_abc_classes_use_preceding_cumulative_value(check):
    products = table(
        "product_id unit_cost", *((name, 1) for name in ("a", "B", "c", "d", "e", None))
    )
    raw_orders = orders(
        "product_id quantity_ordered",
        ("a", 40),
        ("B", 40),
        ("c", 15),
        ("d", 5),
        ("e", None),
    )
    expected = [
        ("B", 40, 1, 40, "A"),
        ("a", 40, 2, 80, "A"),
        ("c", 15, 3, 95, "B"),
        ("d", 5, 4, 100, "C"),
        ("e", 0, 5, 100, "C"),
    ]
    check("product_abc_classes", expected, raw_products=products, raw_orders=raw_orders)


# O1 arrives damaged on its promised date and has two incidents; O2 is open;
# O3 has null product and supplier keys.
SMALL_STAR_INPUTS = {
    "raw_orders": orders(
        """product_id supplier_id order_date promised_delivery_date actual_delivery_date
           quantity_ordered quantity_damaged""",
        ("P", "S", 1, 5, 5, 4, 1),
        ("P", "S", "2025-12-31", None, None, 2, None),
        (None, None, "2024-12-31", 5, 4, 7, 0),
    ),
    "raw_incidents": incidents("order_id", ("O1",), ("O1",)),
}


def test_scorecard_counts_fact_rows_and_includes_suppliers_without_orders(check):
    expected = [
        ("S", None, "NORTH", GOLD, "Low Risk Tier", 3, 10, 2, 0.2, 2 / 3, 0),
        ("T", None, None, SILVER, "High Strategic Risk Tier", 0, None, None, 0, 0, 0),
    ]
    check("supplier_scorecard", expected, **SMALL_STAR_INPUTS)


def test_cube_distinguishes_subtotals_from_null_values(check):
    by_country_and_year = [
        (True, True, None, None, 17, 0.5, "🔴 HIGH ALERT"),
        (True, False, None, 2024, 7, 0.5, "🔴 HIGH ALERT"),
        (True, False, None, 2025, 10, 0.5, "🔴 HIGH ALERT"),
        (False, True, "NORTH", None, 10, 0.25, "🟢 STABLE"),
        (False, False, "NORTH", 2025, 10, 0.25, "🟢 STABLE"),
        (False, True, None, None, 7, 0.75, "🔴 HIGH ALERT"),
        (False, False, None, 2024, 7, 0.75, "🔴 HIGH ALERT"),
    ]
    expected = [
        (is_total, None, *row)
        for is_total in (True, False)
        for row in by_country_and_year
    ]
    columns = """all_statuses order_status all_countries all_years supplier_country calendar_year
                 total_quantity_ordered supply_chain_risk_index supply_chain_safety_status"""
    check("kpi_slicer_cube", expected, columns, **SMALL_STAR_INPUTS)


def test_tier_matrix_groups_unmatched_rows_under_nulls(check):
    tiers = ("Mid-Range Tier", "High Margin Profile", GOLD, "Low Risk Tier")
    expected = [
        (*tiers, 3, 2, 10, 2, 20, 500, 0.96, 2 / 3, 0.2, 0, 0.25, "🟢 STABLE"),
        (
            *[None] * 4,
            1,
            1,
            7,
            0,
            0,
            None,
            0,
            1,
            0,
            1,
            None,
            "⚪ EXCELLENT OPTIMAL STATE",
        ),
    ]
    check("kpi_tier_matrix", expected, **SMALL_STAR_INPUTS)


def test_incidents_fan_out_orders_only_at_fact_grain(check):
    expected = [
        (2025, "fact", 3, 10, 2 / 3),
        (2025, "order", 2, 6, 0.5),
        (2024, "fact", 1, 7, 1),
        (2024, "order", 1, 7, 1),
    ]
    columns = (
        "calendar_year grain fact_rows total_quantity_ordered on_time_delivery_rate"
    )
    check("kpis_by_grain", expected, columns, **SMALL_STAR_INPUTS)


def test_yearly_extract_includes_first_and_last_day(check):
    check("yearly_category_extract", [("tools", 10)], **SMALL_STAR_INPUTS)
    check(
        "yearly_category_extract",
        [(None, 7)],
        options={"year": 2024},
        **SMALL_STAR_INPUTS,
    )


def test_monthly_kpis_are_compared_year_over_year(check):
    raw_orders = orders(
        "product_id order_date quantity_ordered",
        *[
            ("Q", "2023-12-31", 2),
            ("Q", "2024-11-30", 1),
            ("Q", "2024-12-01", 3),
            ("Q", 1, 4),
            ("Q", 1, None),
        ],
    )
    expected = [
        (None, "2023-12", 2, 22, 22, None, None),
        *((None, f"2024-{month:02d}", 0, 0, 0, None, None) for month in range(1, 11)),
        (None, "2024-11", 1, 11, 11, None, None),
        (None, "2024-12", 3, 33, 44, 22, 1.5),
        (None, "2025-01", 4, 44, 44, 0, None),
    ]
    check("monthly_kpi_comparison", expected, raw_orders=raw_orders)


def test_rolling_window_includes_89_preceding_days(check):
    raw_orders = orders(
        "order_date promised_delivery_date actual_delivery_date quantity_ordered quantity_damaged",
        *[(1, 5, 5, 4, 1), (1, 5, 6, 4, 1), ("2025-03-31", None, None, 2, None)],
        ("2025-04-01", None, None, 1, None),
    )
    expected = [
        (jan(1), 2, 2, 0.5, 0.25),
        (date(2025, 3, 31), 1, 3, 1 / 3, 0.2),
        (date(2025, 4, 1), 1, 2, 0, 0),
    ]
    columns = "date_sk day_rows window_rows on_time_delivery_rate logistics_defect_rate"
    check("rolling_supplier_on_time", expected, columns, raw_orders=raw_orders)


def test_supplier_tier_thresholds_are_inclusive(check):
    def make_year_rows(year, on_time_count, late_count):
        days = ["05"] * on_time_count + ["06"] * late_count + [None]
        return [
            (f"{year}-01-01", f"{year}-01-05", day and f"{year}-01-{day}")
            for day in days
        ]

    raw_orders = orders(
        "order_date promised_delivery_date actual_delivery_date",
        *make_year_rows(2021, 24, 1),
        *make_year_rows(2022, 22, 3),
        *make_year_rows(2024, 7, 1),
    )
    expected = [
        ("S", 2021, 25, 0.96, GOLD, GOLD, None, False),
        ("S", 2022, 25, 0.88, SILVER, GOLD, GOLD, True),
        ("S", 2024, 8, 0.875, BRONZE, GOLD, None, True),
    ]
    check("supplier_tier_tracking", expected, raw_orders=raw_orders)


def test_duplicate_report_distinguishes_null_from_blank_and_normalizes_date_keys(check):
    expected = [
        ("raw_orders", 1, None, None, 3, 2, "carrier_name"),
        ("raw_orders", 4, "O", None, 2, 1, ""),
        ("raw_inventory", 1, "P", jan(1), 2, 2, "snapshot_date"),
    ]
    order_rows = [
        (None, None),
        (None, ""),
        (None, ""),
        ("O", "x"),
        ("O", "x"),
        ("o", "x"),
    ]
    check(
        "duplicate_key_report",
        expected,
        raw_orders=orders("order_id carrier_name", *order_rows),
        raw_inventory=make_dated_records(
            "product_id snapshot_date", ("P", 1), ("P", "2025-01-01 00:00:00")
        ),
    )


def test_repair_log_lists_each_changed_value(check):
    raw_orders = orders(
        """product_id order_date promised_delivery_date actual_delivery_date
           customs_clearance_status quantity_damaged shipping_cost""",
        ("P", 3, 1, "TBD", None, None, 1),
        ("P", 3, 3, 3, "cleared", 0, 0),
        ("unknown", 3, 1, 1, None, None, None),
    )
    expected = [
        (1, "promised_delivery_date", "O1", "2025-01-01", "2025-01-10"),
        (1, "actual_delivery_date", "O1", "TBD", None),
        (1, "customs_clearance_status", "O1", None, "not_applicable"),
        (1, "quantity_damaged", "O1", None, "0"),
    ]
    check("order_repair_log", expected, raw_orders=raw_orders)


def test_price_period_starts_only_when_cost_or_price_changes(check):
    changes = make_change_records(
        "change_seq product_id changed_at unit_cost unit_price",
        *[
            (1, "P", at(1), 2, 50),
            (3, "P", at(2), 2, None),
            (2, "P", at(2), 2, 60),
            (4, None, at(3), 1, 1),
        ],
    )
    expected = [
        ("P", 1, 2, 50, None, at(2)),
        ("P", 2, 2, 60, at(2), at(2)),
        ("P", 3, 2, 0, at(2), None),
        ("Q", 1, 10, 11, None, None),
    ]
    check("product_price_history", expected, product_changes=changes)


def test_mistyped_key_gets_suggestion_only_for_unique_match(check):
    products = table("product_id", ("PRD-007",), ("A-1",), ("A-01",))
    raw_orders = orders(
        "product_id",
        ("prd 7",),
        ("prd 7",),
        ("a1",),
        ("PRD-70",),
        ("PRD-007",),
        (None,),
    )
    expected = [
        ("product_id", "prd 7", 2, 1, "PRD-007"),
        ("product_id", "a1", 1, 2, None),
        ("product_id", "PRD-70", 1, 0, None),
    ]
    check("mistyped_order_keys", expected, raw_products=products, raw_orders=raw_orders)
