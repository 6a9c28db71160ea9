"""Datasets for the executive dashboard's KPI cards, trend line and margin bar chart."""

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns
from freightloom.kpis import measures
from freightloom.kpis.measures import RISK_INDEX, SAFETY_STATUS, TOTALS, Slicers
from freightloom.sources.scratch import materialize
from freightloom.warehouse.tables import Warehouse

CARD_MEASURES = (
    "total_quantity_ordered",
    "on_time_delivery_rate",
    "gross_margin_pct",
    RISK_INDEX,
)
_QUARTER_COLUMNS = ("calendar_year", "calendar_quarter")


def build_visuals(warehouse: Warehouse, slicers: Slicers) -> dict[str, DataFrame]:
    """Build the 'card', 'trend' and 'bar' tables, each with a ``label`` and a ``measure_value``.

    All three are rolled up from a single scan of the fact table, so they are always consistent.
    """
    filtered_totals = materialize(
        measures.evaluate_measures(
            warehouse, list(TOTALS), [*_QUARTER_COLUMNS, "product_category"], slicers
        )
    )

    def roll_up(*by: str) -> DataFrame:
        return measures.with_rates(
            filtered_totals.groupBy(*by).agg(*measures.rollup_exprs())
        )

    overall = measures.with_risk(
        roll_up(), measures.filter_suppliers(warehouse, slicers), by=()
    )
    stack_args = ", ".join(
        f"'{measure}', double({measure})" for measure in CARD_MEASURES
    )
    cards = overall.selectExpr(
        f"stack({len(CARD_MEASURES)}, {stack_args}) AS (label, measure_value)",
        SAFETY_STATUS,
    )
    return {
        "card": with_columns(
            cards,
            safety_status=f"CASE WHEN label = '{RISK_INDEX}' THEN {SAFETY_STATUS} END",
        ).drop(SAFETY_STATUS),
        "trend": roll_up(*_QUARTER_COLUMNS).selectExpr(
            "format_string('%04d-Q%d', calendar_year, calendar_quarter) AS label",
            "double(total_quantity_ordered) AS measure_value",
        ),
        "bar": roll_up("product_category").selectExpr(
            "product_category AS label", "gross_margin_pct AS measure_value"
        ),
    }
