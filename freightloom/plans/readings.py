"""Summary metrics for monitoring warehouse maintenance."""

from pyspark.sql import DataFrame, SparkSession

from freightloom.functions.numbers import cast_money
from freightloom.kpis import measures
from freightloom.sources.store import Store
from freightloom.warehouse.fact import FACT_TABLE
from freightloom.warehouse.star import AUDIT_TABLE
from freightloom.warehouse.tables import STAR_TABLES, Warehouse

_TOTAL_MEASURES = (
    "total_quantity_ordered",
    "total_supply_chain_cost",
    "total_expected_revenue",
)


def warehouse_state(store: Store) -> DataFrame:
    """Summarize the current release in one row: order count, audit results and main fact totals."""
    total_exprs = [
        f"sum({measures.SUM_MEASURES[name]}) AS {name}" for name in _TOTAL_MEASURES
    ] + [
        f"{cast_money('coalesce(sum(disruption_financial_loss), 0)')} AS incident_loss",
        "count_if(snapshot_stock_on_hand > 0) AS rows_with_stock",
    ]
    state = store[AUDIT_TABLE].select(
        store["clean_orders"].selectExpr("count(*)").scalar().alias("order_rows"),
        "*",
        store[FACT_TABLE]
        .selectExpr(f"struct({', '.join(total_exprs)})")
        .scalar()
        .alias("totals"),
    )
    return state.selectExpr("* EXCEPT (totals)", "totals.*")


def revenue_by_tier(spark: SparkSession, database: str) -> DataFrame:
    """Aggregate volume and revenue by year, category and tiers, reading only from the catalog."""
    warehouse = Warehouse(
        {name: spark.table(f"`{database}`.{name}") for name in STAR_TABLES}
    )
    return measures.evaluate_measures(
        warehouse,
        ["fact_rows", "total_quantity_ordered", "total_expected_revenue"],
        by=["calendar_year", "product_category", "price_tier", "supplier_tier"],
    )
