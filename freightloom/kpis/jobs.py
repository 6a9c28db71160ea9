"""KPI reporting jobs. Orders are counted once per incident, matching the fact table grain."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freightloom.kpis import aggregates, dashboard, reports
from freightloom.kpis.aggregates import AGGREGATE_TABLE
from freightloom.kpis.measures import evaluate_measures
from freightloom.operators.frames import union_with_source_label
from freightloom.sources.layout import MONTH_PARTITION, is_between, month_of
from freightloom.sources.store import Store
from freightloom.warehouse.fact import FACT_TABLE
from freightloom.warehouse.star import has_star, get_or_create_star
from freightloom.warehouse.tables import Warehouse
from freightloom.warehouse.views import FACT_BY_MONTH, create_temp_views


def kpi_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row with the ten overall volume, financial, reliability and risk measures."""
    return evaluate_measures(Warehouse.open(spark, input_dir))


def quarterly_quantity_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the units ordered in each calendar quarter that has orders."""
    return evaluate_measures(
        Warehouse.open(spark, input_dir),
        ["fact_rows", "total_quantity_ordered"],
        by=["calendar_year", "calendar_quarter"],
    )


def margin_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return revenue, cost and gross margin after shipping for each product category."""
    return evaluate_measures(
        Warehouse.open(spark, input_dir),
        ["total_expected_revenue", "total_supply_chain_cost", "gross_margin_pct"],
        by=["product_category"],
    )


def kpi_slicer_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all ten measures for every combination of the country, year and status slicers."""
    return reports.build_slicer_cube(Warehouse.open(spark, input_dir))


def kpi_tier_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all ten measures by price tier, margin category, supplier tier and risk category."""
    return reports.compute_measures_with_order_counts(
        Warehouse.open(spark, input_dir),
        by=["price_tier", "margin_category", "supplier_tier", "risk_category"],
    )


def kpis_by_grain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return yearly measures at both fact grain and order grain to quantify the difference."""
    return reports.compute_measures_at_both_grains(
        Warehouse.open(spark, input_dir), by=["calendar_year"]
    )


def monthly_kpi_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly volume and revenue per category, with year-to-date and prior-year revenue."""
    return reports.build_monthly_comparison(Warehouse.open(spark, input_dir))


def yearly_category_extract(
    spark: SparkSession, input_dir: str, year: int = 2025
) -> DataFrame:
    """Return units ordered per category for one year, using Spark SQL on the published views."""
    create_temp_views(Warehouse.open(spark, input_dir), [FACT_TABLE, "dim_products"])
    start_date = date(year, 1, 1)
    end_date = date(year, 12, 31)
    return spark.sql(f"""SELECT product_category, sum(units) AS total_qty
            FROM (SELECT product_sk, sum(quantity_ordered) AS units
                  FROM {FACT_BY_MONTH}
                  WHERE financial_period_code BETWEEN '{month_of(start_date)}' AND '{month_of(end_date)}'
                    AND {is_between("date_sk", start_date, end_date)}
                  GROUP BY product_sk)
            LEFT JOIN dim_products USING (product_sk)
            GROUP BY product_category""")


def dashboard_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    countries: Sequence[str] | None = ("ARDENVIA", "BELMORRA"),
    years: Sequence[int] | None = (2025,),
    statuses: Sequence[str] | None = ("delivered",),
) -> DataFrame:
    """Write the dashboard's cards, quarterly trend and margin bars, filtered by the slicers.

    A slicer set to None applies no filter. The star schema is read from the input directory,
    falling back to the output directory. It is built from the raw tables only if neither has one.
    """
    store = Store(spark, output_dir)
    star = get_or_create_star(Warehouse.open(spark, input_dir), store)
    visuals = dashboard.build_visuals(
        star,
        {
            "supplier_country": countries,
            "calendar_year": years,
            "order_status": statuses,
        },
    )
    store.save(**{f"dashboard_{name}": df for name, df in visuals.items()})
    return union_with_source_label(
        {name: store[f"dashboard_{name}"] for name in visuals}, "visual"
    )


def build_aggregate_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sums and counts by month, category, country and status, and return the saved table."""
    warehouse = Warehouse.open(spark, input_dir)
    store = Store(spark, output_dir)
    if has_star(warehouse.tables) or has_star(store):
        aggregates.refresh_aggregate(store, get_or_create_star(warehouse, store).tables)
    else:
        aggregates.rebuild_months(store, warehouse)
    return store[AGGREGATE_TABLE].drop(MONTH_PARTITION)


def kpis_from_aggregates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    detail_from: date = date(2025, 10, 3),
) -> DataFrame:
    """Compute yearly measures per country from stored aggregates plus recent months of fact rows.

    The aggregates are refreshed incrementally first, only for months whose fact data has changed.
    """
    store = Store(spark, output_dir)
    star = get_or_create_star(Warehouse.open(spark, input_dir), store)
    aggregates.refresh_aggregate(store, star.tables)
    return aggregates.compute_measures_from_aggregates(
        store[AGGREGATE_TABLE],
        star,
        detail_from,
        by=["calendar_year", "supplier_country"],
    )
