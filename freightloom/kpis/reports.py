"""Reports that need more than one grouping of the measures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.functions.dates import format_year_month
from freightloom.functions.numbers import safe_divide
from freightloom.kpis import measures
from freightloom.kpis.measures import FACT_MEASURES, MEASURES, TOTALS
from freightloom.operators.joins import lookup_join
from freightloom.sources.scratch import materialize
from freightloom.warehouse.fact import ROW_WEIGHT
from freightloom.warehouse.tables import Warehouse

# Maps each dashboard slicer to the flag column that marks it as rolled up (unfiltered).
ROLLUP_FLAGS = {
    "supplier_country": "all_countries",
    "calendar_year": "all_years",
    "order_status": "all_statuses",
}


def build_slicer_cube(
    warehouse: Warehouse, rollup_flags: Mapping[str, str] = ROLLUP_FLAGS
) -> DataFrame:
    """Compute all measures for every combination of slicer values, including rollups.

    The fact table is aggregated once at the finest slicer grain; only that small result is cubed.
    """

    def build_flag_exprs(slicers: Sequence[str]):
        return named(
            **{rollup_flags[slicer]: f"grouping({slicer}) = 1" for slicer in slicers}
        )

    slicers = list(rollup_flags)
    totals_df = measures.totals(warehouse.weighted_fact(*slicers), slicers)
    cube_df = measures.with_rates(
        totals_df.cube(*slicers).agg(
            *build_flag_exprs(slicers), *measures.rollup_exprs()
        )
    )

    supplier_cols = measures.get_supplier_attributes(slicers)
    if supplier_cols:
        risk_df = warehouse.dim_suppliers.cube(*supplier_cols).agg(
            *build_flag_exprs(supplier_cols), *measures.risk_index_exprs()
        )
        join_keys = [
            *supplier_cols,
            *(rollup_flags[slicer] for slicer in supplier_cols),
        ]
        cube_df = measures.with_safety_status(
            lookup_join(cube_df, risk_df, join_keys, nulls_match=True)
        )
    else:
        cube_df = measures.with_risk(cube_df, warehouse.dim_suppliers, by=())
    return cube_df.selectExpr(*rollup_flags.values(), *slicers, "fact_rows", *MEASURES)


def compute_measures_with_order_counts(
    warehouse: Warehouse, by: Sequence[str]
) -> DataFrame:
    """Compute all measures per group, along with fact row and distinct order counts."""
    fact_df = warehouse.weighted_fact(*by)
    is_order_grain = ROW_WEIGHT in fact_df.columns
    weight, count_arg = (
        (ROW_WEIGHT, "order_id") if is_order_grain else ("1", "DISTINCT order_id")
    )
    sum_exprs = {name: f"sum(({expr}) * {weight})" for name, expr in TOTALS.items()}
    totals_df = fact_df.groupBy(*by).agg(
        *named(**sum_exprs, distinct_orders=f"count({count_arg})")
    )
    measures_df = measures.with_risk(
        measures.with_rates(totals_df), warehouse.dim_suppliers, by
    )
    return measures_df.selectExpr(*by, "fact_rows", "distinct_orders", *MEASURES)


def compute_measures_at_both_grains(
    warehouse: Warehouse, by: Sequence[str]
) -> DataFrame:
    """Compute the fact measures at both fact grain and order grain.

    An order is counted once per incident where ``grain`` is 'fact', and once where it is 'order'.
    """
    exploded_df = with_columns(
        warehouse.weighted_orders(*by), grain="explode(array('fact', 'order'))"
    )
    weighted_df = with_columns(
        exploded_df, **{ROW_WEIGHT: f"if(grain = 'fact', {ROW_WEIGHT}, 1)"}
    )
    measures_df = measures.with_rates(measures.totals(weighted_df, [*by, "grain"]))
    return measures_df.selectExpr(*by, "grain", "fact_rows", *FACT_MEASURES)


def build_monthly_comparison(
    warehouse: Warehouse, attribute: str = "product_category"
) -> DataFrame:
    """Compute monthly volume and revenue per attribute value, filling missing months with 0."""
    fact_df = with_columns(
        warehouse.weighted_fact(attribute),
        month_no="year(date_sk) * 12 + month(date_sk) - 1",
    )
    exprs = {"quantity": "quantity_ordered", "revenue": "gross_expected_revenue"}
    monthly_df = materialize(measures.totals(fact_df, [attribute, "month_no"], exprs))

    all_months = monthly_df.selectExpr(
        "sequence(min(month_no), max(month_no))"
    ).scalar()
    values_df = monthly_df.select(attribute).distinct().withColumn("months", all_months)
    month_spine_df = values_df.selectExpr(attribute, "explode(months) AS month_no")
    filled_df = with_columns(
        lookup_join(
            month_spine_df, monthly_df, [attribute, "month_no"], nulls_match=True
        ),
        quantity="coalesce(quantity, 0)",
        revenue="coalesce(revenue, 0)",
        year="int(month_no DIV 12)",
    )
    comparison_df = filled_df.select(
        attribute,
        *named(
            financial_period_code=format_year_month(
                "make_date(year, month_no - year * 12 + 1, 1)"
            ),
            quantity="quantity",
            revenue="revenue",
            revenue_year_to_date=f"""sum(revenue)
                OVER (PARTITION BY {attribute}, year ORDER BY month_no)""",
            revenue_prior_year=f"""lag(revenue, 12)
                OVER (PARTITION BY {attribute} ORDER BY month_no)""",
        ),
    )
    return with_columns(
        comparison_df, revenue_ratio=safe_divide("revenue", "revenue_prior_year")
    )
