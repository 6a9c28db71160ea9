"""Volume, financial, reliability and risk measures for arbitrary groupings and slicers.

Eight measures come from the fact table. They are kept as additive sums and counts for as long as
possible so they can be rolled up and stored; ratios are computed last. The two risk measures come
from the supplier dimension, so they are grouped and filtered by supplier attributes only.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from freightloom.functions.columns import with_columns, named
from freightloom.functions.numbers import case_when, safe_divide_or_zero
from freightloom.operators.joins import lookup_join
from freightloom.warehouse.dimensions import SUPPLIER_ATTRIBUTES
from freightloom.warehouse.fact import ROW_WEIGHT
from freightloom.warehouse.tables import Warehouse

# Maps each attribute to its allowed values. None means no filter.
Slicers = Mapping[str, Collection | None]

# SQL expressions for a single fact row's contribution to each total.
COUNTS = {
    "fact_rows": "1",
    "on_time_rows": "int(binary_is_on_time <=> 1)",
    "perfect_rows": "int(binary_is_on_time <=> 1 AND binary_contains_damage = 0)",
}
SUM_MEASURES = {
    "total_quantity_ordered": "quantity_ordered",
    "total_units_damaged": "quantity_damaged",
    "total_supply_chain_cost": "coalesce(shipping_cost, 0) + coalesce(cost_of_goods_sold, 0)",
    "total_expected_revenue": "gross_expected_revenue",
}
TOTALS = COUNTS | SUM_MEASURES
RATE_MEASURES = {
    "gross_margin_pct": safe_divide_or_zero(
        "total_expected_revenue - total_supply_chain_cost", "total_expected_revenue"
    ),
    "on_time_delivery_rate": safe_divide_or_zero("on_time_rows", "fact_rows"),
    "logistics_defect_rate": safe_divide_or_zero(
        "total_units_damaged", "total_quantity_ordered"
    ),
    "perfect_order_rate": safe_divide_or_zero("perfect_rows", "fact_rows"),
}

RISK_INDEX = "supply_chain_risk_index"
SAFETY_STATUS = "supply_chain_safety_status"
# Exclusive upper bound of the risk index for each safety status. Anything else is high alert.
SAFETY_THRESHOLDS = {"⚪ EXCELLENT OPTIMAL STATE": 0.25, "🟢 STABLE": 0.5}
HIGH_ALERT_STATUS = "🔴 HIGH ALERT"

FACT_MEASURES = (*SUM_MEASURES, *RATE_MEASURES)
MEASURES = (*FACT_MEASURES, RISK_INDEX, SAFETY_STATUS)


def evaluate_measures(
    warehouse: Warehouse,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = (),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Compute the requested measures or ``TOTALS`` for each group that has fact rows.

    ``by`` and ``slicers`` refer to dimension attributes or fact columns. Without ``by``, the
    result always has exactly one row.
    """
    slicers = {
        name: values for name, values in (slicers or {}).items() if values is not None
    }
    fact_df = apply_slicers(warehouse.weighted_fact(*by, *slicers), slicers)
    result_df = with_rates(totals(fact_df, by))
    if RISK_INDEX in measures or SAFETY_STATUS in measures:
        result_df = with_risk(result_df, filter_suppliers(warehouse, slicers), by)
    return result_df.selectExpr(*by, *measures)


def apply_slicers(df: DataFrame, slicers: Slicers) -> DataFrame:
    """Filter to the rows matching every active slicer. Null values never match."""
    for attribute, values in slicers.items():
        if values is not None:
            df = df.filter(col(attribute).isin(list(values)))
    return df


def filter_suppliers(warehouse: Warehouse, slicers: Slicers) -> DataFrame:
    """Filter the supplier dimension by the slicers on supplier attributes, ignoring the rest."""
    return apply_slicers(
        warehouse.dim_suppliers,
        {name: slicers[name] for name in get_supplier_attributes(slicers)},
    )


def totals(
    fact_df: DataFrame, by: Sequence[str], exprs: Mapping[str, str] = TOTALS
) -> DataFrame:
    """Sum each expression per group, weighted by ``ROW_WEIGHT`` if that column is present."""
    weight = f" * {ROW_WEIGHT}" if ROW_WEIGHT in fact_df.columns else ""
    sum_exprs = {
        name: _sum_expr(name, f"({expr}){weight}") for name, expr in exprs.items()
    }
    return fact_df.groupBy(*by).agg(*named(**sum_exprs))


def rollup_exprs(names: Collection[str] = tuple(TOTALS)) -> list[Column]:
    """Return aggregate expressions that roll totals up to a coarser grain."""
    return named(**{name: _sum_expr(name, name) for name in names})


def _sum_expr(name: str, expr: str) -> str:
    return f"coalesce(sum({expr}), 0)" if name in COUNTS else f"sum({expr})"


def with_rates(totals_df: DataFrame) -> DataFrame:
    """Add the four ratio measures. Each is 0 if an operand is null or the denominator is 0."""
    return with_columns(totals_df, **RATE_MEASURES)


def get_supplier_attributes(attributes: Collection[str]) -> list[str]:
    return [
        name
        for name in attributes
        if name in ("supplier_sk", "supplier_id", *SUPPLIER_ATTRIBUTES)
    ]


def risk_index_exprs() -> list[Column]:
    """Return the aggregate for mean supplier risk (0 to 1), including suppliers with no orders."""
    return named(**{RISK_INDEX: "avg(risk_score) / 100"})


def with_risk(
    measures_df: DataFrame, suppliers_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the risk index and safety status of the suppliers matching each group's attributes."""
    join_keys = get_supplier_attributes(by)
    risk_df = suppliers_df.groupBy(*join_keys).agg(*risk_index_exprs())
    if join_keys:
        return with_safety_status(
            lookup_join(measures_df, risk_df, join_keys, nulls_match=True)
        )
    return with_safety_status(measures_df.withColumn(RISK_INDEX, risk_df.scalar()))


def with_safety_status(df: DataFrame) -> DataFrame:
    """Add the safety status. A null risk index (no supplier has a score) is treated as 0."""
    conditions = {
        label: f"coalesce({RISK_INDEX}, 0) < {threshold}"
        for label, threshold in SAFETY_THRESHOLDS.items()
    }
    return with_columns(df, **{SAFETY_STATUS: case_when(conditions, HIGH_ALERT_STATUS)})
