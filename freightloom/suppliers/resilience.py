"""Features measuring how well each supplier withstands and recovers from disruptions.

An order is *disrupted* if it has an incident or is held in customs. Its delay is *measurable* if
it has a promised date and a delivery on or after the order date.
"""

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.functions.numbers import cast_money, safe_divide, share_of_rows
from freightloom.sources.scratch import materialize
from freightloom.warehouse.terms import HAS_DAMAGE, IS_HELD_IN_CUSTOMS, IS_NOT_CANCELLED

# Weight of the prior, in orders, when smoothing a supplier's rates towards the global rates.
PRIOR_ORDERS = 10
# Half-life of the recovery score, in days taken to recover.
RECOVERY_HALF_DAYS = 14
SCORE_WEIGHTS = {
    "avoidance": 0.25,
    "absorption": 0.30,
    "recovery": 0.30,
    "standing": 0.15,
}


def build_resilience_features(
    orders_df: DataFrame, incidents_df: DataFrame, suppliers_df: DataFrame
) -> DataFrame:
    """Return history metrics, four scores and their weighted sum per supplier with a non-null ID.

    ``avoidance_score`` is the share of orders that are not disrupted, and ``absorption_score``
    the share of disrupted ones that still arrive on time. ``recovery_score`` decays with the days
    spent in setbacks per recovery; a setback lasts from a disrupted delivery to the next on-time,
    undisrupted one. ``unrecovered_setbacks`` add their elapsed days but don't count as recoveries.
    ``standing_score`` is the complement of the recorded risk score. Rates are smoothed towards the
    global rates, so one lucky order doesn't top the list. ``resilience_score`` ranges from 0 to 100.
    """
    outcomes_df = materialize(_order_outcomes(orders_df, incidents_df))
    history_df = materialize(
        suppliers_df.filter("supplier_id IS NOT NULL")
        .select("supplier_id", "supplier_tier", "risk_score")
        .join(_aggregate_supplier_history(outcomes_df), "supplier_id", "left")
        .join(_compute_recovery_times(outcomes_df), "supplier_id", "left")
        .fillna(0, ["order_count", "disrupted_orders", "incident_loss"])
        .fillna(0, ["tested", "absorbed", "setbacks", "recoveries", "setback_days"])
    )
    global_priors = history_df.selectExpr(f"""named_struct(
            'disrupted', coalesce({safe_divide("sum(disrupted_orders)", "sum(order_count)")}, 0),
            'absorbed', coalesce({safe_divide("sum(absorbed)", "sum(tested)")}, 1),
            'days', sum(setback_days) / greatest(sum(recoveries), 1))""").scalar()

    def smoothed_mean(total: str, count: str, prior: str) -> str:
        return (
            f"({total} + {PRIOR_ORDERS} * overall.{prior}) / ({count} + {PRIOR_ORDERS})"
        )

    scored_df = with_columns(
        history_df.withColumn("overall", global_priors),
        on_time_rate_when_disrupted=safe_divide("absorbed", "tested"),
        unrecovered_setbacks="setbacks - recoveries",
        avoidance_score=f"1 - {smoothed_mean('disrupted_orders', 'order_count', 'disrupted')}",
        absorption_score=smoothed_mean("absorbed", "tested", "absorbed"),
        recovery_score=f"""pow(0.5, {smoothed_mean("setback_days", "recoveries", "days")}
                                    / {RECOVERY_HALF_DAYS})""",
        standing_score="1 - coalesce(risk_score, 50) / 100",
    )
    weighted_sum = " + ".join(
        f"{weight} * {name}_score" for name, weight in SCORE_WEIGHTS.items()
    )
    return with_columns(scored_df, resilience_score=f"100 * ({weighted_sum})").drop(
        "overall", "tested", "absorbed", "recoveries", "setback_days"
    )


def _order_outcomes(orders_df: DataFrame, incidents_df: DataFrame) -> DataFrame:
    incident_totals_df = incidents_df.groupBy("order_id").agg(
        *named(incidents="count(*)", loss="sum(greatest(financial_loss_amount, 0))")
    )
    eligible_df = orders_df.filter(f"supplier_id IS NOT NULL AND {IS_NOT_CANCELLED}")
    return eligible_df.join(incident_totals_df, "order_id", "left").select(
        "supplier_id",
        "actual_delivery_date",
        "incidents",
        "loss",
        *named(
            disrupted=f"incidents IS NOT NULL OR {IS_HELD_IN_CUSTOMS}",
            damaged=HAS_DAMAGE,
            delay="""CASE WHEN actual_delivery_date >= order_date
                          THEN datediff(actual_delivery_date, promised_delivery_date) END""",
        ),
    )


def _aggregate_supplier_history(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.groupBy("supplier_id").agg(
        *named(
            order_count="count(*)",
            disrupted_orders="count_if(disrupted)",
            incident_loss=cast_money("coalesce(sum(loss), 0)"),
            on_time_rate="avg(int(delay <= 0))",
            damaged_order_rate=share_of_rows("damaged"),
            delay_stddev_days="stddev_pop(delay)",
            extra_days_when_disrupted=(
                "avg(delay) FILTER (WHERE disrupted) - avg(delay) FILTER (WHERE NOT disrupted)"
            ),
            tested="count_if(disrupted AND delay IS NOT NULL)",
            absorbed="count_if(disrupted AND delay <= 0)",
        )
    )


def _compute_recovery_times(outcomes_df: DataFrame) -> DataFrame:
    """Count each supplier's days with a disrupted delivery, and the days until it recovers.

    A supplier recovers with its next on-time, undisrupted delivery. An unrecovered setback lasts
    through the latest delivery date across all suppliers.
    """
    measurable_df = outcomes_df.filter("delay IS NOT NULL")
    daily_df = measurable_df.groupBy(
        "supplier_id", *named(day="actual_delivery_date")
    ).agg(
        *named(
            setback="bool_or(disrupted)", good="bool_or(NOT disrupted AND delay <= 0)"
        )
    )
    lookahead_window = """OVER (PARTITION BY supplier_id ORDER BY day DESC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    end_of_data = measurable_df.selectExpr("max(actual_delivery_date)").scalar()
    recovery_df = with_columns(
        daily_df,
        recovery_days=f"datediff(min(if(good, day, NULL)) {lookahead_window}, day)",
    )
    return (
        recovery_df.filter("setback")
        .withColumn("end_of_data", end_of_data)
        .groupBy("supplier_id")
        .agg(
            *named(
                setbacks="count(*)",
                recoveries="count(recovery_days)",
                mean_recovery_days="avg(recovery_days)",
                setback_days="sum(coalesce(recovery_days, datediff(end_of_data, day) + 1))",
            )
        )
    )
