"""Business definitions shared across jobs, as SQL predicates on cleaned orders."""

# Null when either date is null.
IS_ON_TIME = "(actual_delivery_date <= promised_delivery_date)"

# These two predicates never evaluate to null.
HAS_DAMAGE = "((quantity_damaged > 0) IS TRUE)"
IS_HELD_IN_CUSTOMS = (
    "((customs_clearance_status IN ('delayed', 'pending_inspection')) IS TRUE)"
)

# An order with a null status is not active, but it does count as demand.
IS_ACTIVE = "(order_status NOT IN ('delivered', 'cancelled'))"
IS_NOT_CANCELLED = "(order_status IS DISTINCT FROM 'cancelled')"
IS_DEMAND = f"(quantity_ordered > 0 AND {IS_NOT_CANCELLED})"

HAS_SHIPPING_COST = "(shipping_cost > 0 AND quantity_ordered > 0)"
