"""Write-audit-publish: release a star schema only after it passes validation."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.operators.frames import create_literal_df
from freightloom.operators.sieve import BloomFilter
from freightloom.session import run_concurrently
from freightloom.sources.store import Store, WrittenTable
from freightloom.warehouse import audit
from freightloom.warehouse.changes import OUT_OF_WINDOW_CHANGES
from freightloom.warehouse.fact import FACT_TABLE, ROW_WEIGHT, add_incident_weights
from freightloom.warehouse.star import AUDIT_TABLE, publish_star, write_star
from freightloom.warehouse.tables import DIMENSIONS, STRICT, Warehouse

DECISIONS_TABLE = "release_decisions"
_DECISION_SCHEMA = """attempt int, candidate string, fact_row_count bigint,
    orphan_product_keys bigint, orphan_supplier_keys bigint, orphan_date_keys bigint,
    counts_match boolean, published boolean, live_release string, live_fact_rows bigint"""


def publish_valid_candidates(
    store: Store,
    candidates: Mapping[str, Warehouse],
    sources: Iterable[WrittenTable] = (),
) -> list[str]:
    """Publish, in order, each candidate with the expected row counts and no orphan keys.

    Readers switch atomically to all four tables, their audit and the ``sources``, or stay on the
    previous release. Every decision is logged. Returns the names of the published candidates.
    """
    shared_tables = [*sources, *store.emptied([OUT_OF_WINDOW_CHANGES]).values()]
    actions = {
        name: partial(_write_and_audit, store, warehouse)
        for name, warehouse in candidates.items()
    }
    published = []
    for name, (tables, audit_result) in run_concurrently(store.spark, actions).items():
        if audit_result["counts_match"] and audit_result["passed"]:
            metadata = {STRICT: candidates[name].strict}
            publish_star(store, [*shared_tables, *tables], candidate=name, **metadata)
            published.append(name)
        _record_decision(
            store, candidate=name, published=name in published, **audit_result
        )
    return published


def read_release_decisions(store: Store) -> DataFrame:
    """Return every publish attempt, with its audit counts and the live release afterwards."""
    return _decision_log(store)[DECISIONS_TABLE]


def _write_and_audit(
    store: Store, warehouse: Warehouse
) -> tuple[list[WrittenTable], dict]:
    """Stage a star schema and return its tables and audit result, including ``counts_match``."""
    written, expected_counts = run_concurrently(
        store.spark,
        {
            "written": lambda: write_star(store, warehouse),
            "expected": lambda: _expected_row_counts(warehouse),
        },
    ).values()
    staged_tables = store.read_all(written)
    audit_result = staged_tables[AUDIT_TABLE].first().asDict()
    dimension_counts = dict(
        audit.row_counts({name: staged_tables[name] for name in DIMENSIONS}).collect()
    )
    audit_result["counts_match"] = (
        dimension_counts | {FACT_TABLE: audit_result["fact_row_count"]}
        == expected_counts
    )
    return list(written.values()), audit_result


def _expected_row_counts(warehouse: Warehouse) -> dict[str, int]:
    """Compute the expected row counts of the four star schema tables without building them."""
    order_derived_counts = _count_fact_rows_per_order(warehouse).agg(
        *named(
            dim_date="coalesce(bigint(datediff(max(order_date), min(order_date))) + 1, 0)",
            **{FACT_TABLE: f"coalesce(sum({ROW_WEIGHT}), 0)"},
        )
    )
    master_counts = audit.row_counts(
        {"dim_products": warehouse.products, "dim_suppliers": warehouse.suppliers}
    )
    return dict(
        master_counts.union(
            order_derived_counts.unpivot([], None, "table_name", "row_count")
        ).collect()
    )


def _count_fact_rows_per_order(warehouse: Warehouse) -> DataFrame:
    """Return each dated order's date and fact row count.

    Only orders that may have an incident are shuffled.
    """
    if warehouse.holds(FACT_TABLE) or not warehouse.fact_needs_shuffle():
        return warehouse.weighted_orders()
    orders = warehouse.dated_orders().select("order_id", "order_date")
    candidate_orders, unmatched_orders = BloomFilter.of_keys(
        warehouse.incidents, ["order_id"]
    ).split(orders)
    weighted_orders = add_incident_weights(candidate_orders, warehouse.incidents)
    return weighted_orders.unionByName(
        with_columns(unmatched_orders, **{ROW_WEIGHT: "1"})
    )


def _decision_log(store: Store) -> Store:
    return Store(store.spark, store.folder, log="_decisions")


def _record_decision(store: Store, **decision) -> None:
    log = _decision_log(store)
    live_store = Store(store.spark, store.folder)
    decision |= {
        "attempt": log.release + 1,
        "live_release": live_store.notes.get("candidate"),
        "live_fact_rows": (
            live_store[FACT_TABLE].count() if FACT_TABLE in live_store else None
        ),
    }
    entry = log.write(
        DECISIONS_TABLE, create_literal_df(store.spark, [decision], _DECISION_SCHEMA)
    )
    log.publish([log.appended(entry)])
