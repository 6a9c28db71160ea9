"""Warehouse backfills: reconcile drifted fact partitions and reprocess orphaned rows."""

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame

from freightloom.functions.columns import with_columns, named
from freightloom.functions.dates import format_year_month
from freightloom.functions.numbers import case_when, cast_money
from freightloom.operators.frames import union_with_source_label, union_tables
from freightloom.operators.joins import SaltingStrategy, fits_broadcast, lookup_join
from freightloom.operators.orphans import mark_orphans
from freightloom.operators.sieve import BloomFilter
from freightloom.plans import build, refresh
from freightloom.schemas import BUSINESS_KEYS, CLEAN_NAMES, SCHEMAS
from freightloom.sources import layout
from freightloom.sources.backups import read_backup
from freightloom.sources.scratch import materialize
from freightloom.sources.store import Store, WrittenTable
from freightloom.warehouse import audit, cleaning, dimensions
from freightloom.warehouse.changes import MERGED_ORDER_CHANGES, OUT_OF_WINDOW_CHANGES
from freightloom.warehouse.fact import FACT_TABLE, FACT_COLUMNS
from freightloom.warehouse.star import publish_star_changes, arranged

DIFFERENCES_TABLE = "fact_differences"
ORPHAN_OUTCOMES_TABLE = "judged_orphans"
PENDING_ORPHANS_TABLE = "waiting_orphans"

_MASTER_TABLES = ("raw_products", "raw_suppliers")
_REPAIR_FUNCTIONS = {
    "raw_orders": cleaning.repair_orders,
    "raw_inventory": cleaning.repair_inventory,
}
# The first matching condition determines an order's drift type.
_DRIFT_CONDITIONS = {
    "missing": "stored_rows = 0",
    "surplus": "true_rows = 0",
    "doubled": "has_two_dates",
}


def reconcile_fact(store: Store) -> DataFrame:
    """Reconcile the whole fact table against the cleaned tables and rewrite months that differ.

    Mismatched orders are first published as ``DIFFERENCES_TABLE``, then returned with their fact
    row counts after the rewrite.
    """
    differences = store.stored(
        DIFFERENCES_TABLE,
        _diff_fact_rows(store[FACT_TABLE], refresh.recompute_fact(store, store)),
    )
    month_rows = (
        differences.selectExpr("explode(split(months, ','))").distinct().collect()
    )
    if months := [month for (month,) in month_rows]:
        rewritten = {FACT_TABLE: refresh.rewrite_months(store, store, months)}
        publish_star_changes(store, rewritten | store.emptied([OUT_OF_WINDOW_CHANGES]))
    counts_after = _summarize_fact_by_order(store, differences).selectExpr(
        "order_id", "fact_rows AS rows_after"
    )
    return lookup_join(
        differences, counts_after, ["order_id"], nulls_match=True
    ).fillna(0, ["rows_after"])


def _diff_fact_rows(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the orders whose stored and expected fact rows differ.

    Rows are compared by a hash of all their columns, so only a few columns are shuffled.
    """
    compare_cols = ["order_id", "date_sk", "quantity_ordered", "gross_expected_revenue"]
    digest = f"unhex(sha2(to_json(struct({', '.join(FACT_COLUMNS)})), 256)) AS digest"
    combined = stored.selectExpr(*compare_cols, digest, "true AS is_stored").union(
        expected.selectExpr(*compare_cols, digest, "false")
    )
    version_counts = combined.groupBy(*compare_cols, "digest").agg(
        *named(held="count_if(is_stored)", due="count_if(NOT is_stored)")
    )
    months_expr = (
        f"collect_set({format_year_month('date_sk')}) FILTER (WHERE held != due)"
    )
    order_diffs = version_counts.groupBy("order_id").agg(
        *named(
            stored_rows="sum(held)",
            true_rows="sum(due)",
            months=f"array_join(sort_array({months_expr}), ',')",
            quantity_gap="coalesce(sum((due - held) * quantity_ordered), 0)",
            revenue_gap=cast_money(
                "coalesce(sum(int(due - held) * gross_expected_revenue), 0)"
            ),
            has_two_dates="min(if(held > 0, date_sk, NULL)) < max(if(held > 0, date_sk, NULL))",
        )
    )
    return order_diffs.filter("months != ''").selectExpr(
        "order_id",
        f"{case_when(_DRIFT_CONDITIONS, 'stale')} AS drift",
        "* EXCEPT (order_id, has_two_dates)",
    )


def reprocess_orphans(store: Store, late_masters: Mapping[str, DataFrame]) -> DataFrame:
    """Load late-arriving ``raw_products`` and ``raw_suppliers``, and restore resolved orphans.

    Candidates are backed-up orders and snapshots that the initial cleaning dropped as orphans and
    that have not been superseded since. Returns each candidate with its outcome. Those still
    missing a master record are also published as ``PENDING_ORPHANS_TABLE``. Rows that are already
    stored are left unchanged.
    """
    load_run, masters = build.union_stored_with_new(
        store, {table: late_masters[table] for table in _MASTER_TABLES}
    )
    products = cleaning.clean_products(masters["raw_products"])
    suppliers = cleaning.clean_suppliers(masters["raw_suppliers"])
    revalidated = {
        table: _revalidate_orphans(store, table, masters) for table in _REPAIR_FUNCTIONS
    }
    outcomes = union_with_source_label(revalidated, "table_name").select(
        "table_name", "load_seq", "product_id", "order_id", "supplier_id", "outcome"
    )
    changed = store.write_all(
        {
            "clean_products": products,
            "clean_suppliers": suppliers,
            "dim_products": dimensions.dim_products(products),
            "dim_suppliers": dimensions.dim_suppliers(suppliers),
            ORPHAN_OUTCOMES_TABLE: outcomes,
            PENDING_ORPHANS_TABLE: outcomes.filter("outcome != 'readmitted'"),
        }
    )
    restored = {
        table: df.filter("outcome = 'readmitted'") for table, df in revalidated.items()
    }
    for table, df in restored.items():
        changed[CLEAN_NAMES[table]] = _append(
            store, CLEAN_NAMES[table], _REPAIR_FUNCTIONS[table](df)
        )

    # Also backfill prices for orders that passed the orphan check due to a null ID in the master.
    new_product_ids = products.select("product_id").subtract(
        store["clean_products"].select("product_id")
    )
    stored_orders = store["clean_orders"]
    orders_to_price = lookup_join(
        stored_orders,
        new_product_ids,
        ["product_id"],
        "left_semi",
        spread=SaltingStrategy(stored_orders, "order_id"),
    )
    affected = union_tables([orders_to_price, restored["raw_orders"]]).filter(
        "order_date IS NOT NULL"
    )
    tables = ChainMap(store.read_all(changed), store)
    changed[FACT_TABLE] = refresh.rewrite_months(
        store, tables, layout.collect_months(affected, "order_date")
    )
    publish_star_changes(store, changed, **{cleaning.LOAD_RUN: load_run})

    stored_outcomes = with_columns(
        store[ORPHAN_OUTCOMES_TABLE],
        is_back="table_name = 'raw_orders' AND outcome = 'readmitted'",
    )
    recovered = with_columns(
        _summarize_fact_by_order(store, stored_outcomes.filter("is_back")),
        is_back="true",
    )
    salting = SaltingStrategy(stored_outcomes, "load_seq")
    report = lookup_join(
        stored_outcomes,
        recovered,
        ["order_id", "is_back"],
        nulls_match=True,
        spread=salting,
    )
    return report.drop("is_back").fillna(0, ["fact_rows"])


def _revalidate_orphans(
    store: Store, table: str, masters: Mapping[str, DataFrame]
) -> DataFrame:
    """Revalidate a backup's orphan candidates against ``masters`` and add their ``outcome``."""
    backup = read_backup(store, table).selectExpr(*SCHEMAS[table].names)
    original_masters = {master: read_backup(store, master) for master in _MASTER_TABLES}
    salting = SaltingStrategy(backup, "load_seq")
    keys = BUSINESS_KEYS[table]
    superseded_keys = store[CLEAN_NAMES[table]].select(*keys)
    if table == "raw_orders" and MERGED_ORDER_CHANGES in store:
        superseded_keys = superseded_keys.union(
            store[MERGED_ORDER_CHANGES].select(*keys)
        )
    if not fits_broadcast(backup):
        parsed = cleaning.read_dates(backup)
        bloom_filter = _build_orphan_bloom_filter(parsed, table, original_masters)
        (backup, _), (superseded_keys, _) = bloom_filter.split(
            parsed
        ), bloom_filter.split(superseded_keys)
    flagged = audit.flag_fk_violations(
        cleaning.deduplicate_by_load_order(backup, table),
        table,
        original_masters,
        salting,
    )
    orphans = flagged.filter("no_product OR no_supplier")
    candidates = materialize(
        lookup_join(orphans, superseded_keys, keys, "left_anti", nulls_match=True)
    )
    flagged = audit.flag_fk_violations(
        candidates, table, masters, SaltingStrategy(candidates, "load_seq")
    )
    reasons = {"unknown_product": "no_product", "unknown_supplier": "no_supplier"}
    return materialize(with_columns(flagged, outcome=case_when(reasons, "readmitted")))


def _build_orphan_bloom_filter(
    df: DataFrame, table: str, masters: Mapping[str, DataFrame]
) -> BloomFilter:
    """Build a Bloom filter of the business keys that have at least one orphaned row."""
    orphan_dfs = []
    for entity in audit.REFERENCED_MASTERS[table]:
        key = f"{entity}_id"
        master = masters[f"raw_{entity}s"]
        orphan_keys = mark_orphans(
            df.select(key).distinct(), master, key, "_bad"
        ).filter("_bad")
        orphan_dfs.append(BloomFilter.of_keys(orphan_keys, [key]).split(df)[0])
    return BloomFilter.of_keys(union_tables(orphan_dfs), BUSINESS_KEYS[table])


def _append(store: Store, name: str, df: DataFrame) -> WrittenTable:
    empty_target = store[name].limit(0)
    conformed = union_tables([empty_target, df]).select(empty_target.columns)
    return store.append_all(arranged({name: conformed}))[0]


def _summarize_fact_by_order(store: Store, orders: DataFrame) -> DataFrame:
    fact = store[FACT_TABLE]
    if not fits_broadcast(orders):
        fact, _ = BloomFilter.of_keys(orders, ["order_id"]).split(fact)
    matched = lookup_join(
        fact, orders.select("order_id"), ["order_id"], "left_semi", nulls_match=True
    )
    return matched.groupBy("order_id").agg(
        *named(fact_rows="count(*)", recovered_revenue="sum(gross_expected_revenue)")
    )
